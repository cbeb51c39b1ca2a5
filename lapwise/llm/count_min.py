"""A distributed count-min sketch for detecting candidate duplicates.

A fixed-size sketch saturates on a large corpus, and one that scales with the corpus cannot be
broadcast, so the counters are sharded. Each input block sends a partial sketch to every shard it
touches. The shard merges the partial sketches and returns a bitmap to each block, marking which of
its counters reached two. Counters only overestimate, so there are no false negatives.

All counters for an item are in the same shard. A partial sketch takes about two bytes per counter
when blocks have many more items than there are shards, and there is at most one row per item.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.text import mix64

DEPTH = 2
MAX_SHARD_COUNTERS = 2**26
PARTIAL_SKETCH_SCHEMA = "block long, shard long, counters binary"


@dataclass(frozen=True)
class ShardedCountMin:
    """Dimensions of a sharded sketch. Each item is a row of ``DEPTH`` independent 64-bit hashes."""

    n_shards: int
    shard_width: int

    @classmethod
    def of_width(cls, width: int, min_shards: int) -> "ShardedCountMin":
        n_shards = max(min_shards, -(-DEPTH * width // MAX_SHARD_COUNTERS))
        return cls(n_shards, max(1, width // n_shards))

    @property
    def shard_counters(self) -> int:
        return DEPTH * self.shard_width

    def block_parts(self, block_id: int, item_hashes: np.ndarray) -> pa.Table:
        """Build a block's sketch, as one ``PARTIAL_SKETCH_SCHEMA`` row per shard it touches."""
        cells, counts = np.unique(self._cells(item_hashes), return_counts=True)
        shards, bounds = self._shards(cells)
        offsets = cells % self.shard_counters
        compressor = zstandard.ZstdCompressor(level=1)
        compressed = [
            compressor.compress(
                _encode_counters(offsets[start:stop], counts[start:stop])
            )
            for start, stop in zip(bounds, bounds[1:])
        ]
        columns = [
            np.full(len(shards), block_id),
            shards,
            pa.array(compressed, pa.binary()),
        ]
        return pa.table(columns, ["block", "shard", "counters"])

    def merge(self, partial_sketches: DataFrame) -> DataFrame:
        """Merge partial sketches and return ``(block, shard, repeated)`` for each with a repeat.

        ``repeated`` is a bitmap with one bit per counter. Each shard's partial sketches are
        streamed twice, first to sum the counters and then to build the bitmaps, so a task holds
        only one shard's counters regardless of the number of blocks.
        """
        return (
            partial_sketches.repartition("shard")
            .withColumn("answering", F.explode(F.array(F.lit(False), F.lit(True))))
            .sortWithinPartitions("shard", "answering")
            .mapInArrow(self._add_and_answer, "block long, shard long, repeated binary")
        )

    def may_repeat(self, item_hashes: np.ndarray, bitmaps: pa.Table) -> np.ndarray:
        """Return a mask of the items with an estimated count of at least two.

        ``item_hashes`` must be exactly the items used to build the block's sketch.
        """
        cells, inverse = np.unique(self._cells(item_hashes), return_inverse=True)
        shards, bounds = self._shards(cells)
        shard_indices = np.searchsorted(shards, bitmaps["shard"].to_numpy())
        repeated = np.zeros(len(cells), bool)
        for i, bitmap in zip(shard_indices, bitmaps["repeated"].to_pylist()):
            start, stop = bounds[i : i + 2]
            repeated[start:stop] = np.unpackbits(np.frombuffer(bitmap, np.uint8))[
                : stop - start
            ]
        return repeated[inverse.reshape(DEPTH, -1)].all(axis=0)

    def _cells(self, item_hashes: np.ndarray) -> np.ndarray:
        """Return each item's global counter index for every sketch row."""
        shards = (mix64(item_hashes[:, 0]) % self.n_shards).view(np.int64)
        rows = shards * DEPTH + np.arange(DEPTH)[:, None]
        return (
            rows * self.shard_width + (item_hashes.T % self.shard_width).view(np.int64)
        ).ravel()

    def _shards(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shards of the sorted cells and each shard's slice boundaries."""
        shards = cells // self.shard_counters
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        return shards[starts], np.append(starts, len(cells))

    def _add_and_answer(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        shard = totals = None
        for batch in batches:
            results = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard = row["shard"]
                    totals = np.zeros(self.shard_counters, np.uint8)
                offsets, counts = _decode_counters(
                    decompressor.decompress(row["counters"])
                )
                if not row["answering"]:
                    totals[offsets] = np.minimum(totals[offsets] + counts, 2)
                elif (repeated := totals[offsets] > 1).any():
                    bitmap = np.packbits(repeated).tobytes()
                    results.append(
                        {"block": row["block"], "shard": shard, "repeated": bitmap}
                    )
            if results:
                yield pa.RecordBatch.from_pylist(results)


def _encode_counters(offsets: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the offsets of non-zero counters, with a flag bit for counts of at least two.

    The output is split into byte planes for better compression.
    """
    deltas = (np.diff(offsets, prepend=0) << 1) | (counts > 1)
    return deltas.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _decode_counters(encoded: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas = (
        np.stack(np.frombuffer(encoded, np.uint8).reshape(4, -1), axis=1)
        .view("<u4")
        .ravel()
    )
    return np.cumsum(deltas >> 1, dtype=np.int64), 1 + (deltas & 1)
