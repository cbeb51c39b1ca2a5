"""Substring deduplication: remove passages that already appear in an earlier document.

A window is a run of consecutive words. Most windows are unique, and grouping them all would shuffle
several times the corpus size. Instead, documents are partitioned into blocks of a few megabytes,
and the output of that single shuffle is read three times:

1. Each block counts its windows in a count-min sketch, and the sketches are merged.
2. Candidate duplicate windows are grouped by a 128-bit hash of their words to find the first
   document containing each. The ``min`` is aggregated map-side, so even a passage that appears in
   every document causes no skew.
3. Each block removes its duplicate windows, except from the document where they first appear.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapwise.llm.batches import pack_row_struct
from lapwise.llm.count_min import PARTIAL_SKETCH_SCHEMA, ShardedCountMin
from lapwise.llm.text import (
    Words,
    to_list_array,
    combine_hashes,
    hash_words_128,
    lookup_indices,
    rolling_hashes,
    split_words,
)
from lapwise.session import get_shuffle_partitions

WINDOW_WORDS = 13
BLOCK_BYTES = 2 * 1024 * 1024
_ROW_BYTES = 64
_ADDED_COLUMNS_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"


@dataclass(frozen=True)
class _Windows:
    """The windows in a block, each with its starting word index, hash and document id."""

    words: Words
    starts: np.ndarray
    hashes: np.ndarray
    doc_ids: np.ndarray

    def where(self, mask: np.ndarray) -> "_Windows":
        hashes = self.hashes.compress(mask, axis=0)
        return _Windows(self.words, self.starts[mask], hashes, self.doc_ids[mask])


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    counters_per_byte: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window that also appears in a document with a smaller id.

    Returns one row per input row, with the remaining ``text``, the original ``n_words``,
    ``n_removed`` and ``removed_spans`` (in words, zero-based). Windows are matched on the original
    text. Each word is removed with its trailing whitespace, and everything else is preserved,
    including null texts and repeats within a document. Rows with the same id are not deduplicated
    against each other, and rows with a null id are neither modified nor matched against.

    The last two arguments affect only performance. ``counters_per_byte`` sets the sketch width
    relative to the corpus size; a narrower sketch sends more windows to the exact aggregation.
    Larger blocks store the sketch more compactly for multi-terabyte corpora, but need about fifty
    times their size in memory.
    """
    n_rows, n_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_blocks = max(n_partitions, (n_bytes + _ROW_BYTES * n_rows) // block_bytes)
    sketch = ShardedCountMin.of_width(int(n_bytes * counters_per_byte), n_partitions)
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    blocks_df = docs.select(
        _assign_block(F.col("doc_id").cast("long"), n_blocks, F.col("text")),
        "doc_id",
        F.col("text").cast("string"),
        pack_row_struct(docs, ["doc_id", "text", *added_schema.names]),
    ).repartition(n_partitions, "block")

    def build_partial_sketch(block: pa.Table) -> pa.Table:
        return sketch.block_parts(
            block["block"][0].as_py(), _extract_windows(block, window_words).hashes
        )

    def find_candidates(block: pa.Table, estimates: pa.Table) -> _Windows:
        windows = _extract_windows(block, window_words)
        return windows.where(sketch.may_repeat(windows.hashes, estimates))

    def emit_candidates(block: pa.Table, estimates: pa.Table) -> pa.Table:
        windows = find_candidates(block, estimates)
        high, low = windows.hashes.view(np.int64).T
        return pa.table({"high": high, "low": low, "doc_id": windows.doc_ids})

    def deduplicate_block(block: pa.Table, side_input: pa.Table) -> pa.Table:
        windows = find_candidates(
            block, side_input.filter(side_input["shard"].is_valid())
        )
        first_seen = side_input.filter(side_input["shard"].is_null())
        first_keys = _hash_doc_window_keys(
            first_seen["doc_id"].to_numpy(), first_seen["high"].to_numpy()
        )
        is_duplicate = (
            lookup_indices(
                first_keys, _hash_doc_window_keys(windows.doc_ids, windows.hashes[:, 0])
            )
            < 0
        )
        return _remove_windows(block, windows.where(is_duplicate), window_words)

    def cogroup_with_blocks(df: DataFrame):
        return blocks_df.groupBy("block").cogroup(df.groupBy("block"))

    estimates_df = sketch.merge(
        blocks_df.groupBy("block").applyInArrow(
            build_partial_sketch, PARTIAL_SKETCH_SCHEMA
        )
    )
    estimates_df = estimates_df.repartition(n_partitions, "block")
    first_seen_df = (
        cogroup_with_blocks(estimates_df)
        .applyInArrow(emit_candidates, "high long, low long, doc_id long")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("doc_id"))
        .select(_assign_block(F.col("doc_id"), n_blocks, F.lit("")), "doc_id", "high")
    )
    schema = StructType([*blocks_df.drop("block").schema, *added_schema])
    side_input_df = estimates_df.unionByName(first_seen_df, allowMissingColumns=True)
    result_df = cogroup_with_blocks(side_input_df).applyInArrow(
        deduplicate_block, schema
    )
    result_df = result_df.select("doc_id", "text", "row.*", *added_schema.names)
    return result_df.select(
        pack_row_struct(docs, added_schema.names), *added_schema.names
    ).select("row.*", *added_schema.names)


def _assign_block(doc_id: Column, n_blocks: int, text: Column) -> Column:
    """Assign a block by hashing the id (or text, if it is null), so results can be routed by id."""
    partition_hash = F.xxhash64(doc_id, F.when(doc_id.isNull(), text))
    return F.pmod(partition_hash, F.lit(n_blocks)).alias("block")


def _extract_windows(block: pa.Table, window_words: int) -> _Windows:
    words = split_words(block["text"].combine_chunks())
    hashes = hash_words_128(words.vocabulary).take(words.codes, axis=0)
    starts, hashes = rolling_hashes(hashes, words.rows, window_words)
    rows = words.rows[starts]
    ids = block["doc_id"].cast(pa.int64())
    windows = _Windows(words, starts, hashes, ids.fill_null(0).to_numpy()[rows])
    return windows.where(ids.is_valid().to_numpy()[rows])


def _hash_doc_window_keys(doc_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return combine_hashes(doc_ids.view(np.uint64), hashes.view(np.uint64))


def _remove_windows(block: pa.Table, windows: _Windows, window_words: int) -> pa.Table:
    """Return the block's rows with all words covered by ``windows`` removed."""
    words, starts = windows.words, windows.starts
    n_words = words.counts()
    rows = words.rows[starts]
    is_span_start = (np.diff(starts, prepend=0) > window_words) | (
        np.diff(rows, prepend=-1) > 0
    )
    span_rows = rows[is_span_start]
    lengths = starts[np.roll(is_span_start, -1)] + window_words - starts[is_span_start]
    span_starts = starts[is_span_start] - (np.cumsum(n_words) - n_words)[span_rows]
    n_spans = np.bincount(span_rows, minlength=len(block))

    texts = block["text"].cast(pa.large_binary()).to_pylist()
    for row, stop in zip(np.flatnonzero(n_spans), np.cumsum(n_spans)[n_spans > 0]):
        row_spans = slice(stop - n_spans[row], stop)
        texts[row] = _remove_spans(
            texts[row], span_starts[row_spans], lengths[row_spans]
        )
    spans = pa.StructArray.from_arrays([span_starts, lengths], ["start", "length"])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": pa.array(texts, pa.binary())
            .view(pa.string())
            .cast(block["text"].type),
            "row": block["row"],
            "n_words": n_words,
            "n_removed": np.bincount(span_rows, lengths, len(block)).astype(np.int64),
            "removed_spans": to_list_array(spans, n_spans),
        }
    )


def _remove_spans(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> bytes:
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    retained_ranges = zip(
        [0, *word_starts[starts + lengths]], [*word_starts[starts], len(text)]
    )
    return b"".join(text[start:stop] for start, stop in retained_ranges)
