"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Two fingerprints match if their Hamming distance is at most ``max_distance``, and a duplicate group
is a connected component of the match graph. Each distinct fingerprint is searched once, however
many documents share it. The search has no false negatives:

1. Fingerprints are assigned to buckets of bounded size so that every matching pair shares a bucket.
2. Each task computes the Hamming distances from its fingerprints to a set of reference fingerprints
   (pivots). By the triangle inequality, a matching pair's distances to any pivot differ by at most
   ``max_distance``, so pairs with a larger difference are pruned.
3. The remaining candidates are verified, and the task emits only a spanning forest of the matches.
"""

from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.components import connected_components
from lapwise.distributed.joins import lookup, with_group_aggregates
from lapwise.distributed.workspace import materialize, materialize_with_metrics
from lapwise.llm.batches import pack_row_struct, with_text_columns
from lapwise.llm.text import mix64
from lapwise.session import get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
N_PIVOTS = 16
MAX_BUCKET = 1024
_ROWS_PER_SEARCH = 50_000
_SHINGLES_PER_VOTE = 65_535


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a long with the bits set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams, with ASCII letters lowercased and duplicates included. A text with
    fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.cast(pa.binary()).to_pylist()
        return [
            np.frombuffer(
                b"".join(_simhash(text, shingle_words) for text in encoded), "<i8"
            )
        ]

    return with_text_columns(docs, compute_fingerprints, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one ``(doc_id, fingerprint, component_id)`` row per input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. It is
    null only if every id in the component is null. Null and blank texts are matched like any other.
    """
    grouped_df = _with_duplicate_group(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    labelled_df = with_group_aggregates(
        grouped_df, ["group"], component_id=F.min("doc_id")
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per duplicate group: the one with the smallest id, nulls last."""
    row_key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    # Declare the same join key type on both sides so the join reuses the deduplication shuffle.
    row_key = row_key.cast("struct<unnamed: boolean, id: long, content: long>").alias(
        "identity"
    )
    grouped_df = _with_duplicate_group(
        docs.select(row_key, "text"), shingle_words, max_distance
    )
    canonical_df = grouped_df.groupBy("group").agg(F.min("identity").alias("identity"))
    deduplicated_df = docs.select(row_key, pack_row_struct(docs)).dropDuplicates(
        ["identity"]
    )
    return deduplicated_df.join(canonical_df.select("identity"), "identity").select(
        "row.*"
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``(node, other)`` fingerprint edges that span each component of the match graph."""
    bucketed_df, n_rows = _build_bounded_buckets(
        fingerprints, max_distance, max_bucket_size
    )
    n_searches = max(
        get_shuffle_partitions(bucketed_df.sparkSession), n_rows // _ROWS_PER_SEARCH
    )
    search = partial(_search_buckets, max_distance=max_distance)
    return (
        bucketed_df.withColumn("search", F.pmod("bucket", F.lit(n_searches)))
        .groupBy("search")
        .applyInArrow(lambda rows: search(rows), "node long, other long")
    )


def _with_duplicate_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and an arbitrary ``group`` label."""
    hashed_df = materialize(with_simhash(docs, shingle_words).drop("text"))
    components_df = connected_components(find_spanning_edges(hashed_df, max_distance))
    joined_df = lookup(
        hashed_df, components_df.toDF("fingerprint", "group"), ["fingerprint"]
    )
    return materialize(
        joined_df.withColumn("group", F.coalesce("group", "fingerprint"))
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> tuple[DataFrame, int]:
    """Return ``(bucket, fingerprint)`` rows and their count. Every matching pair shares a bucket.

    When the bits are split into ``max_distance + 1`` bands, matching fingerprints are identical in
    at least one band. Oversized buckets are split again by the same rule, using only the bits that
    vary within the bucket.
    """
    # A bucket above this size has a varying bit for every band, so each split makes progress.
    is_oversized = F.col("size") > max(max_bucket_size, 2**max_distance)
    n_bands = max_distance + 1
    df = fingerprints.select("fingerprint").distinct()
    (band_masks,) = (
        df.sparkSession.range(1)
        .select(_split_mask_round_robin(F.lit(-1), n_bands))
        .first()
    )
    df = df.withColumns({"bucket": F.lit(0), "parts": F.lit(band_masks)})
    output_dfs, n_output_rows = [], 0
    while True:
        band_value = F.col("fingerprint").bitwiseAND(F.col("part"))
        split_df = df.withColumn("part", F.explode("parts")).select(
            F.xxhash64("bucket", "part", band_value).alias("bucket"), "fingerprint"
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        buckets_df = (
            split_df.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .where(F.col("size") > 1)
            .select(
                "bucket",
                F.when(
                    is_oversized, _split_mask_round_robin(F.col("varying"), n_bands)
                ).alias("parts"),
            )
        )
        df, counts = materialize_with_metrics(
            lookup(split_df, buckets_df, ["bucket"], "inner"),
            all=F.count("*"),
            crowded=F.count("parts"),
        )
        output_dfs.append(df.where(F.col("parts").isNull()).drop("parts"))
        n_output_rows += counts["all"] - counts["crowded"]
        if not counts["crowded"]:
            return reduce(DataFrame.unionByName, output_dfs), n_output_rows


def _split_mask_round_robin(mask: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_bands`` masks."""
    bit_masks = F.array(
        *[F.shiftleft(F.lit(1).cast("long"), shift) for shift in range(64)]
    )
    set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(mask) != 0)
    return F.aggregate(
        set_bits,
        F.array_repeat(F.lit(0).cast("long"), n_bands),
        lambda acc, bit: F.concat(
            F.slice(acc, 2, n_bands), F.array(acc[0].bitwiseOR(bit))
        ),
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's Hamming distances to a fixed set of pseudo-random pivots."""
    pivots = mix64(np.arange(1, N_PIVOTS + 1, dtype=np.uint64))
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def _search_buckets(rows: pa.Table, max_distance: int) -> pa.Table:
    """Scan all buckets for matches at once, each sorted by distance to the first pivot."""
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    buckets = rows["bucket"].to_numpy()
    pivot_dists = compute_pivot_distances(fingerprints)
    order = np.lexsort((pivot_dists[:, 0], buckets))
    fingerprints = fingerprints[order]
    buckets = buckets[order]
    pivot_dists = pivot_dists[order]
    distinct, nodes = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(distinct))
    left = np.arange(len(order))
    for gap in count(1):
        left = left[left + gap < len(order)]
        in_range = pivot_dists[left + gap, 0] - pivot_dists[left, 0] <= max_distance
        left = left[in_range & (buckets[left] == buckets[left + gap])]
        if not len(left):
            break
        lower_bound = np.abs(
            pivot_dists.take(left, axis=0) - pivot_dists.take(left + gap, axis=0)
        ).max(axis=1)
        candidates = left[lower_bound <= max_distance]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + gap]
        )
        matches = candidates[distances <= max_distance]
        roots = _union_trees(roots, nodes[matches], nodes[matches + gap])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"node": distinct[non_roots], "other": distinct[roots[non_roots]]})


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each node pair, with full path compression."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
