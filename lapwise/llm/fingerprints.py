"""Document fingerprinting with closed syncmers.

A k-mer is a substring of ``k`` characters. It is a closed syncmer if, of all its substrings of
``s`` characters, the first or the last has the smallest hash (Edgar, "Syncmers are more
sensitive than minimizers for selecting conserved k-mers in biological sequences", 2021). Selection
depends only on the k-mer, so a passage has the same anchors regardless of its position or
context. About two in ``k - s + 1`` k-mers are selected, and every passage of ``2k - s - 1``
characters contains at least one.

A fingerprint is a binary sequence of anchors in text order. Each anchor stores its position in
code points and the hash of its k-mer, as little-endian unsigned 32-bit integers.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.llm.batches import chunk_texts, compute_text_struct, with_struct_fields
from lapwise.llm.text import to_code_points, combine_hashes, hash_words_128

KMER_LENGTH = 24
SMER_LENGTH = 5
ANCHOR_DTYPE = np.dtype([("position", "<u4"), ("hash", "<u4")])
_HASH_MULTIPLIER = 0x9E3779B1
_CACHE_SIZED_BYTES = 128 * 1024


def with_fingerprint(
    docs: DataFrame, k: int = KMER_LENGTH, s: int = SMER_LENGTH
) -> DataFrame:
    """Add a ``fingerprint`` column by applying :func:`fingerprint` to ``text``."""
    return with_struct_fields(
        docs, F.struct(fingerprint("text", k, s).alias("fingerprint"))
    )


def fingerprint(text_col: str, k: int = KMER_LENGTH, s: int = SMER_LENGTH) -> Column:
    """Compute the fingerprint of ``text_col``, treating null as an empty string.

    A text too short to contain a syncmer gets a single anchor with the hash of the full text.
    """
    if not 0 < s < k:
        raise ValueError("s must be from 1 to k - 1")

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        fingerprints = [
            fp
            for chunk in chunk_texts(texts, _CACHE_SIZED_BYTES)
            for fp in _extract_anchors(chunk, k, s)
        ]
        return [pa.array(fingerprints, pa.binary())]

    return compute_text_struct(text_col, compute_fingerprints, "anchors binary")[
        "anchors"
    ]


def match_fingerprints(left: Column | str, right: Column | str) -> Column:
    """Align two fingerprints and return a struct of ``likeness`` and ``shift``.

    Anchors with the same hash are paired in order. A pair matches if an adjacent pair has the
    same offset between the texts, as in a shared passage, or if it is the only pair. ``likeness``
    is the fraction of all anchors in matching pairs: 1 for identical texts, 0 for unrelated ones.
    ``shift`` is their most common offset, right minus left (the smallest on ties), or null if
    there are no matches. A null fingerprint never matches.
    """

    def match_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        matches = map(_match_anchors, left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            matches, pa.struct({"likeness": pa.float64(), "shift": pa.int64()})
        )

    return F.arrow_udf(match_batch, "likeness double, shift long")(left, right)


def hash_smers(code_points: np.ndarray, s: int) -> np.ndarray:
    """Hash every sliding window of ``s`` code points."""
    hashes = np.ones(max(len(code_points) - s + 1, 0), np.uint32)
    for offset in range(s):
        hashes ^= code_points[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _extract_anchors(texts: pa.Array, k: int, s: int) -> list[bytes]:
    code_points, lengths = to_code_points(texts)
    smer_hashes = hash_smers(code_points, s)
    window_min, window_size = smer_hashes, 1
    while step := min(window_size, k - s + 1 - window_size):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size += step
    starts = np.flatnonzero(
        (window_min == smer_hashes[: len(window_min)])
        | (window_min == smer_hashes[k - s :])
    )
    text_ends = np.cumsum(lengths)
    rows = np.searchsorted(text_ends, starts, side="right")
    in_bounds = starts + k <= text_ends[rows]
    starts, rows = starts[in_bounds], rows[in_bounds]

    kmer_hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, k - s, s), k - s):
        kmer_hashes = combine_hashes(kmer_hashes, smer_hashes[starts + offset])
    anchors = np.empty(len(starts), ANCHOR_DTYPE)
    anchors["position"], anchors["hash"] = (
        starts - (text_ends - lengths)[rows],
        kmer_hashes,
    )
    fallback = np.zeros(len(texts), ANCHOR_DTYPE)
    fallback["hash"] = hash_words_128(texts)[:, 0]
    bounds = pairwise(np.searchsorted(rows, np.arange(len(texts) + 1)))
    return [
        anchors[a:b].tobytes() or fallback[row].tobytes()
        for row, (a, b) in enumerate(bounds)
    ]


def _match_anchors(left: bytes | None, right: bytes | None) -> tuple[float, int | None]:
    if not left or not right:
        return 0.0, None
    # Sorting anchors as uint64 values orders them by hash, then by position.
    left_anchors, right_anchors = (
        np.sort(np.frombuffer(fp, "<u8")).view(ANCHOR_DTYPE) for fp in (left, right)
    )
    left_hashes = left_anchors["hash"]
    right_hashes = right_anchors["hash"]
    occurrence = np.arange(len(left_anchors)) - left_hashes.searchsorted(left_hashes)
    right_indices = right_hashes.searchsorted(left_hashes) + occurrence
    is_paired = (right_indices < len(right_anchors)) & (
        right_hashes.take(right_indices, mode="clip") == left_hashes
    )
    positions = left_anchors["position"][is_paired].astype(np.int64)
    shifts = (right_anchors["position"][right_indices[is_paired]] - positions)[
        positions.argsort()
    ]
    if len(shifts) > 1:
        same_shift = shifts[1:] == shifts[:-1]
        shifts = shifts[np.append(same_shift, False) | np.append(False, same_shift)]
    if not len(shifts):
        return 0.0, None
    values, counts = np.unique(shifts, return_counts=True)
    return 2 * len(shifts) / (len(left_anchors) + len(right_anchors)), int(
        values[counts.argmax()]
    )
