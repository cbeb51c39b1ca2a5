"""Vectorized tokenization and hashing of text batches within a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, flattened in order and dictionary-encoded.

    ``vocabulary`` holds the distinct words, so each only needs to be processed once. For every
    word occurrence, ``codes`` holds its vocabulary index and ``rows`` the index of its text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.n_texts)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(token_lists).filter(is_word)
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy(), len(texts)
    )


def hash_words_128(words: pa.Array) -> np.ndarray:
    """Return the 128-bit hash of each word as a row of two 64-bit halves."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, words.cast(pa.large_binary()).to_numpy(False))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the number in each text."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_py()
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * _GOLDEN + right)


def rolling_hashes(
    hashes: np.ndarray, rows: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every window of ``length`` items within a single text.

    The window size doubles at each step, so the cost is logarithmic in ``length``.
    """
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        window_size += step
    starts = np.flatnonzero(rows[: len(hashes)] == rows[length - 1 :])
    return starts, hashes.take(starts, axis=0)


def hash_character_ngrams(
    words: pa.Array, lengths: Sequence[int], n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the n-gram count per word and the n-grams' hash buckets.

    Words are padded with a space at both ends to distinguish prefixes and suffixes.
    """
    code_points, sizes = to_code_points(
        pc.binary_join_element_wise(" ", words, " ", "")
    )
    remaining_chars = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(code_points))
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, max(lengths) + 1):
        next_chars = code_points[length - 1 :]
        hashes = (hashes[: len(next_chars)] + next_chars) * _GOLDEN
        if length in lengths:
            valid_hashes = hashes[remaining_chars[: len(hashes)] >= length]
            buckets = ((valid_hashes >> 32) * n_buckets) >> 32
            yield np.maximum(sizes - length + 1, 0), buckets.view(np.int64)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given sizes along axis 0. Empty segments sum to zero."""
    sums = np.zeros((len(sizes), *values.shape[1:]), values.dtype)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(sizes) - sizes)[non_empty], axis=0
    )
    return sums


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def lookup_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in ``keys``, or -1 if it is not found."""
    return pc.index_in(queries, value_set=pa.array(keys)).fill_null(-1).to_numpy()
