"""Tests for batch text helpers, checked against plain Python, and for training data sampling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapwise.llm import text
from lapwise.llm.batches import chunk_texts
from lapwise.llm.training import sample_labelled_documents
from tests.llm.corpus import (
    LABEL_SCHEMA,
    collect_as_pandas,
    generate_text,
    table,
    words_of,
)

TEXTS = st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85 abÉ😀", max_size=30), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = text.split_words(pa.array(["skipped", *texts, None], pa.string())[1:])
    actual = list(zip(words.rows, words.vocabulary.take(words.codes).to_pylist()))
    assert actual == [
        (row, word) for row, doc in enumerate(texts) for word in words_of(doc)
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(texts, length):
    words = text.split_words(pa.array(texts, pa.string()))
    _, hashes = text.rolling_hashes(
        text.hash_words_128(words.vocabulary)[words.codes], words.rows, length
    )
    ngrams = [
        tuple(doc_words[start : start + length])
        for doc_words in map(words_of, texts)
        for start in range(len(doc_words) - length + 1)
    ]
    pairs = set(zip(ngrams, map(tuple, hashes), strict=True))
    assert len(pairs) == len(set(ngrams)) == len(set(map(tuple, hashes)))


def test_character_ngrams_do_not_depend_on_neighbouring_words():
    batch_ngrams = text.hash_character_ngrams(
        pa.array(["añ", "b", "añ"]), (2, 4), 2**20
    )
    word_ngrams = text.hash_character_ngrams(pa.array(["añ"]), (2, 4), 2**20)
    for (sizes, buckets), (_, word_buckets), expected in zip(
        batch_ngrams, word_ngrams, ([3, 2, 3], [1, 0, 1])
    ):
        assert sizes.tolist() == expected
        assert (
            buckets[: len(word_buckets)].tolist()
            == buckets[-len(word_buckets) :].tolist()
            == word_buckets.tolist()
        )


def test_empty_segments_sum_to_zero():
    assert text.segment_sums(np.arange(4), np.array([0, 3, 0, 1, 0])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


@settings(deadline=None)
@given(TEXTS)
def test_chunking_keeps_texts_intact(texts):
    chunks = chunk_texts(pa.array(texts, pa.string()), size=20)
    assert [doc for chunk in chunks for doc in chunk.to_pylist()] == texts


def test_balanced_sample_respects_size_limit_and_keeps_minority_class(spark):
    docs_df = table(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(400)]
    )
    labels_df = table(
        spark, [(doc_id, int(doc_id < 8)) for doc_id in range(4000)], LABEL_SCHEMA
    )
    sample = collect_as_pandas(
        sample_labelled_documents(docs_df, labels_df, 40, balanced=True)
    )
    assert 30 <= len(sample) <= 40
    assert sample.label.sum() == 8


def test_sampling_deduplicates_documents_and_drops_invalid_labels(spark):
    near_duplicates = [
        (doc_id, f"{generate_text(0, 300)} {doc_id}") for doc_id in range(50)
    ]
    docs_df = table(
        spark,
        [*near_duplicates, (50, "a"), (50, "a"), (51, None), (52, "b"), (None, "c")],
    )
    labels = [*[(doc_id, 0) for doc_id in range(52)], (50, 1), (52, None), (None, 1)]
    sample = collect_as_pandas(
        sample_labelled_documents(docs_df, table(spark, labels, LABEL_SCHEMA), 100)
    )
    assert sorted(zip(sample.doc_id, sample.label)) == [(0, 0), (50, 1), (51, 0)]
