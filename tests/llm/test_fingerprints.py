"""Tests for syncmer anchor selection and position-based passage matching."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapwise.llm.fingerprints import (
    ANCHOR_DTYPE,
    hash_smers,
    match_fingerprints,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_as_pandas,
    generate_long_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def _is_closed_syncmer(kmer, s):
    smer_hashes = hash_smers(np.array(list(map(ord, kmer)), np.uint32), s)
    return smer_hashes.min() in (smer_hashes[0], smer_hashes[-1])


@pytest.mark.parametrize(("k", "s"), [(24, 5), (7, 2)])
def test_anchors_are_closed_syncmers_regardless_of_context(spark, k, s):
    passage = generate_text(1, 60)
    rows = [
        (1, passage),
        (2, f"😀 {generate_text(2, 9)}{passage}!"),
        (3, "a" * 40),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(
        table(spark, rows).coalesce(1), "fingerprint", "row"
    )
    result = collect_as_pandas(with_fingerprint(docs, k, s))
    hash_by_kmer = {}
    assert len(result) == len(rows)
    assert_columns_preserved(result, "row")
    for text, fingerprint in zip(result.text.fillna(""), result.fingerprint):
        anchors = np.frombuffer(fingerprint, ANCHOR_DTYPE)
        starts = [
            pos
            for pos in range(len(text) - k + 1)
            if _is_closed_syncmer(text[pos : pos + k], s)
        ]
        assert anchors["position"].tolist() == (starts or [0])
        for pos, anchor_hash in anchors.tolist():
            assert (
                hash_by_kmer.setdefault(
                    text[pos : pos + k] if starts else text, anchor_hash
                )
                == anchor_hash
            )
    assert len(set(hash_by_kmer.values())) == len(hash_by_kmer)


def test_anchors_cover_entire_long_text(spark):
    row = generate_long_rows()[0]
    fingerprint = with_fingerprint(table(spark, [row])).first().fingerprint
    positions = np.frombuffer(fingerprint, ANCHOR_DTYPE)["position"].astype(int)
    assert np.diff([-1, *positions, len(row[1]) - 23]).max() <= 24 - 5
    assert len(positions) / len(row[1]) == pytest.approx(0.1, rel=0.05)


def test_similarity_is_fraction_of_shared_text(spark):
    text = generate_text(1, 900)
    other = generate_text(2, 900)
    third = len(text) // 3
    texts = [
        text,
        text[:-third] + other[:third],
        other[:third] + text[:-third],
        other,
        None,
        "",
    ]
    fingerprints = collect_as_pandas(
        with_fingerprint(table(spark, list(enumerate(texts))))
    ).sort_values("doc_id")
    fingerprints = [*fingerprints.fingerprint, None]
    pairs = [(0, 0), (0, 1), (0, 2), (2, 0), (0, 3), (4, 5), (0, 4), (0, 6)]
    pairs_df = spark.createDataFrame(
        [(fingerprints[a], fingerprints[b]) for a, b in pairs], "a binary, b binary"
    )
    matches = (
        pairs_df.select(match_fingerprints("a", "b").alias("m")).select("m.*").collect()
    )
    two_thirds = pytest.approx(2 / 3, abs=0.03)
    assert list(map(tuple, matches[:4])) == [
        (1, 0),
        (two_thirds, 0),
        (two_thirds, third),
        (two_thirds, -third),
    ]
    assert list(map(tuple, matches[4:])) == [(0, None), (1, 0), (0, None), (0, None)]


def test_empty_input_returns_no_fingerprints(spark):
    fingerprints = with_fingerprint(table(spark, []))
    assert not fingerprints.select(
        match_fingerprints("fingerprint", F.col("fingerprint"))
    ).collect()
