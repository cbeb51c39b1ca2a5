"""Tests that SimHash grouping matches a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from lapwise.llm import jobs, simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_as_pandas,
    generate_long_rows,
    generate_text,
    read_sample_table,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import configured, get_executed_plan, collect_sorted_rows


def _fingerprint(text):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in words_of(text)
    ]
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 4]).encode(), 42).intdigest()
        for i in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def _links(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, hash_a in fingerprints.items()
        for b, hash_b in fingerprints.items()
        if a < b and ((hash_a ^ hash_b) % 2**64).bit_count() <= max_distance
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    fingerprints = dict(zip(docs.doc_id, map(_fingerprint, docs.text)))
    groups = _find_connected_components(fingerprints, _links(fingerprints))
    assert (
        len(set(groups.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    )
    assert collect_sorted_rows(jobs.simhash_groups(spark, sample_dir)) == expected


def test_edge_case_and_long_texts_are_fingerprinted_without_truncation(spark):
    rows = [*EDGE_CASE_ROWS, *generate_long_rows()]
    groups = collect_sorted_rows(simhash.find_near_duplicate_groups(table(spark, rows)))
    assert len(groups) == len(rows)
    for doc_id, fingerprint, component_id in groups:
        assert fingerprint % 2**64 == _fingerprint(dict(rows)[doc_id])
        assert component_id == (9001 if doc_id in (9002, 9003) else doc_id)


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(4, 1024), (4, 40), (1, 8)])
def test_bucket_splitting_preserves_connected_components(
    spark, max_distance, max_bucket
):
    rng = random.Random(3)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(flip_random_bits(chain[-1], rng.choice([1, 4, 4, 4, 5])))
    cluster = [flip_random_bits(centre, rng.randrange(9)) for _ in range(300)]
    values = (
        np.array([*chain, *cluster, 0, 2**64 - 1], np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    actual = collect_sorted_rows(
        simhash.find_spanning_edges(fingerprints_df, max_distance, max_bucket)
    )
    expected = _links(dict(zip(values, values)), max_distance)
    assert _find_connected_components(values, actual) == _find_connected_components(
        values, expected
    )


def test_pivot_filter_prunes_most_pairs_without_false_negatives():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    lower_bounds = np.abs(
        np.diff(simhash.compute_pivot_distances(fingerprints), axis=0)
    ).max(axis=1)
    assert (
        lower_bounds <= np.bitwise_count(fingerprints[1:] ^ fingerprints[:-1])
    ).all()
    assert (lower_bounds <= 4).mean() < 0.01


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (7, text),
        (5, text.replace("ba", "BA")),
        (6, f"{text} more"),
        (None, text),
        *EDGE_CASE_ROWS,
    ]
    conflicting_columns = ["fingerprint", "group", "identity", "row"]
    docs_df = with_conflicting_columns(table(spark, rows), *conflicting_columns)
    deduplicated = collect_as_pandas(simhash.drop_near_duplicates(docs_df))
    assert list(deduplicated.columns) == docs_df.columns
    assert sorted(deduplicated.doc_id, key=str) == [
        5,
        9001,
        9004,
        9005,
        9006,
        9007,
        None,
    ]
    assert_columns_preserved(deduplicated, *conflicting_columns)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(table(spark, [])).isEmpty()


def test_deduplication_shuffles_texts_once(spark, tiny_dir):
    deduplicated_df = simhash.drop_near_duplicates(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        final_plan = get_executed_plan(deduplicated_df).partition("== Initial Plan ==")[
            0
        ]
    assert final_plan.partition("FileScan")[0].count("Exchange") == 1
