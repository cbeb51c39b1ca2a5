"""Tests comparing graph-based nearest neighbour search with brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from lapwise.llm import jobs, pruned_graph
from lapwise.llm.neighbours import GraphSettings, build_index, search_index
from tests.llm.corpus import read_sample_table, table, with_conflicting_columns
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def _recall(results, vectors, query_ids, k=5):
    """Return recall@k, asserting that scores are exact and determine rank. IDs index ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [row[:2] for row in results] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    hits = 0
    for query_id, _, vec_id, score in results:
        similarities = unit_vectors @ unit_vectors[query_id]
        assert vec_id != query_id
        assert score == pytest.approx(similarities[vec_id], abs=1e-12)
        hits += score >= np.sort(np.delete(similarities, query_id))[-k] - 1e-12
    return hits / len(results)


def test_recall_on_sample_data(spark, large_dir):
    embeddings = read_sample_table(large_dir, "embeddings").sort_values("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    results = collect_sorted_rows(jobs.nearest_neighbours(spark, large_dir))
    assert _recall(results, vectors, range(0, len(vectors), 50)) >= 0.95


def test_recall_across_shards_with_dense_cluster_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2400, 32))
    vectors[::3] = vectors[0] + 0.05 * rng.normal(size=(800, 32))
    vectors[1::6] = vectors[1]
    df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(df, GraphSettings(shard_size=800))
    assert index.count() == 2400
    results = collect_sorted_rows(search_index(index, df.where("vec_id % 25 = 0"), 5))
    assert _recall(results, vectors, range(0, 2400, 25)) >= 0.95
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 25] == [
        1,
        7,
        13,
        19,
        31,
    ]


def test_excludes_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0]),
        (3, [0, 2]),
        (3, [0, 2]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    df = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1, 0]), (20, [1])],
        VECTOR_SCHEMA,
    )
    df = with_conflicting_columns(df, "shard", "size", "node", "score")
    results = collect_sorted_rows(search_index(build_index(df), df, 5))
    assert [query_id for query_id, *_ in results] == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
    ]
    assert results[:3] == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 3, 0.0),
        (0, 3, 2, -1.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert search_index(
        build_index(empty_df), table(spark, [(0, [1.0])], VECTOR_SCHEMA), 5
    ).isEmpty()


@pytest.mark.parametrize(("relaxation", "kept"), [(1.0, {1, 3}), (1.5, {1, 3, 4})])
def test_pruning_drops_candidates_occluded_by_closer_neighbour(relaxation, kept):
    angles = np.radians([0, 10, 12, -20, 60])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    candidates = np.array([[4, 3, pruned_graph.NO_NODE, 2, 1]])
    selected = pruned_graph.robust_prune(
        vectors, np.array([0]), candidates, 4, relaxation
    )
    assert set(selected[0]) - {pruned_graph.NO_NODE} == kept
