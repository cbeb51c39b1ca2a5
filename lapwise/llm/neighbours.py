"""Approximate nearest neighbour search by cosine similarity over a sharded index of pruned graphs.

Vectors are hash-partitioned into shards by id, so dense clusters and duplicates do not cause
skew. Each shard has its own graph. Queries are streamed to every shard in batches, and the
per-shard top results are merged. Build time is linear in the number of vectors; searching costs
one beam search per query and shard.

Both vectors and queries have ``vec_id`` and ``embedding`` columns. A row is dropped if its id or
vector is null, or if the vector is empty, is all zeros, or has a null or non-finite component.
Vectors of different dimensions are never neighbours.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.distributed.workspace import materialize
from lapwise.llm.batches import split_batches_by_key
from lapwise.llm.pruned_graph import BATCH_SIZE, NO_NODE, beam_search, build_graph
from lapwise.llm.text import to_list_array

SEARCH_BEAM_WIDTH = 96


@dataclass(frozen=True)
class GraphSettings:
    """Index build settings: rows per shard, node degree, beam width and pruning relaxation."""

    shard_size: int = 4096
    degree: int = 24
    beam_width: int = 48
    relaxation: float = 1.2


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Index all valid vectors. The result is a regular DataFrame that can be saved and reloaded.

    Its columns are ``shard``, ``size``, ``vec_id``, ``embedding``, ``node`` and ``edges``. Within
    a shard, vectors with the same direction share a node. Rows are deduplicated by id, keeping
    the lexicographically largest vector.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    n_shards = max(1, -(-valid_vectors.count() // settings.shard_size))
    build_shard = partial(_index_shard, settings)
    return materialize(
        valid_vectors.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard", "size")
        .applyInArrow(
            lambda rows: build_shard(rows),
            "shard int, size int, vec_id long, embedding array<double>, node int, edges array<int>",
        )
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int = SEARCH_BEAM_WIDTH
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    The row with the query's own id is excluded. ``score`` is the exact cosine similarity of the
    original vectors in double precision; ranks start at 1 and ties go to the smaller id.
    """
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    replicated_queries = _filter_valid_vectors(queries).withColumns(
        {
            "shard": F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))),
            "is_query": F.lit(1),
        }
    )
    search_partition = partial(_search_shards, k, max(beam_width, k + 1))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        index.withColumn("is_query", F.lit(0))
        .unionByName(replicated_queries, allowMissingColumns=True)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", "size", "is_query", "node", "vec_id")
        .mapInArrow(search_partition, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return (
        vectors.select(F.col("vec_id").cast("long"), embedding.cast("array<double>"))
        .where(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(embedding, lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.max(embedding).alias("embedding"))
        .withColumn("size", F.size(embedding))
    )


def _to_scaled_matrix(rows: pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as a matrix, with each row scaled by a power of two.

    The scaling avoids overflow and preserves cosine similarity.
    """
    values = rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _directions(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _lengths(vectors)[:, None]).astype(np.float32)


def _index_shard(settings: GraphSettings, rows: pa.Table) -> pa.Table:
    vectors = _to_scaled_matrix(pa.concat_batches(rows.to_batches()))
    unit_vectors, nodes = np.unique(_directions(vectors), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unit_vectors))
    nodes = np.argsort(permutation).astype(np.int32)[nodes.ravel()]
    edges = build_graph(
        unit_vectors[permutation],
        settings.degree,
        settings.beam_width,
        settings.relaxation,
    )
    adjacency_lists = to_list_array(
        edges[nodes].ravel(), np.full(len(rows), edges.shape[1])
    )
    return rows.append_column("node", pa.array(nodes)).append_column(
        "edges", adjacency_lists
    )


class _Shard:
    """An in-memory search index for one shard, built from rows sorted by node and id."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        self._k = k
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_scaled_matrix(rows)
        self._lengths = _lengths(self._vectors)
        _, starts, sizes = np.unique(
            rows["node"].to_numpy(), return_index=True, return_counts=True
        )
        self._directions = _directions(self._vectors[starts])
        self._edges = rows["edges"].flatten().to_numpy().reshape(len(rows), -1)[starts]
        # Rows in a node tie on score, so keep only the first k, plus one in case of a self-match.
        offsets = np.arange(k + 1)
        self._members = np.where(
            offsets < sizes[:, None], starts[:, None] + offsets, NO_NODE
        )

    def answer(self, queries: pa.RecordBatch, beam_width: int) -> pa.RecordBatch:
        ids = queries["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(queries)
        beams = beam_search(
            self._directions, self._edges, _directions(vectors), beam_width
        )
        results = list(map(self._rescore, ids, vectors, beams))
        neighbour_ids, scores = (np.concatenate(column) for column in zip(*results))
        query_ids = np.repeat(ids, [len(neighbours) for neighbours, _ in results])
        return pa.record_batch(
            {"query_id": query_ids, "vec_id": neighbour_ids, "score": scores}
        )

    def _rescore(self, query_id: int, query: np.ndarray, beam: np.ndarray) -> tuple:
        rows = self._members[beam[beam != NO_NODE]].ravel()
        rows = rows[(rows != NO_NODE) & (self._ids[rows] != query_id)]
        scores = (self._vectors[rows] * query).sum(axis=1) / (
            self._lengths[rows] * _lengths(query)
        )
        top_k = np.lexsort((self._ids[rows], -scores))[: self._k]
        return self._ids[rows[top_k]], scores[top_k]


def _search_shards(
    k: int, beam_width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load each shard and stream its query results. Index rows must precede the shard's queries."""
    for _, shard_runs in groupby(
        split_batches_by_key(batches, "shard", "size", "is_query"),
        lambda run: run[0][:2],
    ):
        shard = None
        for is_query, runs in groupby(shard_runs, lambda run: run[0][2]):
            if not is_query:
                shard = _Shard(pa.concat_batches([rows for _, rows in runs]), k)
            elif shard:
                for _, queries in runs:
                    for start in range(0, len(queries), BATCH_SIZE):
                        yield shard.answer(
                            queries[start : start + BATCH_SIZE], beam_width
                        )
