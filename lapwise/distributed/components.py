"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup
from lapwise.distributed.workspace import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, return ``(node, component)`` for each node with a neighbour.

    Each iteration contracts every node into the lowest-hashing node of its neighbourhood. This
    shrinks the graph by a constant factor regardless of topology, so even a long chain needs only
    a logarithmic number of progressively cheaper iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020).
    """
    contractions = []
    while True:
        edges, metrics = materialize_with_metrics(
            _symmetrize_edges(edges), n_edges=F.count("*")
        )
        if contractions and not metrics["n_edges"]:
            break
        hashed_endpoints = [
            F.struct(
                F.xxhash64(F.lit(len(contractions)), endpoint).alias("draw"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("node", "other")
        ]
        contraction = edges.groupBy("node").agg(
            F.min(F.least(*hashed_endpoints))["node"].alias("component")
        )
        contractions.append(contraction)
        for endpoint in ("node", "other"):
            edges = lookup(
                edges, contraction.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = lookup(
            contraction, labels.toDF("component", "merged_into"), ["component"]
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each distinct edge in both directions, dropping self-loops."""
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return (
        edges.where(F.col("node") != F.col("other"))
        .select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))
        .distinct()
    )
