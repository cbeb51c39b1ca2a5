"""Source mixing with temperature sampling.

A source's weight is its share of the tokens raised to an exponent, then normalised. An exponent of
1 keeps the original proportions and 0 weights all sources equally. Documents are sampled in
blocks: each epoch visits a source's blocks in a new pseudo-random order, until the source's token
budget is exhausted.

Only one total per source is collected to the driver. Running sums are computed over blocks, and
documents are sorted only within their block, so this scales to sources of any size.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup
from lapwise.distributed.ordered import running_sum
from lapwise.distributed.workspace import materialize
from lapwise.llm.batches import pack_row_struct
from lapwise.llm.text import WORD_PATTERN

MAX_SOURCES = 1_000_000
_TRAINING_ORDER_COLUMNS = ["epoch", "block_rank", "place_in_block"]


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for source mixing.

    ``target_entropy`` is a fraction of the entropy of uniform weights. ``max_epochs`` limits how
    often a source is repeated, and takes precedence over ``target_entropy`` and ``budget``.
    ``budget`` is the size of the mixture as a multiple of the corpus token count.
    """

    target_entropy: float = 0.999
    max_epochs: float = 1.25
    budget: float = 1.0
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must be from 0 to 1")
        if min(self.max_epochs, self.budget, self.block_tokens) <= 0:
            raise ValueError("max_epochs, budget and block_tokens must be positive")


def temperature_weights(
    tokens: np.ndarray, config: MixtureConfig
) -> tuple[float, np.ndarray]:
    """Compute the sampling exponent and source weights.

    The distribution is flattened until it reaches the target entropy or the epoch limit. Both
    entropy and repetition decrease as the exponent increases, so bisection finds either bound.
    """
    if not len(tokens):
        return 1.0, np.empty(0)
    shares = tokens / tokens.sum()

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent).sum()

    def is_too_uniform(exponent: float) -> bool:
        weights = compute_weights(exponent)
        above_target = -(weights @ np.log(weights)) >= config.target_entropy * np.log(
            len(weights)
        )
        return (
            above_target or (config.budget * weights / shares).max() > config.max_epochs
        )

    exponent = _bisect_boundary(is_too_uniform)
    return exponent, compute_weights(exponent)


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents and return one row per sampled copy, with its training order position.

    Adds ``n_tokens``, ``exponent``, ``source_weight``, ``epoch`` (the zero-based pass over the
    source), ``block_rank`` and ``place_in_block``. Sorting by the last two interleaves the sources
    evenly over the training run. Each source meets its budget to within half a document, and the
    sample counts of its documents differ by at most one.

    ``tokens`` is the token count expression, defaulting to the word count plus an end-of-document
    token; nulls and values below 1 are treated as 1. A null ``source`` is treated as a separate
    source. Rows with the same id, source and text are all counted, and are sampled together at
    the same position. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    if tokens is None:
        tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) + 1
    source = F.col("source").cast("string")
    doc_key = F.struct(
        "doc_id", F.xxhash64(source.isNull(), source, "text").alias("content")
    )
    doc_sizes = materialize(
        docs.select(
            doc_key.alias("identity"),
            F.xxhash64(source).alias("source"),
            F.greatest(tokens.cast("long"), F.lit(1)).alias("n_tokens"),
        )
        .groupBy("identity", "source")
        .agg(F.max("n_tokens").alias("n_tokens"), F.sum("n_tokens").alias("size"))
    )
    exponent, source_plan = _plan_sources(doc_sizes, config)
    doc_hash = F.xxhash64(F.lit(config.seed), "identity")
    doc_blocks = doc_sizes.join(source_plan, "source").withColumn(
        "block", F.pmod(doc_hash, F.col("n_blocks"))
    )
    samples = _sample_documents(
        doc_blocks, _sample_blocks(doc_blocks, config.seed), config.seed
    )
    added_cols = ["n_tokens", "exponent", "source_weight", *_TRAINING_ORDER_COLUMNS]
    samples = samples.withColumn("exponent", F.lit(exponent)).select(
        "identity", *added_cols
    )
    keyed_docs = docs.select(
        doc_key.alias("identity"), pack_row_struct(docs, added_cols)
    )
    return lookup(keyed_docs, samples, ["identity"], "inner").select(
        "row.*", *added_cols
    )


def _bisect_boundary(predicate: Callable[[float], bool]) -> float:
    """Return the point in [0, 1] where ``predicate`` becomes false, or 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if predicate(middle) else (low, middle)
    return high


def _plan_sources(
    doc_sizes: DataFrame, config: MixtureConfig
) -> tuple[float, DataFrame]:
    """Return the exponent and a broadcast table of source weights, budgets and block counts."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    totals = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"Cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    tokens = totals["size"].to_numpy()
    exponent, weights = temperature_weights(tokens, config)
    budget = min(config.budget, config.max_epochs) * tokens.sum()
    plan = {
        "source": totals["source"],
        "source_weight": weights,
        "source_size": tokens,
        "budget": np.rint(weights * budget).astype(np.int64),
        "n_blocks": -(-tokens // config.block_tokens),
    }
    return exponent, F.broadcast(doc_sizes.sparkSession.createDataFrame(pa.table(plan)))


def _sample_blocks(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Select each epoch's blocks that start within the token budget.

    ``left`` is the budget remaining at the start of the block.
    """
    n_epochs = F.ceil(F.col("budget") / F.col("source_size")).cast("int")
    epoch_blocks = (
        doc_blocks.where(F.col("budget") > 0)
        .groupBy("source", "source_size", "budget", "block")
        .agg(F.sum("size").alias("size"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
    )
    progress = 1 - (F.col("left") - F.least("size", "left") / 2) / F.col("budget")
    sampled_blocks = (
        running_sum(epoch_blocks, ["source"], ["epoch", "draw", "block"], F.col("size"))
        .withColumn("left", F.col("budget") - F.col("running") + F.col("size"))
        .where(F.col("left") > 0)
        .select("source", "block", "epoch", "left", "draw", progress.alias("progress"))
        .withColumn("mix", F.lit(0))
    )
    return running_sum(sampled_blocks, ["mix"], ["progress", "draw"], F.lit(1)).select(
        "source", "block", "epoch", "left", (F.col("running") - 1).alias("block_rank")
    )


def _sample_documents(
    doc_blocks: DataFrame, sampled_blocks: DataFrame, seed: int
) -> DataFrame:
    """Randomly order each sampled block and keep documents that are at least half within budget."""
    block_window = (
        Window.partitionBy("source", "block", "epoch")
        .orderBy(F.xxhash64(F.lit(seed), "epoch", "identity"), "identity")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position_cols = {
        "through": F.sum("size").over(block_window),
        "place_in_block": F.row_number().over(block_window) - 1,
    }
    return (
        doc_blocks.join(sampled_blocks, ["source", "block"])
        .withColumns(position_cols)
        .where(2 * F.col("through") - F.col("size") <= 2 * F.col("left"))
    )
