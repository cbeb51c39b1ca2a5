"""Sample and deduplicate labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import with_group_aggregates
from lapwise.distributed.workspace import materialize
from lapwise.llm.batches import sanitize_text, with_text_columns
from lapwise.llm.text import hash_words_128, rolling_hashes, split_words

SHINGLE_WORDS = 5


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, balanced: bool = False
) -> DataFrame:
    """Return at most ``max_examples`` rows of ``(doc_id, label, text)``, materialized for reuse.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either are dropped, and a document
    with several labels takes the highest. Documents are sampled by a hash of their id, following
    the label distribution or, if ``balanced``, as evenly across labels as possible. Exact and near
    duplicates are then removed within each label, so that one repeated text cannot dominate a class.
    """
    labelled = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    if balanced:
        labelled = with_group_aggregates(labelled, ["label"], n_rivals=F.count("*"))
    else:
        labelled = labelled.withColumn("n_rivals", F.lit(labelled.count()))
    # Approximate rank by hash: within the label if balanced, otherwise across all labelled documents.
    approx_rank = (
        F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63 * F.col("n_rivals")
    )
    sampled_labels = (
        labelled.where(approx_rank <= max_examples)
        .orderBy(approx_rank, "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )
    sample = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = with_text_columns(
        sample, _compute_minhashes, "first_hash long, second_hash long"
    )
    for dedup_key in ("first_hash", "second_hash"):
        first_doc = F.min(F.struct("doc_id", "text", "second_hash")).alias("first")
        sample = (
            sample.groupBy("label", dedup_key).agg(first_doc).select("label", "first.*")
        )
    return materialize(sample.select("doc_id", "label", "text"))


def _compute_minhashes(texts: pa.Array) -> np.ndarray:
    """Compute two MinHash values per text. Texts shorter than one shingle are hashed in full."""
    words = split_words(texts)
    hashes = hash_words_128(words.vocabulary).take(words.codes, axis=0)
    starts, shingles = rolling_hashes(hashes, words.rows, SHINGLE_WORDS)
    rows, offsets = np.unique(words.rows[starts], return_index=True)
    minhashes = hash_words_128(texts).copy()
    minhashes[rows] = np.minimum.reduceat(shingles, offsets, axis=0)
    return minhashes.view(np.int64).T
