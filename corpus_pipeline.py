"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, drop near-duplicates, remove passages already seen in an earlier
document, rebalance the sources, and finally tokenize and pack the result. Each stage is a function
of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. Every stage
except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.distributed.workspace import materialize_step, release
from lapwise.llm import jobs
from lapwise.llm.batches import pack_row_struct
from lapwise.llm.mixing import mix_sources
from lapwise.llm.packing import pack_pieces
from lapwise.llm.simhash import drop_near_duplicates
from lapwise.llm.substrings import remove_repeated_passages
from lapwise.llm.toxicity import fit_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    model = fit_toxicity_model(docs, jobs.read_labels(spark, sf_dir, "toxic"))
    scored = model.score(docs.select(pack_row_struct(docs), "text"))
    return scored.where(F.col("toxicity") < jobs.TOXICITY_THRESHOLD).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, update ``n_chars``, and drop documents that lose every word."""
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", pack_row_struct(docs, ["text"]))
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return (
        cleaned.where(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .select(F.col("row").withField("n_chars", n_chars).alias("row"), "text")
        .select("row.*", "text")
        .select(pack_row_struct(docs))
        .select("row.*")
    )


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice gets two rows."""
    return mix_sources(
        docs.select("doc_id", "source", "text", pack_row_struct(docs))
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    return pack_pieces(jobs.tokenize_for_packing(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", even_out_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage.

    Each output is deleted once the next is written, so storage holds one stage's tables at a time.
    """
    docs = jobs.read_documents(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_step(stage, spark, docs, sf_dir)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
