"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. The classifiers exclude
one fold of the documents from training and flag it as ``held_out`` for measuring accuracy.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.language import fit_language_model
from lapwise.llm.mixing import mix_sources
from lapwise.llm.neighbours import build_index, search_index
from lapwise.llm.packing import pack_pieces
from lapwise.llm.quality import fit_quality_model
from lapwise.llm.simhash import find_near_duplicate_groups
from lapwise.llm.substrings import remove_repeated_passages
from lapwise.llm.text import WHITESPACE_PATTERN
from lapwise.llm.tokens import tokenize_into_pieces
from lapwise.llm.toxicity import fit_toxicity_model
from lapwise.sources.inputs import spread

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
QUERY_ID_MODULUS = 50
N_NEIGHBOURS = 5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the ``labels`` table as ``(doc_id, label)``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", F.col(label_col).alias("label"))


def tokenize_for_packing(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit the sequence length.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_into_pieces(
        docs.select("doc_id", "text"), path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training schedule that rebalances sources, with a row per sampled document copy."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each with an id divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = vectors.where(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return search_index(build_index(vectors), queries, N_NEIGHBOURS)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the ``lang`` labels."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    labels = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    return (
        fit_language_model(docs, labels)
        .identify(docs.select("doc_id", "text"))
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "lang_pred",
            F.col("lang_score").alias("score"),
            F.col("lang_runner_up").alias("runner_up"),
            F.col("lang_ambiguous").alias("ambiguous"),
        )
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on two thirds of the labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return _apply_threshold(
        model.score(docs), held_out, F.col("toxicity"), TOXICITY_THRESHOLD
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on four fifths of the labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_labels(spark, data_dir, "quality").where(~held_out)
    )
    return _apply_threshold(
        model.score(docs), held_out, F.col("quality_score"), QUALITY_THRESHOLD
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document word counts and a digest of the words left after deduplication.

    Passages are removed if they also appear in an earlier document.
    """
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITESPACE_PATTERN, " ")
    )
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = tokenize_for_packing(read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _apply_threshold(
    scored_docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )
