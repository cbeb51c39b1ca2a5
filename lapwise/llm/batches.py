"""Helpers for passing rows to Python workers in size-bounded Arrow batches.

Texts are never split, so a task's memory use is proportional to one batch or to its longest text.
Arrow pools freed memory and workers outlive their tasks, so it is released after each batch.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 1024 * 1024
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunk_texts(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split an array of texts into consecutive chunks of about ``size`` bytes."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // size)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:stop].cast(pa.string())


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever their integer keys change. A key may span consecutive batches."""
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield tuple(key_values[start].tolist()), batch[start:stop]


def sanitize_text(text_col: str = "text") -> Column:
    """Cast the column to string, replacing invalid UTF-8 and mapping null to the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def pack_row_struct(df: DataFrame, exclude_cols: Iterable[str] = ()) -> Column:
    """Pack the columns into a ``row`` struct to avoid name collisions with temporary columns."""
    columns = df.drop(*exclude_cols).columns
    return F.struct(*[F.col(f"`{name.replace('`', '``')}`") for name in columns]).alias(
        "row"
    )


def compute_text_struct(
    text_col: str, compute: Callable[[pa.Array], Iterable], schema: str
) -> Column:
    """Apply ``compute`` to a text column as an Arrow UDF and return a struct column.

    ``compute`` takes a chunk of texts and returns one array per field of ``schema``. Only
    ``text_col`` is serialized to Python, and nothing is shuffled. Columns built this way share one
    Python worker when selected together.
    """
    _limit_arrow_batch_size(SparkSession.active())
    field_names = StructType.fromDDL(schema).names

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(list(compute(chunk)), field_names)
            for chunk in chunk_texts(texts)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every use of its result.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(
        sanitize_text(text_col)
    )


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns of the same name."""
    aliased_struct = struct.alias("added")
    field_names = docs.select(aliased_struct).schema["added"].dataType.names
    return docs.select(pack_row_struct(docs, field_names), aliased_struct).select(
        "row.*", "added.*"
    )


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Iterable], schema: str
) -> DataFrame:
    """Apply :func:`compute_text_struct` to ``text`` and add the resulting fields as columns."""
    return with_struct_fields(docs, compute_text_struct("text", compute, schema))


def map_labelled_texts(
    examples: DataFrame, summarize: Callable[[object, pa.Array], dict], schema: str
) -> DataFrame:
    """Apply ``summarize(label, texts)`` to chunks of texts that share a ``label``.

    ``summarize`` returns a dict of the columns in ``schema``. The output also includes ``label``.
    """
    _limit_arrow_batch_size(examples.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                for texts in chunk_texts(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    summary = pa.record_batch(summarize(label.as_py(), texts))
                    yield summary.add_column(0, "label", pa.repeat(label, len(summary)))
            pa.default_memory_pool().release_unused()

    label_type = examples.schema["label"].dataType.simpleString()
    return examples.select("label", "text").mapInArrow(
        process_partition, f"label {label_type}, {schema}"
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Spark's default suits narrow rows; with documents it uses hundreds of megabytes per task.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)
