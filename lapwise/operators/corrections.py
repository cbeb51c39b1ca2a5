"""Apply corrections to lap records.

Corrections are upserted into a *ledger* with one row per lap and its latest correction. Deleted
laps remain as tombstones, flagged ``is_deleted``, so that a late-arriving older correction cannot
restore them, while a newer one can restore the full record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import keep_latest_per_key, split_by_bloom_filter
from lapwise.functions.durations import parse_lap_time_ms
from lapwise.keys import LAP_KEY, SESSION_DRIVER_KEY

_RECENCY_COLUMNS = ["issued_at", "correction_id"]
_CORRECTION_COLUMN_TYPES = {
    "correction_id": "long",
    "issued_at": "timestamp_ntz",
    "is_deleted": "boolean",
}


def _was_delivered() -> Column:
    """Check whether the source lap was received. Correction-only rows have no ``received_at``."""
    return F.col("received_at").isNotNull()


def parse_correction_times(corrections: DataFrame) -> DataFrame:
    """Deduplicate corrections and add ``lap_time_ms`` and a ``status``: ok, missing or invalid."""
    status = (
        F.when(F.col("lap_time_ms").isNotNull(), "ok")
        .when(F.trim("lap_time_text") != "", "invalid")
        .otherwise("missing")
    )
    return (
        corrections.distinct()
        .withColumn("lap_time_ms", parse_lap_time_ms("lap_time_text"))
        .withColumn("status", status)
    )


def find_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return corrections that neither delete a lap nor have a parseable time, with a ``reason``."""
    return (
        parse_correction_times(corrections)
        .where(~F.col("is_deleted") & (F.col("status") != "ok"))
        .select(
            *corrections.columns, F.concat("status", F.lit("_time")).alias("reason")
        )
    )


def _get_latest_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each lap as the ``fix`` struct."""
    parsed_df = corrections.withColumn(
        "lap_time_ms", parse_lap_time_ms("lap_time_text")
    )
    valid_df = parsed_df.where(F.col("is_deleted") | F.col("lap_time_ms").isNotNull())
    return _pack_correction_struct(
        keep_latest_per_key(valid_df.drop("lap_time_text"), LAP_KEY, _RECENCY_COLUMNS)
    )


def _pack_correction_struct(df: DataFrame) -> DataFrame:
    return df.select(
        *LAP_KEY, F.struct("lap_time_ms", *_CORRECTION_COLUMN_TYPES).alias("fix")
    )


def _is_newer_correction() -> Column:
    incoming_version = F.struct(*[F.col(f"fix.{name}") for name in _RECENCY_COLUMNS])
    return F.col("fix").isNotNull() & (incoming_version > F.struct(*_RECENCY_COLUMNS))


def _apply_newer_corrections(df: DataFrame) -> DataFrame:
    """Apply ``fix`` to rows where it is newer than the current correction."""
    updated_columns = {
        name: F.when(_is_newer_correction(), F.col(f"fix.{name}")).otherwise(
            F.col(name)
        )
        for name in ["lap_time_ms", *_CORRECTION_COLUMN_TYPES]
    }
    return df.withColumns(updated_columns).drop("fix")


def _with_null_correction_columns(laps: DataFrame) -> DataFrame:
    return laps.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in _CORRECTION_COLUMN_TYPES.items()
        }
    )


def _find_drivers_with_duplicates(laps: DataFrame) -> DataFrame:
    """Find session-driver keys with duplicate laps, using a bitmap to count distinct lap numbers."""
    lap_number = F.col("lap_number")
    lap_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), lap_number.bitwiseAND(63)
    )
    return (
        laps.groupBy(*SESSION_DRIVER_KEY, F.shiftright(lap_number, 6))
        .agg(
            (F.count("*") > F.bit_count(F.zeroifnull(F.bit_or(lap_bit)))).alias(
                "has_copies"
            )
        )
        .where("has_copies")
        .select(*SESSION_DRIVER_KEY)
    )


def build_initial_ledger(laps: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the ledger from the initial load of laps and corrections.

    A driver's laps in a session are shuffled only if they may include a duplicate or corrected lap.
    They stay co-located, so that downstream aggregations reduce to one row per driver map-side.
    """
    source_laps = laps.select(
        *LAP_KEY, F.struct(*laps.drop(*LAP_KEY).columns).alias("lap")
    )
    affected_keys = _find_drivers_with_duplicates(laps).union(
        corrections.select(*SESSION_DRIVER_KEY)
    )
    candidate_laps, unaffected_laps = split_by_bloom_filter(
        source_laps, affected_keys, SESSION_DRIVER_KEY
    )
    merged_df = (
        candidate_laps.unionByName(
            _get_latest_valid_corrections(corrections), allowMissingColumns=True
        )
        .repartition(*SESSION_DRIVER_KEY)
        .groupBy(*LAP_KEY)
        .agg(*[F.first(name, ignorenulls=True).alias(name) for name in ("lap", "fix")])
        .unionByName(unaffected_laps, allowMissingColumns=True)
    )
    return _apply_newer_corrections(
        _with_null_correction_columns(merged_df.select(*LAP_KEY, "lap.*", "fix"))
    )


def late_lap_changes(ledger: DataFrame, laps: DataFrame) -> DataFrame:
    """Return ledger upserts for late-arriving laps, preserving corrections that arrived first."""
    incoming_laps = _with_null_correction_columns(laps.dropDuplicates(LAP_KEY))
    new_laps = incoming_laps.join(ledger.where(_was_delivered()), LAP_KEY, "left_anti")
    return _apply_newer_corrections(
        new_laps.join(
            _pack_correction_struct(ledger.where(~_was_delivered())), LAP_KEY, "left"
        )
    )


def correction_changes(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return ledger upserts for an incremental load of corrections."""
    candidate_laps, _ = split_by_bloom_filter(ledger, corrections, LAP_KEY)
    return _apply_newer_corrections(
        _get_latest_valid_corrections(corrections)
        .join(candidate_laps, LAP_KEY, "left")
        .where(_is_newer_correction())
    )


def get_corrected_laps(ledger: DataFrame) -> DataFrame:
    """Return non-deleted laps with their ``origin``: original, updated or inserted."""
    origin = (
        F.when(F.col("correction_id").isNull(), "original")
        .when(_was_delivered(), "updated")
        .otherwise("inserted")
    )
    return (
        ledger.where(~F.col("is_deleted").eqNullSafe(True))
        .withColumn("origin", origin)
        .drop("issued_at", "is_deleted")
    )
