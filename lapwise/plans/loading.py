"""Jobs that incrementally load batches into stored tables.

Each ``load_*`` function merges one batch and writes only the changed rows. Loads are idempotent
and order-independent: restarting, rerunning or reordering batches produces the same table.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.distributed.joins import filter_by_races, filter_to_key_range
from lapwise.distributed.workspace import materialize, resolve_output_dir
from lapwise.functions.laps import is_race_session
from lapwise.keys import (
    CHAMPIONSHIP_KEY,
    ENTRANT_KEY,
    LAP_KEY,
    RACE_KEY,
    SESSION_KEY,
    FORECAST_SLOT_KEY,
)
from lapwise.operators import (
    clean_air,
    corrections,
    entries,
    forecasts,
    history,
    quality,
)
from lapwise.sources.inputs import RaceData
from lapwise.sources.tables import StoredTable


def split_into_batches(df: DataFrame, column: str, loads: int) -> Iterator[DataFrame]:
    """Split ``df`` into ``loads`` consecutive ranges of ``column``, which must be non-null.

    Processing a backlog in batches limits how much work is lost on failure.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is not None:
        for batch_no in range(1, loads):
            in_batch = (
                F.col(column) <= min_value + (max_value - min_value) * batch_no / loads
            )
            yield df.where(in_batch)
            df = df.where(~in_batch)
    yield df


def load_laps(laps: DataFrame, calendar: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the batch's sessions in the archive and quarantine, and return an ingest report.

    The validated laps are scanned twice: for the archive, and for rejected or duplicate laps.
    """
    spark = laps.sparkSession
    validated = materialize(quality.validate_laps(laps, calendar))
    is_valid = F.col("reason").isNull()
    invalid_or_duplicate = materialize(
        validated.where(~is_valid | (F.col("n_copies") > 1))
    )
    rejected = invalid_or_duplicate.where(~is_valid).select(*laps.columns, "reason")
    # Valid laps already overwrite their session; rejected laps identify sessions with none valid.
    archive = StoredTable(
        spark, f"{out_dir}/lap_archive", SESSION_KEY, quality.ARCHIVE_PARTITION_COLUMNS
    ).upsert(
        validated.where(is_valid).select(
            *laps.columns, *quality.ARCHIVE_PARTITION_COLUMNS
        ),
        withdraw=rejected,
    )
    report = materialize(
        quality.build_ingest_report(invalid_or_duplicate, archive.just_written())
    )
    StoredTable(spark, f"{out_dir}/rejected_laps", SESSION_KEY).upsert(
        rejected, withdraw=report
    )
    return report


def ingest_laps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw laps and load them into an archive partitioned by season and round.

    Writes ``lap_archive``, and ``rejected_laps`` for unknown races and invalid values.
    Returns the count of each outcome per session.
    """
    data = RaceData(spark, data_dir)
    return load_laps(data.laps, data.calendar, resolve_output_dir(spark, out_dir))


def load_qualifying(batch: DataFrame, out_dir: str) -> DataFrame:
    """Upsert manually entered qualifying records into the entry table and return that table.

    Raw records are upserted by ID and entrants are recomputed from them, to avoid double counting.
    """
    spark = batch.sparkSession
    raw_table = StoredTable(
        spark, f"{out_dir}/qualifying_lines", [*RACE_KEY, "entry_id"]
    ).upsert(batch)
    latest_entries = entries.get_latest_qualifying_entries(
        filter_to_key_range(raw_table.read(), batch, "race_id")
    )
    affected = latest_entries.join(entries.distinct_entrants(batch), ENTRANT_KEY)
    return StoredTable(spark, f"{out_dir}/entries", ENTRANT_KEY).upsert(affected).read()


def qualifying_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load manually entered qualifying records, keeping the latest time for each entrant.

    Writes ``entries`` and ``qualifying_lines``.
    """
    return load_qualifying(
        RaceData(spark, data_dir).qualifying, resolve_output_dir(spark, out_dir)
    )


def load_forecasts(payloads: DataFrame, out_dir: str) -> DataFrame:
    """Upsert weather payloads into the table of latest forecasts and return that table."""
    table = StoredTable(
        payloads.sparkSession, f"{out_dir}/newest_forecasts", FORECAST_SLOT_KEY
    )
    updates = forecasts.get_latest_slots(forecasts.parse_forecast(payloads))
    if table.exists():
        updates = materialize(updates)
        existing = filter_to_key_range(table.read(), updates, "slot_ts").join(
            updates, FORECAST_SLOT_KEY, "left_semi"
        )
        updates = forecasts.get_latest_slots(updates.unionByName(existing))
    return table.upsert(updates).read()


def upsert_forecast_slots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the latest forecast for each site and time slot, loading the payloads in batches.

    Writes ``newest_forecasts``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    for payloads in split_into_batches(
        RaceData(spark, data_dir).forecast_payloads, "payload_id", loads
    ):
        latest_forecasts = load_forecasts(payloads, out_dir)
    return latest_forecasts.select(
        *FORECAST_SLOT_KEY, "payload_id", "fetched_at", "pop", "temp_c"
    )


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse correction lap times such as 1:27.615 to seconds, flagging missing or invalid ones."""
    non_deletes = RaceData(spark, data_dir).lap_corrections.where(~F.col("is_deleted"))
    return corrections.parse_correction_times(
        non_deletes.select("correction_id", "lap_time_text")
    ).select(
        "correction_id",
        "status",
        "lap_time_ms",
        (F.col("lap_time_ms") / 1000).alias("lap_time_s"),
    )


def load_corrections(
    laps: DataFrame, lap_corrections: DataFrame, out_dir: str
) -> DataFrame:
    """Merge laps and corrections into the lap ledger and return the corrected, non-deleted laps."""
    spark = laps.sparkSession
    rejected = StoredTable(spark, f"{out_dir}/rejected_corrections", ["correction_id"])
    rejected.upsert(corrections.find_invalid_corrections(lap_corrections))
    ledger = StoredTable(spark, f"{out_dir}/lap_ledger", LAP_KEY)
    if ledger.exists():
        existing = filter_to_key_range(ledger.read(), laps, "race_id")
        ledger.upsert(corrections.late_lap_changes(existing, laps))
        existing = filter_to_key_range(ledger.read(), lap_corrections, "race_id")
        ledger.upsert(corrections.correction_changes(existing, lap_corrections))
    else:
        ledger.replace(corrections.build_initial_ledger(laps, lap_corrections))
    return corrections.get_corrected_laps(ledger.read())


def merge_lap_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply corrections to the stored laps: update times, insert missing laps and delete laps.

    Writes ``lap_ledger``, and ``rejected_corrections`` for corrections without a parseable time.
    """
    data = RaceData(spark, data_dir)
    merged = load_corrections(
        data.laps, data.lap_corrections, resolve_output_dir(spark, out_dir)
    )
    return merged.select(*LAP_KEY, "lap_time_ms", "compound", "correction_id", "origin")


def load_season_pace(laps: DataFrame, calendar: DataFrame, out_dir: str) -> DataFrame:
    """Load unprocessed ``calendar`` races that have race laps and return the season pace table.

    Season rows are rebuilt from stored per-race paces and races are marked as processed last, so
    the next run recovers from an interruption at any point.
    """
    spark = laps.sparkSession
    processed = StoredTable(spark, f"{out_dir}/season_pace_done", RACE_KEY)
    race_pace = StoredTable(spark, f"{out_dir}/season_pace_races", RACE_KEY)
    season_pace = StoredTable(
        spark, f"{out_dir}/season_pace", history.SEASON_DRIVER_KEY
    )

    pending = (
        calendar.join(processed.read(), RACE_KEY, "left_anti")
        if processed.exists()
        else calendar
    )
    new_laps = filter_by_races(
        laps.where(is_race_session()).select(*clean_air.CLEAN_AIR_COLUMNS), pending
    )
    new_races = materialize(new_laps.select(*RACE_KEY).distinct())
    if processed.exists() and new_races.isEmpty():
        return season_pace.read()
    pace = materialize(
        clean_air.comparable_pace(new_laps, calendar, *CHAMPIONSHIP_KEY, "round_no")
    )
    stored_pace = filter_to_key_range(race_pace.upsert(pace).read(), pace, "season")
    season_pace.upsert(
        history.season_pace(
            stored_pace.join(pace, history.SEASON_DRIVER_KEY, "left_semi")
        )
    )
    processed.upsert(new_races)
    return season_pace.read()


def refresh_season_pace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Incrementally refresh each driver's season pace, skipping races already processed.

    Run only after all of a race's laps have arrived. Rounds are processed in ``loads`` batches.
    Writes ``season_pace`` and the state tables ``season_pace_races`` and ``season_pace_done``.
    """
    data = RaceData(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    for calendar_batch in split_into_batches(data.calendar, "round_no", loads):
        season_pace = load_season_pace(data.laps, calendar_batch, out_dir)
    return season_pace
