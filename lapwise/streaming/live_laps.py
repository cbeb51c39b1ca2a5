"""Streaming jobs that maintain live tables from incoming laps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapwise.distributed.joins import lookup, filter_by_races, filter_to_key_range
from lapwise.distributed.workspace import materialize, resolve_output_dir
from lapwise.functions.durations import mean_seconds
from lapwise.functions.laps import RAIN_TYRES, is_race_session, is_timed
from lapwise.keys import ENTRANT_KEY, LAP_KEY, RACE_KEY, SESSION_KEY, SESSION_DRIVER_KEY
from lapwise.operators import clean_air
from lapwise.operators.lap_times import compute_position_changes
from lapwise.sources.inputs import RaceData
from lapwise.sources.tables import StoredTable
from lapwise.streaming.runner import (
    append_new,
    await_output_table,
    rerank_incrementally,
    start,
    start_aggregation,
)

CONDITIONS_WINDOW = "5 minutes"


def start_lap_archive(
    laps: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append each lap to an archive exactly once, deduplicating redelivered laps.

    Duplicates carry the original ``received_at``, so only that month's partition is checked.
    """
    archive = StoredTable(laps.sparkSession, path, partition_by=["received_month"])
    laps_with_month = laps.withColumn(
        "received_month", F.trunc(F.to_date("received_at"), "month")
    )
    return start(
        laps_with_month,
        lambda batch, _: append_new(archive, batch, LAP_KEY),
        path,
        every,
    )


def stream_ingest_laps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Archive live laps exactly once in ``live_laps``, and summarise the archive per driver."""
    path = f"{resolve_output_dir(spark, out_dir)}/live_laps"
    query = start_lap_archive(RaceData(spark, data_dir).stream("laps"), path, every)
    archive = await_output_table(spark, query, path)
    return archive.groupBy(*SESSION_DRIVER_KEY).agg(
        F.count("*").alias("n_laps"),
        F.max("lap_number").alias("last_lap_number"),
        F.sum("lap_time_ms").alias("total_lap_ms"),
        F.max("received_at").alias("last_received_at"),
    )


def start_lap_leaderboard(
    laps: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each driver's mean, best and last lap time per session, ranked by the mean."""
    table = StoredTable(laps.sparkSession, path, SESSION_DRIVER_KEY)
    lap_time = F.col("lap_time_ms")
    lap_stats = (
        laps.where(is_timed())
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(
            F.count("*").alias("n_timed"),
            mean_seconds("lap_time_ms").alias("mean_lap_s"),
            F.min(F.when(lap_time > 0, lap_time)).alias("best_lap_ms"),
            F.max("lap_number").alias("last_lap_number"),
            F.max_by(lap_time, "lap_number").alias("last_lap_ms"),
        )
    )

    def upsert_rankings(updates: DataFrame) -> None:
        reranked = rerank_incrementally(
            updates, table, SESSION_KEY, F.struct("mean_lap_s", "driver"), "pace_rank"
        )
        table.upsert(reranked.drop("ahead_best"))

    return start_aggregation(lap_stats, upsert_rankings, path, every)


def stream_lap_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``live_leaderboard`` with each driver's mean and best lap time as laps arrive."""
    path = f"{resolve_output_dir(spark, out_dir)}/live_leaderboard"
    query = start_lap_leaderboard(RaceData(spark, data_dir).stream("laps"), path, every)
    return await_output_table(spark, query, path)


def start_clean_air_pace(
    laps: DataFrame, calendar: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain clean-air pace incrementally, matching the batch result for the laps so far.

    Racing laps are stored in ``<path>.laps`` and per-driver totals by compound in
    ``<path>.totals``. Each micro-batch recomputes totals only for its own drivers and those whose
    laps it blocks. The rest of a race is rewritten from the stored totals only when the race's
    dominant compound changes.
    """
    spark = laps.sparkSession
    laps_table = StoredTable(spark, f"{path}.laps", [*RACE_KEY, "batch_id"])
    totals_table = StoredTable(spark, f"{path}.totals", ENTRANT_KEY)
    compounds_table = StoredTable(spark, f"{path}.compounds", RACE_KEY)
    pace_table = StoredTable(spark, path, ENTRANT_KEY)

    def upsert_pace(batch: DataFrame, batch_id: int) -> None:
        prior_laps, batch = _store_batch(laps_table, batch, batch_id)
        new_totals = materialize(_compute_affected_totals(prior_laps, batch))
        race_totals = filter_by_races(
            totals_table.upsert(new_totals).read(), new_totals
        )
        dominant = changed_compounds = materialize(
            clean_air.dominant_compound_from_totals(race_totals)
        )
        if compounds_table.exists():
            changed_compounds = dominant.subtract(
                filter_to_key_range(compounds_table.read(), dominant, "race_id")
            )
        changed_race_totals = lookup(
            race_totals, changed_compounds.select(*RACE_KEY), RACE_KEY, "left_semi"
        )
        affected_totals = new_totals.unionByName(
            changed_race_totals.join(new_totals, ENTRANT_KEY, "left_anti")
        )
        pace = clean_air.session_pace(affected_totals, dominant)
        pace_table.upsert(
            clean_air.with_pace_per_km(pace, calendar), withdraw=affected_totals
        )
        # Commit this last, so that a retried batch still detects the compound change.
        compounds_table.upsert(changed_compounds)

    racing_laps = clean_air.filter_valid_racing_laps(
        laps.where(is_race_session())
    ).select(*clean_air.CLEAN_AIR_COLUMNS)
    return start(racing_laps, upsert_pace, path, every)


def _store_batch(
    table: StoredTable, batch: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Write a micro-batch, and return the prior laps of its races and the batch as written.

    Reusing ``batch`` itself would rescan and filter its source files on every action.
    """
    existing = table.read() if table.exists() else None
    table.upsert(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
    stored_batch = table.just_written()
    if existing is None:
        return stored_batch.limit(0), stored_batch
    # On a retry the table may already contain this batch's laps, so exclude them.
    return (
        filter_by_races(existing.where(F.col("batch_id") != batch_id), stored_batch),
        stored_batch,
    )


def _compute_affected_totals(prior_laps: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute lap totals for the batch's drivers and those who started a lap just behind them.

    Every row in the batch is needed, so only ``prior_laps`` is filtered.
    """
    laps_behind = clean_air.filter_laps_with_same_start(prior_laps, batch, 1)
    drivers = materialize(
        batch.select(*ENTRANT_KEY).union(laps_behind.select(*ENTRANT_KEY)).distinct()
    )
    driver_laps = prior_laps.join(drivers, ENTRANT_KEY, "left_semi")
    other_laps = prior_laps.join(drivers, ENTRANT_KEY, "left_anti")
    laps_ahead = clean_air.filter_laps_with_same_start(
        other_laps, batch.unionByName(driver_laps), -1
    )
    relevant_laps = batch.unionByName(materialize(driver_laps.unionByName(laps_ahead)))
    return clean_air.aggregate_lap_totals(relevant_laps).join(
        drivers, ENTRANT_KEY, "left_semi"
    )


def stream_clean_air_pace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``live_clean_air_pace``, accounting for tyre changes and late-arriving laps."""
    data = RaceData(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/live_clean_air_pace"
    query = start_clean_air_pace(data.stream("laps"), data.calendar, path, every)
    return await_output_table(spark, query, path)


def start_track_conditions(
    laps: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate each race's pace and rain tyre usage in 5-minute windows, including late laps."""
    table = StoredTable(laps.sparkSession, path, [*RACE_KEY, "period_start"])
    metrics = {
        "n_laps": F.count("*"),
        "n_wet_tyre": F.count_if(F.col("compound").isin(RAIN_TYRES)),
        "n_accurate": F.count_if("is_accurate"),
        "mean_lap_s": mean_seconds("lap_time_ms"),
    }
    window_stats = (
        laps.where(is_race_session())
        .groupBy(*RACE_KEY, F.window("ended_at", CONDITIONS_WINDOW))
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
        .select(*RACE_KEY, F.col("window.start").alias("period_start"), *metrics)
    )
    return start_aggregation(window_stats, table.upsert, path, every)


def stream_track_conditions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``live_track_conditions``, which shows when a track is getting wet or slow."""
    path = f"{resolve_output_dir(spark, out_dir)}/live_track_conditions"
    query = start_track_conditions(
        RaceData(spark, data_dir).stream("laps"), path, every
    )
    return await_output_table(spark, query, path)


def start_position_changes(
    laps: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append each position change between a driver's consecutive laps exactly once.

    The two laps may arrive arbitrarily far apart, so positions are stored in ``<path>.positions``.
    Each lap in a micro-batch is compared only with the previous and the next lap.
    """
    key = [*ENTRANT_KEY, "lap_number"]
    positions_table = StoredTable(laps.sparkSession, f"{path}.positions")
    changes_table = StoredTable(laps.sparkSession, path)

    def append_changes(batch: DataFrame, _batch_id: int) -> None:
        lap_numbers = F.array(
            *[F.try_add("lap_number", F.lit(offset)) for offset in (-1, 0, 1)]
        )
        lap_keys = batch.select(
            *ENTRANT_KEY, F.explode(lap_numbers).alias("lap_number")
        )
        positions = filter_by_races(
            append_new(positions_table, batch, key).read(), batch
        )
        append_new(
            changes_table,
            compute_position_changes(positions.join(lap_keys, key, "left_semi")),
            key,
        )

    position_stream = (
        laps.where(is_race_session()).select(*key, "track_position").dropna()
    )
    return start(position_stream, append_changes, path, every)


def stream_position_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append the positions gained and lost on each lap to ``live_position_changes``."""
    path = f"{resolve_output_dir(spark, out_dir)}/live_position_changes"
    query = start_position_changes(
        RaceData(spark, data_dir).stream("laps"), path, every
    )
    return await_output_table(spark, query, path)
