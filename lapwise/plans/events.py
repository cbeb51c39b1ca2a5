"""Jobs that resolve analysts' session requests and fetch the requested laps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.distributed.workspace import materialize, resolve_output_dir
from lapwise.operators import events, lap_times
from lapwise.sources.inputs import RaceData
from lapwise.sources.tables import store


def resolve_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a race by round number, location or event name."""
    data = RaceData(spark, data_dir)
    return events.resolve_event(data.event_requests, data.calendar).select(
        "request_id", "status", "n_matches", "race_id", "round_no"
    )


def match_misspelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each request with a slightly misspelled event name to the most likely race."""
    data = RaceData(spark, data_dir)
    return events.match_misspelled_events(data.event_requests, data.calendar)


def scan_laps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the laps of all requested sessions, with durations in seconds.

    Writes requests that do not match exactly one race to ``unresolved_requests``.
    """
    data = RaceData(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    resolved = materialize(events.resolve_event(data.event_requests, data.calendar))
    unresolved = resolved.where(F.col("status") != "resolved").drop(
        "race_id", "round_no"
    )
    store(unresolved, f"{out_dir}/unresolved_requests")
    return lap_times.convert_laps_to_seconds(
        events.filter_requested_laps(data.laps, resolved)
    )
