"""Jobs that answer race requests with the predicted podium and the pace leader."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup, filter_to_key_range
from lapwise.distributed.workspace import materialize, resolve_output_dir
from lapwise.keys import RACE_KEY, SESSION_KEY
from lapwise.models.prediction import fit_preset
from lapwise.models.presets import MONACO
from lapwise.operators import clean_air, events
from lapwise.operators.features import race_features
from lapwise.operators.standings import PODIUM_SIZE, POSITION_COL, PREDICTION_COL
from lapwise.sources.inputs import RaceData
from lapwise.sources.tables import store


def answer_race_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Answer every request with its race's predicted podium and its session's pace leader.

    All requests share one Monaco model fitted on all races. Writes ``answers`` and the requested
    ``standings`` and ``pace_leaderboards``, deduplicated across requests, under ``requests``.
    """
    data = RaceData(spark, data_dir)
    return _answer_requests(
        data, data.event_requests, f"{resolve_output_dir(spark, out_dir)}/requests"
    )


def answer_race_request(
    spark: SparkSession,
    data_dir: str,
    race: str,
    session_type: str = "R",
    out_dir: str | None = None,
) -> DataFrame:
    """Answer a request for one race, such as 3/2024/Monaco. Rejects unknown or ambiguous names.

    Writes the same tables as ``answer_race_requests``, under ``last_request``.
    """
    data = RaceData(spark, data_dir)
    request = events.parse_race_request(spark, race, session_type)
    events.resolve_race_id(data, race)
    return _answer_requests(
        data, request, f"{resolve_output_dir(spark, out_dir)}/last_request"
    )


def _answer_requests(data: RaceData, requests: DataFrame, out_dir: str) -> DataFrame:
    resolved = materialize(events.resolve_event(requests, data.calendar))
    laps = events.filter_requested_laps(
        filter_to_key_range(data.laps, resolved, "race_id"), resolved
    )
    pace = clean_air.session_pace(materialize(clean_air.aggregate_lap_totals(laps)))
    leaders = (
        store(clean_air.session_leaderboard(pace), f"{out_dir}/pace_leaderboards")
        .where((F.col("pace_rank") == 1) & F.col("pace_s").isNotNull())
        .select(*SESSION_KEY, "driver", "pace_s")
        .toDF(*SESSION_KEY, "pace_leader", "best_pace_s")
    )

    def get_value_at_position(position: int, column: str) -> Column:
        return F.max(F.when(F.col(POSITION_COL) == position, F.col(column)))

    all_standings = fit_preset(race_features(data, MONACO.columns), MONACO).standings()
    requested_standings = lookup(
        all_standings, resolved.select(*RACE_KEY).distinct(), RACE_KEY, "left_semi"
    )
    positions = range(1, PODIUM_SIZE + 1)
    forecasts = (
        store(requested_standings, f"{out_dir}/standings")
        .groupBy(*RACE_KEY)
        .agg(
            F.count("*").alias("n_ranked"),
            *[
                get_value_at_position(position, "driver").alias(f"p{position}_driver")
                for position in positions
            ],
            get_value_at_position(1, PREDICTION_COL).alias("winner_lap_s"),
        )
    )
    answer_columns = ["pace_leader", "best_pace_s", *forecasts.drop(*RACE_KEY).columns]
    answers = (
        lookup(lookup(resolved, leaders, SESSION_KEY), forecasts, RACE_KEY)
        .withColumn(
            "n_ranked", F.when(F.col("race_id").isNotNull(), F.zeroifnull("n_ranked"))
        )
        .select("request_id", "status", *RACE_KEY, *answer_columns)
    )
    return store(answers, f"{out_dir}/answers")
