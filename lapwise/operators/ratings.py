"""Driver ratings fitted over the whole archive. State is a DataFrame with one row per driver."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import (
    collect_chunked_lists,
    lookup,
    disable_broadcast,
    with_group_aggregates,
)
from lapwise.distributed.linear import conjugate_gradient
from lapwise.distributed.ordered import running_sum
from lapwise.distributed.workspace import materialize
from lapwise.functions.durations import mean_seconds
from lapwise.functions.laps import is_race_session, is_racing_lap
from lapwise.keys import ENTRANT_KEY, RACE_KEY

DRIVER_PENALTY = 3.0
TOLERANCE = 1e-10

# Elo parameters: the initial rating, the rating difference that gives 10:1 odds, and the maximum
# rating change per race.
INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
ELO_K_FACTOR = 32.0


def compute_adjusted_driver_pace(
    laps: DataFrame, penalty: float = DRIVER_PENALTY
) -> DataFrame:
    """Estimate each driver's pace relative to their opponents; an index below 1 is faster.

    The log of the mean racing lap time is fitted as a race effect plus a driver effect, by least
    squares with a ridge ``penalty`` on the driver effects. The optimal race effect is the race's
    mean residual after subtracting the driver effects, which reduces the fit to one sparse linear
    system in the driver effects.
    """
    observations = materialize(
        laps.where(is_race_session() & is_racing_lap() & (F.col("lap_time_ms") > 0))
        .groupBy(*ENTRANT_KEY)
        .agg(F.log(mean_seconds("lap_time_ms")).alias("log_s"))
    )
    system = materialize(
        with_group_aggregates(observations, RACE_KEY, field_log_s=F.avg("log_s"))
        .groupBy("driver")
        .agg(
            F.count("*").alias("n_races"),
            (F.count("*") + penalty).alias("diagonal"),
            F.sum(F.col("log_s") - F.col("field_log_s")).alias("rhs"),
        )
    )
    # Every iteration shuffles these, so store arrays per driver or race, not a row per entrant.
    races_by_driver = materialize(
        collect_chunked_lists(observations, ["driver"], "race_id")
    )
    drivers_by_race = materialize(
        collect_chunked_lists(observations, RACE_KEY, "driver")
    )

    def compute_field_strength(effects: DataFrame) -> DataFrame:
        entrant_effects = races_by_driver.join(effects, "driver").withColumn(
            "race_id", F.explode("race_id")
        )
        mean_effects = disable_broadcast(
            entrant_effects.groupBy(*RACE_KEY).agg(F.avg("value").alias("pull"))
        )
        return lookup(drivers_by_race, mean_effects, RACE_KEY).select(
            F.explode("driver").alias("driver"), "pull"
        )

    effects = conjugate_gradient(system, "driver", compute_field_strength, TOLERANCE)
    return system.join(effects, "driver").select(
        "driver", "n_races", F.exp("x").alias("pace_index")
    )


def with_finish_counts(finishers: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Add each finisher's field size and the number of drivers who finished ahead and behind."""
    position_key = [*group_key, "finish_position"]
    position_counts = running_sum(
        finishers.groupBy(*position_key).count(),
        group_key,
        ["finish_position"],
        F.col("count"),
    ).select(
        *position_key,
        F.col("total").alias("n_field"),
        (F.col("running") - F.col("count")).alias("n_ahead"),
        (F.col("total") - F.col("running")).alias("n_behind"),
    )
    return lookup(finishers, position_counts, position_key)


def compute_running_driver_rating(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute Elo ratings per driver and active month, scoring each race against the field's mean.

    Each month depends on the previous one, so months run sequentially, each as one query over
    that month's results.
    """
    race_months = calendar.select(
        *RACE_KEY, F.trunc(F.to_date("race_ts"), "month").alias("month_start")
    )
    n_opponents = F.col("n_field") - 1
    score = 0.5 + (F.col("n_behind") - F.col("n_ahead")) / (2 * n_opponents)
    scores = materialize(
        with_finish_counts(results.dropna(subset="finish_position"), RACE_KEY)
        .where(n_opponents > 0)
        .transform(lookup, race_months, RACE_KEY, "inner")
        .select(*ENTRANT_KEY, "n_field", score.alias("score"), "month_start")
        .hint("rebalance", "month_start"),
        partition_by=["month_start"],
    )
    state = scores.limit(0).select("driver", F.lit(0.0).alias("gained"))
    active_months = sorted(
        month for (month,) in scores.select("month_start").distinct().collect()
    )
    history = []
    # If there are no races, a null month produces an empty result with the correct schema.
    for month in active_months or [None]:
        month_start = F.lit(month).cast("date")
        updated = materialize(
            _apply_monthly_rating_update(
                state, scores.where(scores.month_start == month_start)
            )
        )
        state = updated.drop("n_races")
        history.append(
            updated.where(F.col("n_races") > 0).withColumn("month_start", month_start)
        )
    return reduce(DataFrame.unionByName, history).select(
        "driver",
        "month_start",
        "n_races",
        (INITIAL_RATING + F.col("gained")).alias("rating"),
    )


def _apply_monthly_rating_update(state: DataFrame, scores: DataFrame) -> DataFrame:
    """Update each driver's cumulative rating change, ``gained``, with one month of races."""
    driver_gain = F.coalesce("gained", F.lit(0.0))
    opponent_mean = (F.col("field_gained") - driver_gain) / (F.col("n_field") - 1)
    expected = 1 / (1 + F.pow(10.0, (opponent_mean - driver_gain) / RATING_SCALE))
    rated = scores.join(state, "driver", "left")
    changes = with_group_aggregates(
        rated, RACE_KEY, field_gained=F.sum(driver_gain)
    ).select(*ENTRANT_KEY, (ELO_K_FACTOR * (F.col("score") - expected)).alias("gained"))
    return (
        state.unionByName(changes, allowMissingColumns=True)
        .groupBy("driver")
        .agg(F.count("race_id").alias("n_races"), F.sum("gained").alias("gained"))
    )
