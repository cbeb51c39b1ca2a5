"""Teammate comparisons. A *squad* is one team's drivers in one season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.components import connected_components
from lapwise.distributed.joins import lookup, with_group_aggregates
from lapwise.distributed.workspace import materialize
from lapwise.keys import RACE_KEY
from lapwise.operators.teams import with_team

SQUAD_KEY = ["season", "team"]

# Maximum squad size to collect into a single array. Real squads have two or three drivers, but a
# catch-all team name such as "Privateer" can have any number.
MAX_COLLECTED_SQUAD_SIZE = 64


def join_teammates(
    members: DataFrame, squad_key: Sequence[str], *columns: str
) -> DataFrame:
    """Return one row per member and teammate, with the teammate's driver and ``columns`` in ``mate``.

    ``members`` must include ``squad_size``. Squads above ``MAX_COLLECTED_SQUAD_SIZE`` are split
    into hash buckets, so a large squad is not concentrated in one array or on one join key.
    """
    n_buckets = F.ceil(F.col("squad_size") / MAX_COLLECTED_SQUAD_SIZE)
    buckets = members.groupBy(
        *squad_key, F.pmod(F.xxhash64("driver"), n_buckets).alias("block")
    ).agg(F.collect_list(F.struct("driver", *columns)).alias("mates"))
    replicated = members.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        lookup(replicated, buckets, [*squad_key, "block"], "inner")
        .select(*members.columns, F.explode("mates").alias("mate"))
        .where(F.col("driver") != F.col("mate.driver"))
    )


def compute_teammate_deltas(pace: DataFrame, driver_team: DataFrame) -> DataFrame:
    """Compare clean-air pace per season for each pair of teammates who raced each other."""
    race_team_key = [*RACE_KEY, "team"]
    driver_pace = materialize(
        with_team(pace, driver_team)
        .select(*race_team_key, "season", "driver", "pace_s")
        .dropna()
    )
    delta = F.col("pace_s") - F.col("mate.pace_s")
    return (
        join_teammates(
            with_group_aggregates(driver_pace, race_team_key, squad_size=F.count("*")),
            race_team_key,
            "pace_s",
        )
        .where(F.col("driver") < F.col("mate.driver"))
        .groupBy(
            "season",
            F.col("driver").alias("driver_a"),
            F.col("mate.driver").alias("driver_b"),
            "team",
        )
        .agg(
            F.count("*").alias("n_races"),
            F.count_if(delta < 0).alias("n_a_faster"),
            F.count_if(delta > 0).alias("n_b_faster"),
            F.avg(delta).alias("mean_delta_s"),
        )
    )


def find_teammate_groups(
    driver_team: DataFrame, max_collected_size: int = MAX_COLLECTED_SQUAD_SIZE
) -> DataFrame:
    """Find connected components of the teammate graph and count each driver's direct teammates."""
    members = materialize(
        with_group_aggregates(
            driver_team.dropna(subset="team"),
            SQUAD_KEY,
            squad_size=F.count("*"),
            lead=F.min("driver"),
        ).where(F.col("squad_size") > 1)
    )
    # Link every driver to one squad member, so the edge count is linear in the squad size.
    components = connected_components(
        members.select("driver", "lead").toDF("node", "other")
    )
    drivers = materialize(
        driver_team.select("driver")
        .distinct()
        .join(components.withColumnRenamed("node", "driver"), "driver", "left")
        .select("driver", F.coalesce("component", "driver").alias("component"))
    )
    return (
        with_group_aggregates(
            drivers,
            ["component"],
            group_driver=F.min("driver"),
            group_size=F.count("*"),
        )
        .join(_count_teammates(members, max_collected_size), "driver", "left")
        .select("driver", "group_driver", "group_size", "n_teammates")
        .fillna({"n_teammates": 0})
    )


def _count_teammates(members: DataFrame, max_collected_size: int) -> DataFrame:
    """Count each member's distinct teammates exactly, without self-joining large squads.

    Drivers with the same set of large squads form a *cohort* and share the teammates in those
    squads, so these are counted per cohort. Teammate pairs are only enumerated for small squads.
    """
    is_large = F.col("squad_size") > max_collected_size
    driver_cohorts = members.groupBy("driver").agg(
        F.sort_array(F.collect_list(F.when(is_large, F.struct(*SQUAD_KEY)))).alias(
            "cohort"
        )
    )
    cohort_counts = _count_cohort_teammates(
        driver_cohorts.where(F.size("cohort") > 0).groupBy("cohort").count()
    )
    large_squad_counts = lookup(
        driver_cohorts, cohort_counts, ["cohort"], "inner"
    ).select("driver", "n_mates")
    small_squad_only_counts = (
        join_teammates(
            members.where(~is_large).join(driver_cohorts, "driver"), SQUAD_KEY, "cohort"
        )
        .where(~F.arrays_overlap("cohort", "mate.cohort"))
        .groupBy("driver")
        .agg(F.count_distinct("mate.driver").alias("n_mates"))
    )
    return (
        large_squad_counts.unionByName(small_squad_only_counts)
        .groupBy("driver")
        .agg(F.sum("n_mates").alias("n_teammates"))
    )


def _count_cohort_teammates(cohorts: DataFrame) -> DataFrame:
    """Count the other drivers in any of a cohort's squads, using inclusion-exclusion.

    Avoids comparing cohorts pairwise. Each cohort adds its size to every non-empty subset of its
    squads (at most one squad per season), then the subset totals are summed with alternating signs.
    """
    bitmask = F.col("choice")
    n_subsets = F.pow(2.0, F.size("cohort")).cast("long") - 1
    subsets = cohorts.withColumn(
        "choice", F.explode(F.sequence(F.lit(1), n_subsets))
    ).withColumn(
        "subset", F.filter("cohort", lambda _, index: F.getbit(bitmask, index) == 1)
    )
    sign = F.bit_count(bitmask) % 2 * 2 - 1
    return (
        with_group_aggregates(subsets, ["subset"], in_all=F.sum("count"))
        .groupBy("cohort")
        .agg((F.sum(sign * F.col("in_all")) - 1).alias("n_mates"))
    )
