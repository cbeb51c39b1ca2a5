"""Prepare training examples from features: complete-case checks, imputation and holdout splits.

Missing values are imputed from the entrant's own race. A feature that is null for the whole race
is set to 0, which keeps the feature list the same for every race.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import MAX_LISTED_VALUES, lookup, with_group_aggregates
from lapwise.distributed.ordered import exact_median, with_row_number
from lapwise.distributed.workspace import materialize
from lapwise.keys import ENTRANT_KEY, RACE_KEY
from lapwise.operators.features import unpivot_features


def flag_complete_cases(rows: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Flag entrants with no nulls in ``required_columns`` and list the others' missing columns."""
    missing = F.concat_ws(
        ",", *[F.when(F.col(name).isNull(), name) for name in required_columns]
    )
    flagged = rows.select(
        *ENTRANT_KEY, (missing == "").alias("is_kept"), missing.alias("missing_inputs")
    )
    return with_group_aggregates(flagged, RACE_KEY, n_kept=F.count_if("is_kept"))


def field_means(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per race with the mean of each column."""
    return rows.groupBy(*RACE_KEY).agg(*[F.avg(name).alias(name) for name in columns])


def field_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact median of each column per race, omitting races with only nulls.

    Typical races are collected into one small sorted array per column. Only larger races use
    distributed ranking, which scales to any size. ``rows`` is read several times, so materialize
    it first.
    """
    large_races = materialize(
        rows.groupBy(*RACE_KEY).count().where(F.col("count") > MAX_LISTED_VALUES)
    )
    small_race_medians = _compute_medians_from_lists(
        lookup(rows, large_races, RACE_KEY, "left_anti"), columns
    )
    if large_races.isEmpty():
        return small_race_medians
    return small_race_medians.unionByName(
        _compute_medians_by_rank(
            lookup(rows, large_races, RACE_KEY, "left_semi"), columns
        )
    )


def _compute_medians_from_lists(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    def median(array_col: str) -> Column:
        size = F.size(array_col)
        low, high = (F.get(array_col, F.shiftright(end, 1)) for end in (size - 1, size))
        # Adding zero normalizes -0.0 to 0.0, matching the rank-based median.
        return F.when(low == high, low).otherwise((low + high) / 2) + 0.0

    sorted_arrays = [F.sort_array(F.collect_list(name)).alias(name) for name in columns]
    return (
        rows.where(F.coalesce(*columns).isNotNull())
        .repartition(*RACE_KEY)
        .groupBy(*RACE_KEY)
        .agg(*sorted_arrays)
        .select(*RACE_KEY, *[median(name).alias(name) for name in columns])
    )


def _compute_medians_by_rank(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    medians = exact_median(
        unpivot_features(rows, RACE_KEY, columns),
        [*RACE_KEY, "feature"],
        "value",
        "median",
    )
    return medians.groupBy(*RACE_KEY).agg(
        *[
            F.max(F.when(F.col("feature") == name, F.col("median"))).alias(name)
            for name in columns
        ]
    )


def impute_missing_values(
    rows: DataFrame, fill_values: DataFrame, labels: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls from the per-race ``fill_values``, falling back to 0 except for ``labels``."""
    columns = fill_values.drop(*RACE_KEY).columns
    imputed_columns = {
        name: F.coalesce(name, f"_fill.{name}", F.lit(None if name in labels else 0.0))
        for name in columns
    }
    per_race = fill_values.select(*RACE_KEY, F.struct(*columns).alias("_fill"))
    return (
        lookup(rows, per_race, RACE_KEY)
        .withColumns(imputed_columns)
        .select(*rows.columns)
    )


def build_imputation_report(
    rows: DataFrame, fill_values: DataFrame, labels: Sequence[str] = ()
) -> DataFrame:
    """Report the result of :func:`impute_missing_values` as one row per entrant and feature."""
    columns = fill_values.drop(*RACE_KEY).columns
    imputed = impute_missing_values(
        rows.withColumn("_given", F.struct(*columns)), fill_values, labels
    )
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(f"_given.{name}").isNull().alias("was_missing"),
            F.col(name).alias("filled_value"),
        )
        for name in columns
    ]
    return imputed.select(*ENTRANT_KEY, F.inline(F.array(*feature_structs)))


def assign_holdout_split(rows: DataFrame, test_pct: int, seed: int) -> DataFrame:
    """Mark exactly ``test_pct`` percent of each race's entrants, rounded up, as ``is_test``.

    Entrants are ordered by a hash of seed, race and driver, so the split is deterministic across
    reruns and retries and independent of other races. Also adds ``n_entrants`` and ``n_test``.
    """
    return assign_holdout_splits(rows, {test_pct: seed}).drop("test_pct")


def assign_holdout_splits(rows: DataFrame, seeds: Mapping[int, int]) -> DataFrame:
    """Assign several holdouts in one ranking, repeating the rows per ``test_pct`` in ``seeds``."""
    split_structs = [
        F.struct(
            F.lit(test_pct).alias("test_pct"),
            F.xxhash64(F.lit(seed), *ENTRANT_KEY).alias("_draw"),
        )
        for test_pct, seed in seeds.items()
    ]
    exploded = rows.select("*", F.inline(F.array(*split_structs)))
    n_test = F.call_function(
        "div", F.col("n_entrants") * F.col("test_pct") + 99, F.lit(100)
    )
    return (
        with_row_number(
            exploded,
            [*RACE_KEY, "test_pct"],
            ["_draw", "driver"],
            "_drawn",
            size="n_entrants",
        )
        .withColumns({"n_test": n_test, "is_test": F.col("_drawn") <= n_test})
        .drop("_draw", "_drawn")
    )


def assign_race_folds(rows: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Randomly assign each race to a ``fold``, with race counts per fold differing by at most one."""
    races = rows.select(*RACE_KEY).distinct().withColumn("deck", F.lit(0))
    ranked_races = with_row_number(
        races, ["deck"], [F.xxhash64(F.lit(seed), *RACE_KEY), *RACE_KEY], "card"
    )
    return lookup(
        rows,
        ranked_races.select(*RACE_KEY, (F.col("card") % n_folds).alias("fold")),
        RACE_KEY,
    )
