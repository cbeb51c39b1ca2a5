"""Estimate Bradley-Terry strengths from head-to-head results (duels) between teammates.

Wins and losses are counted from finishing positions. The fit also needs each driver's sum of win
probabilities over their rivals. Small line-ups are self-joined once, and all duels between two
drivers are aggregated into one weighted pair. Large line-ups avoid the self-join: their log
strengths are interpolated onto a fine grid, and the sums are computed over that grid.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup, disable_broadcast
from lapwise.distributed.linear import NotConvergedError, conjugate_gradient
from lapwise.distributed.workspace import materialize, materialize_with_metrics, release
from lapwise.keys import RACE_KEY
from lapwise.operators.ratings import TOLERANCE, with_finish_counts
from lapwise.operators.teams import with_team

# Each driver gets this many wins, and as many losses, against a virtual rival of strength 1.
PRIOR_WINS = 3

# A Newton step that changes no log strength by more than this always increases the likelihood.
MAX_STEP_SIZE = 0.85
MAX_NEWTON_STEPS = 200

# Up to this size a line-up has fewer pairs than grid points.
MAX_PAIRED_LINEUP = 16

# Eight-point interpolation on this grid reproduces the logistic curve to rounding error.
GRID_SPACING = 1 / 32
STENCIL = range(-3, 5)

_LINEUP_KEY = [*RACE_KEY, "team"]
_POOL_KEY = [*_LINEUP_KEY, "sign", "place"]


def _win_probability(lead: Column) -> Column:
    return 1 / (1 + F.exp(-lead))


def _win_probability_derivative(lead: Column) -> Column:
    return 0.5 / (1 + F.cosh(lead))


def teammate_duel_strength(
    results: DataFrame, calendar: DataFrame, driver_team: DataFrame
) -> DataFrame:
    """Return ``n_duels``, ``n_wins`` and the fitted ``strength`` for each driver with a duel."""
    finishers = materialize(
        lookup(results, calendar.select(*RACE_KEY, "season"), RACE_KEY, "inner")
        .transform(with_team, disable_broadcast(driver_team))
        .select(*_LINEUP_KEY, "driver", "finish_position")
        .dropna()
    )
    n_duels = F.col("n_ahead") + F.col("n_behind")
    participants = materialize(
        with_finish_counts(finishers, _LINEUP_KEY).where(n_duels > 0)
    )
    duel_counts = participants.groupBy("driver").agg(
        F.sum(n_duels).alias("n_duels"), F.sum("n_behind").alias("n_wins")
    )
    is_small_lineup = F.col("n_field") <= MAX_PAIRED_LINEUP
    large_lineups = participants.where(~is_small_lineup)
    pools = None if large_lineups.isEmpty() else _build_rival_pools(large_lineups)
    fitted_df = _maximize_likelihood(
        duel_counts,
        materialize(_build_duel_pairs(participants.where(is_small_lineup))),
        pools,
    )
    return fitted_df.select(*duel_counts.columns, F.exp("skill").alias("strength"))


def _maximize_likelihood(
    duel_counts: DataFrame, pairs: DataFrame, pools: DataFrame | None
) -> DataFrame:
    """Add ``skill``, the log strength, fitted by Newton's method with inexact inner solves."""
    skill = F.col("skill")
    odds = (F.col("n_wins") + PRIOR_WINS) / (
        F.col("n_duels") - F.col("n_wins") + PRIOR_WINS
    )
    # Initialize at half the log odds, since each of two teammates accounts for half.
    drivers = materialize(duel_counts.withColumn("skill", F.log(odds) / 2))
    for _ in range(MAX_NEWTON_STEPS):
        skills = disable_broadcast(drivers.select("driver", "skill"))
        links = materialize(_pair_terms(pairs, skills))
        terms, members = links.drop("rival"), None
        if pools:
            members = materialize(
                pools.join(skills.withColumn("stencil", _stencil()), "driver")
            )
            unit_weight_members = members.withColumn("value", F.lit(1.0))
            pool_terms = _pool_sums(
                unit_weight_members,
                excess=_win_probability,
                slope=_win_probability_derivative,
            )
            terms = terms.unionByName(pool_terms)
        driver_terms = drivers.select(
            "driver",
            (
                2 * PRIOR_WINS * _win_probability(skill) - PRIOR_WINS - F.col("n_wins")
            ).alias("excess"),
            (2 * PRIOR_WINS * _win_probability_derivative(skill)).alias("slope"),
        )
        linear_system, metrics = materialize_with_metrics(
            driver_terms.unionByName(terms)
            .groupBy("driver")
            .agg((-F.sum("excess")).alias("rhs"), F.sum("slope").alias("diagonal")),
            worst=F.max(F.abs(F.col("rhs") / F.col("diagonal"))),
        )
        max_residual = metrics["worst"] or 0.0
        if max_residual <= TOLERANCE:
            return drivers
        # The inner solve need not be more accurate than the Newton step itself.
        inner_tolerance = max(min(max_residual, 1.0) * max_residual / 4, TOLERANCE / 2)
        coupling = partial(_coupling_terms, links, members)
        newton_step = conjugate_gradient(
            linear_system, "driver", coupling, inner_tolerance
        )
        skill_delta = min(
            1.0, MAX_STEP_SIZE / newton_step.agg(F.max(F.abs("x"))).first()[0]
        ) * F.col("x")
        updated_drivers = drivers.join(
            disable_broadcast(newton_step), "driver"
        ).withColumn("skill", skill + skill_delta)
        previous_drivers = drivers
        drivers = materialize(updated_drivers.drop("x"))
        release(previous_drivers, links, linear_system)
        if members:
            release(members)
    raise NotConvergedError(
        f"Duel strengths still off by {max_residual} after {MAX_NEWTON_STEPS} steps"
    )


def _coupling_terms(
    links: DataFrame, members: DataFrame | None, moves: DataFrame
) -> DataFrame:
    """Compute the off-diagonal terms of the Hessian-vector product.

    Each term is the drop in a driver's expected wins due to rivals' skill changes in ``moves``.
    """
    pair_coupling = links.join(
        moves.withColumnRenamed("driver", "rival"), "rival"
    ).select("driver", (F.col("slope") * F.col("value")).alias("pull"))
    if not members:
        return pair_coupling
    return pair_coupling.unionByName(
        _pool_sums(members.join(moves, "driver"), pull=_win_probability_derivative)
    )


def _build_duel_pairs(participants: DataFrame) -> DataFrame:
    """Count the duels for each (``driver``, ``rival``) pair, in both directions."""
    rivals = participants.select(
        *_LINEUP_KEY,
        F.col("driver").alias("rival"),
        F.col("finish_position").alias("rival_position"),
    )
    return (
        participants.join(disable_broadcast(rivals), _LINEUP_KEY)
        .where(F.col("finish_position") != F.col("rival_position"))
        .groupBy("driver", "rival")
        .count()
    )


def _pair_terms(pairs: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute the driver's expected wins per pair, and the derivative with respect to skill."""
    lead = F.col("skill") - F.col("rival_skill")
    return (
        pairs.join(skills, "driver")
        .join(skills.toDF("rival", "rival_skill"), "rival")
        .select(
            "driver",
            "rival",
            (F.col("count") * _win_probability(lead)).alias("excess"),
            (F.col("count") * _win_probability_derivative(lead)).alias("slope"),
        )
    )


def _build_rival_pools(participants: DataFrame) -> DataFrame:
    """Represent each driver's rivals as two signed pools: the full line-up minus their tie group."""
    lineup_pool = F.struct(F.lit(1).alias("sign"), F.lit(0).alias("place"))
    tied_pool = F.struct(
        F.lit(-1).alias("sign"), F.col("finish_position").alias("place")
    )
    return participants.select(
        *_LINEUP_KEY, "driver", F.inline(F.array(lineup_pool, tied_pool))
    )


def _stencil() -> Column:
    """Return the grid nodes around ``skill`` with their Lagrange interpolation weights."""
    position = F.col("skill") / GRID_SPACING
    base_node = F.floor(position)
    offset = position - base_node

    def compute_weight(node: int) -> Column:
        return math.prod(
            (offset - other) / (node - other) for other in STENCIL if other != node
        )

    return F.array(
        *[
            F.struct(
                (base_node + node).alias("node"), compute_weight(node).alias("weight")
            )
            for node in STENCIL
        ]
    )


def _pool_sums(members: DataFrame, **kernels: Callable[[Column], Column]) -> DataFrame:
    """Compute the signed sum of ``kernel(lead) * value`` over each member's pool, per kernel."""
    grids = (
        members.select(*_POOL_KEY, "value", F.inline("stencil"))
        .groupBy(*_POOL_KEY, "node")
        .agg(F.sum(F.col("weight") * F.col("value")).alias("mass"))
        .groupBy(*_POOL_KEY)
        .agg(F.collect_list(F.struct("node", "mass")).alias("grid"))
    )

    def sum_over_grid(kernel: Callable[[Column], Column]) -> Column:
        def add_point(acc: Column, point: Column) -> Column:
            return acc + point["mass"] * kernel(
                F.col("skill") - point["node"] * GRID_SPACING
            )

        return F.col("sign") * F.aggregate("grid", F.lit(0.0), add_point)

    kernel_sums = [
        sum_over_grid(kernel).alias(name) for name, kernel in kernels.items()
    ]
    return lookup(members, disable_broadcast(grids), _POOL_KEY).select(
        "driver", *kernel_sums
    )
