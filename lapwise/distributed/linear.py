"""Solver for large sparse linear systems whose vectors are DataFrames."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import disable_broadcast
from lapwise.distributed.workspace import materialize_with_metrics, release

MAX_ITERATIONS = 1000


class NotConvergedError(RuntimeError):
    """Raised when an iterative fit hits its iteration limit before reaching its tolerance."""


def conjugate_gradient(
    system: DataFrame,
    key: str,
    coupling: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve ``diagonal * x - coupling(x) = rhs``, a symmetric positive definite system.

    ``system`` has one row per unknown: ``key``, ``diagonal`` and ``rhs``. ``coupling`` maps rows
    of ``(key, value)`` to rows of ``(key, pull)``, which are summed per key. Returns ``key`` and
    ``x`` once no residual exceeds ``tolerance`` times its diagonal.

    Uses the Chronopoulos and Gear (1989) variant with a Jacobi (diagonal) preconditioner, which
    computes all inner products in a single reduction. Each iteration therefore materializes the
    vectors once, replacing the previous ones, and collects only three scalars to the driver.
    """
    x = F.col("x")
    residual = F.col("residual")
    diagonal = F.col("diagonal")
    preconditioned = residual / diagonal
    matvec = residual - F.col("pull")
    zeros = {name: F.lit(0.0) for name in ("x", "direction", "direction_image", "pull")}
    state = system.select(key, "diagonal", F.col("rhs").alias("residual")).withColumns(
        zeros
    )
    sum_exprs = [F.sum(name).alias(name) for name in state.drop(key).columns]
    previous_norm = alpha = None
    previous_states = []
    for _ in range(MAX_ITERATIONS):
        coupling_terms = coupling(
            disable_broadcast(state.select(key, preconditioned.alias("value")))
        )
        state, metrics = materialize_with_metrics(
            state.unionByName(coupling_terms, allowMissingColumns=True)
            .groupBy(key)
            .agg(*sum_exprs),
            norm=F.sum(residual * preconditioned),
            curvature=F.sum(matvec * preconditioned),
            worst=F.max(F.abs(preconditioned)),
        )
        release(*previous_states)
        previous_states = [state]
        if (metrics["worst"] or 0.0) <= tolerance:
            return state.select(key, "x")
        norm = metrics["norm"]
        curvature = metrics["curvature"]
        beta = 0.0
        if previous_norm:
            beta = norm / previous_norm
            curvature -= beta * norm / alpha
        previous_norm, alpha = norm, norm / curvature
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "x": x + alpha * direction,
                "residual": residual - alpha * direction_matvec,
                "direction": direction,
                "direction_image": direction_matvec,
                "pull": zeros["pull"],
            }
        )
    raise NotConvergedError(
        f"Residual still {metrics['worst']} after {MAX_ITERATIONS} iterations"
    )
