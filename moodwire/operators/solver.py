"""Conjugate gradient solver for large sparse linear systems, with vectors stored as DataFrames."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.sources.storage import StepMaterializer


class ConvergenceStats(NamedTuple):
    """Convergence metrics for an approximate solution x of A x = b, with residual r = b - A x."""

    largest_residual: float
    squared_residual: float
    # x.b + x.r, the decrease in the quadratic objective x.Ax - 2 x.b relative to x = 0.
    gain: float


def solve(
    system: DataFrame,
    key_col: str,
    matvec: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[ConvergenceStats], bool],
    max_iterations: int = 500,
) -> DataFrame:
    """Solve A x = b for a symmetric positive definite A = diag(shift) + M.

    ``system`` has one row per unknown: ``key_col``, ``b``, ``shift`` and A's ``diagonal``.
    ``matvec`` maps rows of ``key_col`` and ``value`` to M times that vector, with the same schema.
    Returns ``key_col``, ``x`` and ``residual``.

    Uses the Chronopoulos and Gear (1989) variant with Jacobi preconditioning: each iteration
    needs one matrix-vector product, one materialized table and one collected row of aggregates.
    """
    x = F.col("x")
    residual = F.col("residual")
    b = F.col("b")
    preconditioned = residual / F.col("diagonal")
    zero = F.lit(0.0)
    state = system.select(key_col, "b", "shift", "diagonal").withColumns(
        {"x": zero, "residual": b, "direction": zero, "image": zero}
    )
    materializer = StepMaterializer()
    step_size = previous_norm = None
    for _ in range(max_iterations):
        product = matvec(state.select(key_col, preconditioned.alias("value")))
        shifted_product = F.coalesce("value", zero) + F.col("shift") * preconditioned
        with_product = state.join(product, key_col, "left")
        state = materializer.store(
            with_product.select(*state.columns, shifted_product.alias("mapped"))
        )
        norm, curvature, *stats = state.agg(
            F.sum(residual * preconditioned),
            F.sum(F.col("mapped") * preconditioned),
            F.max(F.abs(residual)),
            F.sum(residual * residual),
            F.sum(x * (b + residual)),
        ).first()
        if not norm or has_converged(ConvergenceStats(*stats)):
            return state.select(key_col, "x", "residual")

        momentum = 0.0 if previous_norm is None else norm / previous_norm
        step_size = norm / (
            curvature - (momentum * norm / step_size if momentum else 0.0)
        )
        previous_norm = norm
        direction = preconditioned + momentum * F.col("direction")
        direction_product = F.col("mapped") + momentum * F.col("image")
        state = state.withColumns(
            {
                "x": x + step_size * direction,
                "residual": residual - step_size * direction_product,
                "direction": direction,
                "image": direction_product,
            }
        ).drop("mapped")
    raise ArithmeticError(
        f"no solution of the wanted accuracy within {max_iterations} steps"
    )
