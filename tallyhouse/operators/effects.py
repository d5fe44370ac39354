"""Distributed ridge regression on two crossed factors with too many levels to fit on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.lookups import lookup
from tallyhouse.runtime import materialize

MAX_ITERATIONS = 500


def compute_adjusted_means(
    df: DataFrame,
    factor: str,
    control: str,
    outcome: str,
    penalty: float,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return `observations`, the raw `mean` and the mean `adjusted` for `control`, for each level of `factor`.

    The adjusted mean is m + a, where m is the overall mean and the effects a of `factor` and b of `control`
    minimise sum((outcome - m - a - b)²) + penalty · (sum(a²) + sum(b²)).

    Rows are first aggregated to one cell per pair of levels. Given a, b has a closed-form solution, which leaves a
    symmetric system in a, solved by preconditioned conjugate gradients. Vectors are DataFrames, and each iteration
    is one job that collects only its dot products. The error of each effect is bounded by the largest residual
    divided by `penalty`, and iteration stops once that bound is within `tolerance`.
    """
    metrics = Observation()
    cells = df.groupBy(factor, control).agg(
        count("*").alias("n"), F.sum(outcome).cast("double").alias("total")
    )
    cells = materialize(
        cells.observe(metrics, (F.sum("total") / F.sum("n")).alias("mean"))
    )
    overall_mean = metrics.get["mean"] or 0.0
    n = col("n")
    total = col("total")
    observations = col("observations")
    aggregates = (
        F.sum(n).alias("observations"),
        F.sum(total).alias("total"),
        F.sum(n * col("b")).alias("explained"),
    )

    def sum_control_effects(cell_values: DataFrame, target: Column) -> DataFrame:
        """Fit the control effects to each cell's `target` and sum their contributions per factor level."""
        control_effects = cell_values.groupBy(control).agg(
            (F.sum(target) / (F.sum(n) + penalty)).alias("b")
        )
        return lookup(cells, control_effects, control).groupBy(factor).agg(*aggregates)

    weight = observations + penalty
    residual = total - observations * overall_mean - col("explained")
    initial_columns = {
        "weight": weight,
        "effect": lit(0.0),
        "residual": residual,
        "direction": residual / weight,
    }
    state = (
        sum_control_effects(cells, total - n * overall_mean)
        .withColumns(initial_columns)
        .drop("explained")
    )
    matvec = weight * col("direction") - col("explained")
    for _ in range(MAX_ITERATIONS):
        control_sums = sum_control_effects(
            lookup(cells, state.select(factor, "direction"), factor),
            n * col("direction"),
        )
        state_with_matvec = state.join(
            control_sums.select(factor, "explained"), factor
        ).withColumn("slope", matvec)
        state, max_residual = _run_conjugate_gradient_step(
            state_with_matvec.drop("explained")
        )
        if max_residual <= tolerance * penalty:
            adjusted_mean = (col("effect") + overall_mean).alias("adjusted")
            return state.select(
                factor,
                observations,
                (total / observations).alias("mean"),
                adjusted_mean,
            )
    raise ArithmeticError(
        f"The effects of {factor} did not converge in {MAX_ITERATIONS} steps"
    )


def _run_conjugate_gradient_step(state: DataFrame) -> tuple[DataFrame, float]:
    """Minimise along `direction`, then update it. Return the new state and the largest residual before the step."""
    effect, residual, direction, matvec, weight = map(
        col, ("effect", "residual", "direction", "slope", "weight")
    )
    aggregates = (
        F.sum(residual * residual / weight).alias("rr"),
        F.sum(residual * matvec / weight).alias("rs"),
        F.sum(matvec * matvec / weight).alias("ss"),
        F.sum(direction * matvec).alias("ds"),
        F.max(F.abs(residual)).alias("largest"),
    )
    metrics = Observation()
    state = materialize(state.observe(metrics, *aggregates))
    rr, rs, ss, ds, max_residual = map(
        metrics.get.get, ("rr", "rs", "ss", "ds", "largest")
    )
    if not rr or not ds:
        return state, 0.0
    step_size = rr / ds
    beta = (rr - 2 * step_size * rs + step_size**2 * ss) / rr
    next_residual = residual - matvec * step_size
    column_updates = {
        "effect": effect + direction * step_size,
        "residual": next_residual,
        "direction": next_residual / weight + direction * beta,
    }
    return state.withColumns(column_updates), max_residual
