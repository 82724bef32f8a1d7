"""Spend response curves for attributed revenue, and budget optimisation based on them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from touchcredit.operators.report import filter_valid_dates
from touchcredit.sources.scratch import checkpoint

# The optimiser assumes positive but diminishing returns on spend, even if a noisy fit suggests otherwise.
ELASTICITY_RANGE = (0.01, 0.95)
SEARCH_PASSES, STEPS_PER_PASS = 4, 256


def spend_response_curves(report: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit `revenue = scale * cost ^ elasticity` per channel, using days with positive cost and revenue."""
    # Round before checking for variation, since sums of equal amounts can differ by floating-point error.
    varies_expr = "min(round({0}, 9)) < max(round({0}, 9))".format
    regression_args = "ln(ihc_revenue), ln(cost)"
    return (
        filter_valid_dates(report)
        .where("round(cost, 6) > 0 AND round(ihc_revenue, 6) > 0")
        .groupBy("channel_name")
        .agg(
            expr("count(*) AS days"),
            expr(f"exp(regr_intercept({regression_args})) AS scale"),
            expr(f"regr_slope({regression_args}) AS elasticity"),
            expr(
                f"IF({varies_expr('ihc_revenue')}, regr_r2({regression_args}), NULL) AS r_squared"
            ),
            expr(f"{varies_expr('cost')} AS cost_varies"),
        )
        .where(f"days >= {min_days} AND cost_varies")
        .drop("cost_varies")
    )


def budget_reallocation(
    report: DataFrame,
    max_shift: float = 0.3,
    elasticity_range: tuple[float, float] = ELASTICITY_RANGE,
) -> DataFrame:
    """Reallocate the current total spend across paid channels to maximise expected revenue.

    Each channel's curve is anchored at its current spend and revenue. The curves extrapolate poorly,
    so each channel's change is capped at `max_shift` of its spend, and channels without a curve are
    left unchanged. The curves show correlation only, so validate the result with an experiment.

    The allocation uses `assumed_elasticity`, which is `fitted_elasticity` clamped to `elasticity_range`.
    """
    if not 0 <= max_shift < 1:
        raise ValueError(f"max_shift must be at least 0 and below 1, not {max_shift}")
    if not 0 < elasticity_range[0] <= elasticity_range[1] < 1:
        raise ValueError(
            f"elasticity_range must lie strictly between 0 and 1, not {elasticity_range}"
        )
    report = checkpoint(report)
    totals = report.groupBy("channel_name").agg(
        F.sum("cost").alias("spend"), F.sum("ihc_revenue").alias("revenue")
    )
    clamp_expr = "least(greatest(elasticity, {}D), {}D) AS elasticity".format(
        *elasticity_range
    )
    curves = spend_response_curves(report).selectExpr(
        "channel_name", "elasticity AS fitted_elasticity", clamp_expr
    )
    channels = totals.where("spend > 0").join(curves, "channel_name", "left")
    channels = checkpoint(
        channels.withColumn("log_return", expr("ln(elasticity * revenue / spend)"))
    )

    log_bounds = (math.log(1 - max_shift), math.log(1 + max_shift))
    log_marginal_return = _solve_log_marginal_return(
        channels.where("log_return IS NOT NULL"), log_bounds
    )
    factor = when(isnull("log_return"), 1).otherwise(
        _spend_factor(lit(log_marginal_return), log_bounds)
    )
    return channels.withColumn("factor", factor).selectExpr(
        "channel_name",
        "fitted_elasticity",
        "elasticity AS assumed_elasticity",
        "spend AS current_spend",
        "spend * factor AS proposed_spend",
        "revenue AS current_revenue",
        "revenue * pow(factor, coalesce(elasticity, 0)) AS expected_revenue",
        "elasticity * revenue / spend * pow(factor, elasticity - 1) AS marginal_roas",
    )


def _spend_factor(
    log_marginal_return: Column, log_bounds: tuple[float, float]
) -> Column:
    """Return the spend multiplier at which a channel reaches `log_marginal_return`, clamped to the bounds."""
    log_factor = (col("log_return") - log_marginal_return) / (1 - col("elasticity"))
    return exp(least(greatest(log_factor, lit(log_bounds[0])), lit(log_bounds[1])))


def _solve_log_marginal_return(
    adjustable_channels: DataFrame, log_bounds: tuple[float, float]
) -> float:
    """Solve for the optimal log marginal return, shared by all channels that are not at a bound.

    Each pass evaluates total savings on an evenly spaced grid and narrows the bracket around the zero crossing.
    """
    low, high = adjustable_channels.select(
        F.min("log_return"), F.max("log_return")
    ).first()
    if low is None:
        return 0.0
    candidates = adjustable_channels.withColumn(
        "step", explode(sequence(lit(0), lit(STEPS_PER_PASS)))
    )
    for _ in range(SEARCH_PASSES):
        grid, step_size = np.linspace(low, high, STEPS_PER_PASS + 1, retstep=True)
        savings_expr = F.sum(
            col("spend")
            * (1 - _spend_factor(low + col("step") * float(step_size), log_bounds))
        )
        savings = [
            saving
            for _, saving in sorted(
                candidates.groupBy("step").agg(savings_expr).collect()
            )
        ]
        upper_index = int(np.clip(np.searchsorted(savings, 0), 1, STEPS_PER_PASS))
        low, high = grid[upper_index - 1 : upper_index + 1].tolist()
    return float(np.interp(0, savings, grid))
