"""Diagnostics for the three-phase model, and calibration against an external scorer's stored credit."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchcredit.operators.phases import DEFAULT_MODEL, PHASES, PhaseModel
from touchcredit.sources.inputs import create_small_dataframe
from touchcredit.tables import CREDIT

BLEND_SCHEMA = "touches bigint, initializer double, holder double, closer double, rmse double, rmse_equal double"


def channel_phase_report(
    sessions: DataFrame, conversions: DataFrame, model: PhaseModel = DEFAULT_MODEL
) -> DataFrame:
    """Aggregate attributed orders and revenue by channel and phase, before and after redistribution."""
    stack_args = ", ".join(f"'{phase}', {phase}, {phase}_after" for phase in PHASES)
    return (
        model.score(sessions, conversions, "revenue")
        .rows()
        .selectExpr(
            "channel_name",
            "revenue",
            f"stack({len(PHASES)}, {stack_args}) AS (phase, before, after)",
        )
        .groupBy("channel_name", "phase")
        .agg(
            expr("sum(before) AS credit_before"),
            expr("sum(after) AS credit_after"),
            expr("sum(before * revenue) AS revenue_before"),
            expr("sum(after * revenue) AS revenue_after"),
        )
    )


def with_stored_credit(
    touches: DataFrame, credit: DataFrame, how: str = "inner"
) -> DataFrame:
    return touches.join(
        credit.selectExpr(*CREDIT.key, "ihc AS stored_ihc"), list(CREDIT.key), how
    )


def scorer_model_gap(
    sessions: DataFrame,
    conversions: DataFrame,
    credit: DataFrame,
    model: PhaseModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compare model credit with stored credit per channel, for the touches that have both."""
    return (
        with_stored_credit(model.score(sessions, conversions, "revenue").rows(), credit)
        .groupBy("channel_name")
        .agg(
            expr("count(*) AS touches"),
            expr("sum(ihc) AS model_ihc"),
            expr("sum(stored_ihc) AS stored_ihc"),
            expr("sum(ihc * revenue) AS model_revenue"),
            expr("sum(stored_ihc * revenue) AS stored_revenue"),
            expr("avg(abs(ihc - stored_ihc)) AS mean_gap"),
            expr("max(abs(ihc - stored_ihc)) AS max_gap"),
        )
    )


def fit_phase_weights(
    sessions: DataFrame,
    conversions: DataFrame,
    credit: DataFrame,
    model: PhaseModel = DEFAULT_MODEL,
) -> DataFrame:
    """Fit non-negative phase weights that sum to 1 and minimise the RMSE against the stored credit.

    Because the weights sum to 1, the mean squared error is a quadratic form in the per-phase errors.
    One pass over the touches computes its 3 x 3 matrix, from which the optimal weights are solved exactly.
    """
    errors = [f"({phase}_after - stored_ihc)" for phase in PHASES]
    moment_exprs = ", ".join(
        f"avg({left} * {right})" for left in errors for right in errors
    )
    labelled = with_stored_credit(model.score(sessions, conversions).rows(), credit)
    touch_count, flat_moments = labelled.selectExpr(
        "count(*)", f"array({moment_exprs})"
    ).first()
    if not touch_count:
        return create_small_dataframe(
            sessions.sparkSession, [(0, None, None, None, None, None)], BLEND_SCHEMA
        )

    moments = np.reshape(flat_moments, (len(PHASES), len(PHASES)))

    def rmse(weights: np.ndarray) -> float:
        return float(np.sqrt(max(weights @ moments @ weights, 0)))

    uniform = np.full(len(PHASES), 1 / len(PHASES))
    best = (
        min([uniform, *_find_simplex_face_optima(moments)], key=rmse)
        if np.isfinite(moments).all()
        else uniform
    )
    return create_small_dataframe(
        sessions.sparkSession,
        [(touch_count, *best.tolist(), rmse(best), rmse(uniform))],
        BLEND_SCHEMA,
    )


def _find_simplex_face_optima(moments: np.ndarray) -> list[np.ndarray]:
    """Solve for the optimal sum-to-one weights on each subset of phases, discarding solutions with negative weights."""
    optima = []
    for size in range(1, len(moments) + 1):
        for support in map(list, combinations(range(len(moments)), size)):
            kkt_matrix = np.ones((size + 1, size + 1))
            kkt_matrix[:size, :size], kkt_matrix[size, size] = (
                moments[np.ix_(support, support)],
                0,
            )
            weights = np.zeros(len(moments))
            weights[support] = np.linalg.lstsq(kkt_matrix, np.eye(size + 1)[size])[0][
                :size
            ]
            if weights.min() >= 0 < weights.sum():
                optima.append(weights / weights.sum())
    return optima
