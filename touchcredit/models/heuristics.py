"""Rule-based attribution models, used as baselines for the three-phase model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif

from touchcredit.functions.metrics import sum_columns
from touchcredit.functions.times import SECONDS_PER_DAY, seconds_between
from touchcredit.operators.journeys import (
    JOURNEY_KEY,
    OVER_JOURNEY,
    group_journey_touches,
    touches,
)
from touchcredit.operators.ordered import Span, greatest, previous_non_null, total
from touchcredit.operators.timeline import (
    FIRST_SESSION,
    RUNNING_SESSION_COUNT,
    build_timeline,
)

NEGLIGIBLE_CREDIT = 1e-12


def rule_model_comparison(
    sessions: DataFrame, conversions: DataFrame, direct_channel: str = "Direct"
) -> DataFrame:
    """Compute each channel's orders and revenue under five common rule-based attribution models.

    `position_based` assigns 0.4 each to the first and last touch and splits 0.2 across the middle touches.
    Touches are never materialised: first- and last-touch credit is emitted on the order row, and evenly
    split credit is summed on each session row over the orders that follow it.
    """
    touch_shares = {
        "linear": "1 / touches",
        "position_based": "IF(touches > 2, 0.2D / (touches - 2), 0)",
    }
    endpoint_bonus = f"IF(touches > 2, 0.4D, 0.5D) - {touch_shares['position_based']}"
    order_rules = [
        ("first_touch", "debut.channel_name", "1D"),
        ("last_touch", "last_channel", "1D"),
        ("last_non_direct", "coalesce(last_indirect, last_channel)", "1D"),
        ("position_based", "debut.channel_name", endpoint_bonus),
        ("position_based", "last_channel", endpoint_bonus),
    ]
    order_entries = [
        _build_credit_struct(model, channel, share, f"({share}) * revenue")
        for model, channel, share in order_rules
    ]
    session_entries = [
        _build_credit_struct(
            model, "channel_name", f"{model}_credit", f"{model}_revenue"
        )
        for model in touch_shares
    ]
    session_entries += [
        _build_credit_struct(model, "channel_name", "0D", "0D")
        for model, _, _ in order_rules
        if model not in touch_shares
    ]

    window_aggs = {}
    for model, share in touch_shares.items():
        window_aggs[f"{model}_credit"] = total(
            f"IF(is_order, {share}, NULL)", Span.LATER
        )
        window_aggs[f"{model}_revenue"] = total(
            f"IF(is_order, {share} * revenue, NULL)", Span.LATER
        )
    return (
        build_timeline(sessions, conversions, "channel_name", "revenue")
        .with_columns(indirect=nullif("channel_name", lit(direct_channel)))
        .measure(
            touches=RUNNING_SESSION_COUNT,
            debut=FIRST_SESSION,
            last_channel=previous_non_null("channel_name"),
            last_indirect=previous_non_null("indirect"),
            last_order=greatest("IF(is_order, moment, NULL)"),
        )
        .where("touches > 0 AND moment <= last_order")
        .measure(**window_aggs)
        .rows()
        .selectExpr(
            f"inline(IF(is_order, array({', '.join(order_entries)}), array({', '.join(session_entries)})))"
        )
        .groupBy("model", "channel_name")
        .agg(*sum_columns("credit", "revenue"))
    )


def _build_credit_struct(model: str, channel: str, credit: str, revenue: str) -> str:
    return f"named_struct('model', '{model}', 'channel_name', {channel}, 'credit', {credit}, 'revenue', {revenue})"


def time_decay_credit(
    sessions: DataFrame, conversions: DataFrame, half_life_days: float = 7
) -> DataFrame:
    """Compute time-decay attribution, halving a touch's weight for every `half_life_days` before its order."""
    # Measure age from the journey's latest touch. The normalised shares are unchanged, and the
    # weights cannot all underflow to zero when every touch in a journey is very old.
    age_in_half_lives = seconds_between("session_datetime", "newest") / (
        half_life_days * SECONDS_PER_DAY
    )
    return (
        group_journey_touches(sessions, conversions, "revenue")
        .measure(newest=greatest("session_datetime"))
        .with_columns(weight=F.pow(0.5, age_in_half_lives))
        .measure(all_weights=total("weight"))
        .with_columns(
            ihc=f"IF(weight / all_weights < {NEGLIGIBLE_CREDIT}, 0, weight / all_weights)"
        )
        .rows()
        .selectExpr("conv_id", "session_id", "ihc", "ihc * revenue AS ihc_revenue")
    )


def lookback_window_comparison(
    sessions: DataFrame,
    conversions: DataFrame,
    lookbacks: Sequence[int] = (1, 7, 30, 90),
) -> DataFrame:
    """Compute each channel's linear attribution credit for each lookback window, given in days."""
    touch_counts = (
        touches(sessions, conversions)
        .withColumn("age", seconds_between("session_datetime", "conv_datetime"))
        .where(f"age <= {max(lookbacks) * SECONDS_PER_DAY}")
        .groupBy(*JOURNEY_KEY, "revenue", "channel_name")
        .agg(
            *(
                expr(f"count_if(age <= {days * SECONDS_PER_DAY}) AS kept_{days}")
                for days in lookbacks
            )
        )
        .withColumns(
            {
                f"length_{days}": expr(f"sum(kept_{days}) {OVER_JOURNEY}")
                for days in lookbacks
            }
        )
    )
    stack_args = ", ".join(f"{days}, kept_{days}, length_{days}" for days in lookbacks)
    return (
        touch_counts.selectExpr(
            "*",
            f"stack({len(lookbacks)}, {stack_args}) AS (lookback_days, kept, length)",
        )
        .where("kept > 0")
        .groupBy("lookback_days", "channel_name")
        .agg(
            expr("sum(kept) AS touches"),
            expr("count(*) AS conversions"),
            expr("sum(kept / length) AS credit"),
            expr("sum(kept / length * revenue) AS revenue"),
        )
    )
