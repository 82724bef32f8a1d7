"""Conversion propensity: the probability that a user orders within 24 hours of a session."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrow_udf,
    bool_or,
    col,
    exp,
    lit,
)

from touchcredit.functions.times import hours_between, parse_date
from touchcredit.models.regression import fit_logistic
from touchcredit.operators.ordered import Span, next_non_null, previous_non_null, total
from touchcredit.operators.timeline import build_timeline
from touchcredit.sources.scratch import checkpoint
from touchcredit.tables import ENGAGEMENT_FLAGS

HISTORY_AGGREGATES = {
    "visits": total("IF(is_order, 0, 1)", Span.EARLIER),
    "orders": total("IF(is_order, 1, 0)", Span.EARLIER),
    "last_visit": previous_non_null("IF(is_order, NULL, moment)"),
    "last_closer": previous_non_null("IF(closer_engagement <> 0, moment, NULL)"),
    "last_order": previous_non_null("IF(is_order, moment, NULL)"),
}
# All features are categorical. Counts and elapsed times are binned into log2 buckets. The top
# bucket is unbounded, because both keep growing after the training period.
LOG_BUCKET_EXPR = "least(coalesce(floor(log2(1 + {})), -1), 9)".format
FEATURES = {
    "channel": "channel_name",
    "engagement": " || ".join(
        f"IF({flag} <> 0, 'y', 'n')" for flag in ENGAGEMENT_FLAGS
    ),
    "time_of_day": "hour(moment) DIV 4",
    "visits": LOG_BUCKET_EXPR("past.visits"),
    "orders": LOG_BUCKET_EXPR("past.orders"),
    "since_visit": LOG_BUCKET_EXPR("since_visit"),
    "since_closer": LOG_BUCKET_EXPR("since_closer"),
    "since_order": LOG_BUCKET_EXPR("since_order"),
}
# Every feature is crossed with membership of the top prior-visits bucket, because the same behaviour means
# one thing for a person and another for a placeholder id or a bot. Each group hashes into its own index range.
FEATURE_BUCKETS = 1 << 16
FEATURE_OFFSET_EXPR = f"IF(visits = '9', {FEATURE_BUCKETS}, 0)"
FEATURE_INDEX_EXPRS = [
    f"{FEATURE_OFFSET_EXPR} + pmod(hash('{name}', {name}), {FEATURE_BUCKETS})"
    for name in FEATURES
]
# Top-bucket sessions come from few ids and share orders, so their effective sample size is far below their
# count. The L2 penalty on that bucket's coefficients, except its base rate, is multiplied by TOP_BAND_CAUTION.
PENALTY_PER_SESSION, TOP_BAND_CAUTION = 1e-4, 100


def build_session_features(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return each session's `day`, its features, and whether its user `converted` within 24 hours.

    Features use only the session itself and strictly earlier rows, so sessions with the same
    timestamp all get the history of the first of them.
    """
    history_expr = (
        f"IF(last_visit = moment, NULL, struct({', '.join(HISTORY_AGGREGATES)}))"
    )
    recency = {
        f"since_{event}": hours_between(f"past.last_{event}", "moment")
        for event in ("visit", "closer", "order")
    }
    return (
        build_timeline(sessions, conversions, "channel_name", *ENGAGEMENT_FLAGS)
        .measure(
            next_order=next_non_null("IF(is_order, moment, NULL)"), **HISTORY_AGGREGATES
        )
        .where("NOT is_order")
        .measure(past_of_second=previous_non_null(history_expr))
        .rows()
        .withColumn("past", F.expr(f"coalesce({history_expr}, past_of_second)"))
        .withColumns(recency)
        .selectExpr(
            "id AS session_id",
            "to_date(moment) AS day",
            "coalesce(next_order <= moment + INTERVAL 24 HOURS, false) AS converted",
            *(f"CAST({expr} AS STRING) AS {name}" for name, expr in FEATURES.items()),
        )
        .withColumn("slots", array(*map(F.expr, FEATURE_INDEX_EXPRS)))
    )


def predict_conversion_propensity(
    sessions: DataFrame, conversions: DataFrame, start_date: str
) -> DataFrame:
    """Score sessions from `start_date` onwards with a logistic regression trained on earlier sessions.

    Training excludes the day before `start_date` to avoid leakage, as its labels depend on orders in the
    scoring period. Sessions with the same features and label are aggregated into one weighted row to
    reduce the data scanned per iteration.
    """
    session_features = checkpoint(build_session_features(sessions, conversions))
    training = session_features.where(
        col("day") < parse_date(start_date) - timedelta(days=1)
    )
    training = checkpoint(
        training.groupBy(
            "slots", col("converted").cast("double").alias("label")
        ).count()
    )
    scoring = session_features.where(col("day") >= parse_date(start_date))

    train_count, base_rate = training.selectExpr(
        "sum(count)", "coalesce(sum(label * count) / sum(count), 0)"
    ).first()
    if base_rate in (0, 1):
        return scoring.select(
            "session_id", "converted", lit(base_rate).alias("probability")
        )
    by_slot = training.selectExpr(
        "count", "posexplode(slots) AS (place, slot)"
    ).groupBy("slot")
    is_visits_feature = bool_or(col("place") == list(FEATURES).index("visits"))
    slot_stats = by_slot.agg(
        F.sum("count").alias("sessions"), is_visits_feature.alias("is_band")
    ).toArrow()
    slot_stats = slot_stats.sort_by([("sessions", "descending"), ("slot", "ascending")])
    slots = slot_stats["slot"].to_numpy()
    slot_to_index = np.zeros(2 * FEATURE_BUCKETS, np.int32)
    slot_to_index[slots] = np.arange(1, len(slots) + 1)
    penalty_factors = np.where(
        (slots >= FEATURE_BUCKETS) & ~slot_stats["is_band"].to_numpy(),
        TOP_BAND_CAUTION,
        1,
    )

    features = array_prepend(_look_up(slot_to_index, "int"), 0).alias("features")
    indexed = checkpoint(
        training.select("label", col("count").alias("weight"), features)
    )
    intercept, *coefficients = fit_logistic(
        indexed, penalty_factors * PENALTY_PER_SESSION * train_count, base_rate, 1e-3
    ).tolist()
    margin = aggregate(
        _look_up(np.array([0, *coefficients])[slot_to_index], "double"),
        lit(intercept),
        lambda acc, x: acc + x,
    )
    return scoring.select(
        "session_id", "converted", (1 / (1 + exp(-margin))).alias("probability")
    )


def _look_up(values_by_slot: np.ndarray, sql_type: str) -> Column:
    @arrow_udf(f"array<{sql_type}>")
    def get_slot_values(slots: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            slots.offsets, values_by_slot[slots.values.to_numpy()]
        )

    return get_slot_values("slots")
