"""Per-user event timelines that combine sessions and orders.

A journey consists of all of a user's sessions up to an order. Additive journey metrics can therefore
be computed from running totals, without joining sessions to orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchcredit.functions.metrics import safe_divide, sum_or_zero
from touchcredit.functions.times import hours_between, try_parse_timestamp
from touchcredit.operators.journeys import prefilter_buyer_sessions, parse_session_times
from touchcredit.operators.ordered import (
    OrderedGroups,
    Span,
    next_non_null,
    least,
    previous_non_null,
    running_sum,
    total,
)
from touchcredit.operators.skew import HotKeys

# Sessions sort before orders in the same second, because they are part of those orders' journeys.
TIMELINE_ORDER = ("moment", "is_order", "id")

RUNNING_SESSION_COUNT = running_sum("IF(is_order, 0, 1)")
LATER_ORDER_COUNT = total("IF(is_order, 1, NULL)", Span.LATER)
FIRST_SESSION = least("IF(is_order, NULL, struct(moment, id, channel_name))")


def build_timeline(
    sessions: DataFrame,
    conversions: DataFrame,
    *columns: str,
    hot: HotKeys | None = None,
) -> OrderedGroups:
    """Union sessions and orders into events with `user_id`, `moment`, `is_order`, `id` and `columns` from either input.

    Sessions without a valid timestamp are dropped. Orders without one are kept with a null `moment`,
    so they sort first and have no preceding sessions.
    """
    session_events = parse_session_times(sessions).where("user_id IS NOT NULL")
    session_events = session_events.selectExpr(
        "*", "session_datetime AS moment", "false AS is_order", "session_id AS id"
    )
    order_events = conversions.withColumn(
        "moment", try_parse_timestamp("conv_date", "conv_time")
    )
    order_events = order_events.selectExpr("*", "true AS is_order", "conv_id AS id")
    events = session_events.unionByName(order_events, allowMissingColumns=True).select(
        "user_id", *TIMELINE_ORDER, *columns
    )
    hot = find_hot_timeline_users(sessions, conversions) if hot is None else hot
    return OrderedGroups.of(events, ["user_id"], TIMELINE_ORDER, hot)


def find_hot_timeline_users(sessions: DataFrame, conversions: DataFrame) -> HotKeys:
    """Find users whose timeline exceeds the per-task row limit."""
    return HotKeys.find(
        sessions.unionByName(conversions, allowMissingColumns=True), "user_id"
    )


def journey_lengths(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return each conversion's `user_id` and number of `touches`, which may be 0."""
    timeline = build_timeline(
        prefilter_buyer_sessions(sessions, conversions), conversions
    ).measure(touches=RUNNING_SESSION_COUNT)
    return (
        timeline.rows()
        .where("is_order")
        .selectExpr("id AS conv_id", "user_id", "touches")
    )


def won_and_lost_paths(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Assign each session to exactly one path, with its position and the path's length.

    A converting path ends at the user's next order. Sessions after the last order form a single
    non-converting path with a null `conv_id`.
    """
    timeline = (
        build_timeline(sessions, conversions, "channel_name")
        .measure(seen=RUNNING_SESSION_COUNT, sessions=total("IF(is_order, 0, 1)"))
        .measure(
            path_start=previous_non_null("IF(is_order, seen, NULL)"),
            winner=next_non_null("IF(is_order, struct(id, moment, seen), NULL)"),
        )
    )
    return (
        timeline.rows()
        .where("NOT is_order")
        .withColumn("time_to_conv", hours_between("moment", "winner.moment"))
        .selectExpr(
            "id AS session_id",
            "user_id",
            "channel_name",
            "winner.id AS conv_id",
            "seen - coalesce(path_start, 0) AS position",
            "coalesce(winner.seen, sessions) - coalesce(path_start, 0) AS path_length",
            "time_to_conv",
        )
    )


def journey_stats(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return a single row of eight summary statistics across all journeys.

    `total_sessions` counts touches, so a session counts once per journey, while revenue counts once
    per conversion. `channels` are in order of first appearance, with journeys sorted by id.
    """
    journey_events = (
        build_timeline(sessions, conversions, "channel_name", "revenue")
        .measure(
            touches=RUNNING_SESSION_COUNT,
            next_journey=least("IF(is_order, id, NULL)", Span.LATER),
        )
        .rows()
        .where("IF(is_order, touches > 0, next_journey IS NOT NULL)")
    )
    channel_stats = journey_events.groupBy("is_order", "channel_name").agg(
        expr("count_if(is_order) AS conversions"),
        expr("count_if(is_order AND next_journey IS NULL) AS users"),
        sum_or_zero("touches", where="is_order").alias("touches"),
        expr("sum(revenue) AS revenue"),
        expr(
            "min(IF(is_order, NULL, struct(next_journey, moment, id, channel_name))) AS debut"
        ),
        expr("min(IF(is_order, NULL, to_date(moment))) AS first_day"),
        expr("max(IF(is_order, NULL, to_date(moment))) AS last_day"),
    )
    return channel_stats.agg(
        sum_or_zero("conversions").alias("total_conversions"),
        sum_or_zero("touches").alias("total_sessions"),
        sum_or_zero("users").alias("unique_users"),
        safe_divide("sum(touches)", "sum(conversions)").alias(
            "avg_sessions_per_journey"
        ),
        expr("sort_array(collect_list(debut)).channel_name AS channels"),
        expr("concat(min(first_day), ' to ', max(last_day)) AS date_range"),
        sum_or_zero("revenue").alias("total_revenue"),
        safe_divide("sum(revenue)", "sum(conversions)").alias(
            "avg_revenue_per_conversion"
        ),
    )
