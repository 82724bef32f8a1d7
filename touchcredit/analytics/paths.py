"""Conversion path analysis: how customers move between channels before converting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, desc, expr, min_by

from touchcredit.functions.metrics import safe_divide, sum_or_zero, sum_columns
from touchcredit.functions.times import hours_between
from touchcredit.operators.journeys import (
    JOURNEY_KEY,
    OVER_JOURNEY,
    channel_sets,
    channel_touches,
    group_journey_touches,
    touches,
)
from touchcredit.operators.ordered import (
    XOR,
    Measure,
    OrderedGroups,
    Span,
    least,
    previous_non_null,
    running_sum,
    top_ranked,
    total,
)
from touchcredit.operators.skew import broadcast_if_small
from touchcredit.operators.timeline import (
    LATER_ORDER_COUNT,
    RUNNING_SESSION_COUNT,
    build_timeline,
)
from touchcredit.sources.scratch import checkpoint


def top_conversion_paths(
    sessions: DataFrame, conversions: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the most frequent conversion paths, collapsing consecutive touches on the same channel.

    A path can be as long as its journey, so journeys are grouped by a 128-bit fingerprint of the path.
    Only the top paths are materialised, each from the conversion with the lowest ID.
    """
    fingerprint_measures = {
        f"fingerprint_{seed}": Measure(
            XOR, f"IF(is_step, xxhash64({seed}, steps, channel_name), 0)", Span.SO_FAR
        )
        for seed in (1, 2)
    }
    path_stats = (
        _with_path_steps(
            build_timeline(sessions, conversions, "channel_name", "revenue")
        )
        .measure(touches=RUNNING_SESSION_COUNT, **fingerprint_measures)
        .rows()
        .where("is_order AND touches > 0")
        .groupBy("steps", *fingerprint_measures)
        .agg(
            count("*").alias("journeys"),
            *sum_columns("revenue"),
            avg("touches").alias("mean_touches"),
            F.min("id").alias("conv_id"),
            min_by("user_id", "id").alias("user_id"),
        )
    )
    top_paths = checkpoint(
        top_ranked(path_stats, [desc("journeys"), "steps", "conv_id"], limit)
    )
    top_paths = broadcast_if_small(top_paths, limit)

    top_path_sessions = sessions.join(top_paths, "user_id", "left_semi")
    top_path_conversions = conversions.join(top_paths, "conv_id", "left_semi")
    channel_sequences = (
        _with_path_steps(
            group_journey_touches(
                top_path_sessions, top_path_conversions, "channel_name"
            )
        )
        .rows()
        .where("is_step")
        .groupBy(*JOURNEY_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(steps, channel_name))).channel_name AS path"
            )
        )
    )
    return channel_sequences.join(top_paths, list(JOURNEY_KEY)).selectExpr(
        "rank",
        "path",
        "journeys",
        "revenue",
        "mean_touches",
        "conv_id AS first_conv_id",
    )


def _with_path_steps(events: OrderedGroups) -> OrderedGroups:
    """Flag each channel change as a step and add the running count as `steps`."""
    return (
        events.measure(channel_before=previous_non_null("channel_name"))
        .with_columns(
            is_step="channel_name IS NOT NULL AND channel_name IS DISTINCT FROM channel_before"
        )
        .measure(steps=running_sum("IF(is_step, 1, 0)"))
    )


def channel_transitions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the frequency and mean time gap of each channel-to-channel transition within journeys.

    A pair of consecutive sessions belongs to one journey for each of the user's later conversions.
    """
    transitions = (
        build_timeline(sessions, conversions, "channel_name")
        .measure(
            before=previous_non_null(
                "IF(is_order, NULL, struct(channel_name, moment))"
            ),
            holders=LATER_ORDER_COUNT,
        )
        .rows()
        .where("NOT is_order AND before IS NOT NULL AND holders > 0")
        .withColumn("gap", hours_between("before.moment", "moment"))
        .selectExpr(
            "user_id",
            "before.channel_name AS from_channel",
            "channel_name AS to_channel",
            "holders",
            "gap",
        )
    )
    return (
        transitions.groupBy("user_id", "from_channel", "to_channel")
        .agg(
            expr("sum(holders) AS transitions"),
            expr("max(holders) AS journeys"),
            expr("sum(holders * gap) AS hours"),
        )
        .groupBy("from_channel", "to_channel")
        .agg(*sum_columns("transitions", "journeys", "hours"))
        .withColumn(
            "share",
            expr("transitions / sum(transitions) OVER (PARTITION BY from_channel)"),
        )
        .withColumn("mean_gap_hours", expr("hours / transitions"))
        .drop("hours")
    )


def channel_assists(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count the journeys in which each channel is the first touch, the last touch, an assist or the only channel.

    An assist is any touch before the journey's last touch.
    """
    channel_roles = channel_touches(sessions, conversions).selectExpr(
        "*",
        f"first_touch = min(first_touch) {OVER_JOURNEY} AS starts",
        f"last_touch = max(last_touch) {OVER_JOURNEY} AS ends",
        f"first_touch < max(last_touch) {OVER_JOURNEY} AS assists",
    )
    return (
        channel_roles.groupBy("channel_name")
        .agg(
            expr("count(*) AS journeys"),
            expr("count_if(starts) AS started"),
            expr("count_if(ends) AS ended"),
            expr("count_if(assists) AS assisted"),
            expr("count_if(touches = length) AS alone"),
            sum_or_zero("revenue", "assists").alias("assisted_revenue"),
            sum_or_zero("revenue", "ends").alias("ended_revenue"),
        )
        .withColumn("assist_ratio", safe_divide("assisted", "ended"))
    )


def channel_pair_lift(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute lift for channel pairs that share journeys: observed over expected co-occurrence under independence."""
    channel_set_stats = checkpoint(channel_sets(sessions, conversions))
    exploded_channels = channel_set_stats.selectExpr(
        "*", "posexplode(channels) AS (index, channel_a)"
    )
    channel_counts = exploded_channels.groupBy("channel_a").agg(F.sum("journeys"))
    pair_stats = (
        exploded_channels.selectExpr(
            "*", "explode(slice(channels, index + 2, size(channels))) AS channel_b"
        )
        .groupBy("channel_a", "channel_b")
        .agg(*sum_columns("journeys", "revenue"))
    )
    return (
        pair_stats.join(channel_counts.toDF("channel_a", "with_a"), "channel_a")
        .join(channel_counts.toDF("channel_b", "with_b"), "channel_b")
        .withColumn(
            "lift",
            expr("journeys / with_a / with_b")
            * channel_set_stats.select(F.sum("journeys")).scalar(),
        )
        .select(*pair_stats.columns, "lift")
    )


def journey_length_distribution(
    sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Aggregate conversions by journey length (including 0), with mean channel count and exact median hours to convert."""
    journey_stats = (
        touches(sessions, conversions)
        .groupBy(*JOURNEY_KEY)
        .agg(
            count("*").alias("length"),
            count_distinct("channel_name").alias("channels"),
            F.max(hours_between("session_datetime", "conv_datetime")).alias("hours"),
        )
    )
    conversion_stats = conversions.select("conv_id", "revenue").join(
        journey_stats.drop("user_id"), "conv_id", "left"
    )
    # A third of all conversions may share one length, so compute the median by rank to avoid buffering the group.
    length_groups = OrderedGroups.of(
        checkpoint(conversion_stats.fillna(0, ["length", "channels"])),
        ["length"],
        ["hours", "conv_id"],
    )
    # The final unpartitioned window stays small: one row per distinct length, under sqrt(2n) for n touches.
    return (
        length_groups.measure(rank=running_sum("1"), size=total("1"))
        .rows()
        .groupBy("length")
        .agg(
            expr("count(*) AS conversions"),
            *sum_columns("revenue"),
            expr("avg(channels) AS mean_channels"),
            expr(
                "avg(IF(2 * rank BETWEEN size AND size + 2, hours, NULL)) AS median_hours"
            ),
        )
        .withColumn(
            "cumulative_share",
            expr("sum(conversions) OVER (ORDER BY length) / sum(conversions) OVER ()"),
        )
    )


def engagement_funnel(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count users by first-touch channel at each successive stage: holder engagement, closer engagement, conversion."""
    user_stages = (
        build_timeline(
            sessions,
            conversions,
            "channel_name",
            "holder_engagement",
            "closer_engagement",
        )
        .measure(held_at=least("IF(holder_engagement <> 0, moment, NULL)"))
        .rows()
        .groupBy("user_id")
        .agg(
            expr("min_by(channel_name, struct(is_order, moment, id)) AS channel_name"),
            expr("min(held_at) AS first_held"),
            expr(
                "min(IF(closer_engagement <> 0 AND moment >= held_at, moment, NULL)) AS first_closed"
            ),
            expr("max(IF(is_order, moment, NULL)) AS last_order"),
            expr("bool_or(NOT is_order) AS visited"),
        )
    )
    return (
        user_stages.where("visited")
        .groupBy("channel_name")
        .agg(
            expr("count(*) AS users"),
            expr("count(first_held) AS held"),
            expr("count(first_closed) AS closed"),
            expr("count_if(last_order >= first_closed) AS converted"),
        )
    )
