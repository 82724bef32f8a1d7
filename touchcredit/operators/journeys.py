"""Customer journeys.

A conversion's journey is all of the user's sessions at or before the conversion, ordered by timestamp
and then session id. Each (session, conversion) pair is a touch. There is no lookback limit and an earlier
conversion does not end a journey, so a session can belong to many journeys. Rows without a valid
timestamp are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from touchcredit.functions.columns import filter_parsed_rows
from touchcredit.functions.times import hours_between, try_parse_timestamp
from touchcredit.operators.narrowing import prefilter_by_keys
from touchcredit.operators.ordered import OrderedGroups, running_sum, total
from touchcredit.operators.skew import HotKeys, HotPairs, salted_join
from touchcredit.sources.scratch import checkpoint
from touchcredit.tables import (
    EVENT_TIME_COLUMNS,
    CONVERSIONS,
    ENGAGEMENT_FLAGS,
    SESSIONS,
)

# Including user_id in the key lets per-journey operations reuse the join's partitioning.
JOURNEY_KEY = ("user_id", "conv_id")
JOURNEY_ORDER = ("session_datetime", "session_id")
POSITION_MEASURES = {"position": running_sum("1"), "length": total("1")}
# Only for data already aggregated to one row per journey and channel. For touches, use `group_journey_touches`.
OVER_JOURNEY = f"OVER (PARTITION BY {', '.join(JOURNEY_KEY)})"

JOURNEY_COLUMNS = (
    *CONVERSIONS.columns,
    *(
        "session_id",
        "channel_name",
        "event_date",
        "event_time",
        *ENGAGEMENT_FLAGS,
        "cost",
    ),
    *("session_datetime", "conv_datetime", "time_to_conv", "position"),
)


def parse_session_times(sessions: DataFrame) -> DataFrame:
    """Add `session_datetime`, dropping sessions without a valid timestamp."""
    return filter_parsed_rows(
        sessions, "session_datetime", try_parse_timestamp("event_date", "event_time")
    )


def parse_conversion_times(conversions: DataFrame) -> DataFrame:
    """Add `conv_datetime`, dropping conversions without a valid timestamp."""
    return filter_parsed_rows(
        conversions, "conv_datetime", try_parse_timestamp("conv_date", "conv_time")
    )


def with_cost(df: DataFrame, costs: DataFrame) -> DataFrame:
    """Add each session's `cost`, null if it has none."""
    return df.join(costs.select("session_id", "cost"), "session_id", "left")


def with_last_order(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Add `last_order`, the timestamp of the user's latest valid conversion, null if there is none."""
    last_orders = (
        parse_conversion_times(conversions)
        .groupBy("user_id")
        .agg(F.max("conv_datetime").alias("last_order"))
    )
    return salted_join(sessions, last_orders, "user_id", "left", by="session_id")


def with_has_journey(conversions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add `has_journey`, true if the user's first visit is at or before the conversion."""
    first_visits = (
        parse_session_times(sessions)
        .groupBy("user_id")
        .agg(F.min("session_datetime").alias("first_visit"))
    )
    has_journey = coalesce(
        col("first_visit") <= try_parse_timestamp("conv_date", "conv_time"), lit(False)
    )
    joined = salted_join(conversions, first_visits, "user_id", "left", by="conv_id")
    return joined.withColumn("has_journey", has_journey).drop("first_visit")


def prefilter_buyer_sessions(
    sessions: DataFrame, conversions: DataFrame, *columns: str
) -> DataFrame:
    """Prefilter sessions to users with a conversion, selecting the ids, event times and given columns.

    The result may include false positives. It is checkpointed so that multi-pass operations don't
    rescan all sessions on every pass.
    """
    prefiltered = prefilter_by_keys(sessions, conversions.select("user_id"))
    return checkpoint(
        prefiltered.select(
            "session_id", "user_id", *EVENT_TIME_COLUMNS[SESSIONS], *columns
        )
    )


def find_hot_join_users(sessions: DataFrame, conversions: DataFrame) -> HotPairs:
    """Find users whose session-conversion join produces too many rows for one task."""
    return HotPairs.find(sessions, conversions, "user_id")


def touches(
    sessions: DataFrame, conversions: DataFrame, busy: HotPairs | None = None
) -> DataFrame:
    """Return one row per touch, with all session and conversion columns."""
    busy = busy or find_hot_join_users(sessions, conversions)
    pairs = busy.join(
        parse_session_times(sessions),
        parse_conversion_times(conversions),
        "session_id",
        "conv_id",
    )
    return pairs.where("session_datetime <= conv_datetime")


def group_journey_touches(
    sessions: DataFrame,
    conversions: DataFrame,
    *columns: str,
    busy: HotPairs | None = None,
) -> OrderedGroups:
    """Group touches into ordered journeys, selecting the journey key, the sort columns and the given columns."""
    busy = busy or find_hot_join_users(sessions, conversions)
    output_columns = list(dict.fromkeys([*JOURNEY_KEY, *JOURNEY_ORDER, *columns]))
    (sessions, hot_sessions), (conversions, hot_conversions) = map(
        busy.left.split, (sessions, conversions)
    )
    regular = touches(sessions, conversions, HotPairs.none("user_id")).select(
        *output_columns
    )
    oversized = (
        touches(hot_sessions, hot_conversions, busy).select(*output_columns)
        if busy.left
        else None
    )
    return OrderedGroups.from_parts(JOURNEY_KEY, JOURNEY_ORDER, regular, oversized)


def build_journeys(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return every touch with its cost, hours to conversion and position in the journey."""
    journeys = group_journey_touches(
        sessions, conversions, *SESSIONS.columns, *CONVERSIONS.columns, "conv_datetime"
    )
    return (
        with_cost(journeys.measure(position=running_sum("1")).rows(), costs)
        .withColumn("time_to_conv", hours_between("session_datetime", "conv_datetime"))
        .select(*JOURNEY_COLUMNS)
    )


def channel_touches(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return one row per journey and channel, with the channel's `touches` and the journey's `length`.

    `first_touch` and `last_touch` are the sort keys of the channel's earliest and latest touches.
    """
    sort_key = struct(*JOURNEY_ORDER)
    return (
        touches(sessions, conversions)
        .groupBy(*JOURNEY_KEY, "channel_name")
        .agg(
            count("*").alias("touches"),
            F.min(sort_key).alias("first_touch"),
            F.max(sort_key).alias("last_touch"),
            F.max("conv_datetime").alias("conv_datetime"),
            F.max("revenue").alias("revenue"),
        )
        .withColumn("length", expr(f"sum(touches) {OVER_JOURNEY}"))
    )


def channel_sets(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Aggregate `journeys` and `revenue` by each journey's sorted set of `channels`.

    A channel is in a journey if the user's first visit through it is at or before the conversion, so
    only first visits are joined and the join size does not grow with journey length.
    """
    first_visits = (
        parse_session_times(sessions)
        .groupBy("user_id", "channel_name")
        .agg(F.min("session_datetime").alias("first_visit"))
    )
    hot_users = HotKeys.find(conversions, "user_id")
    return (
        salted_join(
            parse_conversion_times(conversions),
            first_visits,
            "user_id",
            by="conv_id",
            hot=hot_users,
        )
        .where("first_visit <= conv_datetime")
        .groupBy(*JOURNEY_KEY, "revenue")
        .agg(expr("sort_array(collect_list(channel_name)) AS channels"))
        .groupBy("channels")
        .agg(count("*").alias("journeys"), F.sum("revenue").alias("revenue"))
    )
