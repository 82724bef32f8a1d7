"""Streaming jobs that track open (unconverted) journeys and the sessions leading up to each conversion."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from touchcredit.functions.times import hours_between, try_parse_timestamp
from touchcredit.operators.feeds import ValidationLevel, filter_valid_deliveries
from touchcredit.operators.journeys import parse_session_times, with_last_order
from touchcredit.operators.skew import HotPairs
from touchcredit.plans.merges import merge_feeds
from touchcredit.session import run_concurrently
from touchcredit.sources.store import Commit, Snapshot
from touchcredit.streaming.base import StreamJob
from touchcredit.tables import (
    EVENT_TIME_COLUMNS,
    CONVERSION_FEED,
    CONVERSIONS,
    FEED_TARGETS,
    SESSION_FEED,
    SESSIONS,
    Table,
)

OPEN_JOURNEYS = Table(
    "open_journeys",
    {
        "user_id": "string",
        "open_sessions": "bigint",
        "first_channel": "string",
        "last_channel": "string",
        "last_seen": "timestamp_ntz",
        "closer_seen": "boolean",
    },
    key=("user_id",),
)
RECENT_TOUCHES = Table(
    "recent_touches",
    {
        "conversion_delivery_id": "bigint",
        "session_delivery_id": "bigint",
        "conv_id": "string",
        "session_id": "string",
        "channel_name": "string",
        "time_to_conv": "double",
    },
    key=("conversion_delivery_id", "session_delivery_id"),
)


def _on_time_table(name: str, delivery_id_column: str, *columns: str) -> Table:
    types = {
        delivery_id_column: "bigint",
        **dict.fromkeys(["user_id", *columns], "string"),
        "day": "date",
    }
    return Table(
        name,
        types | {f"{name}_at": "timestamp_ntz"},
        key=(delivery_id_column, "day"),
        lookups=("day",),
    )


ON_TIME_SESSIONS = _on_time_table(
    "visited", "session_delivery_id", "session_id", "channel_name"
)
ON_TIME_CONVERSIONS = _on_time_table("ordered", "conversion_delivery_id", "conv_id")


def open_journeys(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Aggregate the sessions since each user's latest conversion, if any, into one row per user."""
    return (
        parse_session_times(with_last_order(sessions, conversions))
        .where("last_order IS NULL OR last_order < session_datetime")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS open_sessions"),
            expr(
                "min_by(channel_name, struct(session_datetime, session_id)) AS first_channel"
            ),
            expr(
                "max_by(channel_name, struct(session_datetime, session_id)) AS last_channel"
            ),
            expr("max(session_datetime) AS last_seen"),
            expr("bool_or(closer_engagement <> 0) AS closer_seen"),
        )
    )


class OpenJourneys(StreamJob):
    """Incrementally maintains the audience of users with an open journey.

    An updated conversion can reopen sessions and an updated session can move to another user, so journeys
    are recomputed for the users in both the old and new versions of every changed row.
    """

    name = "open_journeys"
    logs = (SESSION_FEED, CONVERSION_FEED)
    looks_up = (SESSIONS, CONVERSIONS)

    def prepare(self, commit: Commit) -> None:
        commit.create(SESSIONS, CONVERSIONS)
        commit.overwrite(
            OPEN_JOURNEYS,
            open_journeys(commit.read(SESSIONS), commit.read(CONVERSIONS)),
        )

    def apply(self, commit: Commit, deliveries: Mapping[Table, DataFrame]) -> None:
        row_versions = []
        for table, written_df in merge_feeds(
            commit, deliveries, ValidationLevel.VALID_TIME
        ).items():
            row_versions += [
                written_df,
                commit.before.read(table, among=written_df.select(*table.key)),
            ]
        affected_users = commit.retract(
            OPEN_JOURNEYS,
            reduce(DataFrame.union, [df.select("user_id") for df in row_versions]),
        )
        sessions, conversions = (
            commit.read(table, among=affected_users)
            for table in (SESSIONS, CONVERSIONS)
        )
        commit.append(OPEN_JOURNEYS, open_journeys(sessions, conversions))

    def result(self) -> DataFrame:
        return self.store.read(OPEN_JOURNEYS)


@dataclass
class RecentTouches(StreamJob):
    """Joins each conversion to the user's sessions in the lookback window, regardless of which arrives first.

    Only on-time deliveries are included. They are stored by event date, and each batch is joined to the
    other table's dates within the window, so files may arrive in any order and at any time.
    """

    lookback_hours: int = 24

    name = "recent_touches"
    logs = (SESSION_FEED, CONVERSION_FEED)

    def prepare(self, commit: Commit) -> None:
        commit.create(ON_TIME_SESSIONS, ON_TIME_CONVERSIONS, RECENT_TOUCHES)

    def apply(self, commit: Commit, deliveries: Mapping[Table, DataFrame]) -> None:
        def insert_on_time(feed: Table, table: Table) -> DataFrame:
            event_time = try_parse_timestamp(*EVENT_TIME_COLUMNS[FEED_TARGETS[feed]])
            on_time_df = filter_valid_deliveries(
                deliveries[feed], feed, ValidationLevel.ON_TIME
            ).withColumnRenamed("delivery_id", table.key[0])
            timestamped_df = on_time_df.withColumns(
                {f"{table.name}_at": event_time, "day": event_time.cast("date")}
            )
            return commit.insert_new(
                table, timestamped_df.select(*table.columns).distinct()
            )

        new_sessions, new_conversions = run_concurrently(
            commit.spark,
            partial(insert_on_time, SESSION_FEED, ON_TIME_SESSIONS),
            partial(insert_on_time, CONVERSION_FEED, ON_TIME_CONVERSIONS),
        )
        new_conversion_pairs = self._pairs(
            self._around(commit, ON_TIME_SESSIONS, new_conversions, -self._days),
            new_conversions,
        )
        existing_conversion_pairs = self._pairs(
            new_sessions,
            self._around(commit.before, ON_TIME_CONVERSIONS, new_sessions, self._days),
        )
        commit.append(
            RECENT_TOUCHES, new_conversion_pairs.union(existing_conversion_pairs)
        )

    def result(self) -> DataFrame:
        return self.store.read(RECENT_TOUCHES)

    @property
    def _days(self) -> int:
        return math.ceil(self.lookback_hours / 24)

    def _pairs(self, sessions: DataFrame, conversions: DataFrame) -> DataFrame:
        conversions = _explode_days(conversions, -self._days)
        hot_pairs = HotPairs.find(sessions, conversions, "user_id", "day")
        return (
            hot_pairs.join(
                sessions,
                conversions,
                ON_TIME_SESSIONS.key[0],
                ON_TIME_CONVERSIONS.key[0],
            )
            .where(
                f"visited_at BETWEEN ordered_at - INTERVAL {self.lookback_hours} HOURS AND ordered_at"
            )
            .withColumn("time_to_conv", hours_between("visited_at", "ordered_at"))
            .select(*RECENT_TOUCHES.columns)
        )

    @staticmethod
    def _around(
        snapshot: Snapshot, table: Table, batch_df: DataFrame, offset_days: int
    ) -> DataFrame:
        """Read the table's rows for each date from `day` to `day + offset_days`, for every `day` in the batch."""
        days_df = _explode_days(batch_df.select("day"), offset_days).distinct()
        return snapshot.read(table, near=days_df).where(
            col("day").isin([day for (day,) in days_df.collect()])
        )


def _explode_days(df: DataFrame, offset_days: int) -> DataFrame:
    """Explode each row into one row per date from `day` to `day + offset_days` inclusive. The offset may be negative."""
    return df.withColumn(
        "day",
        expr(
            f"explode(transform(sequence(0, {offset_days}), days -> date_add(day, days)))"
        ),
    )
