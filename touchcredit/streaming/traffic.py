"""Streaming jobs that ingest sessions and aggregate spend and traffic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from touchcredit.operators.feeds import (
    ValidationLevel,
    filter_valid_deliveries,
    null_columns,
    restore_quarantined,
)
from touchcredit.operators.journeys import parse_session_times
from touchcredit.plans.merges import merge_feeds, quarantine
from touchcredit.sources.scratch import scratch_tables
from touchcredit.sources.store import Commit
from touchcredit.streaming.base import StreamJob
from touchcredit.streaming.totals import Totals, read_before_and_after, spend_entries
from touchcredit.tables import (
    COST_FEED,
    COSTS,
    QUARANTINE,
    SESSION_FEED,
    SESSIONS,
    Table,
)

CLEAN_DELIVERIES = Table(
    "clean_session_deliveries",
    {**SESSION_FEED.types, "session_datetime": "timestamp_ntz"},
    key=("delivery_id",),
)
SPEND_TOTALS = Totals(
    "channel_spend",
    {"channel_name": "string", "date": "string"},
    ["priced_sessions"],
    ["cost"],
)

HOUR_KEY = {"hour_start": "timestamp_ntz", "channel_name": "string"}
ENGAGEMENT_COUNT_COLUMNS = {
    "impressions": "impression_interaction",
    "holders": "holder_engagement",
    "closers": "closer_engagement",
}
HOURLY_TOTALS = Totals(
    "hourly_traffic", HOUR_KEY, counts=list(ENGAGEMENT_COUNT_COLUMNS)
)
COUNTED_SESSIONS = Table(
    "counted_sessions",
    {
        "session_id": "string",
        "arrival": "struct<arrived_at: timestamp_ntz, delivery_id: bigint>",
        **HOUR_KEY,
        **dict.fromkeys(["sessions", *ENGAGEMENT_COUNT_COLUMNS], "int"),
    },
    key=("session_id",),
    lookups=("session_id",),
)


class SessionIngest(StreamJob):
    """Writes each session delivery exactly once, to either the clean table or the quarantine table.

    Deliveries are deduplicated against the stored tables, so no watermark limits how late a duplicate may
    arrive. Duplicates keep their original `arrived_at`, which lets a batch skip files of earlier arrivals.
    """

    name = "session_ingest"
    logs = (SESSION_FEED,)

    def prepare(self, commit: Commit) -> None:
        commit.create(CLEAN_DELIVERIES, QUARANTINE)

    def apply(self, commit: Commit, deliveries: Mapping[Table, DataFrame]) -> None:
        quarantine(commit, deliveries, ValidationLevel.VALID_TIME)
        clean_df = parse_session_times(
            filter_valid_deliveries(deliveries[SESSION_FEED], SESSION_FEED).distinct()
        )
        min_arrival = (
            deliveries[SESSION_FEED]
            .selectExpr("CAST(min(arrived_at) AS STRING)")
            .first()[0]
        )
        stored_df = commit.read(CLEAN_DELIVERIES).where(
            col("arrived_at") >= lit(min_arrival).cast("timestamp_ntz")
        )
        commit.append(
            CLEAN_DELIVERIES, clean_df.join(stored_df, "delivery_id", "left_anti")
        )

    def result(self) -> DataFrame:
        snapshot = self.store.snapshot()
        clean_df = snapshot.read(CLEAN_DELIVERIES).withColumn("outcome", lit("clean"))
        invalid_df = restore_quarantined(
            snapshot.read(QUARANTINE), SESSION_FEED
        ).withColumnRenamed("reason", "outcome")
        return (
            clean_df.unionByName(invalid_df, allowMissingColumns=True)
            .withColumn("null_columns", null_columns(SESSION_FEED))
            .select(
                "delivery_id",
                "session_id",
                "channel_name",
                "outcome",
                "null_columns",
                "session_datetime",
            )
        )


class ChannelSpend(StreamJob):
    """Aggregates spend per channel and day from sessions and costs that arrive in any order.

    A cost is stored but not counted until its session arrives. A correction retracts the previous
    version's contribution.
    """

    name = "channel_spend"
    logs = (SESSION_FEED, COST_FEED)
    looks_up = (SESSIONS, COSTS)

    def prepare(self, commit: Commit) -> None:
        commit.create(SESSIONS, COSTS)
        SPEND_TOTALS.adjust(commit, [spend_entries(commit)])

    def apply(self, commit: Commit, deliveries: Mapping[Table, DataFrame]) -> None:
        upserted = merge_feeds(commit, deliveries)
        with scratch_tables(commit.spark) as materialize:
            before, after = read_before_and_after(commit, upserted, materialize)
            SPEND_TOTALS.adjust(commit, [spend_entries(after)], [spend_entries(before)])

    def result(self) -> DataFrame:
        return SPEND_TOTALS.read(self.store.snapshot())


class HourlyTraffic(StreamJob):
    """Counts sessions and engagement per channel and hour, using each session's earliest on-time delivery.

    Late, future-dated and invalid deliveries are quarantined. Hours still in progress are stored like
    any other, without waiting for a window to close.
    """

    name = "hourly_traffic"
    logs = (SESSION_FEED,)

    def prepare(self, commit: Commit) -> None:
        commit.create(COUNTED_SESSIONS, HOURLY_TOTALS.table)

    def apply(self, commit: Commit, deliveries: Mapping[Table, DataFrame]) -> None:
        quarantine(commit, deliveries, ValidationLevel.ON_TIME)
        on_time_df = filter_valid_deliveries(
            deliveries[SESSION_FEED], SESSION_FEED, ValidationLevel.ON_TIME
        )
        stored_df = commit.read(
            COUNTED_SESSIONS, among=deliveries[SESSION_FEED].select("session_id")
        )
        updates_df = (
            _get_first_arrivals(on_time_df)
            .join(
                stored_df.selectExpr("session_id", "arrival AS counted_arrival"),
                "session_id",
                "left",
            )
            .where("counted_arrival IS NULL OR arrival < counted_arrival")
        )
        upserted_df = commit.upsert(COUNTED_SESSIONS, updates_df)
        replaced_df = commit.before.read(
            COUNTED_SESSIONS, among=upserted_df.select("session_id")
        )
        HOURLY_TOTALS.adjust(commit, [upserted_df], [replaced_df])

    def result(self) -> DataFrame:
        return HOURLY_TOTALS.read(self.store.snapshot())


def _get_first_arrivals(on_time_df: DataFrame) -> DataFrame:
    session_struct = struct(
        struct("arrived_at", "delivery_id").alias("arrival"),
        expr(
            "CAST(concat(event_date, ' ', left(event_time, 2), ':00:00') AS TIMESTAMP_NTZ) AS hour_start"
        ),
        "channel_name",
        lit(1).alias("sessions"),
        *(
            expr(f"IF({flag} <> 0, 1, 0) AS {name}")
            for name, flag in ENGAGEMENT_COUNT_COLUMNS.items()
        ),
    )
    return (
        on_time_df.groupBy("session_id")
        .agg(F.min(session_struct).alias("first"))
        .select("session_id", "first.*")
    )
