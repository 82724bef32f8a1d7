"""Merge feeds of new, late-arriving and corrected rows into the stored input tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from touchcredit.operators.feeds import (
    ValidationLevel,
    filter_valid_deliveries,
    get_latest_versions,
    build_quarantine_rows,
    with_previous,
)
from touchcredit.operators.journeys import with_cost
from touchcredit.operators.report import sum_by_channel_and_date
from touchcredit.session import run_concurrently
from touchcredit.sources.store import Commit, Store
from touchcredit.tables import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    FEED_TARGETS,
    QUARANTINE,
    SESSION_FEED,
    SESSIONS,
    Table,
)

# A revenue-only correction does not affect a conversion's journey or credit.
NEEDS_SCORING = """previous IS NULL
    OR previous.user_id <> user_id OR previous.conv_date <> conv_date OR previous.conv_time <> conv_time"""


def quarantine(
    commit: Commit, deliveries: Mapping[Table, DataFrame], level: ValidationLevel
) -> None:
    """Quarantine each delivery that fails validation once, along with the failure reason."""
    invalid_dfs = [
        build_quarantine_rows(df, feed, level) for feed, df in deliveries.items()
    ]
    commit.insert_new(QUARANTINE, reduce(DataFrame.unionByName, invalid_dfs))


def merge_feeds(
    commit: Commit,
    deliveries: Mapping[Table, DataFrame],
    level: ValidationLevel = ValidationLevel.COMPLETE,
) -> dict[Table, DataFrame]:
    """Upsert the latest valid records from each feed and return the written rows by target table.

    Stored rows are versioned by `delivery_id`, so stale or duplicate deliveries have no effect,
    even if they arrive in a later run.
    """

    def merge_feed(feed: Table) -> tuple[Table, DataFrame]:
        versions = get_latest_versions(
            filter_valid_deliveries(deliveries[feed], feed, level), feed
        )
        return FEED_TARGETS[feed], commit.upsert_newer(
            FEED_TARGETS[feed], versions, version="delivery_id"
        )

    merge_tasks = [partial(merge_feed, feed) for feed in deliveries]
    _, *upserted = run_concurrently(
        commit.spark, partial(quarantine, commit, deliveries, level), *merge_tasks
    )
    return dict(upserted)


def merge_sessions(store: Store, deliveries: DataFrame) -> DataFrame:
    """Merge the session feed and return all sessions marked `inserted`, `updated` or `kept`."""
    with store.commit() as commit:
        commit.create(SESSIONS)
        previous_sessions = commit.read(SESSIONS)
        upserted = merge_feeds(commit, {SESSION_FEED: deliveries})[SESSIONS]
    changes = with_previous(upserted, previous_sessions, SESSIONS).select(
        "session_id", "change"
    )
    return (
        commit.read(SESSIONS)
        .join(changes, "session_id", "left")
        .fillna({"change": "kept"})
    )


def merge_conversions(store: Store, deliveries: DataFrame) -> DataFrame:
    """Merge the conversion feed and return all conversions with change-tracking columns."""
    with store.commit() as commit:
        commit.create(CONVERSIONS)
        previous_conversions = commit.read(CONVERSIONS)
        merge_feeds(commit, {CONVERSION_FEED: deliveries})
    version_counts = (
        filter_valid_deliveries(deliveries, CONVERSION_FEED)
        .groupBy("conv_id")
        .agg(count_distinct("delivery_id").alias("versions"))
    )
    return (
        with_previous(commit.read(CONVERSIONS), previous_conversions, CONVERSIONS)
        .join(version_counts, "conv_id", "left")
        .selectExpr(
            *CONVERSIONS.columns,
            "coalesce(versions, 0) AS versions",
            "previous.revenue AS previous_revenue",
            f"{NEEDS_SCORING} AS needs_scoring",
        )
    )


def restate_costs(store: Store, deliveries: DataFrame) -> DataFrame:
    """Merge the cost feed and return the previous and restated spend for each affected channel and date.

    Costs for unknown sessions are also stored and are included once the session arrives.
    """
    with store.commit() as commit:
        commit.create(SESSIONS, COSTS)
        previous_costs = commit.read(COSTS)
        upserted = merge_feeds(commit, {COST_FEED: deliveries})[COSTS]
    sessions = (
        with_cost(commit.read(SESSIONS), previous_costs)
        .join(
            upserted.selectExpr("session_id", "coalesce(cost, 0) AS restated"),
            "session_id",
            "left",
        )
        .selectExpr(
            "*",
            "coalesce(cost, 0) AS cost_before",
            "coalesce(restated, cost, 0) AS cost_after",
        )
        .withColumn("changed_sessions", expr("IF(cost_before = cost_after, 0, 1)"))
    )
    daily_totals = sum_by_channel_and_date(
        sessions, "changed_sessions", "cost_before", "cost_after"
    )
    return daily_totals.where("changed_sessions > 0")
