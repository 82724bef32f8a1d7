"""Validation and versioning of feed deliveries.

Deliveries can be duplicated and arrive out of order. For a given business key, a higher `delivery_id`
is the newer version, regardless of `arrived_at`.
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from touchcredit.functions.times import try_parse_timestamp
from touchcredit.operators.ordered import running_sum
from touchcredit.operators.skew import salted_join
from touchcredit.operators.timeline import find_hot_timeline_users, build_timeline
from touchcredit.sources.scratch import checkpoint
from touchcredit.tables import (
    EVENT_TIME_COLUMNS,
    FEED_TARGETS,
    SESSION_FEED,
    SESSIONS,
    Table,
)

ON_TIME_HOURS = 24


class ValidationLevel(IntEnum):
    """The checks a delivery must pass to be accepted. Each level includes the lower ones."""

    COMPLETE = 1
    VALID_TIME = 2
    ON_TIME = 3


def null_columns(feed: Table) -> Column:
    """Return an array naming the columns that the target table requires but are null in the delivery."""
    null_checks = [
        f"IF({name} IS NULL, '{name}', NULL)" for name in FEED_TARGETS[feed].required
    ]
    return expr(f"array_compact(array({', '.join(null_checks)}))")


def rejection_reason(feed: Table, level: ValidationLevel) -> Column:
    """Return why a delivery is rejected: `null_field`, `bad_time`, `future_dated`, `late`, or null if valid."""
    target = FEED_TARGETS[feed]
    reason = when(
        expr(" OR ".join(f"{name} IS NULL" for name in target.required)), "null_field"
    )
    if level < ValidationLevel.VALID_TIME or target not in EVENT_TIME_COLUMNS:
        return reason
    event_ts = try_parse_timestamp(*EVENT_TIME_COLUMNS[target])
    reason = reason.when(event_ts.isNull(), "bad_time")
    if level < ValidationLevel.ON_TIME:
        return reason
    late_cutoff = expr(f"arrived_at - INTERVAL {ON_TIME_HOURS} HOURS")
    return reason.when(event_ts > col("arrived_at"), "future_dated").when(
        event_ts < late_cutoff, "late"
    )


def filter_valid_deliveries(
    deliveries: DataFrame,
    feed: Table,
    level: ValidationLevel = ValidationLevel.COMPLETE,
) -> DataFrame:
    """Return the deliveries that pass validation, including duplicates."""
    return deliveries.where(rejection_reason(feed, level).isNull())


def build_quarantine_rows(
    deliveries: DataFrame,
    feed: Table,
    level: ValidationLevel = ValidationLevel.COMPLETE,
) -> DataFrame:
    """Return rejected deliveries as deduplicated quarantine rows, with the full record serialised as JSON."""
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return (
        deliveries.select(
            lit(feed.name).alias("feed"),
            "delivery_id",
            rejection_reason(feed, level).alias("reason"),
            to_json(struct(*feed.columns), json_options).alias("delivery"),
        )
        .where("reason IS NOT NULL")
        .distinct()
    )


def restore_quarantined(quarantine: DataFrame, feed: Table) -> DataFrame:
    """Parse a feed's quarantined deliveries back into the feed schema, keeping the rejection `reason`."""
    feed_rows = quarantine.where(col("feed") == feed.name)
    return feed_rows.withColumn("delivery", from_json("delivery", feed.schema)).select(
        "delivery.*", "reason"
    )


def get_latest_versions(deliveries: DataFrame, feed: Table) -> DataFrame:
    """Return the delivery with the highest `delivery_id` per business key, with the target table's columns."""
    target = FEED_TARGETS[feed]
    value_columns = [name for name in target.columns if name not in target.key]
    latest = deliveries.groupBy(*target.key).agg(
        F.max(struct("delivery_id", *value_columns)).alias("newest")
    )
    return latest.select(*target.key, "newest.*")


def with_previous(incoming: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Add the stored row with the same key as struct `previous`, and the change type as `change`.

    `change` is `inserted` if no stored row matches, `updated` if any value differs, and otherwise `kept`.
    """
    row_struct = f"struct({', '.join(table.columns)})"
    change_sql = f"CASE WHEN previous IS NULL THEN 'inserted' WHEN previous = {row_struct} THEN 'kept' ELSE 'updated' END"
    previous = stored.selectExpr(*table.key, f"{row_struct} AS previous")
    return incoming.join(previous, list(table.key), "left").withColumn(
        "change", expr(change_sql)
    )


def find_journeys_to_rescore(
    deliveries: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Find conversions that would have a touch added, removed or updated if the session feed were merged.

    Stored sessions and the old and new versions of changed sessions are combined into a per-user
    timeline. Running counts then give the number of events of each kind preceding each conversion.
    """
    latest_versions = get_latest_versions(
        filter_valid_deliveries(deliveries, SESSION_FEED), SESSION_FEED
    )
    changes = checkpoint(
        with_previous(latest_versions, sessions, SESSIONS).where("change <> 'kept'")
    )
    change_events = _build_change_events(changes)
    affected_users = change_events.select("user_id").distinct()
    user_sessions = salted_join(
        sessions, affected_users, "user_id", "left_semi", by="session_id"
    ).withColumn("kind", lit("stored"))
    user_conversions = salted_join(
        conversions, affected_users, "user_id", "left_semi", by="conv_id"
    )

    hot_users = find_hot_timeline_users(
        sessions.unionByName(change_events, allowMissingColumns=True), conversions
    )
    running_counts = {
        kind: running_sum(f"IF(kind = '{kind}', 1, 0)")
        for kind in ("stored", "old", "new", "altered")
    }
    return (
        build_timeline(
            user_sessions.select(*change_events.columns).unionByName(change_events),
            user_conversions,
            "kind",
            hot=hot_users,
        )
        .measure(**running_counts)
        .rows()
        .where("is_order AND old + new > 0")
        .selectExpr(
            "id AS conv_id",
            "stored AS touches_before",
            "stored - old + new AS touches_after",
            "new - altered AS added",
            "old - altered AS removed",
            "altered",
        )
    )


def _build_change_events(changes: DataFrame) -> DataFrame:
    """Explode each changed session into timeline events for its `old` and `new` versions.

    If both versions belong to the same user, also emit an `altered` event at the later of the two times.
    """
    event_columns = ["session_id", "user_id", *EVENT_TIME_COLUMNS[SESSIONS]]
    old_ts = try_parse_timestamp("previous.event_date", "previous.event_time")
    new_ts = try_parse_timestamp("event_date", "event_time")
    old_event = struct(*(f"previous.{name}" for name in event_columns))
    new_event = struct(*event_columns)
    later_event = when(old_ts > new_ts, old_event).when(old_ts <= new_ts, new_event)
    events_by_kind = create_map(
        *(lit("old"), old_event),
        *(lit("new"), new_event),
        *(lit("altered"), when(expr("previous.user_id = user_id"), later_event)),
    )
    change_events = changes.select(explode(events_by_kind).alias("kind", "place"))
    return change_events.select("kind", "place.*").where("user_id IS NOT NULL")
