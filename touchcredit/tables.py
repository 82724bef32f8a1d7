"""Schemas, keys and NOT NULL constraints for the stored tables and raw logs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

ENGAGEMENT_FLAGS = ("holder_engagement", "closer_engagement", "impression_interaction")


class SchemaError(ValueError):
    """Raised when an input is missing a required table or column."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a `SchemaError` that names every required column missing from `source`."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise SchemaError(f"{source} lacks required column(s): {', '.join(missing)}")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and SQL types as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns with their SQL types. Columns not listed as `nullable` are NOT NULL.

    `provenance` columns hold a stored row's lineage, such as its delivery ID. They are optional
    on write and omitted on read unless requested. `lookups` are the columns that jobs use for
    point lookups, so large stored tables are partitioned by them.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    provenance: Mapping[str, str] = field(default_factory=dict)
    lookups: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.nullable]

    @property
    def schema(self) -> str:
        return to_ddl(self.types)


SESSIONS = Table(
    "session_sources",
    {
        "session_id": "string",
        "user_id": "string",
        "event_date": "string",
        "event_time": "string",
        "channel_name": "string",
        **dict.fromkeys(ENGAGEMENT_FLAGS, "int"),
    },
    key=("session_id",),
    provenance={"delivery_id": "bigint"},
    lookups=("session_id", "user_id"),
)
CONVERSIONS = Table(
    "conversions",
    {
        "conv_id": "string",
        "user_id": "string",
        "conv_date": "string",
        "conv_time": "string",
        "revenue": "double",
    },
    key=("conv_id",),
    provenance={"delivery_id": "bigint"},
    lookups=("conv_id", "user_id"),
)
COSTS = Table(
    "session_costs",
    {"session_id": "string", "cost": "double"},
    key=("session_id",),
    nullable=("cost",),
    provenance={"delivery_id": "bigint"},
    lookups=("session_id",),
)
CREDIT = Table(
    "attribution_customer_journey",
    {"conv_id": "string", "session_id": "string", "ihc": "double"},
    key=("conv_id", "session_id"),
    provenance={
        # The scorer response element that produced this row.
        "response_id": "bigint",
        "position": "int",
        # The report row the built-in model assigned this credit to, and the revenue a run attributed to that row.
        "channel_name": "string",
        "date": "string",
        "ihc_revenue": "double",
    },
    lookups=("conv_id", "session_id"),
)
REPORT = Table(
    "channel_reporting",
    {
        "channel_name": "string",
        "date": "string",
        "cost": "double",
        "ihc": "double",
        "ihc_revenue": "double",
    },
    key=("channel_name", "date"),
)
REPORT_SORT_COLUMNS = ("date", "channel_name")

INPUT_TABLES = (SESSIONS, CONVERSIONS, COSTS)
STORED_TABLES = (*INPUT_TABLES, CREDIT, REPORT)

# The (date, time) columns of each table that has an event time.
EVENT_TIME_COLUMNS = {
    SESSIONS: ("event_date", "event_time"),
    CONVERSIONS: ("conv_date", "conv_time"),
}

RESPONSES = Table(
    "scorer_responses",
    {
        "response_id": "bigint",
        "batch_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    key=("response_id",),
    nullable=("body",),
)


def _build_feed_table(target: Table, name: str) -> Table:
    envelope_types = {"delivery_id": "bigint", "arrived_at": "timestamp_ntz"}
    return Table(
        name, {**envelope_types, **target.types}, ("delivery_id",), tuple(target.types)
    )


SESSION_FEED = _build_feed_table(SESSIONS, "session_feed")
CONVERSION_FEED = _build_feed_table(CONVERSIONS, "conversion_feed")
COST_FEED = _build_feed_table(COSTS, "cost_feed")

# Each feed carries unvalidated inserts and updates for one stored table, with at-least-once delivery.
FEED_TARGETS = {SESSION_FEED: SESSIONS, CONVERSION_FEED: CONVERSIONS, COST_FEED: COSTS}

QUARANTINE = Table(
    "quarantined_deliveries",
    {
        "feed": "string",
        "delivery_id": "bigint",
        "reason": "string",
        "delivery": "string",
    },
    key=("feed", "delivery_id"),
    lookups=("delivery_id",),
)
REJECTED_RESPONSES = Table(
    "rejected_responses",
    {
        "response_id": "bigint",
        "batch_id": "bigint",
        "reason": "string",
        "body": "string",
    },
    key=("response_id",),
    nullable=("body",),
)
FAILED_BATCHES = Table(
    "failed_batches",
    {
        "batch_id": "bigint",
        "records": "int",
        "attempts": "int",
        "outcome": "string",
        "http_status": "int",
        "error": "string",
        "body": "string",
    },
    key=("batch_id",),
    nullable=("http_status", "body"),
)
REJECTED_CREDIT = Table(
    "refused_credit",
    {"response_id": "bigint", "position": "int", **CREDIT.types, "reason": "string"},
    key=("response_id", "position"),
)
