"""Enforce a retention period by deleting inactive users and their related records from a store."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from touchcredit.functions.times import parse_date, try_parse_date
from touchcredit.operators.skew import HotKeys, salted_join
from touchcredit.sources.archive import RESPONSES_FOLDER
from touchcredit.sources.files import FileSystem
from touchcredit.sources.scratch import checkpoint, scratch_tables
from touchcredit.sources.store import Commit, Snapshot, Store
from touchcredit.tables import (
    EVENT_TIME_COLUMNS,
    CONVERSIONS,
    COSTS,
    CREDIT,
    SESSIONS,
    Table,
)

log = logging.getLogger(__name__)

# Tables subject to retention, each mapped to the column summed over its remaining rows.
AMOUNTS = {SESSIONS: None, CONVERSIONS: "revenue", COSTS: "cost", CREDIT: "ihc"}


def find_inactive_users(tables: Snapshot, cutoff: str) -> DataFrame:
    """Return each `user_id` with no session or order on a valid date on or after `cutoff`, ignoring time of day."""
    cutoff_date = parse_date(cutoff)
    activity_dates = (
        tables.read(table).select("user_id", try_parse_date(date_col).alias("day"))
        for table, (date_col, _) in EVENT_TIME_COLUMNS.items()
    )
    last_seen = (
        DataFrame.union(*activity_dates)
        .groupBy("user_id")
        .agg(F.max("day").alias("day"))
    )
    return last_seen.where(isnull("day") | (col("day") < lit(cutoff_date))).select(
        "user_id"
    )


def erase_inactive_users(store: Store, cutoff: str) -> DataFrame:
    """Delete the sessions and orders of users inactive since `cutoff`, cascading to costs and credit.

    This is a hard delete: all four tables are rewritten, so their files contain no version of a deleted row.
    The tables change in one atomic commit, so an interrupted run has no effect and can be retried. Nothing is
    written if there are no inactive users. The store's owner is responsible for expiring the folders that
    previously held the rows; see `folders_to_expire`.

    Returns each table's `table_name`, `rows_deleted`, `rows_kept` and the `amount_kept` of revenue, cost or credit.
    """
    parse_date(cutoff)
    # Deleted ids are also personal data, so use scratch tables, which are dropped after the run, not checkpoints.
    with store.commit() as commit, scratch_tables(store.spark) as materialize:
        commit.create(*AMOUNTS)
        inactive_users = materialize(find_inactive_users(commit, cutoff))
        if not inactive_users.isEmpty():
            deleted_ids = {}
            for table in (SESSIONS, CONVERSIONS):
                df, (key,) = commit.read(table, provenance=True), table.key
                hot_keys = HotKeys.find(df, "user_id")
                rows_to_delete = salted_join(
                    df, inactive_users, "user_id", "left_semi", by=key, hot=hot_keys
                )
                deleted_ids[table] = materialize(rows_to_delete.select(key))
                commit.rewrite(
                    table,
                    salted_join(
                        df, inactive_users, "user_id", "left_anti", by=key, hot=hot_keys
                    ),
                )
            _erase_references(commit, deleted_ids[SESSIONS], deleted_ids[CONVERSIONS])
    if stale_dirs := folders_to_expire(store):
        log.warning(
            "%d folders outside the tables may still hold deleted rows until they are expired",
            len(stale_dirs),
        )
    return checkpoint(
        reduce(
            DataFrame.union, (_summarize_deletions(commit, table) for table in AMOUNTS)
        )
    )


def folders_to_expire(store: Store) -> list[str]:
    """List the folders that may still contain deleted rows: old snapshots and scorer response archives.

    No table depends on them. However, an unfinished scoring run resends all requests if its archive is removed.
    """
    archive_root = f"{store.root}/{RESPONSES_FOLDER}"
    archive_names = FileSystem(store.spark, archive_root).names(archive_root)
    return [
        *store.unused_folders(),
        *(f"{archive_root}/{name}" for name in archive_names),
    ]


def _erase_references(
    commit: Commit, sessions: DataFrame, conversions: DataFrame
) -> None:
    commit.rewrite(
        COSTS,
        commit.read(COSTS, provenance=True).join(sessions, "session_id", "left_anti"),
    )
    credit = stored = commit.read(CREDIT, provenance=True)
    for deleted, join_key, salt_col in (
        (conversions, "conv_id", "session_id"),
        (sessions, "session_id", "conv_id"),
    ):
        credit = salted_join(
            credit,
            deleted,
            join_key,
            "left_anti",
            by=salt_col,
            hot=HotKeys.find(stored, join_key),
        )
    commit.rewrite(CREDIT, credit)


def _summarize_deletions(commit: Commit, table: Table) -> DataFrame:
    previous_count = (
        commit.before.read(table).count() if commit.before.has(table) else 0
    )
    amount_expr = f"coalesce(sum({AMOUNTS[table]}), 0)" if AMOUNTS[table] else "NULL"
    return commit.read(table).selectExpr(
        f"'{table.name}' AS table_name",
        f"{previous_count} - count(*) AS rows_deleted",
        "count(*) AS rows_kept",
        f"CAST({amount_expr} AS DOUBLE) AS amount_kept",
    )
