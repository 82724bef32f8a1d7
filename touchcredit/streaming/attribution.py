"""Streaming jobs that update credit and the channel report per micro-batch instead of in a daily full refresh.

Both jobs aggregate the report from all sessions once, on first start. Each batch then applies only
its delta, so the job must be the sole writer to the store's tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from touchcredit.functions.metrics import credited_revenue
from touchcredit.operators.feeds import with_previous
from touchcredit.operators.journeys import (
    parse_conversion_times,
    parse_session_times,
    with_cost,
)
from touchcredit.operators.phases import PhaseModel
from touchcredit.operators.report import (
    AMOUNTS,
    CostMode,
    with_conversion,
    with_revenue,
    with_session,
)
from touchcredit.operators.skew import HotKeys, salted_join
from touchcredit.plans.credit import upsert_newer_pairs
from touchcredit.plans.merges import NEEDS_SCORING, merge_feeds
from touchcredit.sources.scratch import checkpoint, scratch_tables
from touchcredit.sources.store import Commit
from touchcredit.streaming.base import StreamJob
from touchcredit.streaming.totals import Totals, read_before_and_after, spend_entries
from touchcredit.tables import (
    CONVERSIONS,
    COSTS,
    CREDIT,
    FEED_TARGETS,
    INPUT_TABLES,
    REPORT,
    RESPONSES,
    SESSIONS,
    Table,
)

REPORT_TOTALS = Totals(
    "report_totals", dict.fromkeys(REPORT.key, "string"), amounts=AMOUNTS
)


def move_report(
    commit: Commit, added: Sequence[DataFrame], removed: Sequence[DataFrame] = ()
) -> None:
    """Apply added and removed entries to the exact running totals and write them to the report table.

    Report rows that predate the stored sessions are preserved. A date whose last session was removed is dropped.
    """
    REPORT_TOTALS.adjust(commit, added, removed)
    report = REPORT_TOTALS.read(commit).select(*REPORT.columns)
    if commit.may_have_rows(REPORT):
        untracked_df = commit.read(REPORT).join(report, list(REPORT.key), "left_anti")
        if commit.before.has(REPORT_TOTALS.table):
            untracked_df = untracked_df.join(
                REPORT_TOTALS.read(commit.before), list(REPORT.key), "left_anti"
            )
        report = report.unionByName(untracked_df)
    commit.overwrite(REPORT, report)


@dataclass
class IncrementalAttribution(StreamJob):
    """Merges the three feeds, rescores the affected journeys, and refreshes the report.

    All stored journeys are scored on first start. After every batch, the credit and report tables match a full
    run that counts each cost once. Credit rows store the report key they were aggregated under, so they can
    be retracted without looking up their sessions.
    """

    model: PhaseModel = field(default_factory=PhaseModel)

    name = "incremental_attribution"
    logs = tuple(FEED_TARGETS)
    looks_up = (*INPUT_TABLES, CREDIT)

    def prepare(self, commit: Commit) -> None:
        commit.create(*INPUT_TABLES)
        conversions = commit.read(CONVERSIONS)
        sessions = checkpoint(commit.read(SESSIONS, near=conversions))
        credit = commit.overwrite(CREDIT, self._score(sessions, conversions))
        _initialize_report(
            commit, [spend_entries(commit), with_revenue(credit, conversions)]
        )

    def apply(self, commit: Commit, deliveries: Mapping[Table, DataFrame]) -> None:
        written_by_table = merge_feeds(commit, deliveries)
        # Materialize lookup results to avoid rescanning the stored table each time they are used.
        with scratch_tables(commit.spark) as materialize:
            before, after = read_before_and_after(commit, written_by_table, materialize)
            conversions = materialize(
                affected_conversions(
                    commit, written_by_table, before[SESSIONS], materialize
                )
            )
            stale_conversions = conversions.where("is_stale")
            commit.retract(CREDIT, stale_conversions.select("conv_id"))
            sessions = materialize(
                commit.read(SESSIONS, near=stale_conversions.select("user_id"))
            )
            new_credit = with_revenue(
                commit.append(CREDIT, self._score(sessions, stale_conversions)),
                conversions,
            )

            existing_credit = with_conversion(
                materialize(
                    commit.before.read(CREDIT, near=conversions, provenance=True)
                ),
                conversions,
            )
            retracted_credit = existing_credit.withColumn(
                "ihc_revenue", credited_revenue(revenue="previous_revenue")
            )
            revalued_credit = existing_credit.where("NOT is_stale").withColumn(
                "ihc_revenue", credited_revenue()
            )
            move_report(
                commit,
                added=[spend_entries(after), new_credit, revalued_credit],
                removed=[spend_entries(before), retracted_credit],
            )

    def result(self) -> DataFrame:
        return self.store.read(REPORT)

    def _score(self, sessions: DataFrame, conversions: DataFrame) -> DataFrame:
        return (
            self.model.score(sessions, conversions)
            .with_columns(date="to_date(session_datetime)")
            .rows()
        )


def affected_conversions(
    commit: Commit,
    written_by_table: Mapping[Table, DataFrame],
    old_sessions: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the conversions affected by the written rows, with their `previous_revenue`.

    `is_stale` marks conversions that need rescoring: those that are new, have changed user or time, or occur at or
    after either version of a changed session. `old_sessions` must include all rows that the written sessions replaced.
    """

    def get_changed_rows(table: Table, replaced: DataFrame) -> DataFrame:
        return with_previous(written_by_table[table], replaced, table).where(
            "change <> 'kept'"
        )

    explode_versions_sql = (
        f"inline(array(previous, struct({', '.join(SESSIONS.columns)})))"
    )
    session_versions = parse_session_times(
        get_changed_rows(SESSIONS, old_sessions).selectExpr(explode_versions_sql)
    )
    earliest_changes = materialize(
        session_versions.groupBy("user_id").agg(
            F.min("session_datetime").alias("changed_from")
        )
    )
    affected_by_sessions = (
        parse_conversion_times(
            salted_join(
                materialize(commit.read(CONVERSIONS, near=earliest_changes)),
                earliest_changes,
                "user_id",
                by="conv_id",
            )
        )
        .where("changed_from <= conv_datetime")
        .selectExpr(*CONVERSIONS.columns, "true AS is_stale")
    )
    old_conversions = commit.before.read(
        CONVERSIONS, among=written_by_table[CONVERSIONS].select("conv_id")
    )
    changed_conversions = get_changed_rows(CONVERSIONS, old_conversions).selectExpr(
        *CONVERSIONS.columns, f"{NEEDS_SCORING} AS is_stale", "previous"
    )
    return (
        affected_by_sessions.unionByName(changed_conversions, allowMissingColumns=True)
        .groupBy(*CONVERSIONS.columns)
        .agg(
            expr("bool_or(is_stale) AS is_stale"),
            expr("coalesce(max(previous.revenue), revenue) AS previous_revenue"),
        )
    )


@dataclass
class ReportRefresh(StreamJob):
    """Upserts credit from a stream of scorer responses and refreshes the report after each batch."""

    cost_mode: CostMode = CostMode.ONCE

    name = "report_refresh"
    logs = (RESPONSES,)
    looks_up = (*INPUT_TABLES, CREDIT)

    def prepare(self, commit: Commit) -> None:
        commit.create(*INPUT_TABLES, CREDIT)
        entries = [spend_entries(commit)]
        if commit.may_have_rows(CREDIT):
            existing_credit = commit.read(CREDIT)
            entries.append(
                self._credit_entries(
                    commit,
                    existing_credit,
                    replaced=existing_credit.limit(0),
                    earlier=existing_credit.limit(0),
                )
            )
        _initialize_report(commit, entries)

    def apply(self, commit: Commit, deliveries: Mapping[Table, DataFrame]) -> None:
        new_credit = upsert_newer_pairs(commit, deliveries[RESPONSES]).select(
            *CREDIT.columns
        )
        with scratch_tables(commit.spark) as materialize:
            replaced_credit = previous_credit = new_credit.limit(0)
            if commit.before.may_have_rows(CREDIT):
                replaced_credit = materialize(
                    commit.before.read(CREDIT, among=new_credit.select(*CREDIT.key))
                )
                previous_credit = commit.before.read(
                    CREDIT, among=new_credit.select("session_id")
                )
            move_report(
                commit,
                [
                    self._credit_entries(
                        commit, new_credit, replaced_credit, previous_credit
                    )
                ],
            )

    def result(self) -> DataFrame:
        return self.store.read(REPORT)

    def _credit_entries(
        self,
        commit: Commit,
        new_credit: DataFrame,
        replaced: DataFrame,
        earlier: DataFrame,
    ) -> DataFrame:
        """Build report entries that add `new_credit` and retract the `replaced` credit rows.

        `earlier` holds all previous credit for the same sessions. It is only used for row counts and is never re-added.
        """
        changes = new_credit.selectExpr("*", "false AS is_removed").union(
            replaced.selectExpr("*", "true AS is_removed")
        )
        changes_with_revenue = with_revenue(
            changes,
            commit.read(CONVERSIONS, near=new_credit),
            HotKeys.find(new_credit, "conv_id"),
        )
        entries = changes_with_revenue.selectExpr(
            *CREDIT.key, "ihc", "ihc_revenue", "is_removed", "0 AS charges"
        )
        if CostMode(self.cost_mode) is CostMode.PER_CREDIT:
            default_columns = {
                "ihc": lit(0.0),
                "ihc_revenue": lit(0.0),
                "is_removed": lit(False),
            }
            additional_charges = _compute_additional_charges(
                changes, earlier
            ).withColumns(default_columns)
            entries = entries.unionByName(additional_charges, allowMissingColumns=True)
        sessions = with_cost(
            *(
                commit.read(table, among=new_credit.select("session_id"))
                for table in (SESSIONS, COSTS)
            )
        )
        cost_sql = "IF(charges = 0, 0, coalesce(cost, 0) * charges) AS cost"
        return with_session(
            entries, sessions, hot=HotKeys.find(new_credit, "session_id")
        ).selectExpr(
            "channel_name",
            "event_date AS date",
            cost_sql,
            "ihc",
            "ihc_revenue",
            "is_removed",
        )


def _compute_additional_charges(changes: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return sessions whose cost is counted more times after the credit changes, with the increase in `charges`."""
    count_deltas = changes.selectExpr(
        "session_id", "0 AS had", "IF(is_removed, -1, 1) AS gained"
    )
    counts = count_deltas.union(
        earlier.selectExpr("session_id", "1 AS had", "0 AS gained")
    ).groupBy("session_id")
    return counts.agg(
        expr("greatest(sum(had + gained), 1) - greatest(sum(had), 1) AS charges")
    ).where("charges <> 0")


def _initialize_report(commit: Commit, entries: Sequence[DataFrame]) -> None:
    if commit.has(REPORT_TOTALS.table):
        raise RuntimeError(
            f"another streaming job already keeps the report of the store at {commit.root}"
        )
    move_report(commit, entries)
