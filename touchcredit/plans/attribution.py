"""Attribution jobs: compute credit from stored sessions and orders, update the report and export it as CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from touchcredit.functions.times import DateRange
from touchcredit.operators.journeys import touches
from touchcredit.operators.phases import PhaseModel
from touchcredit.operators.report import (
    CostMode,
    channel_report,
    add_credit_to_report,
    spend_report,
)
from touchcredit.operators.scorers import ScoringService
from touchcredit.operators.skew import salted_join
from touchcredit.plans.reporting import export_report, update_report
from touchcredit.plans.scoring import (
    start_scoring_run,
    rewrite_credit,
    score_journeys,
    store_answers,
    store_failed_batches,
)
from touchcredit.session import run_concurrently
from touchcredit.sources.scratch import checkpoint
from touchcredit.sources.store import Commit, Store
from touchcredit.tables import CONVERSIONS, CREDIT, INPUT_TABLES, REPORT, SESSIONS


def run_attribution(
    store: Store,
    scorer: PhaseModel | ScoringService,
    output_path: str,
    start_date: str | None = None,
    end_date: str | None = None,
    cost_mode: CostMode = CostMode.ONCE,
) -> DataFrame:
    """Score conversions in the date range, write the credit and report in one commit, and export the report.

    The range applies only if both bounds are given, and invalid bounds are rejected before anything is
    written. The report always covers all sessions. Returns the exported rows.
    """
    date_range = DateRange(start_date, end_date)
    with store.commit() as commit:
        commit.create(*INPUT_TABLES)
        all_conversions = commit.read(CONVERSIONS)
        conversions = date_range.select(all_conversions)
        score = partial(
            score_conversions,
            commit,
            conversions,
            scorer,
            everything=conversions is all_conversions,
        )
        if isinstance(scorer, PhaseModel) and cost_mode == CostMode.ONCE:
            written_credit, base_report = run_concurrently(
                store.spark,
                score,
                lambda: checkpoint(_build_report_excluding(commit, conversions)),
            )
            commit.upsert(
                REPORT,
                add_credit_to_report(
                    base_report, written_credit.where("ihc_revenue IS NOT NULL")
                ),
            )
        else:
            score()
            update_report(commit, cost_mode)
    return export_report(store, output_path)


def _build_report_excluding(commit: Commit, rescored: DataFrame) -> DataFrame:
    """Build the report from all spend and existing credit, excluding credit for the `rescored` conversions."""
    sessions, conversions, costs = map(commit.read, INPUT_TABLES)
    if not commit.before.may_have_rows(CREDIT):
        return spend_report(sessions, costs)
    retained_credit = salted_join(
        commit.before.read(CREDIT),
        rescored.select("conv_id"),
        "conv_id",
        "left_anti",
        by="session_id",
    )
    return channel_report(sessions, conversions, costs, retained_credit)


def score_conversions(
    commit: Commit,
    conversions: DataFrame,
    scorer: PhaseModel | ScoringService,
    everything: bool = False,
) -> DataFrame:
    """Score the given conversions, replace their stored credit and return the rows written.

    Set `everything` when scoring all conversions to rewrite the whole table. Service responses are
    archived in the store by run number, which is reused when a failed run is restarted.
    """
    sessions = commit.read(SESSIONS)
    if isinstance(scorer, ScoringService):
        outcomes = score_journeys(
            sessions, conversions, scorer, start_scoring_run(commit)
        )
        store_credit = partial(store_answers, commit, conversions, outcomes, everything)
        written_credit, _ = run_concurrently(
            commit.spark, store_credit, partial(store_failed_batches, commit, outcomes)
        )
        return written_credit
    new_credit = scorer.placed_credit(sessions, conversions)
    if commit.may_have_rows(CREDIT):
        if everything:
            return rewrite_credit(commit, new_credit, replaced=conversions)
        commit.retract(CREDIT, conversions.select("conv_id"))
    return commit.append(CREDIT, new_credit)


def backfill_credit(store: Store, scorer: PhaseModel | ScoringService) -> DataFrame:
    """Fully rescore only the journeys with an uncredited touch, and return their conversion ids."""
    with store.commit() as commit:
        commit.create(CREDIT)
        conversions = commit.read(CONVERSIONS)
        all_touches = touches(commit.read(SESSIONS), conversions)
        uncredited = all_touches.join(
            commit.read(CREDIT), list(CREDIT.key), "left_anti"
        )
        incomplete = checkpoint(
            conversions.join(
                uncredited.select("conv_id").distinct(), "conv_id", "left_semi"
            )
        )
        if not incomplete.isEmpty():
            score_conversions(commit, incomplete, scorer)
    return incomplete.select("conv_id")
