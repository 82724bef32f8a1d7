"""Queries for the channel report and the end-to-end pipelines that produce it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.analytics.spend import report_with_repeated_cost
from touchcredit.operators.phases import DEFAULT_MODEL
from touchcredit.operators.report import (
    AMOUNTS,
    CostMode,
    channel_report,
    session_amounts,
    with_revenue,
)
from touchcredit.operators.scorers import ScoringService, last_touch_scorer
from touchcredit.plans.attribution import run_attribution
from touchcredit.plans.credit import append_new_pairs
from touchcredit.plans.reporting import export_report, update_report
from touchcredit.plans.setup import create_scratch_store
from touchcredit.sources.inputs import read_table, read_tables
from touchcredit.sources.report_csv import read_report_csv, write_report_csv
from touchcredit.sources.scratch import new_folder
from touchcredit.tables import (
    CONVERSIONS,
    CREDIT,
    INPUT_TABLES,
    REPORT,
    RESPONSES,
    STORED_TABLES,
)


def attribution_report(
    spark: SparkSession,
    folder: str,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Run the full pipeline with the three-phase model, counting each cost once."""
    store = create_scratch_store(spark, folder, *INPUT_TABLES)
    return run_attribution(
        store, DEFAULT_MODEL, _new_export_path(spark), start_date, end_date
    )


def attribution_run(
    spark: SparkSession,
    folder: str,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Run the full pipeline with the last-touch scorer, counting each cost once per credit row."""
    store = create_scratch_store(spark, folder, *INPUT_TABLES)
    service = ScoringService(last_touch_scorer)
    return run_attribution(
        store,
        service,
        _new_export_path(spark),
        start_date,
        end_date,
        CostMode.PER_CREDIT,
    )


def attribution_run_date_range(
    spark: SparkSession,
    folder: str,
    start_date: str = "2024-02-01",
    end_date: str = "2024-02-14",
) -> DataFrame:
    """Run `attribution_run` for the conversions in a date range. The report still covers all spend."""
    return attribution_run(spark, folder, start_date, end_date)


def responses_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Append credit for new (conversion, session) pairs in the raw responses, then update and export the report."""
    store = create_scratch_store(spark, folder, *INPUT_TABLES, CREDIT)
    with store.commit() as commit:
        append_new_pairs(commit, read_table(spark, folder, RESPONSES))
        update_report(commit, CostMode.PER_CREDIT)
    return export_report(store, _new_export_path(spark))


def update_channel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert recomputed rows into the stored report and return it."""
    with create_scratch_store(spark, folder, *STORED_TABLES).commit() as commit:
        update_report(commit, CostMode.PER_CREDIT)
    return commit.read(REPORT)


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored report to CSV and read it back in file order."""
    path = _new_export_path(spark)
    write_report_csv(read_table(spark, folder, REPORT), path)
    return read_report_csv(spark, path)


def attach_conversion_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored credit row with its conversion's revenue and its attributed share."""
    return with_revenue(*read_tables(spark, folder, CREDIT, CONVERSIONS))


def attach_session_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Return every session with its cost and its stored credit summed over all journeys."""
    amounts = session_amounts(*read_tables(spark, folder, *INPUT_TABLES, CREDIT))
    return amounts.select(
        "session_id", "channel_name", "event_date", "credit_rows", *AMOUNTS
    )


def channel_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the report from stored credit without saving it, counting each cost once per credit row."""
    return channel_report(
        *read_tables(spark, folder, *INPUT_TABLES, CREDIT), CostMode.PER_CREDIT
    )


def channel_report_cost_once(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report with each cost counted once, alongside the overcount from counting it per credit row."""
    return report_with_repeated_cost(*read_tables(spark, folder, *INPUT_TABLES, CREDIT))


def _new_export_path(spark: SparkSession) -> str:
    return f"{new_folder(spark, 'export')}/{REPORT.name}.csv"
