"""Refresh and export the stored channel report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchcredit.operators.report import CostMode, channel_report
from touchcredit.sources.report_csv import read_report_csv, write_report_csv
from touchcredit.sources.store import Commit, Store
from touchcredit.tables import CREDIT, INPUT_TABLES, REPORT


def update_report(commit: Commit, cost_mode: CostMode = CostMode.ONCE) -> DataFrame:
    """Recompute and upsert every channel and date that has sessions, leaving other rows unchanged."""
    inputs = [commit.read(table) for table in (*INPUT_TABLES, CREDIT)]
    return commit.upsert(REPORT, channel_report(*inputs, cost_mode))


def export_report(store: Store, path: str) -> DataFrame:
    """Write the stored report to a CSV file and return the file's contents."""
    write_report_csv(store.read(REPORT), path)
    return read_report_csv(store.spark, path).drop("position")
