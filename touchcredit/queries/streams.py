"""Queries that replay recorded logs through the streaming jobs, with stops and restarts in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.operators.report import CostMode
from touchcredit.plans.setup import create_scratch_store
from touchcredit.sources.scratch import new_folder
from touchcredit.sources.store import Store
from touchcredit.streaming.attribution import IncrementalAttribution, ReportRefresh
from touchcredit.streaming.audiences import OpenJourneys, RecentTouches
from touchcredit.streaming.replay import replay
from touchcredit.streaming.traffic import ChannelSpend, HourlyTraffic, SessionIngest
from touchcredit.tables import INPUT_TABLES, Table


def stream_incremental_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Update credit incrementally from the three feeds and return the report."""
    return replay(
        IncrementalAttribution(*_create_store_and_inbox(spark, folder, *INPUT_TABLES)),
        folder,
    )


def stream_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the report with each micro-batch of scorer responses and return it."""
    return replay(
        ReportRefresh(
            *_create_store_and_inbox(spark, folder, *INPUT_TABLES),
            cost_mode=CostMode.PER_CREDIT,
        ),
        folder,
    )


def stream_session_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each session feed record exactly once into the clean table or the quarantine."""
    return replay(SessionIngest(*_create_store_and_inbox(spark, folder)), folder)


def stream_channel_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spend per channel and day from the session and cost feeds."""
    return replay(ChannelSpend(*_create_store_and_inbox(spark, folder)), folder)


def stream_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sessions and engagement per channel and hour, excluding late arrivals."""
    return replay(HourlyTraffic(*_create_store_and_inbox(spark, folder)), folder)


def stream_recent_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Join each streamed conversion to its user's streamed sessions from the preceding 24 hours."""
    return replay(RecentTouches(*_create_store_and_inbox(spark, folder)), folder)


def stream_open_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users with sessions since their latest conversion."""
    return replay(OpenJourneys(*_create_store_and_inbox(spark, folder)), folder)


def _create_store_and_inbox(
    spark: SparkSession, folder: str, *tables: Table
) -> tuple[Store, str]:
    return create_scratch_store(spark, folder, *tables), new_folder(spark, "inbox")
