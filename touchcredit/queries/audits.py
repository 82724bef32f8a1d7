"""Data quality checks for feeds, stored tables and stored credit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from touchcredit.analytics import audits
from touchcredit.operators.journeys import touches
from touchcredit.operators.quality import (
    count_feed_violations,
    report_nulls,
    count_table_violations,
)
from touchcredit.sources.inputs import read_table, read_tables
from touchcredit.tables import (
    CONVERSION_FEED,
    CONVERSIONS,
    COSTS,
    CREDIT,
    FEED_TARGETS,
    INPUT_TABLES,
    SESSION_FEED,
    SESSIONS,
    STORED_TABLES,
)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count deliveries that violate a key, not-null or timestamp constraint, by feed and rule."""
    checks = [
        count_feed_violations(read_table(spark, folder, feed), feed)
        for feed in FEED_TARGETS
    ]
    return reduce(DataFrame.unionByName, checks)


def stored_table_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count key, not-null and timestamp constraint violations in the five stored tables."""
    checks = [
        count_table_violations(read_table(spark, folder, table), table)
        for table in STORED_TABLES
    ]
    return reduce(DataFrame.unionByName, checks)


def journey_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in the required columns of journeys built directly from the unvalidated feeds."""
    sessions, conversions = read_tables(spark, folder, SESSION_FEED, CONVERSION_FEED)
    return report_nulls(touches(sessions.distinct(), conversions.distinct()))


def credit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each order's stored credit is complete, is assigned to the correct sessions and sums to 1."""
    return audits.credit_audit(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS, CREDIT)
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in costs, credit and orders."""
    return audits.orphan_references(*read_tables(spark, folder, *INPUT_TABLES, CREDIT))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily report revenue with order revenue, breaking down differences by cause."""
    return audits.revenue_reconciliation(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS, CREDIT)
    )


def channel_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find channel labels that are spelling variants of each other or near matches for a rule."""
    return audits.channel_label_audit(*read_tables(spark, folder, SESSIONS, COSTS))


def double_fired_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that were tracked twice and the revenue credited to the duplicates."""
    return audits.double_fired_conversions(
        *read_tables(spark, folder, CONVERSIONS, CREDIT)
    )


def top_users_by_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 users by number of journey touches."""
    return audits.top_users_by_touches(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the arrival delay of sessions and orders in days."""
    return audits.feed_lateness(
        {
            feed: read_table(spark, folder, feed)
            for feed in (SESSION_FEED, CONVERSION_FEED)
        }
    )
