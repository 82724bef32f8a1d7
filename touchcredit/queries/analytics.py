"""Reports on paths, spend, periods and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.analytics import paths, periods, sketches, spend
from touchcredit.operators.report import channel_report
from touchcredit.plans.setup import create_scratch_store
from touchcredit.sources.inputs import read_table, read_tables
from touchcredit.tables import CONVERSIONS, COSTS, CREDIT, INPUT_TABLES, SESSIONS


def top_conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent channel sequences leading to an order."""
    return paths.top_conversion_paths(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )


def channel_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report channel-to-channel transitions and their durations."""
    return paths.channel_transitions(*read_tables(spark, folder, SESSIONS, CONVERSIONS))


def channel_assists(spark: SparkSession, folder: str) -> DataFrame:
    """Count first touches, assists and last touches per channel."""
    return paths.channel_assists(*read_tables(spark, folder, SESSIONS, CONVERSIONS))


def channel_pair_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lift for channel pairs that co-occur in journeys."""
    return paths.channel_pair_lift(*read_tables(spark, folder, SESSIONS, CONVERSIONS))


def journey_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of touch counts and time to conversion."""
    return paths.journey_length_distribution(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )


def engagement_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user funnel from first-touch channel through engagement to conversion."""
    return paths.engagement_funnel(*read_tables(spark, folder, SESSIONS, CONVERSIONS))


def conversion_ad_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the advertising cost of each order."""
    return spend.conversion_ad_cost(*read_tables(spark, folder, *INPUT_TABLES))


def spend_outside_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each channel's spend by whether it led to an order."""
    return spend.spend_outside_journeys(*read_tables(spark, folder, *INPUT_TABLES))


def view_through_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report view-through and click-through spend and credit per channel."""
    return spend.view_through_report(
        *read_tables(spark, folder, SESSIONS, COSTS, CREDIT)
    )


def cohort_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Report ad spend payback by weekly cohort."""
    return spend.cohort_payback(*read_tables(spark, folder, *INPUT_TABLES))


def spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes and drops in each channel's daily spend."""
    return spend.spend_anomalies(*read_tables(spark, folder, SESSIONS, COSTS))


def report_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the report by week, month and all time, with totals and distinct user counts."""
    return periods.report_rollup(*read_tables(spark, folder, *INPUT_TABLES, CREDIT))


def rolling_channel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's rolling 7-day metrics with the previous week."""
    return periods.rolling_channel_metrics(
        channel_report(*read_tables(spark, folder, *INPUT_TABLES, CREDIT))
    )


def report_by_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate credit by channel and order date, split into first and repeat orders."""
    return periods.report_by_order_date(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS, CREDIT)
    )


def credit_maturation(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lag in days between a session and the credit it receives."""
    return periods.credit_maturation(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS, CREDIT)
    )


def approx_channel_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each channel's daily and 28-day distinct users from stored daily sketches."""
    with create_scratch_store(spark, folder, SESSIONS).commit() as commit:
        commit.upsert(
            sketches.DAILY_AUDIENCES, sketches.daily_audiences(commit.read(SESSIONS))
        )
    return sketches.channel_reach(commit.read(sketches.DAILY_AUDIENCES))


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of users shared by each pair of channels."""
    return sketches.audience_overlap(read_table(spark, folder, SESSIONS))


def approx_time_to_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the time from touch to conversion per channel."""
    return sketches.time_to_conversion_quantiles(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )
