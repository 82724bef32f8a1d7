"""The channel report: spend, credited orders and credited revenue per channel and session date."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, expr, lit, unix_date

from touchcredit.functions.columns import filter_parsed_rows
from touchcredit.functions.metrics import (
    cost_per_order,
    credited_revenue,
    return_on_ad_spend,
    sum_columns,
)
from touchcredit.functions.times import try_parse_date
from touchcredit.operators.journeys import with_cost
from touchcredit.operators.skew import HotKeys, salted_join

AMOUNTS = ("cost", "ihc", "ihc_revenue")


class CostMode(StrEnum):
    """How to count the cost of a session that is credited for multiple orders.

    `ONCE` reconciles with actual spend. `PER_CREDIT` charges each order the full cost of its journey,
    which overstates spend for repeat customers.
    """

    ONCE = "once"
    PER_CREDIT = "per_credit"


def with_conversion(
    credit: DataFrame,
    conversions: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join credit rows to conversions, salting to handle skew from long journeys."""
    return salted_join(credit, conversions, "conv_id", how, by="session_id", hot=hot)


def with_session(
    credit: DataFrame,
    sessions: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join credit rows to sessions, salting to handle skew from sessions shared by many journeys."""
    return salted_join(credit, sessions, "session_id", how, by="conv_id", hot=hot)


def with_session_and_conversion(
    credit: DataFrame, sessions: DataFrame, conversions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join credit rows to both sessions and conversions."""
    joined = with_session(credit, sessions, how)
    hot_conversions = HotKeys.find(credit, "conv_id")
    return salted_join(
        joined, conversions, "conv_id", how, by="session_id", hot=hot_conversions
    )


def with_revenue(
    credit: DataFrame, conversions: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add `revenue` and `ihc_revenue`. Rows with no matching conversion get null and 0, respectively."""
    joined = with_conversion(
        credit, conversions.select("conv_id", "revenue"), "left", hot
    )
    return joined.withColumn("ihc_revenue", credited_revenue())


def session_amounts(
    sessions: DataFrame,
    conversions: DataFrame,
    costs: DataFrame,
    credit: DataFrame,
    cost_mode: CostMode = CostMode.ONCE,
) -> DataFrame:
    """Return every session with its `cost`, `ihc`, `ihc_revenue` and `credit_rows`, each defaulting to 0.

    Credit is aggregated per session before the join to avoid fan-out. Costs and credit with no
    matching session are dropped.
    """
    session_credit = (
        with_revenue(credit, conversions)
        .groupBy("session_id")
        .agg(count("*").alias("credit_rows"), *sum_columns("ihc", "ihc_revenue"))
    )
    joined = with_cost(sessions, costs).join(session_credit, "session_id", "left")
    amounts = joined.withColumns(
        {name: expr(f"coalesce({name}, 0)") for name in (*AMOUNTS, "credit_rows")}
    )
    if CostMode(cost_mode) is CostMode.PER_CREDIT:
        return amounts.withColumn("cost", expr("cost * greatest(credit_rows, 1)"))
    return amounts


def channel_report(
    sessions: DataFrame,
    conversions: DataFrame,
    costs: DataFrame,
    credit: DataFrame,
    cost_mode: CostMode = CostMode.ONCE,
) -> DataFrame:
    """Aggregate by channel and raw `event_date` string, including uncredited and invalid sessions."""
    return sum_by_channel_and_date(
        session_amounts(sessions, conversions, costs, credit, cost_mode), *AMOUNTS
    )


def spend_report(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Build a spend-only channel report, with the credit columns set to 0."""
    amounts = {
        "cost": expr("coalesce(cost, 0)"),
        "ihc": lit(0.0),
        "ihc_revenue": lit(0.0),
    }
    return sum_by_channel_and_date(
        with_cost(sessions, costs).withColumns(amounts), *AMOUNTS
    )


def add_credit_to_report(report: DataFrame, credit: DataFrame) -> DataFrame:
    """Add credit to the report without a join. `credit` must include `channel_name`, `date` and `ihc_revenue`."""
    credit_amounts = credit.selectExpr(
        "channel_name", "date", "0D AS cost", "ihc", "ihc_revenue"
    )
    return (
        report.unionByName(credit_amounts)
        .groupBy("channel_name", "date")
        .agg(*sum_columns(*AMOUNTS))
    )


def sum_by_channel_and_date(sessions: DataFrame, *amount_cols: str) -> DataFrame:
    return sessions.groupBy("channel_name", col("event_date").alias("date")).agg(
        *sum_columns(*amount_cols)
    )


def filter_valid_dates(report: DataFrame) -> DataFrame:
    """Parse the `date` string as a date and drop rows where it is invalid."""
    return filter_parsed_rows(report, "date", try_parse_date("date"))


def preceding_days(max_days_back: int, min_days_back: int = 0) -> WindowSpec:
    """Return a per-channel window from `max_days_back` to `min_days_back` calendar days before each row's `date`."""
    return (
        Window.partitionBy("channel_name")
        .orderBy(unix_date("date"))
        .rangeBetween(-max_days_back, -min_days_back)
    )


def with_ratios(report: DataFrame) -> DataFrame:
    """Add cost per order (`cpo`) and return on ad spend (`roas`)."""
    return report.withColumns({"cpo": cost_per_order(), "roas": return_on_ad_spend()})
