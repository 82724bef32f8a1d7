"""A one-week forecast of each channel's attributed orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, lit

from touchcredit.functions.metrics import sum_or_zero, sum_columns
from touchcredit.functions.times import DateRange, parse_date
from touchcredit.operators.journeys import channel_touches
from touchcredit.sources.scratch import checkpoint

DAYS_PER_WEEK = 7
# Exponential decay factor: the weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.6
# Daily order volume at which a channel's value from last week and the pooled estimate get equal weight.
CREDIBLE_ORDERS = 200


def forecast_channel_orders(
    sessions: DataFrame, conversions: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Train on `start_date` to `end_date`, and return `forecast` and `actual` orders for the next seven days.

    Orders are attributed linearly across their touches. The pooled estimate allocates last week's total
    to channels and weekdays by their smoothed shares, which reduces noise for small channels. The larger
    a channel, the more weight goes to its own value for the same weekday last week.
    """
    dates = DateRange(
        start_date, (parse_date(end_date) + timedelta(days=DAYS_PER_WEEK)).isoformat()
    )
    channel_weekday_totals = checkpoint(
        channel_touches(sessions, dates.select(conversions))
        .selectExpr(
            "*",
            "touches / length AS orders",
            f"datediff(DATE '{end_date}', to_date(conv_datetime)) AS age",
        )
        .groupBy(
            "channel_name",
            expr(f"{DAYS_PER_WEEK} - pmod(age, {DAYS_PER_WEEK})").alias("lead"),
        )
        .agg(
            sum_or_zero(
                f"orders * pow({WEEKLY_DECAY}, age DIV {DAYS_PER_WEEK})", "age >= 0"
            ).alias("smoothed"),
            sum_or_zero("orders", f"age BETWEEN 0 AND {DAYS_PER_WEEK - 1}").alias(
                "last_week"
            ),
            sum_or_zero("orders", "age < 0").alias("actual"),
            expr("bool_or(age >= 0) AS known"),
        )
    )
    weekdays = {
        row.lead: row
        for row in channel_weekday_totals.groupBy("lead")
        .agg(*sum_columns("smoothed", "last_week"))
        .collect()
    }
    level, smoothed_total = (
        sum(row[name] for row in weekdays.values())
        for name in ("last_week", "smoothed")
    )
    leads = range(1, DAYS_PER_WEEK + 1)
    scales = [
        (
            level * weekdays[lead].smoothed / smoothed_total**2
            if smoothed_total and lead in weekdays
            else 0.0
        )
        for lead in leads
    ]

    channels = (
        channel_weekday_totals.where("known")
        .groupBy("channel_name")
        .agg(F.sum("smoothed").alias("weight"))
    )
    return (
        channels.selectExpr("*", f"explode(sequence(1, {DAYS_PER_WEEK})) AS lead")
        .join(channel_weekday_totals, ["channel_name", "lead"], "left")
        .fillna(0.0, ["last_week", "actual"])
        .withColumn("pooled", col("weight") * element_at(lit(scales), col("lead")))
        .selectExpr(
            "channel_name",
            f"date_add(DATE '{end_date}', lead) AS date",
            "actual",
            f"pooled + (last_week - pooled) * pooled / (pooled + {CREDIBLE_ORDERS}) AS forecast",
        )
    )
