"""Channel reports by calendar period, rolling window, conversion date and conversion lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lag,
    struct,
    trunc,
    when,
)

from touchcredit.functions.metrics import (
    credited_revenue,
    safe_divide,
    return_on_ad_spend,
    sum_columns,
)
from touchcredit.functions.times import try_parse_date
from touchcredit.operators.journeys import parse_conversion_times, parse_session_times
from touchcredit.operators.ordered import OrderedGroups, running_sum
from touchcredit.operators.report import (
    AMOUNTS,
    filter_valid_dates,
    preceding_days,
    session_amounts,
    with_ratios,
    with_session_and_conversion,
)
from touchcredit.operators.skew import HotKeys

PERIODS_EXPR = """explode(map(
    'week', coalesce(CAST(trunc(day, 'week') AS STRING), 'unknown'),
    'month', coalesce(left(CAST(day AS STRING), 7), 'unknown'),
    'all', 'all'
)) AS (grain, period)"""
ROLLUP_KEYS = ("grain", "period", "channel_name", "is_total")


def report_rollup(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame, credit: DataFrame
) -> DataFrame:
    """Roll up the report by week, month and all time, per channel and in total, with exact distinct user counts.

    Each session belongs to six rollup groups, so amounts are pre-aggregated by channel and day before exploding.
    """
    measures = ("sessions", *AMOUNTS)
    day = try_parse_date("event_date").alias("day")
    daily_totals = (
        session_amounts(sessions, conversions, costs, credit)
        .groupBy("channel_name", "event_date")
        .agg(count("*").alias("sessions"), *sum_columns(*AMOUNTS))
    )
    return with_ratios(
        _explode_rollup_groups(daily_totals.select("*", day))
        .select(*ROLLUP_KEYS, *measures)
        .unionByName(
            _count_distinct_users(sessions.select("user_id", "channel_name", day)),
            allowMissingColumns=True,
        )
        .groupBy(*ROLLUP_KEYS)
        .agg(*sum_columns("sessions", "users", *AMOUNTS))
    )


def _count_distinct_users(sessions: DataFrame) -> DataFrame:
    """Return partial counts that sum to each rollup group's distinct `users`, counting a user's first session per period.

    This uses a sort, whereas a hash aggregation would keep an in-memory entry per user per group. The sort
    handles at most one row per channel and day for even the most active user.
    """

    def build_first_in_period_flags(*partition_cols: str) -> Column:
        # The struct distinguishes a previous row with a null day from no previous row.
        previous_row = lag(struct("day")).over(
            Window.partitionBy(*partition_cols).orderBy("day")
        )
        period_changed = {
            grain: ~trunc("day", grain).eqNullSafe(trunc(previous_row["day"], grain))
            for grain in ("week", "month")
        }
        first_in_period = {
            grain: previous_row.isNull() | changed
            for grain, changed in period_changed.items()
        } | {"all": previous_row.isNull()}
        return struct(
            *(is_first.alias(grain) for grain, is_first in first_in_period.items())
        )

    flag_counts = (
        sessions.distinct()
        .withColumn("in_total", build_first_in_period_flags("user_id"))
        .withColumn(
            "in_channel", build_first_in_period_flags("user_id", "channel_name")
        )
        .groupBy("channel_name", "day", "in_total", "in_channel")
        .count()
    )
    return (
        _explode_rollup_groups(flag_counts)
        .withColumn("opens", expr("IF(is_total, in_total, in_channel)"))
        .where(
            "CASE grain WHEN 'week' THEN opens.week WHEN 'month' THEN opens.month ELSE opens.all END"
        )
        .select(*ROLLUP_KEYS, col("count").alias("users"))
    )


def _explode_rollup_groups(df: DataFrame) -> DataFrame:
    """Explode each row into every period containing its `day`, once for its channel and once for the total."""
    return (
        df.selectExpr("*", PERIODS_EXPR)
        .selectExpr("*", "explode(array(false, true)) AS is_total")
        .withColumn("channel_name", expr("IF(is_total, 'all', channel_name)"))
    )


def rolling_channel_metrics(report: DataFrame, window_days: int = 7) -> DataFrame:
    """Sum a daily report over the trailing `window_days` and add the ROAS of the previous window."""
    current_window = preceding_days(window_days - 1)
    previous_window = preceding_days(2 * window_days - 1, window_days)
    rolling_totals = filter_valid_dates(report).select(
        "channel_name",
        "date",
        *(
            F.sum(amount_col).over(current_window).alias(amount_col)
            for amount_col in AMOUNTS
        ),
        F.sum("cost").over(previous_window).alias("cost_before"),
        F.sum("ihc_revenue").over(previous_window).alias("revenue_before"),
    )
    previous_roas = when(
        col("cost_before").isNotNull(),
        return_on_ad_spend("revenue_before", "cost_before"),
    )
    return (
        with_ratios(rolling_totals)
        .withColumn("previous_roas", previous_roas)
        .drop("cost_before", "revenue_before")
    )


def report_by_order_date(
    sessions: DataFrame, conversions: DataFrame, credit: DataFrame
) -> DataFrame:
    """Aggregate credit by channel and order date, split into first and repeat orders."""
    parsed_conversions = parse_conversion_times(conversions).select(
        "user_id", "conv_datetime", "conv_id", "revenue"
    )
    classified_orders = (
        OrderedGroups.of(
            parsed_conversions,
            ["user_id"],
            ["conv_datetime", "conv_id"],
            HotKeys.find(conversions, "user_id"),
        )
        .measure(number=running_sum("1"))
        .with_columns(
            date="to_date(conv_datetime)",
            order_kind="IF(number = 1, 'first', 'repeat')",
        )
        .rows()
    )
    return (
        with_session_and_conversion(
            credit, sessions.select("session_id", "channel_name"), classified_orders
        )
        .groupBy("date", "channel_name", "order_kind")
        .agg(
            count_distinct("conv_id").alias("conversions"),
            *sum_columns("ihc"),
            F.sum(credited_revenue()).alias("ihc_revenue"),
        )
        .withColumn("order_value", safe_divide("ihc_revenue", "ihc"))
    )


def credit_maturation(
    sessions: DataFrame, conversions: DataFrame, credit: DataFrame
) -> DataFrame:
    """Aggregate credit by channel and days from session to conversion, with the cumulative share.

    Recent report dates understate performance because of conversion lag; this shows for how long.
    """
    parsed_sessions = parse_session_times(sessions).select(
        "session_id", "channel_name", "session_datetime"
    )
    cumulative_credit_expr = (
        "sum(ihc) OVER (PARTITION BY channel_name ORDER BY lag_days)"
    )
    return (
        with_session_and_conversion(
            credit, parsed_sessions, parse_conversion_times(conversions)
        )
        .where("session_datetime <= conv_datetime")
        .withColumn(
            "lag_days",
            expr("datediff(to_date(conv_datetime), to_date(session_datetime))"),
        )
        .groupBy("channel_name", "lag_days")
        .agg(*sum_columns("ihc"), F.sum(credited_revenue()).alias("ihc_revenue"))
        .withColumn(
            "matured_share",
            safe_divide(
                cumulative_credit_expr, "sum(ihc) OVER (PARTITION BY channel_name)"
            ),
        )
    )
