"""Aggregates and ratio metrics for reports. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def sum_columns(*col_names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.expr(f"sum({col_name}) AS {col_name}") for col_name in col_names]


def sum_or_zero(expr: str, where: str = "true") -> Column:
    """Sum `expr` over the rows matching `where`, returning 0 if there are no non-null values."""
    return F.expr(f"coalesce(sum(IF({where}, {expr}, NULL)), 0)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.expr(f"IF({denominator} > 0, ({numerator}) / ({denominator}), NULL)")


def credited_revenue(ihc: str = "ihc", revenue: str = "revenue") -> Column:
    """Return the order revenue attributed to a touch, or 0 if either input is null."""
    return F.expr(f"coalesce({ihc} * {revenue}, 0)")


def cost_per_order(cost: str = "cost", ihc: str = "ihc") -> Column:
    """Return spend per attributed order, or infinity if there is no credit, even when spend is zero."""
    return coalesce(safe_divide(cost, ihc), lit(float("inf")))


def return_on_ad_spend(revenue: str = "ihc_revenue", cost: str = "cost") -> Column:
    """Return attributed revenue per unit of spend (ROAS), or 0 if there is no spend, regardless of revenue."""
    return coalesce(safe_divide(revenue, cost), lit(0.0))
