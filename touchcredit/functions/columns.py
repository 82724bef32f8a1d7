"""Helpers that avoid re-evaluating expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def prevent_pushdown(expr: Column) -> Column:
    """Wrap `expr` so that it is evaluated once per row, even if later steps filter on it.

    Spark pushes predicates below a plain projection, which duplicates the expression in the filter.
    It cannot push them below `explode`.
    """
    return explode(array(expr))


def filter_parsed_rows(df: DataFrame, col_name: str, parse_expr: Column) -> DataFrame:
    """Add `parse_expr` as column `col_name` and drop the rows where it is null."""
    return df.withColumn(col_name, prevent_pushdown(parse_expr)).where(
        f"`{col_name}` IS NOT NULL"
    )
