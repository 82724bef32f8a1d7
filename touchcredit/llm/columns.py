"""Text and URL column expressions shared by several operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract,
    struct,
    translate,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (after the first `://`, up to `/`, `?` or `#`), or an empty string if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`), or an empty string if absent."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct to avoid name collisions with an operator's internal columns."""
    return struct(*(col("`" + name.replace("`", "``") + "`") for name in df.columns))
