"""Batch and streaming readers that apply declared schemas to input files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchcredit.session import run_concurrently
from touchcredit.tables import Table, to_ddl, require_columns

# RFC 4180 quoting, with whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    # An unquoted empty field is null; overriding nullValue keeps a quoted "" as an empty string.
    "csv": {**CSV_DIALECT, "mode": "FAILFAST", "nullValue": "\0"},
}


def _validate_columns(
    spark: SparkSession, path: str, table: Table, file_format: str
) -> list[str]:
    """Check that the files at `path` have the expected columns, and return the columns found.

    With an explicit schema, Spark would silently read a missing column as nulls.
    """
    actual_cols = (
        spark.read.format(file_format)
        .options(**READ_OPTIONS[file_format])
        .load(path)
        .columns
    )
    # JSON writers omit null fields, so a nullable column may legitimately be absent.
    expected_cols = table.required if file_format == "json" else table.columns
    require_columns(actual_cols, expected_cols, f"{table.name} at {path}")
    return actual_cols


def read_files(
    spark: SparkSession, path: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or folder with the schema of `table`, resolving columns by name and failing on missing ones."""
    if file_format not in READ_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(READ_OPTIONS)}"
        )
    actual_cols = _validate_columns(spark, path, table, file_format)
    reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
    if file_format != "csv":
        return reader.schema(table.schema).load(path)
    # CSV columns are resolved by position, so build the schema in header order.
    csv_schema = to_ddl({name: table.types.get(name, "string") for name in actual_cols})
    return (
        reader.option("enforceSchema", "false")
        .schema(csv_schema)
        .load(path)
        .select(*table.columns)
    )


def table_path(folder: str, table: Table, file_format: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{table.name}.{file_format}"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<folder>/<table name>.parquet`, which may be a single file or a folder of files."""
    return read_files(spark, table_path(folder, table), table)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, table) for table in tables)
    )


def read_stream(
    spark: SparkSession, inbox: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in `<inbox>/<table name>`, at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(table.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{inbox}/{table.name}")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as model parameters, using Arrow to avoid a Python task."""
    spark_schema = StructType.fromDDL(schema)
    struct_array = pa.array(rows, pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(
        pa.Table.from_batches([pa.RecordBatch.from_struct_array(struct_array)]),
        spark_schema,
    )
