"""Create a store's tables and load its inputs."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchcredit.session import run_concurrently
from touchcredit.sources.inputs import read_files, table_path
from touchcredit.sources.scratch import checkpoint, new_folder
from touchcredit.sources.sqlite import read_databases
from touchcredit.sources.store import Snapshot, Store
from touchcredit.tables import INPUT_TABLES, STORED_TABLES, Table

log = logging.getLogger(__name__)


class SetupError(RuntimeError):
    """The stored tables could not be created or read back."""


def set_up(store: Store) -> DataFrame:
    """Create any of the five stored tables that are missing, and verify each by reading it back.

    Existing tables are left untouched. Returns one row per table, indicating whether this call created it.
    """
    try:
        with store.commit() as commit:
            created = [table.name for table in commit.create(*STORED_TABLES)]
        tables = checkpoint(describe_tables(store.snapshot()))
    except Exception as exc:
        raise SetupError(f"could not set up the store at {store.root}: {exc}") from exc
    for table in tables.collect():
        log.info("%s holds %d rows", table.table_name, table.row_count)
    return tables.select(
        "table_name",
        col("table_name").isin(created).alias("created"),
        "row_count",
        "column_names",
    )


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return whether each of the five stored tables is `present` and, if so, its row count and column names."""

    def describe_table(table: Table) -> DataFrame:
        name_expr = f"'{table.name}' AS table_name"
        if not snapshot.has(table):
            null_exprs = [
                "CAST(NULL AS BIGINT) AS row_count",
                "CAST(NULL AS ARRAY<STRING>) AS column_names",
            ]
            return snapshot.spark.range(1).selectExpr(
                name_expr, "false AS present", *null_exprs
            )
        df = snapshot.read(table)
        summary = df.selectExpr(name_expr, "true AS present", "count(*) AS row_count")
        return summary.withColumn("column_names", lit(df.columns))

    return reduce(DataFrame.unionByName, map(describe_table, STORED_TABLES))


def load_files(
    store: Store, folder: str, *tables: Table, file_format: str = "parquet"
) -> None:
    """Replace each table's contents with `<folder>/<table name>.<format>` in a single commit.

    Parquet files are referenced in place; other formats are converted.
    """

    def load_table(table: Table) -> None:
        path = table_path(folder, table, file_format)
        if file_format == "parquet":
            commit.attach(table, path)
        else:
            commit.overwrite(table, read_files(store.spark, path, table, file_format))

    with store.commit() as commit:
        run_concurrently(store.spark, *(partial(load_table, table) for table in tables))


def load_databases(store: Store, path: str) -> None:
    """Overwrite the three input tables from a SQLite file, or a folder of them, in a single commit."""
    with store.commit() as commit:
        for table, df in zip(
            INPUT_TABLES, read_databases(store.spark, path, *INPUT_TABLES)
        ):
            commit.overwrite(table, df)


def create_scratch_store(spark: SparkSession, folder: str, *tables: Table) -> Store:
    """Create a scratch store seeded with tables from `folder`. The source files are never modified."""
    store = Store(spark, new_folder(spark, "store"))
    load_files(store, folder, *tables)
    return store
