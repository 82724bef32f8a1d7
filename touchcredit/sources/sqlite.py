"""SQLite source and sink. Executors open the database files directly, so no server is needed."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from touchcredit.sources.files import FileSystem
from touchcredit.sources.scratch import checkpoint
from touchcredit.tables import SchemaError, Table, require_columns

FILE_PATTERN = "*.{db,sqlite,sqlite3}"
BYTES_PER_TASK = 64 * 1024 * 1024
ROWS_PER_FETCH = 20_000
ROWS_PER_FILE = 250_000
MAX_FETCH_SETTING = "spark.sql.sources.binaryFile.maxLength"

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
SQLITE_TYPES = {
    "string": "TEXT",
    "int": "INTEGER",
    "bigint": "INTEGER",
    "double": "REAL",
}

METADATA_SCHEMA = "path string, name string, columns array<string>, length bigint, low bigint, high bigint"
METADATA_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "name": pa.string(), "columns": pa.list_(pa.string())}
    | dict.fromkeys(["length", "low", "high"], pa.int64())
)


def read_databases(
    spark: SparkSession,
    path: str,
    *tables: Table,
    in_place: bool | None = None,
    bytes_per_task: int = BYTES_PER_TASK,
) -> list[DataFrame]:
    """Read tables from a SQLite file or a directory of SQLite files, resolving columns by name.

    A table's rows may be distributed across the files in any way. Raises SchemaError if no file
    contains the table, or if a file's copy of it is missing a declared column.

    Files on a mounted file system are read `in_place`, with large files split across tasks. SQLite
    cannot seek in other storage, so there each file is loaded once, in full, by a task that extracts
    all requested tables. Files over Spark's 2 GB binary file limit then raise an error before any is read.
    """
    if in_place is None:
        in_place = FileSystem(spark, path).absolute(path).startswith("file:")
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", FILE_PATTERN)
        .load(path)
    )
    if in_place:
        metadata_df = checkpoint(
            files_df.select("path", "length").mapInArrow(
                partial(_read_metadata_batches, tables), METADATA_SCHEMA
            )
        )
    else:
        _check_file_sizes(files_df)
        schema = ", ".join(
            [
                METADATA_SCHEMA,
                *(f"`{table.name}` array<struct<{table.schema}>>" for table in tables),
            ]
        )
        extracted_df = checkpoint(
            files_df.select("path", "length", "content").mapInArrow(
                partial(_read_metadata_and_rows, tables), schema
            )
        )
        metadata_df = extracted_df.where("name IS NOT NULL")
    metadata_df = metadata_df.withColumn(
        "parts", expr(f"IF(low IS NULL, 1, ceil(length / {bytes_per_task}))")
    )
    source_schemas = metadata_df.groupBy("name", "columns").agg(
        F.min("path").alias("example"), F.sum("parts").alias("parts")
    )
    source_schemas = source_schemas.collect()

    def read_table(table: Table) -> DataFrame:
        table_schemas = [
            source_schema
            for source_schema in source_schemas
            if source_schema.name == table.name
        ]
        if not table_schemas:
            raise SchemaError(f"no database file at {path} has table {table.name}")
        for source_schema in table_schemas:
            require_columns(
                source_schema.columns,
                table.columns,
                f"{table.name} in {source_schema.example}",
            )
        if not in_place:
            return extracted_df.select(inline(table.name))
        splits_df = (
            metadata_df.where(col("name") == table.name)
            .withColumn("part", expr("explode(sequence(0, parts - 1))"))
            .repartition(sum(source_schema.parts for source_schema in table_schemas))
        )
        return splits_df.mapInArrow(partial(_read_splits, table), table.schema)

    return [read_table(table) for table in tables]


def write_databases(
    df: DataFrame, table: Table, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Write a table as SQLite files of about `rows_per_file` rows each and return the file count."""
    fs = FileSystem(df.sparkSession, output_dir)
    if any(name.startswith(f"{table.name}-") for name in fs.names(output_dir)):
        raise FileExistsError(f"{output_dir} already holds files of {table.name}")
    databases_df = df.select(*table.columns).mapInArrow(
        partial(_serialize_databases, table, rows_per_file), "content binary"
    )

    # Spark has no binary file writer, but its text writer can write arbitrary bytes to any file system
    # with exactly-once semantics. SQLite ignores the trailing newline it adds.
    with fs.temporary_folder(output_dir) as staging_dir:
        databases_df.selectExpr("CAST(content AS STRING)").write.option(
            "maxRecordsPerFile", 1
        ).text(f"{staging_dir}/files")
        part_files = [
            name
            for name in fs.names(f"{staging_dir}/files")
            if name.startswith("part-")
        ]
        for index, name in enumerate(part_files):
            fs.rename(
                f"{staging_dir}/files/{name}",
                f"{output_dir}/{table.name}-{index:05d}.db",
            )
    return len(part_files)


def _check_file_sizes(files_df: DataFrame) -> None:
    max_bytes = int(files_df.sparkSession.conf.get(MAX_FETCH_SETTING))
    if (
        oversized := files_df.where(col("length") > max_bytes)
        .select("path", "length")
        .first()
    ):
        raise ValueError(
            f"{oversized.path} has {oversized.length} bytes, but only {max_bytes} can be fetched at once; "
            "split it, or put it on a file system that the executors mount"
        )


def _open_databases(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, sqlite3.Connection]]:
    """Yield each file record with a connection to its database, either read-only or to an in-memory copy."""
    for file in (file for batch in batches for file in batch.to_pylist()):
        uri = (
            ":memory:"
            if "content" in file
            else f"{quote(file['path'], safe=':/')}?mode=ro"
        )
        with closing(sqlite3.connect(uri, uri=True)) as conn:
            if "content" in file:
                conn.deserialize(file.pop("content"))
            yield file, conn


def _get_column_names(conn: sqlite3.Connection, table_name: str) -> list[str]:
    return [
        column
        for (column,) in conn.execute(
            "SELECT lower(name) FROM pragma_table_info(?)", [table_name]
        )
    ]


def _row_id_range(
    conn: sqlite3.Connection, table_name: str
) -> tuple[int | None, int | None]:
    """Return the min and max rowid, or (None, None) for empty tables, views and tables without rowids."""
    try:
        query = f"SELECT (SELECT min(rowid) FROM `{table_name}`), (SELECT max(rowid) FROM `{table_name}`)"
        return conn.execute(query).fetchone()
    except sqlite3.OperationalError:
        return None, None


def _read_table_metadata(
    file: dict, conn: sqlite3.Connection, tables: Sequence[Table]
) -> Iterator[tuple[Table, dict]]:
    """Yield each requested table found in the file, with its column names and rowid range."""
    for table in tables:
        if columns := _get_column_names(conn, table.name):
            min_rowid, max_rowid = _row_id_range(conn, table.name)
            yield table, {
                **file,
                "name": table.name,
                "columns": columns,
                "low": min_rowid,
                "high": max_rowid,
            }


def _row_type(table: Table) -> pa.StructType:
    return pa.struct(
        {name: ARROW_TYPES[sql_type] for name, sql_type in table.types.items()}
    )


def _fetch_batches(
    conn: sqlite3.Connection, table: Table, condition: str = "true"
) -> Iterator[list[tuple]]:
    columns = ", ".join(f"`{name}`" for name in table.columns)
    cursor = conn.execute(f"SELECT {columns} FROM `{table.name}` WHERE {condition}")
    while rows := cursor.fetchmany(ROWS_PER_FETCH):
        yield rows


def _read_metadata_batches(
    tables: Sequence[Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file, conn in _open_databases(batches):
        yield pa.RecordBatch.from_pylist(
            [metadata for _, metadata in _read_table_metadata(file, conn, tables)],
            METADATA_ARROW_SCHEMA,
        )


def _read_metadata_and_rows(
    tables: Sequence[Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield metadata as in `_read_metadata_batches`, plus batches of each table's rows in a column named after it."""
    schema = pa.schema(
        [
            *METADATA_ARROW_SCHEMA,
            *(pa.field(table.name, pa.list_(_row_type(table))) for table in tables),
        ]
    )
    for file, conn in _open_databases(batches):
        for table, metadata in _read_table_metadata(file, conn, tables):
            yield pa.RecordBatch.from_pylist([metadata], schema)
            if set(table.columns) <= set(metadata["columns"]):
                for rows in _fetch_batches(conn, table):
                    yield pa.RecordBatch.from_pylist([{table.name: rows}], schema)


def _read_splits(
    table: Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split, conn in _open_databases(batches):
        condition = "true"
        if split["parts"] > 1:
            rowid_span = split["high"] - split["low"] + 1
            start, stop = (
                split["low"] + rowid_span * boundary // split["parts"]
                for boundary in (split["part"], split["part"] + 1)
            )
            condition = f"rowid BETWEEN {start} AND {stop - 1}"
        for rows in _fetch_batches(conn, table, condition):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _row_type(table)))


def _serialize_databases(
    table: Table, rows_per_file: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield serialized SQLite databases, always at least one so that an empty table is still created."""
    column_defs = ", ".join(
        f"`{name}` {SQLITE_TYPES[sql_type]}" for name, sql_type in table.types.items()
    )
    insert_sql = (
        f"INSERT INTO `{table.name}` VALUES ({', '.join('?' * len(table.types))})"
    )
    batch = next(batches, None)
    while True:
        with closing(sqlite3.connect(":memory:")) as conn:
            conn.execute(f"CREATE TABLE `{table.name}` ({column_defs})")
            while batch is not None and conn.total_changes < rows_per_file:
                conn.executemany(insert_sql, zip(*batch.to_pydict().values()))
                batch = next(batches, None)
            conn.commit()
            yield pa.record_batch({"content": [conn.serialize()]})
        if batch is None:
            return
