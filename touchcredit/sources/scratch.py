"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchcredit.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

_planning_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode can fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="touchcredit-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, computing it once and truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_preserving_layout(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving partitioning and sort order so downstream windows need no shuffle or sort.

    Spark loses both for an adaptive plan, so AQE is disabled during planning.
    """
    conf = df.sparkSession.conf
    with _planning_lock:
        previous_aqe = conf.get(ADAPTIVE_SETTING)
        conf.set(ADAPTIVE_SETTING, "false")
        try:
            df._jdf.queryExecution().executedPlan()
        finally:
            conf.set(ADAPTIVE_SETTING, previous_aqe)
    return checkpoint(df)


@contextmanager
def in_portions(
    df: DataFrame, rows_per_file: int, files_per_chunk: int
) -> Iterator[Iterator[DataFrame]]:
    """Materialize `df` once and yield an iterator of one or more chunks, valid until the context exits."""
    spark = df.sparkSession
    parent = shared_folder(df.sparkSession)
    fs = FileSystem(spark, parent)
    with fs.temporary_folder(parent) as folder:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{folder}/rows", compression="zstd"
        )
        part_files = [
            f"{folder}/rows/{name}"
            for name in fs.names(f"{folder}/rows")
            if name.startswith("part-")
        ]
        chunk_starts = range(0, max(len(part_files), 1), files_per_chunk)
        yield (
            spark.read.schema(df.schema).parquet(
                *part_files[start : start + files_per_chunk]
            )
            for start in chunk_starts
        )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to a temporary table, deleted on exit, and reads it back.

    Unlike a checkpoint, the table gives the optimizer accurate size statistics, so a small one is broadcast
    before the other side of a join has been shuffled.
    """
    parent = shared_folder(spark)
    with FileSystem(spark, parent).temporary_folder(parent) as folder:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize
