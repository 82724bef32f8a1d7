"""Export journeys as sorted Parquet files that other tools can read sequentially.

    <location>/CURRENT                          name of the current export folder
    <location>/journeys-<random>/part-00000-*   touches sorted across files by conversion, time and session

Updating `CURRENT` atomically replaces the previous export. Readers never see a mix of two exports, and
in-progress reads of the old folder can finish, since cleaning it up is left to its owner.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from touchcredit.operators.journeys import JOURNEY_ORDER
from touchcredit.sources.files import FileSystem

POINTER_FILE = "CURRENT"
FILE_ORDER = ("conv_id", *JOURNEY_ORDER)
# Spark pads part numbers to five digits, so beyond this limit file names would not sort in data order.
MAX_FILES = 100_000


def write_journey_files(journeys: DataFrame, location: str) -> None:
    """Publish `journeys` as the current export at `location`. A long journey can span multiple tasks and files."""
    spark = journeys.sparkSession
    export_name = f"journeys-{uuid4().hex}"
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > MAX_FILES:
        partitioned = journeys.repartitionByRange(MAX_FILES, *FILE_ORDER)
    else:
        partitioned = journeys.repartitionByRange(*FILE_ORDER)
    partitioned.sortWithinPartitions(*FILE_ORDER).write.option(
        "maxRecordsPerFile", 0
    ).parquet(f"{location}/{export_name}")
    FileSystem(spark, location).publish_text(
        f"{location}/{POINTER_FILE}", export_name, replace=True
    )


def current_folder(spark: SparkSession, location: str) -> str:
    return f"{location}/" + FileSystem(spark, location).read_text(
        f"{location}/{POINTER_FILE}"
    )


def read_journey_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the exported touches, adding `file_position`, a 1-based row number across all files."""
    journeys = spark.read.parquet(current_folder(spark, location))
    with_metadata = journeys.select("*", "_metadata.file_name", "_metadata.row_index")
    row_offset = F.sum("count").over(Window.orderBy("file_name")) - col("count")
    file_offsets = (
        with_metadata.groupBy("file_name")
        .count()
        .select("file_name", row_offset.alias("earlier"))
    )
    position = (col("earlier") + col("row_index") + 1).alias("file_position")
    return with_metadata.join(broadcast(file_offsets), "file_name").select(
        position, *journeys.columns
    )
