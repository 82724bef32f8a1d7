"""Read and write the channel report as a single CSV file for manual review and spreadsheets."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from touchcredit.functions.metrics import cost_per_order, return_on_ad_spend
from touchcredit.sources.files import FileSystem
from touchcredit.sources.inputs import CSV_DIALECT, READ_OPTIONS
from touchcredit.tables import REPORT, REPORT_SORT_COLUMNS


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the report with CPO and ROAS, sorted by date and channel, overwriting any previous export.

    Writing a single file requires a single partition. That is acceptable here because the report has one
    row per channel and day, regardless of session volume.
    """
    fs = FileSystem(report.sparkSession, path)
    if fs.is_folder(path):
        raise IsADirectoryError(f"the export needs a file name, but {path} is a folder")
    ratios = {"CPO": cost_per_order(), "ROAS": return_on_ad_spend()}
    # Spark writes infinity as "Infinity" regardless of the writer options.
    formatted_ratios = {
        name: regexp_replace(value.cast("string"), "Infinity", "inf")
        for name, value in ratios.items()
    }
    output_df = (
        report.select(*REPORT.columns)
        .withColumns(formatted_ratios)
        .repartition(1)
        .sortWithinPartitions(*REPORT_SORT_COLUMNS)
    )

    with fs.temporary_folder(posixpath.dirname(fs.absolute(path))) as staging:
        output_df.write.options(**CSV_DIALECT).csv(f"{staging}/csv")
        (part_file,) = [
            name for name in fs.names(f"{staging}/csv") if name.endswith(".csv")
        ]
        fs.rename(f"{staging}/csv/{part_file}", path, replace=True)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report, adding each record's 1-based `position` in the file."""
    records = spark.read.options(
        **READ_OPTIONS["csv"], positiveInf="inf", negativeInf="-inf"
    ).csv(path, schema=f"{REPORT.schema}, cpo double, roas double", enforceSchema=False)
    # With multiLine enabled, a single task reads the file, so row IDs are consecutive from 0.
    return records.selectExpr("monotonically_increasing_id() + 1 AS position", "*")
