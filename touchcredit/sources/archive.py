"""JSON archives of raw scorer responses, used to recover credit without rescoring."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchcredit.sources.files import FileSystem
from touchcredit.tables import to_ddl

# Store subfolder where runs write their response archives.
RESPONSES_FOLDER = "answers"
RESPONSE_LINE_FIELDS = {
    "batch_id": "bigint",
    "attempts": "int",
    "body": "string",
    "records": "int",
    "request": "string",
    "pieces": "array<struct<conv_id: string, records: int, length: bigint>>",
}
RESPONSE_OBJECT_SCHEMA = """
    statusCode double,
    value array<struct<conversion_id: string, session_id: string, ihc: double>>,
    day date
"""


def append_answer_lines(
    answers: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Append one JSON line per batch response to a folder, including its request. Bodies are stored verbatim."""
    answers.select(*RESPONSE_LINE_FIELDS).write.json(
        folder, mode="append", compression=compression
    )


def read_response_lines(
    spark: SparkSession, folder: str, skip_corrupt: bool = False
) -> DataFrame:
    """Read archived responses, or return an empty DataFrame if none were written and the folder doesn't exist.

    A truncated line or compressed file raises an error unless `skip_corrupt` is set.
    """
    if not FileSystem(spark, folder).exists(folder):
        return spark.createDataFrame([], to_ddl(RESPONSE_LINE_FIELDS))
    options = (
        {"mode": "DROPMALFORMED", "ignoreCorruptFiles": "true"}
        if skip_corrupt
        else {"mode": "FAILFAST"}
    )
    return spark.read.options(**options).json(
        folder, schema=to_ddl(RESPONSE_LINE_FIELDS)
    )


def write_response_arrays(responses: DataFrame, folder: str) -> None:
    """Write usable response bodies to `day=<day received>` partitions, one indented JSON array per file.

    A file holds at most one Arrow batch, so a high-volume day is split into many files of bounded size.
    """
    bodies = responses.selectExpr(
        "to_date(received_at) AS day", "body"
    ).sortWithinPartitions("day")
    documents = bodies.mapInArrow(_as_json_arrays, "day date, document string")
    documents.write.option("maxRecordsPerFile", 1).partitionBy("day").text(folder)


def read_response_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read credit rows from files that each contain one JSON array of responses.

    `day` comes from the partition path and is null for files that aren't partitioned by day. Responses with
    a status other than 200 are dropped.
    """
    responses = spark.read.json(
        path, schema=RESPONSE_OBJECT_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    elements = responses.where("statusCode = 200").selectExpr("day", "inline(value)")
    return elements.withColumnRenamed("conversion_id", "conv_id")


def _as_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies_by_day = defaultdict(list)
        for day, body in zip(batch["day"].to_pylist(), batch["body"].to_pylist()):
            bodies_by_day[day].append("  " + body.strip().replace("\n", "\n  "))
        for day, bodies in bodies_by_day.items():
            yield pa.record_batch(
                {"day": [day], "document": ["[\n" + ",\n".join(bodies) + "\n]"]}
            )
