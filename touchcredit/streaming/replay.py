"""Replay recorded logs through a streaming job to rebuild its tables or test a change."""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from touchcredit.session import run_concurrently
from touchcredit.sources.inputs import read_table
from touchcredit.streaming.base import StreamJob
from touchcredit.tables import RESPONSES, Table


def replay(job: StreamJob, input_dir: str, num_chunks: int = 3) -> DataFrame:
    """Write the logs in `input_dir` to the job's inbox in arrival order and return the job's result.

    The logs are split into `num_chunks` chunks of roughly equal size. The job stops after each chunk
    and resumes from its checkpoint for the next.
    """
    log_dfs = {log: read_table(job.store.spark, input_dir, log) for log in job.logs}
    arrivals_df = reduce(
        DataFrame.union,
        [df.select(_arrival_column(log)).toDF("at") for log, df in log_dfs.items()],
    )
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    cutoffs = (
        arrivals_df.select(
            percentile_approx("at", quantiles).cast("array<string>")
        ).first()[0]
        or []
    )

    def write_chunk(log: Table, start: str | None, end: str | None) -> None:
        df = log_dfs[log]
        if start:
            df = df.where(f"{_arrival_column(log)} > TIMESTAMP_NTZ '{start}'")
        if end:
            df = df.where(f"{_arrival_column(log)} <= TIMESTAMP_NTZ '{end}'")
        df.write.mode("append").parquet(f"{job.inbox}/{log.name}", compression="zstd")

    for bounds in pairwise([None, *cutoffs[:-1], None]):
        run_concurrently(
            job.store.spark, *(partial(write_chunk, log, *bounds) for log in job.logs)
        )
        job.catch_up()
    return job.result()


def _arrival_column(log: Table) -> str:
    return "received_at" if log is RESPONSES else "arrived_at"
