"""Base class for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchcredit.sources.inputs import read_stream
from touchcredit.sources.store import Commit, Store
from touchcredit.tables import Table


@dataclass
class StreamJob(ABC):
    """Streams new files for each of its `logs` from the `inbox` directory and writes results to `store`.

    State lives in the store's tables because corrections and late rows can arrive at any time. The
    checkpoint is also kept in the store, so a job needs only `inbox` and `store` to resume.

    Each micro-batch is one commit. Spark may reprocess a batch after a crash, so `apply` must be
    idempotent for both reprocessed batches and redelivered rows.
    """

    store: Store
    inbox: str
    max_files_per_batch: int | None = None

    name: ClassVar[str]
    logs: ClassVar[tuple[Table, ...]]
    # Tables in which micro-batches look up rows and that may already be large at startup. They are
    # partitioned only after a batch that is small enough to benefit from it.
    looks_up: ClassVar[tuple[Table, ...]] = ()

    @abstractmethod
    def prepare(self, commit: Commit) -> None:
        """Initialize the job's tables from existing data in the store. Called once, when the job first starts."""

    @abstractmethod
    def apply(self, commit: Commit, deliveries: Mapping[Table, DataFrame]) -> None:
        """Update the tables with one micro-batch from each log."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as currently stored."""

    def stream(self, log: Table) -> DataFrame:
        return read_stream(self.store.spark, self.inbox, log, self.max_files_per_batch)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query. Without a `trigger_interval` (e.g. "1 minute"), process the available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer().option(
            "checkpointLocation", f"{self.store.root}/_streams/{self.name}"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    def writer(self) -> DataStreamWriter:
        """Initialize the tables if needed and build the stream writer, without a trigger or checkpoint location."""
        with self.store.commit() as commit:
            if f"stream.{self.name}" not in commit.notes:
                self.prepare(commit)
                commit.notes[f"stream.{self.name}"] = "prepared"
        # Union all logs into one query so that the tables have a single writer.
        streams = [
            self.stream(log).withColumn("log", lit(log.name)) for log in self.logs
        ]
        combined_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            streams,
        )
        return combined_df.writeStream.foreachBatch(self.commit_batch)

    def commit_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            deliveries = {
                log: batch_df.where(col("log") == log.name).select(*log.columns)
                for log in self.logs
            }
            with self.store.commit() as commit:
                self.apply(commit, deliveries)
                if self.looks_up:
                    commit.arrange_for_lookups(*self.looks_up, ids=batch_df.count())
        finally:
            batch_df.unpersist()
