"""Stored aggregates that are updated incrementally as their source rows change."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, explode, expr, lit

from touchcredit.functions.metrics import sum_columns
from touchcredit.operators.journeys import with_cost
from touchcredit.operators.narrowing import ROW_BYTES_ON_DISK
from touchcredit.operators.skew import get_max_task_rows
from touchcredit.sources.store import Commit, Snapshot
from touchcredit.tables import COSTS, SESSIONS, Table

# An amount is stored as a decimal times a scale factor (the `unit` column). The scale factor is the power
# of 1e12 that puts the decimal between 0.001 and 1e9, where this type holds it without loss of precision.
# Infinities and NaN are their own scale factors.
EXACT_DECIMAL_TYPE = "decimal(38, 20)"
IS_FINITE = "abs({0}) < double('inf')"
SCALE_FACTOR = f"""CASE
    WHEN {{0}} = 0 THEN 1D
    WHEN {IS_FINITE} THEN pow(1e12D, greatest(floor((log10(abs({{0}})) + 3) / 12), -25))
    ELSE {{0}}
END"""


@dataclass(frozen=True)
class Totals:
    """Running totals per key: a `sessions` count, additional `counts`, and sums of floating-point `amounts`.

    Each key has one row per scale factor in use, so retracting an amount restores the previous total
    exactly, even if the amount was very large or non-finite.
    """

    name: str
    keys: Mapping[str, str]
    counts: Sequence[str] = ()
    amounts: Sequence[str] = ()

    @cached_property
    def table(self) -> Table:
        metrics = dict.fromkeys(["sessions", *self.counts], "bigint") | dict.fromkeys(
            self.amounts, EXACT_DECIMAL_TYPE
        )
        return Table(
            self.name,
            {**self.keys, "unit": "double", **metrics},
            key=(*self.keys, "unit"),
        )

    def adjust(
        self,
        commit: Commit,
        added: Sequence[DataFrame],
        removed: Sequence[DataFrame] = (),
    ) -> None:
        """Add the `added` rows to the totals, and retract the `removed` rows and any flagged `is_removed`.

        Inputs must have the key columns. Missing metric columns default to zero.
        """
        change_dfs = [
            *added,
            *(df.withColumn("is_removed", lit(True)) for df in removed),
        ]
        scaled_dfs = list(map(self._booked, change_dfs))
        if commit.may_have_rows(self.table):
            scaled_dfs.append(commit.read(self.table))
        metrics = ["sessions", *self.counts, *self.amounts]
        totals_df = (
            reduce(DataFrame.unionByName, scaled_dfs)
            .groupBy(*self.table.key)
            .agg(*sum_columns(*metrics))
        )
        commit.overwrite(
            self.table, totals_df.where(" OR ".join(f"{name} <> 0" for name in metrics))
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return one row of totals for each key with at least one session."""
        amount_sums = [
            expr(f"sum(IF({name} = 0, 0D, double({name}) * unit)) AS {name}")
            for name in self.amounts
        ]
        df = (
            snapshot.read(self.table)
            .groupBy(*self.keys)
            .agg(*sum_columns("sessions", *self.counts), *amount_sums)
        )
        return df.where("sessions > 0")

    def _booked(self, df: DataFrame) -> DataFrame:
        """Convert each row to signed deltas, one row per scale factor it uses. Counts use scale factor 1."""
        input_columns = set(df.columns)
        counts = ["sessions", *self.counts]
        defaults = (
            {"is_removed": False}
            | dict.fromkeys(counts, 0)
            | dict.fromkeys(self.amounts, 0.0)
        )
        df = df.withColumns(
            {
                name: lit(value)
                for name, value in defaults.items()
                if name not in input_columns
            }
        )
        units = {
            f"{name}_unit": expr(SCALE_FACTOR.format(name)) for name in self.amounts
        }
        exploded_df = df.withColumns(units).withColumn(
            "unit", explode(array_distinct(array(lit(1.0), *units)))
        )

        sign = "IF(is_removed, -1, 1)"
        deltas = [
            f"CAST(IF(unit = 1, {sign} * {name}, 0) AS BIGINT) AS {name}"
            for name in counts
        ]
        for name in self.amounts:
            scaled_value = f"IF({IS_FINITE.format(name)}, {name} / unit, 1)"
            deltas.append(
                f"CAST(IF(unit = {name}_unit, {sign} * {scaled_value}, 0) AS {EXACT_DECIMAL_TYPE}) AS {name}"
            )
        return exploded_df.selectExpr(*self.table.key, *deltas)


def read_before_and_after(
    commit: Commit,
    upserted: Mapping[Table, DataFrame],
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[dict[Table, DataFrame], dict[Table, DataFrame]]:
    """Return the pre- and post-upsert session and cost rows for the session IDs `upserted` into either table.

    Each table is read only once: an upsert just replaces rows by key, so the new state follows from the old.
    """
    session_ids_df = (
        upserted[SESSIONS]
        .select("session_id")
        .union(upserted[COSTS].select("session_id"))
    )
    before, after = {}, {}
    for table in (SESSIONS, COSTS):
        before[table] = materialize(commit.before.read(table, among=session_ids_df))
        unchanged_df = before[table].join(upserted[table], "session_id", "left_anti")
        after[table] = unchanged_df.unionByName(upserted[table].select(*table.columns))
    return before, after


def spend_entries(tables: Snapshot | Mapping[Table, DataFrame]) -> DataFrame:
    """Return one spend row per session with its channel and date, from a full snapshot or a subset of rows."""
    joined_df = (
        _read_sessions_with_cost(tables)
        if isinstance(tables, Snapshot)
        else with_cost(tables[SESSIONS], tables[COSTS])
    )
    return joined_df.selectExpr(
        "channel_name",
        "event_date AS date",
        "1 AS sessions",
        "IF(cost IS NULL, 0, 1) AS priced_sessions",
        "coalesce(cost, 0) AS cost",
    )


def _read_sessions_with_cost(snapshot: Snapshot) -> DataFrame:
    """Join all sessions to their costs. Large tables are repartitioned so that the join's sorts fit in memory."""
    dfs = [snapshot.read(SESSIONS), snapshot.read(COSTS)]
    num_partitions = (snapshot.size(SESSIONS) + snapshot.size(COSTS)) // (
        get_max_task_rows(dfs[0]) * ROW_BYTES_ON_DISK
    )
    if num_partitions > int(snapshot.spark.conf.get("spark.sql.shuffle.partitions")):
        dfs = [df.repartition(num_partitions, "session_id") for df in dfs]
    return with_cost(*dfs)
