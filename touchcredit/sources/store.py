"""A Parquet table store with atomic multi-table commits.

Plain Parquet supports neither MERGE nor atomic overwrite, so existing files are never modified. Each
write goes to a new directory and becomes visible once a small manifest references it. Write cost
scales with the size of the change, and a failed job leaves the tables unchanged.
Commits compact small layers as they accumulate, and hash-partition large ones by the table's lookup columns.

    <root>/_commits/00000007.json       manifest listing each table's directories
    <root>/<table>/00000007-<random>/   data files from a single write
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cache, cached_property, reduce
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from touchcredit.operators.narrowing import prefilter_by_keys
from touchcredit.operators.skew import HotKeys
from touchcredit.sources.files import FileSystem
from touchcredit.sources.inputs import read_files
from touchcredit.tables import SchemaError, Table, to_ddl, require_columns

# Column stored with every delta row: the index of its layer in the table's layer list.
LAYER = "_layer"
MAX_LAYERS = 12
# An empty write produces a single schema-only file, which is far smaller than this threshold.
NONEMPTY_THRESHOLD_BYTES = 16 << 10

PARTITION_BYTES_SETTING = "spark.touchcredit.partitionBytes"
DEFAULT_PARTITION_BYTES = 32 << 20
MAX_PARTITIONS = 1 << 14


@dataclass(frozen=True)
class Layer:
    """A table's data directory, of `size` bytes. Its rows supersede rows in earlier layers that match on `hides_by`.

    `buckets` maps each hash-partitioning column to its number of buckets.
    """

    folder: str
    holds_rows: bool = True
    hides_by: list[str] = field(default_factory=list)
    attached: bool = False
    size: int = 0
    buckets: dict[str, int] = field(default_factory=dict)


@dataclass
class Snapshot:
    """A view of the tables as of one commit, isolated from later commits."""

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, Table] = field(default_factory=dict)
    layers: dict[str, list[Layer]] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        return table.name in self.layers

    def may_have_rows(self, table: Table) -> bool:
        return any(layer.holds_rows for layer in self.layers.get(table.name, ()))

    def size(self, table: Table) -> int:
        """Return the number of bytes read by a full table scan."""
        return sum(layer.size for layer in self.layers.get(table.name, ()))

    def read(
        self,
        table: Table,
        *,
        among: DataFrame | None = None,
        near: DataFrame | None = None,
        provenance: bool = False,
    ) -> DataFrame:
        """Read the table, optionally semi-joined to `among` on all of that DataFrame's columns.

        `near` is a best-effort prefilter on the table's lookup columns that avoids a shuffle. The caller must
        still join on those columns, because the result can include non-matching rows, even superseded ones.
        """
        if not self.has(table):
            raise SchemaError(f"the store at {self.root} lacks table {table.name}")
        rows = self._merged(
            table, self.layers[table.name], among, among if near is None else near
        )
        return rows.select(*table.columns, *(table.provenance if provenance else ()))

    def _merged(
        self,
        table: Table,
        layers: list[Layer],
        among: DataFrame | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the layers on read, dropping rows that a later layer supersedes or deletes."""

        @cache
        def get_bucket_ids(column: str, buckets: int) -> list[int]:
            return [
                bucket
                for (bucket,) in near.select(_bucket_id(table, column, buckets))
                .distinct()
                .collect()
            ]

        @cache
        def find_hot_keys(columns: tuple[str, ...]) -> HotKeys:
            return HotKeys.find(scanned_df, *columns)

        def filter_with_salting(
            own: DataFrame,
            other: DataFrame,
            columns: Sequence[str],
            how: str,
            condition: str,
        ) -> DataFrame:
            salt_columns = []
            if remaining_key_columns := [
                name for name in table.key if name not in columns
            ]:
                own, other, salt_columns = find_hot_keys(tuple(columns)).salt(
                    own, other, by=remaining_key_columns[0]
                )
            return _filter_by(own, other, [*columns, *salt_columns], how, condition)

        pruning_columns = set(() if near is None else near.columns)
        rows = scanned_df = self._scan(
            table,
            [layer for layer in layers if layer.holds_rows] or layers[:1],
            pruning_columns,
            get_bucket_ids,
        )
        filter_columns = (
            [name for name in table.lookups if name in pruning_columns]
            if among is None
            else among.columns
        )
        if filter_columns:
            rows = prefilter_by_keys(rows, near.select(*filter_columns))
        if among is not None:
            rows = filter_with_salting(rows, among, among.columns, "left_semi", "true")
        for merge_key, superseding_layers in _group_layers_by_merge_key(layers).items():
            keys = self._scan(
                table,
                superseding_layers,
                pruning_columns & set(merge_key),
                get_bucket_ids,
            )
            if shared_columns := [name for name in filter_columns if name in merge_key]:
                keys = prefilter_by_keys(keys, near.select(*shared_columns))
            rows = filter_with_salting(
                rows,
                keys,
                merge_key,
                "left_anti",
                f"other.{LAYER} > coalesce(own.{LAYER}, 0)",
            )
        return rows

    def _scan(
        self,
        table: Table,
        layers: list[Layer],
        pruning_columns: Collection[str] = (),
        get_bucket_ids: Callable[[str, int], list[int]] | None = None,
    ) -> DataFrame:
        """Union the layers, pruning partitions on `pruning_columns` to those returned by `get_bucket_ids`."""
        metadata_types = {**table.provenance, LAYER: "int"}
        types = {**table.types, **metadata_types}
        scans = []
        for layer in layers:
            if layer.attached:
                null_exprs = [
                    f"CAST(NULL AS {sql_type}) AS {name}"
                    for name, sql_type in metadata_types.items()
                ]
                scans.append(
                    self.spark.read.schema(table.schema)
                    .parquet(layer.folder)
                    .selectExpr("*", *null_exprs)
                )
            elif layer.buckets:
                schema = to_ddl(
                    types | {_bucket_name(column): "int" for column in layer.buckets}
                )
                rows = self.spark.read.schema(schema).parquet(
                    f"{self.root}/{layer.folder}"
                )
                for column in layer.buckets.keys() & pruning_columns:
                    rows = rows.where(
                        col(_bucket_name(column)).isin(
                            get_bucket_ids(column, layer.buckets[column])
                        )
                    )
                scans.append(rows.select(*types))
        if unpartitioned_paths := [
            f"{self.root}/{layer.folder}"
            for layer in layers
            if not layer.attached and not layer.buckets
        ]:
            scans.append(
                self.spark.read.schema(to_ddl(types)).parquet(*unpartitioned_paths)
            )
        return reduce(DataFrame.unionByName, scans)


class Commit(Snapshot):
    """An open transaction that reads its own writes. `before` is the snapshot it started from.

    Writes return their rows read back from the new files, so downstream steps don't recompute
    them. NOT NULL constraints are enforced, but the caller is responsible for key uniqueness.
    """

    def __init__(self, before: Snapshot):
        copies = map(dict, (before.tables, before.layers, before.notes))
        super().__init__(before.spark, before.root, before.number + 1, *copies)
        self.before = before

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet files as the table's contents without copying or modifying them."""
        fs = FileSystem(self.spark, path)
        read_files(self.spark, path, table)
        self._start_over(
            table, Layer(fs.absolute(path), attached=True, size=fs.size(path))
        )

    def create(self, *tables: Table) -> list[Table]:
        """Create any missing tables as empty tables and return the ones created."""
        missing_tables = [table for table in tables if not self.has(table)]
        for table in missing_tables:
            null_exprs = [
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in table.types.items()
            ]
            self.overwrite(table, self.spark.range(0).selectExpr(*null_exprs))
        return missing_tables

    def overwrite(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows`."""
        require_columns(rows.columns, table.columns, f"a write to {table.name}")
        layer, written_df = self._write(table, rows, place=0)
        if layer.holds_rows or self.may_have_rows(table) or not self.has(table):
            self._start_over(table, layer)
        return written_df

    def rewrite(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace all of the table's layers with a single layer of `rows`, preserving its partitioning."""
        layer, written_df = self._write(
            table, rows, 0, self.layers[table.name][0].buckets
        )
        self._start_over(table, layer)
        return written_df

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new."""
        return self._add(table, rows, hides_by=[])

    def insert_new(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert only the rows whose key is not already in the table."""
        if self.may_have_rows(table):
            rows = rows.join(
                self._candidates(table, rows), list(table.key), "left_anti"
            )
        return self.append(table, rows)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert rows, replacing any existing row with the same key."""
        return self._add(table, rows, hides_by=list(table.key))

    def upsert_newer(self, table: Table, rows: DataFrame, version: str) -> DataFrame:
        """Upsert each row unless the existing row has an equal or higher value in provenance column `version`."""
        if self.may_have_rows(table):
            existing_df = self._candidates(table, rows).where(f"{version} IS NOT NULL")
            rows = _filter_by(
                rows,
                existing_df,
                table.key,
                "left_anti",
                f"other.{version} >= own.{version}",
            )
        return self.upsert(table, rows)

    def replace_groups(self, table: Table, rows: DataFrame, by: str) -> DataFrame:
        """Delete all existing rows that match `rows` on column `by`, then insert `rows`."""
        if not self.may_have_rows(table):
            return self.overwrite(table, rows)
        require_columns(rows.columns, table.columns, f"a write to {table.name}")
        layer, written_df = self._write(
            table, rows, place=len(self.layers[table.name]) + 1
        )
        self.retract(table, written_df.select(by))
        self._stack(table, layer)
        return written_df

    def retract(self, table: Table, keys: DataFrame) -> DataFrame:
        """Delete every row that matches a row of `keys` on all of that DataFrame's columns."""
        self.create(table)
        return self._hide(table, keys)

    def fold(self, table: Table, start: int = 0) -> None:
        """Compact the layers from `start` onward into tombstones for earlier layers, followed by the live rows."""
        retained_layers = self.layers[table.name][:start]
        layers_to_compact = self.layers[table.name][start:]
        data_layers = [layer for layer in layers_to_compact if layer.holds_rows]
        buckets = self._buckets(table, table.columns, data_layers)
        if not retained_layers:
            self._start_over(
                table,
                self._write(table, self._merged(table, layers_to_compact), 0, buckets)[
                    0
                ],
            )
            return
        self.layers[table.name] = retained_layers
        for merge_key, superseding_layers in _group_layers_by_merge_key(
            layers_to_compact
        ).items():
            self._hide(
                table,
                self._scan(table, superseding_layers).select(*merge_key),
                self._buckets(table, merge_key, superseding_layers),
            )
        if data_layers:
            layer, _ = self._write(
                table,
                self._merged(table, layers_to_compact),
                len(self.layers[table.name]),
                buckets,
            )
            self._stack(table, layer)

    def arrange_for_lookups(self, *tables: Table, ids: int = 1) -> None:
        """Hash-partition each unpartitioned table where a lookup of `ids` keys would benefit from partition pruning."""
        for table in tables:
            layers = self.layers[table.name]
            num_buckets = min(
                self._buckets(table, table.columns, layers).values(), default=0
            )
            if 0 < ids < num_buckets and not layers[0].buckets:
                self.fold(table)

    def tidy(self) -> None:
        """Compact modified tables that have too many layers, or whose deltas are larger than the base layer.

        A layer is retained while it is larger than all later layers combined, so each row is rewritten a
        logarithmic number of times.
        """
        for name, layers in list(self.layers.items()):
            delta_bytes = sum(layer.size for layer in layers[1:])
            needs_compaction = len(layers) > MAX_LAYERS or delta_bytes > max(
                layers[0].size, self._partition_bytes
            )
            if not needs_compaction or layers == self.before.layers.get(name):
                continue
            start = 0
            for index, layer in enumerate(layers[: MAX_LAYERS // 2]):
                if layer.holds_rows and layer.size <= sum(
                    later_layer.size for later_layer in layers[index + 1 :]
                ):
                    break
                start = index + 1 if layer.holds_rows else start
            self.fold(self.tables[name], start)

    @cached_property
    def _partition_bytes(self) -> int:
        return int(
            self.spark.conf.get(PARTITION_BYTES_SETTING, None)
            or DEFAULT_PARTITION_BYTES
        )

    def _buckets(
        self, table: Table, columns: Sequence[str], layers: list[Layer]
    ) -> dict[str, int]:
        """Return the bucket count for each lookup column in `columns`, or an empty dict if the layers are small."""
        lookup_columns = [column for column in table.lookups if column in columns]
        num_partitions = min(
            sum(layer.size for layer in layers) // self._partition_bytes, MAX_PARTITIONS
        )
        buckets_per_column = (
            int(num_partitions ** (1 / len(lookup_columns))) if lookup_columns else 0
        )
        return (
            dict.fromkeys(lookup_columns, buckets_per_column)
            if buckets_per_column > 1
            else {}
        )

    def _candidates(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return existing rows that may share a key with `rows`, prefiltering large tables to avoid a full shuffle."""
        is_small = self.size(table) <= self._partition_bytes
        return self.read(
            table, among=None if is_small else rows.select(*table.key), provenance=True
        )

    def _start_over(self, table: Table, layer: Layer) -> None:
        self.tables[table.name], self.layers[table.name] = table, [layer]

    def _add(self, table: Table, rows: DataFrame, hides_by: list[str]) -> DataFrame:
        if not self.may_have_rows(table):
            return self.overwrite(table, rows)
        require_columns(rows.columns, table.columns, f"a write to {table.name}")
        layer, written_df = self._write(table, rows, place=len(self.layers[table.name]))
        self._stack(table, layer, hides_by=hides_by)
        return written_df

    def _hide(
        self, table: Table, keys: DataFrame, buckets: Mapping[str, int] | None = None
    ) -> DataFrame:
        layer, written_df = self._write(
            table, keys.distinct(), len(self.layers[table.name]), buckets
        )
        self._stack(table, layer, holds_rows=False, hides_by=keys.columns)
        return written_df

    def _stack(self, table: Table, layer: Layer, **overrides: object) -> None:
        if layer.holds_rows:
            self.tables[table.name] = table
            self.layers[table.name] = [
                *self.layers[table.name],
                replace(layer, **overrides),
            ]

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        place: int,
        buckets: Mapping[str, int] | None = None,
    ) -> tuple[Layer, DataFrame]:
        """Write the table columns present in `rows` to a new directory and return the layer and the rows read back."""
        input_columns, buckets = set(rows.columns), dict(buckets or {})
        types = {
            name: sql_type
            for name, sql_type in {**table.types, **table.provenance}.items()
            if name in input_columns
        }
        cast_exprs = [
            f"CAST({_null_checked_sql(table, name)} AS {sql_type}) AS `{name}`"
            for name, sql_type in types.items()
        ]
        rows = rows.selectExpr(*cast_exprs, *([f"{place} AS {LAYER}"] if place else []))
        partition_columns = {
            _bucket_name(column): _bucket_id(table, column, num_buckets)
            for column, num_buckets in buckets.items()
        }
        if partition_columns:
            rows = rows.withColumns(partition_columns).hint(
                "rebalance", *partition_columns
            )
        folder = f"{table.name}/{self.number:08d}-{uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        rows.write.parquet(
            path, partitionBy=list(partition_columns) or None, compression="zstd"
        )
        written_df = self.spark.read.schema(to_ddl(types)).parquet(path)
        size = FileSystem(self.spark, path).size(path)
        return (
            Layer(
                folder,
                size > NONEMPTY_THRESHOLD_BYTES or not written_df.isEmpty(),
                size=size,
                buckets=buckets,
            ),
            written_df,
        )


def _bucket_name(column: str) -> str:
    return f"{column}_bucket"


def _bucket_id(table: Table, column: str, buckets: int) -> Column:
    return expr(
        f"CAST(pmod(xxhash64(CAST(`{column}` AS {table.types[column]})), {buckets}) AS INT)"
    )


def _group_layers_by_merge_key(
    layers: list[Layer],
) -> dict[tuple[str, ...], list[Layer]]:
    merge_keys = dict.fromkeys(
        tuple(layer.hides_by) for layer in layers if layer.hides_by
    )
    return {
        merge_key: [layer for layer in layers if tuple(layer.hides_by) == merge_key]
        for merge_key in merge_keys
    }


def _null_checked_sql(table: Table, name: str) -> str:
    """Return a SQL expression for the column that fails the write on a NOT NULL violation."""
    if name not in table.required:
        return f"`{name}`"
    return f"coalesce(`{name}`, raise_error('{table.name} allows no null in {name}'))"


def _filter_by(
    own: DataFrame, other: DataFrame, columns: Sequence[str], how: str, condition: str
) -> DataFrame:
    """Semi-join or anti-join on `columns` plus a `condition` that can reference the aliases `own` and `other`."""
    join_condition = " AND ".join(
        [*(f"own.`{name}` = other.`{name}`" for name in columns), condition]
    )
    return own.alias("own").join(other.alias("other"), expr(join_condition), how)


class Store:
    """A set of tables stored under `root`, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        # Commit numbers are contiguous, so an exponential search finds the latest with few existence checks.
        upper_bound = next(
            2**power
            for power in count()
            if not self._files.exists(self._manifest_path(2**power))
        )
        latest = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self._files.exists(self._manifest_path(n)),
        )
        if not latest:
            return Snapshot(self.spark, self.root, number=0)
        manifest = json.loads(self._files.read_text(self._manifest_path(latest)))
        tables = {
            name: Table(**table_spec) for name, table_spec in manifest["tables"].items()
        }
        layers = {
            name: [Layer(**spec) for spec in layer_specs]
            for name, layer_specs in manifest["layers"].items()
        }
        return Snapshot(
            self.spark, self.root, latest, tables, layers, manifest["notes"]
        )

    def read(self, table: Table, *, provenance: bool = False) -> DataFrame:
        return self.snapshot().read(table, provenance=provenance)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Commit the block's changes atomically on exit. Nothing is committed if the block raises.

        Concurrency is optimistic: if two writers start from the same snapshot, the second to commit fails.
        """
        commit = Commit(self.snapshot())
        yield commit
        if (commit.layers, commit.notes) == (commit.before.layers, commit.before.notes):
            return
        commit.tidy()
        manifest = {
            "tables": commit.tables,
            "layers": commit.layers,
            "notes": commit.notes,
        }
        self._files.publish_text(
            self._manifest_path(commit.number),
            json.dumps(manifest, default=asdict, indent=2),
        )

    def compact(self) -> None:
        """Compact each multi-layer table into a single Parquet directory for faster reads."""
        with self.commit() as commit:
            for name, table in commit.before.tables.items():
                if len(commit.layers[name]) > 1:
                    commit.fold(table)

    def unused_folders(self) -> list[str]:
        """List directories left over from older snapshots or failed jobs. The store never deletes them."""
        snapshot = self.snapshot()
        referenced_folders = {
            layer.folder for layers in snapshot.layers.values() for layer in layers
        }
        next_commit_prefix = f"{snapshot.number + 1:08d}"
        return [
            f"{self.root}/{table}/{name}"
            for table in snapshot.layers
            for name in self._files.names(f"{self.root}/{table}")
            if f"{table}/{name}" not in referenced_folders and name < next_commit_prefix
        ]

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:08d}.json"
