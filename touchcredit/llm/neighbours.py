"""Approximate maximum inner product search with an inverted multi-index.

Based on Babenko and Lempitsky, "The Inverted Multi-Index" (2012). The two halves of a vector are quantised
separately, and the pair of centroids identifies its cell. A query probes cells in order of summed distance,
here the negated inner products of its halves with the centroids, and the candidates are reranked exactly.

The search depth (entries scanned per query) depends on the data, so it is calibrated: a sample of the queries
is searched by brute force, and all queries use the depth at which that sample reaches the target recall.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from touchcredit.llm.arrays import (
    to_list_array,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
)
from touchcredit.sources.scratch import checkpoint

MAX_CENTROIDS = 512
ENTRIES_PER_CELL = 48
KMEANS_ITERATIONS = 10
SCORES_PER_STEP = 1 << 20
CANDIDATE_SCHEMA = "query_id long, vec_id long, cell int, score double"
RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, sample_recall double"
)


def clean_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding`, dropping null ids and null, all-zero or non-finite vectors.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vectors = df.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_vectors = vectors.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        return cls(
            *(
                _fit_kmeans(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.array_split(vectors, 2, axis=1)
        return (
            _find_nearest_centroids(first, self.first) * len(self.second)
            + _find_nearest_centroids(second, self.second)
        ).astype(np.int32)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. The heap holds only the frontier of the grid of sorted centroids."""
        first, second = np.array_split(query, 2)
        rows = sorted(zip((-self.first @ first).tolist(), range(len(self.first))))
        columns = sorted(zip((-self.second @ second).tolist(), range(len(self.second))))
        frontier = [(rows[0][0] + columns[0][0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i][1] * len(columns) + columns[j][1]
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (rows[i + 1][0] + columns[0][0], i + 1, 0))
            if j + 1 < len(columns):
                heapq.heappush(frontier, (rows[i][0] + columns[j + 1][0], i, j + 1))


@dataclass(frozen=True)
class ShardLayout:
    """Partitions entries in cell order into shards of `shard_rows`, so that a skewed cell spans several shards."""

    offsets: np.ndarray
    shard_rows: int

    def shards_of(self, cells: np.ndarray, salts: np.ndarray) -> np.ndarray:
        cell_sizes = self.offsets[cells + 1] - self.offsets[cells]
        return (self.offsets[cells] + salts % cell_sizes) // self.shard_rows

    def by_shard(self, cells: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Group ascending, non-empty cells by shard, returning the shard ids and the cells in each."""
        first_shards = self.offsets[cells] // self.shard_rows
        shards_per_cell = (
            (self.offsets[cells + 1] - 1) // self.shard_rows - first_shards + 1
        )
        shards, counts = np.unique(
            concat_ranges(first_shards, shards_per_cell), return_counts=True
        )
        return shards, to_list_array(np.repeat(cells, shards_per_cell), counts)


@dataclass(frozen=True)
class MultiIndex:
    """An index of all valid vectors with the most common dimension; see `clean_vectors`."""

    entries: DataFrame
    codebooks: Codebooks | None
    layout: ShardLayout | None

    @classmethod
    def build(
        cls, df: DataFrame, fit_rows: int = 16_384, shard_rows: int = 8192
    ) -> MultiIndex:
        """Fit the centroids on at most `fit_rows` vectors, then index all vectors, about `shard_rows` per task."""
        vectors = checkpoint(clean_vectors(df))
        length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        most_common = length_counts.orderBy(desc("count"), "length").first()
        if most_common is None:
            return cls(vectors, None, None)
        vectors = vectors.where(F.size("embedding") == most_common["length"])
        n_centroids = min(
            math.isqrt(most_common["count"] // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(
            _to_matrix(_sample_vectors(vectors, fit_rows).toArrow()["embedding"]),
            n_centroids,
        )

        @arrow_udf("int")
        def get_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells_of(_to_matrix(embeddings)))

        entries = checkpoint(vectors.withColumn("cell", get_cell("embedding")))
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        layout = ShardLayout(lengths_to_offsets(cell_sizes), shard_rows)

        @arrow_udf("long")
        def get_shard(cells: pa.Array, salts: pa.Array) -> pa.Array:
            return pa.array(layout.shards_of(cells.to_numpy(), salts.to_numpy()))

        return cls(
            checkpoint(
                entries.withColumn("shard", get_shard("cell", xxhash64("vec_id")))
            ),
            codebooks,
            layout,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        measured_queries: int = 256,
    ) -> DataFrame:
        """Return the top `k` neighbours of each query, excluding its own id.

        The columns are `query_id`, `rank`, `vec_id`, `score` and `sample_recall`. Scores are exact, and ties are
        broken by ascending id. `sample_recall` is the recall on the `measured_queries` queries used to calibrate
        the search depth. Queries with invalid vectors or the wrong dimension are dropped, and an empty index
        returns no rows.
        """
        if self.codebooks is None:
            return queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
        queries = self._usable(queries)
        depth, sample_recall = self._depth_for(
            checkpoint(_sample_vectors(queries, measured_queries)), k, recall
        )
        return (
            self._probe(queries, k, depth)
            .drop("cell")
            .withColumn("sample_recall", lit(sample_recall))
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force search over all entries, with the same output format as `search`."""
        if self.codebooks is None:
            return queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
        return (
            self._probe(self._usable(queries), k, math.inf)
            .drop("cell")
            .withColumn("sample_recall", lit(1.0))
        )

    def _usable(self, queries: DataFrame) -> DataFrame:
        return checkpoint(
            clean_vectors(queries).where(
                F.size("embedding") == self.codebooks.dimension
            )
        )

    def _depth_for(self, sample: DataFrame, k: int, recall: float) -> tuple[int, float]:
        """Return the search depth needed to reach `recall` on the sample, and the recall achieved at that depth."""
        true_cells = (
            self._probe(sample, k, math.inf)
            .groupBy("query_id")
            .agg(collect_list("cell"))
        )
        vectors = dict(sample.collect())
        cell_sizes = np.diff(self.layout.offsets)
        required_depths = []
        for query_id, cells in true_cells.collect():
            probe_order = np.fromiter(
                self.codebooks.traverse(np.array(vectors[query_id])), np.int64
            )
            scan_offsets = np.empty_like(cell_sizes)
            scan_offsets[probe_order] = lengths_to_offsets(cell_sizes[probe_order])[:-1]
            required_depths.extend(scan_offsets[cells] + 1)
        if not required_depths:
            return k + 1, 1.0
        depth = max(int(np.quantile(required_depths, recall, method="higher")), k + 1)
        return depth, float(np.mean(np.array(required_depths) <= depth))

    def _probe(self, queries: DataFrame, k: int, depth: float) -> DataFrame:
        """Return the top `k` of each query's first `depth` candidates. A task handles one shard and one query block."""
        n_blocks = queries.count() // self.layout.shard_rows + 1
        probes = queries.mapInArrow(
            partial(_visits, codebooks=self.codebooks, layout=self.layout, depth=depth),
            f"query_id long, query {dict(queries.dtypes)['embedding']}, shard long, cells array<int>",
        ).withColumn("block", pmod(F.hash("query_id"), lit(n_blocks)))
        replicated_entries = self.entries.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        cogrouped = probes.groupBy("shard", "block").cogroup(
            replicated_entries.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            lambda left, right: _rerank(left, right, k), CANDIDATE_SCHEMA
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "cell"
        ).where(col("rank") <= k)


def _visits(
    batches: Iterable[pa.RecordBatch],
    codebooks: Codebooks,
    layout: ShardLayout,
    depth: float,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per query and shard, listing the cells to probe. Cells are always scanned in full."""
    cell_sizes = np.diff(layout.offsets).tolist()
    for batch in batches:
        buffer, buffer_size = [], 0
        for row_idx, query in enumerate(_to_matrix(batch["embedding"])):
            cells, n_candidates = [], 0
            for cell in filter(cell_sizes.__getitem__, codebooks.traverse(query)):
                cells.append(cell)
                n_candidates += cell_sizes[cell]
                if n_candidates >= depth:
                    break
            shards, cell_lists = layout.by_shard(np.array(sorted(cells), np.int32))
            buffer.append((np.full(len(shards), row_idx), shards, cell_lists))
            buffer_size += len(cells) + len(shards) * len(query)
            if buffer_size >= SCORES_PER_STEP or row_idx == len(batch) - 1:
                row_indices, shards, cell_lists = zip(*buffer)
                query_batch = batch.take(np.concatenate(row_indices)).rename_columns(
                    ["query_id", "query"]
                )
                yield query_batch.append_column(
                    "shard", pa.array(np.concatenate(shards))
                ).append_column("cells", pa.concat_arrays(cell_lists))
                buffer, buffer_size = [], 0


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` entries from its probed cells within one shard."""
    query_ids = probes["query_id"].to_numpy()
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(probes) and len(entries):
        queries = _to_matrix(probes["query"])
        vectors = _to_matrix(entries["embedding"])
        probed_cells = probes["cells"].to_numpy()
        # Matrix product rounding varies between rows, so use it only to shortlist candidates, with a tolerance.
        tolerance = (
            1e-15
            * vectors.shape[1]
            * np.abs(vectors).max()
            * np.abs(queries).sum(axis=1)
        )
        batch_size = max(SCORES_PER_STEP // len(entries), 1)
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            is_candidate = np.array(
                [
                    np.isin(cells, query_cells, kind="table")
                    for query_cells in probed_cells[batch]
                ]
            )
            is_candidate &= ids != query_ids[batch, None]
            approx_scores = np.where(is_candidate, queries[batch] @ vectors.T, -np.inf)
            kth = -min(k, len(entries))
            threshold = (
                np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance[batch]
            )
            query_idx, vec_idx = np.nonzero(
                is_candidate & (approx_scores >= threshold[:, None])
            )
            query_idx += start
            scores = sum(
                queries[query_idx, dim] * vectors[vec_idx, dim]
                for dim in range(vectors.shape[1])
            )
            order = np.lexsort((ids[vec_idx], -scores, query_idx))
            top_k = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            results.append((query_idx[top_k], vec_idx[top_k], scores[top_k]))
    query_idx, vec_idx, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[vec_idx],
            "cell": cells[vec_idx],
            "score": scores,
        }
    )


def _sample_vectors(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(size)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from distinct points so that duplicates seed at most one centroid."""
    rng = np.random.default_rng(0)
    projections = (points * rng.normal(size=points.shape[1])).sum(axis=1)
    order = np.argsort(projections)
    centroids = points[
        rng.permutation(order[mark_run_starts(projections[order])])[:n_centroids]
    ]
    for _ in range(KMEANS_ITERATIONS):
        membership = (
            _find_nearest_centroids(points, centroids)
            == np.arange(len(centroids))[:, None]
        )
        sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            sizes > 0,
            membership.astype(float) @ points / np.maximum(sizes, 1),
            centroids,
        )
    return centroids
