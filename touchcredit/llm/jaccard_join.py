"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Under a global shingle order, two similar sets share at least one shingle in their prefixes, plus one more
for each shingle added to those prefixes (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).
Each document uses the prefix length with the lowest estimated cost of generating and verifying candidates.

1. Identical sets are deduplicated into one node, and only prefixes are shuffled to find shared shingles.
2. Nodes with too few shared prefix shingles cannot match and are pruned. This removes most of a corpus.
3. The rest are binned by family (a group of similar nodes). Each node is replicated to the bins where a larger
   family contains enough of its prefix, so shingles are joined to bins and never to other documents.
4. Candidates are verified in tiles, each made up of one bin and a bounded number of probes from other bins,
   and the per-tile components are merged.

Counting links requires comparing every pair of distinct near duplicates. Computing only components does not:
a family that spans several bins is first connected through a few sampled nodes, after which cross-bin
comparisons within a component are skipped.

Texts are split on ASCII whitespace after lower-casing A-Z, without truncation. Texts that are null or have
no words match nothing. Rows with null or duplicate ids are treated as ordinary documents, and empty input
returns an empty result. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    forall,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from touchcredit.llm.bins import HashBins
from touchcredit.llm.columns import text_or_empty, row_as_struct
from touchcredit.llm.components import connected_components
from touchcredit.llm.jaccard_tiles import LINKS_SCHEMA, link_tile
from touchcredit.llm.shingles import (
    DEFAULT_COUNTERS,
    SHINGLES_PER_MATCH,
    SIGNATURE_SCHEMA,
    ShingleOrder,
    SimilarityConfig,
)
from touchcredit.operators.skew import broadcast_if_small, salted_join
from touchcredit.sources.scratch import checkpoint, scratch_tables

BIN_SHINGLES = 1 << 19
# Fixed per-set cost in a tile, added to the shingle count to limit the number of small sets in a bin.
SET_OVERHEAD = 128
SAMPLES_PER_BIN = 4

MaterialiseFn = Callable[[DataFrame], DataFrame]


def find_similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    bin_shingles: int = BIN_SHINGLES,
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Assign each (`doc_id`, `text`) row to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and, if `count_links`
    is set, `n_links`. Increasing `counters` separates rare and common shingles more accurately, which
    reduces the number of candidates in a large corpus.
    """
    groups = _compute_groups(
        docs, similarity, count_links, bin_shingles, counters
    ).drop("locator", "keeper")
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bin_shingles: int = BIN_SHINGLES,
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    groups = _compute_groups(docs, similarity, False, bin_shingles, counters)
    is_canonical = col("locator") == col("keeper")
    drop_count, keep_count, distinct_keep_count = groups.agg(
        count_if(~is_canonical),
        count_if(is_canonical),
        count_distinct(when(is_canonical, col("locator"))),
    ).first()
    duplicates = broadcast_if_small(
        groups.where(~is_canonical).select("locator"), drop_count
    )
    deduplicated = docs.select(
        _row_fingerprint(), row_as_struct(docs).alias("row")
    ).join(duplicates, "locator", "left_anti")
    if distinct_keep_count < keep_count:
        dedup_window = Window.partitionBy("locator").orderBy(
            xxhash64(col("row").cast("string"))
        )
        deduplicated = deduplicated.withColumn(
            "place", F.row_number().over(dedup_window)
        ).where("place = 1")
    return deduplicated.select("row.*")


def _row_fingerprint() -> Column:
    """Hash `doc_id` and `text` into a join key that is stable across scans, even for null or duplicate ids."""
    content = concat_ws(
        ":", coalesce(col("doc_id").cast("string"), lit("")), text_or_empty()
    )
    return unhex(md5(content)).alias("locator")


def _compute_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    bin_shingles: int,
    counters: int,
) -> DataFrame:
    texts = docs.select("doc_id", _row_fingerprint(), text_or_empty().alias("text"))
    order = ShingleOrder.fit(texts, similarity, counters)
    with scratch_tables(docs.sparkSession) as materialise:
        signatures = texts.mapInArrow(
            order.sign, f"{texts.drop('text').schema.toDDL()}, {SIGNATURE_SCHEMA}"
        )
        signatures = materialise(
            signatures.withColumn("node", monotonically_increasing_id())
        )
        canonical_doc = F.min(
            struct(isnull("doc_id").alias("unnamed"), "doc_id", "locator")
        ).alias("first")
        identical_sets = signatures.where("size > 0").groupBy("digest", "size")
        nodes = materialise(
            identical_sets.agg(
                F.min("node").alias("node"), count("*").alias("copies"), canonical_doc
            )
        )

        excluded_nodes = materialise(
            signatures.select("node").join(nodes, "node", "left_anti")
        )
        shared_prefixes = _find_shared_prefixes(
            signatures.join(
                broadcast_if_small(excluded_nodes, excluded_nodes.count()),
                "node",
                "anti",
            ),
            similarity,
        )
        sets = nodes.select("node", "size", "copies", "first.locator")
        candidates = materialise(
            choose_prefix_matches(sets.join(shared_prefixes, "node"), similarity)
        )
        links = _CandidateVerifier(
            candidates, texts, order, bin_shingles, materialise
        ).run(count_links)

        components = _with_components(nodes, links, materialise)
        joined = salted_join(
            signatures.drop("prefix", "crowd"), components, "digest", "left", by="node"
        )
        return checkpoint(
            joined.select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("first.doc_id", "doc_id").alias("component_id"),
                coalesce("links", lit(0)).alias("n_links"),
                "locator",
                coalesce("first.locator", "locator").alias("keeper"),
            )
        )


def _max_missing_shingles(similarity: SimilarityConfig) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a matching set."""
    return expr(f"size * {100 - similarity.percent} div 100")


def _find_shared_prefixes(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Collect the prefix shingles that each `node` shares with other nodes.

    For each shingle, `others` counts the other nodes that contain it, and `level` is the lowest required
    match count whose prefix includes it. A node's `family` is one of its most widely shared shingles.
    Among frequent shingles the earliest is chosen, because prefixes end at different positions.
    """
    entries = signatures.select(
        "node",
        "size",
        posexplode(arrays_zip("prefix", "crowd")).alias("place", "entry"),
    )
    level = greatest(col("place") + 1 - _max_missing_shingles(similarity), lit(1)).cast(
        "int"
    )
    postings = entries.select(
        "node",
        col("entry.prefix").alias("shingle"),
        level.alias("level"),
        "entry.crowd",
    )
    # Frequent shingles are already known to be shared, so also partition them by node to avoid skew.
    shingle_window = Window.partitionBy("shingle", when(col("crowd") > 0, col("node")))
    shared_postings = postings.withColumn(
        "others", greatest(count("*").over(shingle_window) - 1, "crowd")
    ).where("others > 0")
    return shared_postings.groupBy("node").agg(
        expr("collect_list(struct(shingle, level, others)) AS shared"),
        expr(
            "min(struct(-floor(log(4, others)), crowd, -others, shingle)).shingle AS family"
        ),
    )


def choose_prefix_matches(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Prune sets that cannot match and add `matches`, the required prefix overlap with the lowest estimated cost.

    A longer prefix scans more postings, but each candidate must account for `matches` of them, and the
    candidates are always a subset of those for the shortest prefix. Verifying one costs the set's `size`.
    """

    def filter_prefix(matches: Column | int) -> Column:
        return F.filter("shared", lambda entry: entry["level"] <= matches)

    def count_postings(matches: Column | int) -> Column:
        return aggregate(
            filter_prefix(matches), lit(0.0), lambda acc, entry: acc + entry["others"]
        )

    def estimate_cost(matches: Column) -> Column:
        cost = count_postings(matches) + col("size") * least(
            count_postings(1), floor(count_postings(matches) / matches)
        )
        return struct(cost.alias("cost"), matches.alias("matches"))

    # Try powers of two, capped at the overlap that the smallest possible matching set's prefix supports.
    min_size = col("size") - _max_missing_shingles(similarity)
    max_matches = least(
        similarity.max_matches + floor(min_size / SHINGLES_PER_MATCH), min_size
    )
    match_options = transform(
        sequence(lit(0), ceil(log2(max_matches))),
        lambda n: least(F.pow(2, n).cast("long"), max_matches),
    )
    candidates = sets.where(
        forall(match_options, lambda matches: size(filter_prefix(matches)) >= matches)
    )
    return candidates.withColumn(
        "matches", array_min(transform(match_options, estimate_cost))["matches"]
    )


class _CandidateVerifier:
    """Partitions candidates into bins and co-locates potential matches in tiles for verification."""

    def __init__(
        self,
        candidates: DataFrame,
        texts: DataFrame,
        order: ShingleOrder,
        bin_shingles: int,
        materialise: MaterialiseFn,
    ):
        self._order = order
        self._capacity = bin_shingles
        self._set_aside = materialise
        self._bins = HashBins.plan(
            candidates, "family", col("size") + SET_OVERHEAD, bin_shingles
        )
        self._binned = materialise(self._bins.deal(candidates, xxhash64("node")))
        candidate_keys = broadcast_if_small(
            candidates.select("locator", "node"), candidates.count()
        )
        self._texts = (
            texts.join(candidate_keys, "locator")
            .select("node", "text")
            .dropDuplicates(["node"])
        )

    def run(self, count_links: bool) -> DataFrame:
        """Verify the candidates and return the `link_tile` output.

        Checks all candidate pairs if `count_links` is set, otherwise only enough to determine the components.
        """
        if count_links or self._bins.split.isEmpty():
            ranked = self._ranked(self._binned, group="family", tie="bin")
            return self._link(ranked, self._visits(ranked, _postings(ranked)))

        initial_links = self._scout()
        with_roots = self._binned.join(
            connected_components(initial_links.select("node", "anchor")), "node", "left"
        )
        ranked = self._ranked(
            self._set_aside(with_roots.withColumn("root", coalesce("root", "node"))),
            "root",
            "root",
        )
        postings = _postings(ranked)
        max_ranks = postings.groupBy("shingle").agg(F.max("rank").alias("highest"))
        probe_postings = salted_join(postings, max_ranks, "shingle", by="node").where(
            "rank < highest"
        )
        return initial_links.union(
            self._link(ranked, self._visits(ranked, self._set_aside(probe_postings)))
        )

    def _ranked(self, binned: DataFrame, group: str, tie: str) -> DataFrame:
        """Add a `rank` based on group size.

        In a cross-bin pair the lower-ranked node is replicated, so a large group is never copied to
        an isolated node's bin.
        """
        group_sizes = binned.groupBy(group).agg(floor(log2(count("*"))).alias("heft"))
        with_sizes = salted_join(binned, group_sizes, group, by="node")
        return self._set_aside(
            with_sizes.withColumn("rank", struct("heft", col(tie).alias("tie")))
        )

    def _scout(self) -> DataFrame:
        """Find initial links for multi-bin families: within each bin, and from sampled nodes to the family's last bin."""
        split_families = self._binned.where("parts > 1").withColumn(
            "rank", expr("struct(0L AS heft, bin AS tie)")
        )
        row_number = F.row_number().over(
            Window.partitionBy("family", "bin").orderBy(desc(size("shared")), "node")
        )
        samples = split_families.withColumn("place", row_number).where(
            col("place") <= SAMPLES_PER_BIN
        )
        probes = samples.withColumn(
            "tile_bin", F.max("bin").over(Window.partitionBy("family"))
        ).where("tile_bin > bin")
        return self._link(
            split_families, self._set_aside(probes.select("node", "size", "tile_bin"))
        )

    def _visits(self, ranked: DataFrame, probe_postings: DataFrame) -> DataFrame:
        """Pair each `node` with every other bin (`tile_bin`) whose higher-ranked nodes contain enough of its prefix."""
        grouped_postings = _postings(ranked).groupBy(
            "shingle", col("bin").alias("tile_bin")
        )
        inverted_index = self._set_aside(
            grouped_postings.agg(
                F.min("level").alias("held_at"), F.max("rank").alias("top_rank")
            )
        )
        joined = salted_join(
            probe_postings.where("level <= matches"),
            inverted_index,
            "shingle",
            by="node",
        )
        hits = joined.where(
            "tile_bin <> bin AND rank < top_rank AND held_at <= matches"
        )
        return self._set_aside(
            hits.groupBy("node", "size", "matches", "tile_bin")
            .count()
            .where("count >= matches")
        )

    def _link(self, ranked: DataFrame, visits: DataFrame) -> DataFrame:
        """Verify each bin against itself and against batches of the cross-bin probes in `visits`."""
        load_factor = F.sum(col("size") + SET_OVERHEAD) / self._capacity
        batch_counts = broadcast_if_small(
            visits.groupBy("tile_bin").agg(ceil(load_factor).alias("turns")),
            self._bins.count,
        )
        probe_assignments = visits.join(batch_counts, "tile_bin").selectExpr(
            "node",
            "tile_bin",
            "pmod(hash(node), turns) AS turn",
            "false AS is_resident",
        )
        local_nodes = ranked.selectExpr("node", "bin AS tile_bin").join(
            batch_counts, "tile_bin", "left"
        )
        tile_assignments = probe_assignments.union(
            local_nodes.selectExpr(
                "node",
                "tile_bin",
                "explode(sequence(0, coalesce(turns, 1) - 1))",
                "true",
            )
        )

        members = ranked.select("node", "family", "rank.*", "copies", "matches").join(
            self._texts, "node"
        )
        tiles = members.join(tile_assignments, "node").withColumn(
            "is_probe", expr("NOT is_resident OR turn = 0")
        )
        order = self._order
        links = tiles.groupBy("tile_bin", "turn").applyInArrow(
            lambda tile: link_tile(tile, order), LINKS_SCHEMA
        )
        return self._set_aside(links)


def _postings(ranked: DataFrame) -> DataFrame:
    return ranked.select("node", "size", "bin", "rank", "matches", inline("shared"))


def _with_components(
    nodes: DataFrame, links: DataFrame, materialise: MaterialiseFn
) -> DataFrame:
    """Return each set's `digest`, its component's canonical document (`first`) and its per-document `links` count."""
    roots = connected_components(links.select("node", "anchor"))
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
    )
    members = materialise(
        nodes.join(link_counts, "node", "left").select(
            "digest",
            "first",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
        )
    )
    canonical_docs = members.groupBy("root").agg(F.min("first").alias("first"))
    return salted_join(members.drop("first"), canonical_docs, "root", by="digest").drop(
        "root"
    )
