"""Corpus queries that run each operator with its default settings on a directory of Parquet tables."""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
    when,
)

from touchcredit.llm.bpe import BytePairCodec
from touchcredit.llm.exact_dedup import find_duplicate_groups
from touchcredit.llm.extraction import extract_main_text
from touchcredit.llm.jaccard_join import find_similarity_groups
from touchcredit.llm.mixing import MixtureConfig, sample_mixture
from touchcredit.llm.neighbours import MultiIndex
from touchcredit.llm.quality import QualityClassifier
from touchcredit.llm.secret_scan import BASE_RULES, BlobScanLog
from touchcredit.llm.shingles import SimilarityConfig
from touchcredit.llm.toxicity import ToxicityClassifier
from touchcredit.llm.training import is_held_out
from touchcredit.llm.url_filter import classify_urls, build_rule_table
from touchcredit.sources.scratch import new_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
GOOD_FROM, TOXIC_FROM = 0.3, 0.5

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

# Documents have a source but no domain, so it is mapped here. Unlisted sources are treated as general web text.
DOMAINS = {
    "reference": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
}
DEFAULT_MIXTURE = MixtureConfig(
    weights={("web",): 5, ("reference",): 3, ("news",): 2, ("*", "en"): 3},
    share=0.8,
    max_epochs=2,
)

# DuckDB equivalents of the queries with the same names, to be run against views of the tables.
EXACT_DUPLICATES_SQL = (
    files("touchcredit.llm") / "sql" / "exact_duplicates.sql"
).read_text()
NEAR_DUPLICATES_SQL = (
    files("touchcredit.llm") / "sql" / "near_duplicates.sql"
).read_text()


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the host's template and other boilerplate."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_template_words", "n_marked_words"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups = find_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, excluding the vector itself."""
    vectors = read(spark, data_dir, "embeddings")
    return MultiIndex.build(vectors).search(
        vectors.where(col("vec_id") % 20 == 0), k=20
    )


def load_standard_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenized = load_standard_codec().round_trip(read(spark, data_dir, "documents"))
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Find the secret spans in each document. Pass an existing scan log path as `ledger` to scan incrementally."""

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    scan_log = BlobScanLog(spark, ledger or new_folder(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_log.scan(read(spark, data_dir, "documents"), keys=["doc_id"]).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality from its text and log2-bucketed `n_chars`."""
    docs = read(spark, data_dir, "documents")
    model = QualityClassifier.fit(
        docs, _read_training_labels(spark, data_dir), metadata=["floor(log2(n_chars))"]
    )
    return _predict_labels(docs, model.score(), GOOD_FROM)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    return ToxicityClassifier.fit(
        read(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    return _predict_labels(
        read(spark, data_dir, "documents"),
        fit_toxicity_model(spark, data_dir).score(),
        TOXIC_FROM,
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").where(~is_held_out())


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and links, at Jaccard similarity >= 85% on 4-word shingles."""
    return find_similarity_groups(
        read(spark, data_dir, "documents"), SimilarityConfig(width=4, percent=85)
    )


def with_domain(docs: DataFrame) -> DataFrame:
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the default mixture, returning one row per document for each epoch that uses it."""
    sampled = sample_mixture(
        with_domain(read(spark, data_dir, "documents")), DEFAULT_MIXTURE
    )
    return sampled.select(
        "doc_id", *DEFAULT_MIXTURE.levels, "epoch", "n_tokens", "leaf_quota"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: str | None = None,
    redirects: str | None = None,
) -> DataFrame:
    """Classify each page as allowed or blocked, either by a rule or as an alias of a blocked URL."""
    rules_df = (
        spark.read.parquet(rules)
        if rules
        else build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    )
    return classify_urls(
        read(spark, data_dir, "pages"),
        rules_df,
        spark.read.parquet(redirects) if redirects else None,
    )
