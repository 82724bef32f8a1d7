"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage consumes the previous stage's output, and every stage except the last preserves the input schema.
Null text is treated as empty, other nulls are preserved, extra columns pass through regardless of name, and
empty input produces empty output. See the operators' docstrings for tie-breaking and duplicate row handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from touchcredit.llm.columns import row_as_struct
from touchcredit.llm.exact_dedup import drop_exact_duplicates
from touchcredit.llm.jaccard_join import drop_near_duplicates
from touchcredit.llm.mixing import sample_mixture
from touchcredit.llm.queries import (
    DEFAULT_MIXTURE,
    TOXIC_FROM,
    read,
    load_standard_codec,
    fit_toxicity_model,
    with_domain,
)
from touchcredit.llm.shingles import SimilarityConfig
from touchcredit.sources.scratch import new_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return docs.where(fit_toxicity_model(spark, sf_dir).score() < TOXIC_FROM)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default mixture. A document from an upsampled source appears once per epoch that uses it."""
    packed_df = docs.select(
        "doc_id", "text", "lang", "source", row_as_struct(docs).alias("document")
    )
    return sample_mixture(with_domain(packed_df), DEFAULT_MIXTURE).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and the SHA-256 digest of the decoded text for each row."""
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    tokenised_df = load_standard_codec().round_trip(docs)
    return tokenised_df.select(
        "doc_id", n_tokens, "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to the shared folder and reading it back."""
    scratch_dir = new_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
