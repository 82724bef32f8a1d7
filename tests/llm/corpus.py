"""Small test corpora. All texts, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb

from tests.comparison import SPARK_TYPES, assert_same_rows
from touchcredit.sources.inputs import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "digest row leaf size node score locator host bin blob key draw place count domain label odd.name".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["an", "te", "ri", "so", "mu", "ké", "lo", "vi"], k=3))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text) rows, with extra conflicting columns."""
    return with_conflicting_columns(
        create_small_dataframe(
            spark, list(rows), "doc_id bigint, text string"
        ).repartition(3)
    )


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), PAGE_SCHEMA).repartition(3)
    )


EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a row without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id"),
    (9005, "for two different texts"),
    (9006, "THE Same Row twice"),
    (9007, "Été 😀 \x00 İ\u00a0ß"),
    (9008, "été 😀 \x00 İ\u00a0ß"),
    (9009, generate_text(-1, 40_000)),
]


def assert_matches_statement(actual_df, documents, sql: str) -> None:
    """Assert that the schema and rows match the DuckDB result of `sql` on `documents` (a DataFrame or directory)."""
    conn = duckdb.connect()
    if isinstance(documents, str):
        conn.read_parquet(str(Path(documents, "documents.parquet"))).create_view(
            "documents"
        )
    else:
        conn.register("documents", documents.select("doc_id", "text").toArrow())
    expected = conn.sql(sql)
    assert actual_df.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(actual_df, expected.fetchall())


def write_corpus_tables(path: Path, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)
