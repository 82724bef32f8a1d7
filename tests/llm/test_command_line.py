"""Tests for the command-line interface. All credentials and URLs are synthetic."""

from tests.llm.corpus import write_corpus_tables, make_pages_df, make_documents_df
from touchcredit.llm.__main__ import main
from touchcredit.llm.url_filter import build_rule_table
from touchcredit.sources.inputs import create_small_dataframe


def test_job_writes_output(spark, tmp_path):
    source = write_corpus_tables(
        tmp_path, documents=make_documents_df(spark, [(1, "same"), (2, "SAME")])
    )
    main(["exact_duplicates", "--source", source, "--output", f"{tmp_path}/result"])
    assert sorted(
        row[:2] for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ) == [(1, 2), (2, 2)]


def test_ledger_persists_across_runs(spark, tmp_path):
    rows = [(1, "password=not-a-real-one"), (2, "nothing here")]
    for day in (1, 2):
        source = write_corpus_tables(
            tmp_path / f"day{day}", documents=make_documents_df(spark, rows[:day])
        )
        main(
            [
                "secret_spans",
                "--source",
                source,
                "--ledger",
                f"{tmp_path}/ledger",
                "--output",
                f"{source}/result",
            ]
        )
    assert sorted(
        row[:2] for row in spark.read.parquet(f"{source}/result").collect()
    ) == [(1, 1), (2, 0)]
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == 2


def test_loads_rules_and_redirects_from_tables(spark, tmp_path):
    source = write_corpus_tables(
        tmp_path,
        pages=make_pages_df(
            spark, [(1, "http://short.test/a", None), (2, "http://short.test/b", None)]
        ),
        rules=build_rule_table(spark, block=["bad.test/"]),
        redirects=create_small_dataframe(
            spark,
            [("http://short.test/a", "http://bad.test/a")],
            "url string, target string",
        ),
    )
    table_args = [
        "--rules",
        f"{source}/rules.parquet",
        "--redirects",
        f"{source}/redirects.parquet",
    ]
    main(
        [
            "url_verdicts",
            "--source",
            source,
            *table_args,
            "--output",
            f"{source}/result",
        ]
    )
    assert [
        row.verdict for row in sorted(spark.read.parquet(f"{source}/result").collect())
    ] == ["block", "allow"]
