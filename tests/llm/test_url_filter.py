"""All URLs in these tests are fake."""

import re

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from tests.llm.corpus import write_corpus_tables, make_pages_df
from touchcredit.llm import queries
from touchcredit.llm.url_filter import classify_urls, resolve_url, build_rule_table
from touchcredit.sources.inputs import create_small_dataframe


def compute_expected_verdict(page_id, url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in queries.ALLOWED_URLS + queries.BLOCKED_URLS
        if f".{host}".endswith("." + rule[: rule.index("/")])
        and path.startswith(rule[rule.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return (
        page_id,
        host,
        path,
        rule,
        "block" if rule in queries.BLOCKED_URLS else "allow",
    )


def test_longest_matching_rule_takes_precedence(spark, small, tmp_path):
    edge_case_urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://EXAMPLE.Org/es/x",
        "http://example.org",
        "http://org/?a=/b",
    ]
    edge_case_urls += [
        "http://notexample.org/es/",
        "http://a.b.example.org/en/12#x",
        "http://É.com/DE/",
        "x?u=a://b.com/de/1://c",
    ]
    edge_case_urls += ["http://a.com/de/" + "x" * 200_000]
    base_rows = [tuple(row) for row in queries.read(spark, small, "pages").collect()]
    rows = (
        base_rows
        + [(-1, url, None) for url in edge_case_urls]
        + [(None, edge_case_urls[4], "")] * 2
    )
    verdicts = queries.url_verdicts(
        spark, write_corpus_tables(tmp_path, pages=make_pages_df(spark, rows))
    )
    assert_same_rows(
        verdicts.drop("blocked_alias"),
        [compute_expected_verdict(*row[:2]) for row in rows],
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_block_propagates_to_aliases_unless_allowlisted(spark, capsys):
    def make_canonical_link(target):
        return f'<head><LINK href="{target}" rel=canonical></head>'

    cases = [
        ("http://bad.test/a", None, "block"),
        (
            "http://copy.test/a",
            make_canonical_link("https://www.bad.test/a/?utm_source=x#top"),
            "block",
        ),
        ("http://copy.test/deep/b", make_canonical_link("../a"), "block"),
        (
            "http://hop.test/",
            "<meta http-equiv='Refresh' content='0; URL=//short.test/0'>",
            "block",
        ),
        ("http://trusted.test/a", make_canonical_link("http://bad.test/a"), "allow"),
        (
            "http://quiet.test/",
            f"<!-- {make_canonical_link('http://bad.test/a')} --><a href='http://bad.test/a'>",
            "allow",
        ),
        ("http://loop.test/1", make_canonical_link("/2"), "allow"),
        ("http://loop.test/2", make_canonical_link("/1"), "allow"),
        (None, make_canonical_link("http://bad.test/a"), "allow"),
        *(
            (
                f"http://mirror{n}.test/",
                make_canonical_link("http://bad.test/never-crawled"),
                "block",
            )
            for n in range(40)
        ),
    ]
    redirects = [(f"http://short.test/{n}", f"/{n + 1}") for n in range(5)] + [
        ("http://short.test/5", "http://bad.test/z")
    ]
    classified_df = classify_urls(
        make_pages_df(
            spark,
            [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        ),
        build_rule_table(spark, allow=["trusted.test/"]).union(
            build_rule_table(spark, block=["bad.test/", "trusted.test/"])
        ),
        create_small_dataframe(
            spark, [*redirects, (None, None)], "url string, target string"
        ),
    )
    rows = sorted(classified_df.collect())
    assert [row.verdict for row in rows] == [verdict for *_, verdict in cases]
    assert (rows[3].rule, rows[3].blocked_alias) == (None, "http://bad.test/z")
    classified_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_resolves_relative_urls(spark):
    expected = {
        "d": "http://a.test/b/d",
        "./d?x=/../1": "http://a.test/b/d?x=/../1",
        "../../../d/": "http://a.test/d/",
        "/d": "http://a.test/d",
        "?p=2": "http://a.test/b/c?p=2",
        "#top": "http://a.test/b/c?q=1",
        "//e.test/f": "http://e.test/f",
        "https://e.test": "https://e.test",
    }
    targets = create_small_dataframe(
        spark, [(target,) for target in expected], "target string"
    )
    resolved = targets.select(
        "target", resolve_url(lit("http://a.test/b/c?q=1"), col("target"))
    )
    assert dict(resolved.collect()) == expected


def test_handles_empty_pages_and_rules(spark):
    assert classify_urls(make_pages_df(spark, []), build_rule_table(spark)).isEmpty()
