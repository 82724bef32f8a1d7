"""All credentials in these tests are fake."""

import hashlib
import random
import re

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus_tables, make_documents_df
from touchcredit.llm import queries
from touchcredit.llm.secret_scan import BASE_RULES, BlobScanLog, SecretRule
from touchcredit.sources.inputs import create_small_dataframe

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
HISTORY_SCHEMA = "path string, version int, text string"


def brute_force_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES)
    return doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest()


def test_spans_match_brute_force_scan(spark, small, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "TEST01",
        "0123456789abcdef",
        *"😀 \n",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)
    ]
    edge_cases = [
        "token=secret = abcdefghij",
        "password=12345678",
        "password=1234567",
        f"{'f' * 32} " * 20_000,
    ]
    base_rows = (
        queries.read(spark, small, "documents").select("doc_id", "text").collect()
    )
    rows = [*enumerate(random_texts + edge_cases), *EDGE_CASE_TEXTS, *base_rows]
    results = queries.secret_spans(
        spark,
        write_corpus_tables(
            tmp_path, documents=make_documents_df(spark, map(tuple, rows))
        ),
    )
    assert_same_rows(results.drop("spans"), [brute_force_scan(*row) for row in rows])


def test_extended_rules_detect_additional_secret_types(spark, tmp_path):
    samples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY-----",
        "web_token": "eyJub3RyZWFs.eyJub3RyZWFs.bm90cmVhbA",
        "url_password": "://nobody:not-real@",
        "service_token": "ghp_" + "x" * 20,
    }
    versions = create_small_dataframe(
        spark,
        [(kind, 1, f"é {text} z") for kind, text in samples.items()],
        HISTORY_SCHEMA,
    )
    results = BlobScanLog(spark, str(tmp_path / "ledger")).scan(versions).collect()
    assert {row.path: row.findings for row in results} == {
        kind: [(kind, 2, 2 + len(s))] for kind, s in samples.items()
    }


def test_detects_arbitrarily_long_url_credentials(spark, tmp_path):
    # Fake usernames and passwords, each built from a single repeated letter.
    credentials = [
        f"://{'u' * user_len}:{'x' * password_len}@"
        for user_len, password_len in [(4, 257), (257, 3), (200_000, 200_000)]
    ]
    non_matches = ["://user:xx@", f"://user:{'x' * 200_000}/", "://u:x" * 50_000]
    rows = [
        ("a", n, f"https{part}host.test")
        for n, part in enumerate(credentials + non_matches)
    ]
    results = (
        BlobScanLog(spark, str(tmp_path / "ledger"))
        .scan(create_small_dataframe(spark, rows, HISTORY_SCHEMA))
        .orderBy("version")
    )
    expected = [
        [("url_password", 5, 5 + len(credential))] for credential in credentials
    ] + [[]] * len(non_matches)
    assert [row.findings for row in results.collect()] == expected


def test_scans_only_new_blobs_and_changed_rules(spark, tmp_path):
    def scan(rules, rows):
        scan_log = BlobScanLog(spark, str(tmp_path / "ledger"), rules)
        results = (
            scan_log.scan(create_small_dataframe(spark, rows, HISTORY_SCHEMA))
            .orderBy("path", "version")
            .collect()
        )
        scan_count = sum(len(entry.scanned) for entry in scan_log.entries().collect())
        return [[span.kind for span in row.findings] for row in results], scan_count

    secret_text = "password = not-a-real-one"
    history = [("a", 1, secret_text), ("a", 2, "cleaned up"), ("b", 1, secret_text)]
    assert scan(BASE_RULES, history) == ([["assign"], [], ["assign"]], 6)
    history += [("c", 1, secret_text), ("c", 2, "abcdef12")]
    assert scan(BASE_RULES, history) == (
        [["assign"], [], ["assign"], ["assign"], []],
        9,
    )
    updated_rules = (BASE_RULES[1], SecretRule("hex", "[0-9a-f]{8,}"))
    assert (
        scan(updated_rules, history)
        == scan(updated_rules, history)
        == ([[], [], [], [], ["hex"]], 12)
    )


def test_scan_handles_empty_history(spark, tmp_path):
    assert (
        BlobScanLog(spark, str(tmp_path / "ledger"))
        .scan(create_small_dataframe(spark, [], HISTORY_SCHEMA))
        .isEmpty()
    )
