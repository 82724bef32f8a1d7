"""Tests for the shuffle and write volume of a daily run."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import (
    SAMPLE_TABLES,
    populate_store,
    frame,
    make_long_journey,
    order,
    session,
    write_tables,
)
from tests.comparison import assert_same_rows
from touchcredit.operators import requests
from touchcredit.operators.scorers import ScoringService, last_touch_scorer
from touchcredit.plans.daily import DailyRun
from touchcredit.plans.scoring import (
    extract_credit,
    score_journeys,
    score_touches,
    store_answers,
)
from touchcredit.plans.setup import load_files
from touchcredit.tables import CONVERSIONS, CREDIT, SESSIONS

SERVICE = ScoringService(last_touch_scorer, batch_size=10, max_parallel=1)


@pytest.mark.usefixtures("tiny_tasks")
def test_daily_run_joins_only_converting_users_sessions_and_compresses_responses(
    store, tmp_path, monkeypatch
):
    def spy_touches(sessions, *args):
        session_counts.append(sessions.count())
        return original_touches(sessions, *args)

    session_counts = []
    original_touches = requests.touches
    monkeypatch.setattr(requests, "touches", spy_touches)
    tables, credit = make_long_journey()
    tables[SESSIONS] += [session(f"visit{i}", f"visitor{i}") for i in range(1000)]
    tables[CREDIT] = [("c1", "gone", 1.0), ("retired_order", "visit1", 1.0)]
    DailyRun(
        populate_store(store, tables),
        SERVICE,
        f"{tmp_path}/report.csv",
        "monday",
        retry_delay=0,
    ).run(until="credit")

    assert session_counts == [len(credit)]
    assert_same_rows(store.read(CREDIT), [*credit, ("retired_order", "visit1", 1.0)])
    archived = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(store.root).glob("answers/*/part-*")
    )
    assert len(archived.splitlines()) == 10


@pytest.mark.usefixtures("tiny_tasks")
def test_full_refresh_scans_credit_once_without_scanning_sessions(store, count_reads):
    ids = range(1000)
    tables = {
        SESSIONS: [session(f"s{i}", f"u{i}") for i in ids],
        CONVERSIONS: [
            *(order(f"c{i}", f"u{i}") for i in ids),
            order("no_journey", "stranger"),
        ],
        CREDIT: [(f"c{i}", "gone", 1.0) for i in ids],
    }
    populate_store(store, tables)
    responses = score_journeys(store.read(SESSIONS), store.read(CONVERSIONS), SERVICE)
    read_counters = count_reads(SESSIONS, CREDIT)
    with store.commit() as commit:
        store_answers(commit, commit.read(CONVERSIONS), responses, everything=True)

    assert [counter.value for counter in read_counters] == [0, len(ids)]
    assert_same_rows(store.read(CREDIT), [(f"c{i}", f"s{i}", 1.0) for i in ids])


@pytest.mark.usefixtures("tiny_tasks")
def test_unreplaced_credit_is_deleted_only_for_orders_without_journeys(
    spark, store, tmp_path
):
    unmatched_orders = [order("twice", "stranger")] * 2 + [
        order("no_user", None),
        order("no_time", time=None),
    ]
    retained_credit = [("c2", "s3", 0.5)] * 2 + [
        ("retired", f"s{i}", 0.01) for i in range(100)
    ]
    tables = {
        SESSIONS: [*SAMPLE_TABLES[SESSIONS], session("s4", None)],
        CONVERSIONS: SAMPLE_TABLES[CONVERSIONS] + unmatched_orders,
        CREDIT: [
            *retained_credit,
            ("c1", "gone", 1.0),
            *((conv_id, "s1", 1.0) for conv_id, *_ in unmatched_orders),
        ],
    }
    load_files(store, write_tables(tmp_path / "given", tables), *tables)
    conversions = store.read(CONVERSIONS)
    responses = score_journeys(
        store.read(SESSIONS), conversions.where("conv_id = 'c1'"), SERVICE
    )
    with store.commit() as commit:
        store_answers(commit, conversions, responses, everything=True)
    assert_same_rows(
        store.read(CREDIT), [*retained_credit, ("c1", "s1", 0.0), ("c1", "s2", 1.0)]
    )

    null_key_df = frame(spark, CONVERSIONS, [order(None, "stranger")])
    with pytest.raises(
        SparkRuntimeException, match="no null in conv_id"
    ), store.commit() as commit:
        store_answers(
            commit, conversions.union(null_key_df), responses, everything=True
        )


def test_retries_responses_missing_from_truncated_gzip_archive(spark, tmp_path):
    tables, credit = make_long_journey()
    touches_df = requests.numbered_touches(
        *(frame(spark, table, tables[table]) for table in (SESSIONS, CONVERSIONS))
    )
    score_touches(touches_df, SERVICE, f"{tmp_path}/answers", compression="gzip")
    # Truncate the archive to simulate corruption.
    (archive,) = tmp_path.glob("answers/*.json.gz")
    archive.write_bytes(archive.read_bytes()[:-100])
    archive.with_name(f".{archive.name}.crc").unlink()

    responses = score_touches(
        touches_df, SERVICE, f"{tmp_path}/answers", compression="gzip"
    )
    assert_same_rows(extract_credit(responses).select(*CREDIT.columns), credit)
