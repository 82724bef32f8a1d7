"""Test deletion of inactive users from a store."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import populate_store, frame, order, session
from tests.comparison import assert_same_rows
from touchcredit.plans import retention
from touchcredit.plans.retention import erase_inactive_users, folders_to_expire
from touchcredit.sources.store import PARTITION_BYTES_SETTING
from touchcredit.tables import CONVERSIONS, COSTS, CREDIT, SESSIONS

CUTOFF = "2024-02-01"
RETAINED_ROWS = {
    SESSIONS: [
        session("s1", "buyer"),
        session("s2", "visitor", "25:61:07", day=CUTOFF),
    ],
    CONVERSIONS: [
        order("c1", "buyer", day="2031-01-01"),
        order("c2", "visitor", revenue=5.0),
    ],
    COSTS: [("s1", None), ("unknown", 2.0)],
    CREDIT: [("c1", "s1", 1.0), ("unknown", "unknown", 0.5)],
}
DELETED_ROWS = {
    SESSIONS: [
        session("gone1", "gone", day="2024-01-31"),
        session("gone2", "gone", day="2024-02-30"),
    ],
    CONVERSIONS: [order("gone3", "BUYER", day="2024-3-01")],
    COSTS: [("gone1", 7.0)],
    CREDIT: [("c1", "gone1", 1.0), ("gone3", "s1", 1.0), ("gone3", "gone2", 1.0)],
}
EXPECTED_SUMMARY = [
    (SESSIONS.name, 2, 2, None),
    (CONVERSIONS.name, 1, 2, 105.0),
    (COSTS.name, 1, 2, 2.0),
    (CREDIT.name, 3, 2, 1.5),
]


@pytest.fixture
def shop(store):
    return populate_store(
        store,
        {table: RETAINED_ROWS[table] + DELETED_ROWS[table] for table in RETAINED_ROWS},
    )


def test_deleted_rows_remain_only_in_folders_listed_for_expiry(spark, shop):
    with shop.commit() as commit:
        commit.upsert(COSTS, frame(spark, COSTS, [("gone1", 8.0)]))
    assert_same_rows(erase_inactive_users(shop, CUTOFF), EXPECTED_SUMMARY)
    for table, rows in RETAINED_ROWS.items():
        assert_same_rows(shop.read(table), rows)
    files = Path(shop.root).rglob("*.parquet")
    folders_with_deleted_rows = {
        str(path.parent)
        for path in files
        if "gone" in str(pq.read_table(path).to_pylist())
    }
    assert folders_with_deleted_rows == set(folders_to_expire(shop))


def test_deletion_resumes_after_crash_and_is_idempotent(shop, monkeypatch):
    def crash(*args):
        raise OSError("the application is lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(retention, "_erase_references", crash)
        erase_inactive_users(shop, CUTOFF)
    assert_same_rows(erase_inactive_users(shop, CUTOFF), EXPECTED_SUMMARY)

    snapshot_number = shop.snapshot().number
    assert_same_rows(
        erase_inactive_users(shop, CUTOFF),
        [(name, 0, *totals) for name, _, *totals in EXPECTED_SUMMARY],
    )
    assert shop.snapshot().number == snapshot_number


def test_retained_rows_preserve_delivery_id_and_bucketing(spark, shop, configure):
    configure({PARTITION_BYTES_SETTING: "500"})
    with shop.commit() as commit:
        commit.upsert(
            COSTS,
            frame(spark, COSTS, [("s1", 4.0)]).selectExpr("*", "17L AS delivery_id"),
        )
        commit.fold(COSTS)
    buckets = shop.snapshot().layers[COSTS.name][0].buckets
    erase_inactive_users(shop, CUTOFF)
    assert_same_rows(
        shop.read(COSTS, provenance=True), [("s1", 4.0, 17), ("unknown", 2.0, None)]
    )
    assert buckets and [
        layer.buckets for layer in shop.snapshot().layers[COSTS.name]
    ] == [buckets]


def test_rejects_invalid_cutoff_before_writing(store):
    with pytest.raises(ValueError, match="not a real day"):
        erase_inactive_users(store, "2024-02-30")
    assert not Path(store.root).exists()
