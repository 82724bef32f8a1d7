"""Builders for test rows and tables. All ids, labels and malformed responses are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchcredit.sources.inputs import create_small_dataframe
from touchcredit.tables import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    CREDIT,
    FEED_TARGETS,
    REPORT,
    RESPONSES,
    SESSION_FEED,
    SESSIONS,
    STORED_TABLES,
)

ALL_TABLES = (*STORED_TABLES, RESPONSES, *FEED_TARGETS)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
DEFAULT_DATE = "2024-01-01"
DEFAULT_ARRIVAL_TIME = datetime(2024, 1, 1, 23)


def session(
    session_id,
    user="u1",
    time="10:00:00",
    channel="Paid",
    flags=(0, 0, 0),
    day=DEFAULT_DATE,
):
    """Build a session row. `flags` is a (holder, closer, impression) tuple."""
    return (session_id, user, day, time, channel, *flags)


def order(conv_id, user="u1", time="12:00:00", revenue=100.0, day=DEFAULT_DATE):
    return (conv_id, user, day, time, revenue)


def make_delivery(delivery_id, row, arrived_at=DEFAULT_ARRIVAL_TIME):
    return (delivery_id, arrived_at, *row)


def answer(*credit_rows, status=200):
    value = [
        {"conversion_id": conv_id, "session_id": session_id, "ihc": ihc}
        for conv_id, session_id, ihc in credit_rows
    ]
    return json.dumps({"statusCode": status, "value": value})


def make_response(response_id, body, batch_id=1, received_at=DEFAULT_ARRIVAL_TIME):
    return (response_id, batch_id, received_at, body)


def frame(spark, table, rows):
    return create_small_dataframe(spark, rows, table.schema)


def populate_store(store, tables):
    with store.commit() as commit:
        for table, rows in tables.items():
            commit.overwrite(table, frame(store.spark, table, rows))
    return store


def write_rows(path: Path, table, rows) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in table.types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, tables) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for table in ALL_TABLES:
        write_rows(data_dir / f"{table.name}.parquet", table, tables.get(table, []))
    return str(data_dir)


SAMPLE_TABLES = {
    SESSIONS: [
        session("s1", "u1", "10:00:00", "Organic", (1, 0, 1)),
        session("s2", "u1", "11:00:00", "Paid", (0, 1, 1)),
        session("s3", "u2", "12:00:00", "Social", (1, 1, 0)),
    ],
    CONVERSIONS: [
        order("c1", "u1", "12:00:00", 100.0),
        order("c2", "u2", "13:00:00", 200.0),
    ],
    COSTS: [("s1", 10.0), ("s2", 20.0), ("s3", 15.0)],
}

COMMON_LABELS = ["Direct", "Email_Newsletter", "SEO - Brand", "Paid", "Video"]
EDGE_CASE_LABELS = [
    "",
    "all",
    "direct",
    " Direct ",
    "SEO – Brand",
    'a "b", c\\',
    "two\nlines",
    "Café",
    "🎁",
    "ﬁ",
    "won",
]
EDGE_CASE_TIMESTAMPS = [
    ("2024-02-30", "10:00:00"),
    ("17.02.2024", "10:00:00"),
    ("2024-2-5", "10:00:00"),
    ("2024-02-05 ", "10:00:00"),
    ("", ""),
    ("2024-02-05", "24:00:00"),
    ("2024-02-05", "10:00"),
    ("2024-02-05", "10:00:00\n"),
    ("2024-03-31", "02:30:00"),
    ("1500-03-01", "00:00:00"),
    ("1970-01-01", "00:00:00"),
    ("2031-06-15", "23:59:59"),
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"statusCode": 200, "value": [{"conver',
    '{"statusCode": 200, "value": []} and more',
    '[{"statusCode": 200, "value": []}]',
    '{"statusCode": "200", "value": []}',
    '{"statusCode": 200, "value": null}',
    '{"message": "no such route"}',
    answer(("c1", "s1", 0.5), status=206),
    answer(("c1", "s1", 0.5), ("c1", None, 0.5)),
    answer(("c1", "s1", "0.5")),
]


def make_edge_case_tables(seed: int) -> dict:
    """Generate small tables with ties, invalid timestamps, unusual labels, orphan rows and duplicate deliveries.

    The data is skewed: one user has a third of the sessions and another a third of the orders. Amounts are
    multiples of 1/8 so that floating-point sums are exact in any order.
    """
    rng = random.Random(seed)

    def random_timestamp(start, days):
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_TIMESTAMPS)
        timestamp = start + timedelta(
            days=rng.randrange(days), seconds=rng.choice([0, 60, 61, 9000, 86399])
        )
        return tuple(str(timestamp).split())

    def random_session(index, start=datetime(2024, 1, 20), days=25):
        user = (
            "shared"
            if rng.random() < 1 / 3
            else rng.choice(["", "buyer", *(f"u{n}" for n in range(30))])
        )
        channel = rng.choice(COMMON_LABELS if rng.random() < 0.85 else EDGE_CASE_LABELS)
        return (
            f"s{index}",
            user,
            *random_timestamp(start, days),
            channel,
            *rng.choices([0, 0, 0, 1, 1, -1, 7], k=3),
        )

    def random_order(index, start=datetime(2024, 1, 28), days=20):
        other_users = ["", "shared", "shared", "U1", *(f"u{n}" for n in range(20))]
        user = "buyer" if rng.random() < 1 / 3 else rng.choice(other_users)
        return (
            f"c{index}",
            user,
            *random_timestamp(start, days),
            rng.choice([0.0, -8.5, 20.0, 20.0, 20.0, 64.25]),
        )

    def random_cost(index):
        return (
            f"s{index}",
            rng.choice([None, 0.0, -0.375, *(n / 8 for n in range(9, 30))]),
        )

    def random_credit():
        return (
            f"c{rng.randrange(95)}",
            f"s{rng.randrange(420)}",
            rng.choice([0.0, 0.125, 0.5, 1.0, 1.5, -0.25]),
        )

    def make_feed(rows):
        deliveries = []
        for delivery_id, row in enumerate(rows):
            values = [None if rng.random() < 0.02 else value for value in row]
            arrived_at = datetime(2024, 3, 31) + timedelta(
                days=rng.randrange(3), seconds=rng.choice([0, 60, 9000.5])
            )
            deliveries += [make_delivery(delivery_id, values, arrived_at)] * rng.choice(
                [1, 1, 1, 2, 3]
            )
        return deliveries

    def choose_date_range():
        return (datetime(2024, 3, 30), 3) if rng.random() < 0.8 else ()

    sessions = [random_session(index) for index in range(400)]
    orders = [random_order(index) for index in range(90)]
    credit_keys = [
        (c[0], s[0])
        for c in orders[:45]
        for s in sessions
        if c[1] == s[1] and s[2:4] <= c[2:4]
    ]
    credit_by_key = {
        key: rng.choice([0.0, 0.125, 0.25])
        for key in credit_keys
        if rng.random() < 0.95
    }
    credit_by_key |= {row[:2]: row[2] for row in (random_credit() for _ in range(30))}
    responses = []
    for index in range(60):
        credit_rows = [
            random_credit() if rng.random() < 2 / 3 else ("c1", "s1", index / 8)
            for _ in range(rng.randrange(6))
        ]
        body = MALFORMED_BODIES[index // 5] if index % 5 == 0 else answer(*credit_rows)
        received_at = datetime(2024, 3, 29, 2, 30) + timedelta(days=rng.randrange(4))
        responses += [
            make_response(index, body, rng.randrange(25), received_at)
        ] * rng.choice([1, 1, 2])

    tables = {
        SESSIONS: sessions,
        CONVERSIONS: orders,
        COSTS: [random_cost(index) for index in rng.sample(range(420), 340)],
        CREDIT: [(*key, ihc) for key, ihc in credit_by_key.items()],
        REPORT: [
            (channel, day, *rng.choices([0.0, -1.0, 0.1, 1e-7, 1e22], k=3))
            for channel in COMMON_LABELS + EDGE_CASE_LABELS
            for day in ("2023-12-31", "2024-01-20", "")
        ],
        RESPONSES: responses,
        SESSION_FEED: make_feed(
            [
                random_session(rng.randrange(340, 520), *choose_date_range())
                for _ in range(300)
            ]
            + sessions[:9]
        ),
        CONVERSION_FEED: make_feed(
            [
                random_order(rng.randrange(75, 130), *choose_date_range())
                for _ in range(90)
            ]
            + orders[:5]
        ),
        COST_FEED: make_feed(
            [random_cost(rng.randrange(300, 540)) for _ in range(200)]
        ),
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}


def make_long_journey(num_touches=100):
    """Return the input tables for one order with many sessions, and its expected last-touch credit."""
    session_ids = [f"s{index:04d}" for index in range(num_touches)]
    tables = {
        SESSIONS: list(map(session, session_ids)),
        CONVERSIONS: [order("c1")],
        COSTS: [],
    }
    return tables, [
        ("c1", session_id, float(session_id == session_ids[-1]))
        for session_id in session_ids
    ]
