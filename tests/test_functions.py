from datetime import date, datetime
from math import inf

import pytest

from tests.builders import frame, order
from touchcredit.functions.labels import normal_form_of
from touchcredit.functions.metrics import cost_per_order, return_on_ad_spend
from touchcredit.functions.times import (
    DateRange,
    hours_between,
    try_parse_date,
    try_parse_timestamp,
)
from touchcredit.sources.inputs import create_small_dataframe
from touchcredit.tables import CONVERSIONS


def test_try_parse_date_requires_valid_date_in_strict_format(spark):
    invalid = [
        "2023-02-29",
        "2024-13-05",
        "2024-2-5",
        " 2024-02-05",
        "2024-02-05\n",
        "0000-01-01",
        "٢٠٢٤-02-05",
        "",
        None,
    ]
    df = create_small_dataframe(
        spark, [(text,) for text in ["2024-02-29", *invalid]], "text string"
    )
    assert [day for (day,) in df.select(try_parse_date("text")).collect()] == [
        date(2024, 2, 29)
    ] + [None] * len(invalid)


def test_try_parse_timestamp_requires_valid_time_in_strict_format(spark):
    invalid = [
        "24:00:00",
        "12:60:00",
        "23:59:60",
        "9:15:00",
        "09:15",
        "09:15:00.5",
        "09:15:00Z",
        "09:15:00\n",
        "",
        None,
    ]
    df = create_small_dataframe(
        spark,
        [("2024-02-29", text) for text in ["23:59:59", *invalid]],
        "day string, time string",
    )
    timestamps = [
        ts for (ts,) in df.select(try_parse_timestamp("day", "time")).collect()
    ]
    assert timestamps == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * len(invalid)


def test_hours_are_fractional_and_ignore_daylight_saving(spark):
    dst_intervals = [
        (datetime(2024, 3, 31, 1), datetime(2024, 3, 31, hour, 30)) for hour in (2, 3)
    ]
    df = create_small_dataframe(
        spark, dst_intervals, "start timestamp_ntz, finish timestamp_ntz"
    )
    assert df.select(hours_between("start", "finish")).collect() == [(1.5,), (2.5,)]


def test_cpo_and_roas_handle_non_positive_credit_or_spend(spark):
    amounts = [
        (100.0, 0.5, 500.0),
        (12.0, 0.0, 0.0),
        (0.0, 2.0, 90.0),
        (0.0, 0.0, 0.0),
        (-4.0, -1.0, 8.0),
    ]
    df = create_small_dataframe(
        spark, amounts, "cost double, ihc double, ihc_revenue double"
    )
    ratios = df.select(cost_per_order(), return_on_ad_spend()).collect()
    assert ratios == [(200, 5), (inf, 0), (0, 0), (inf, 0), (inf, 0)]


@pytest.mark.parametrize(
    ("start", "end", "kept"),
    [
        ("2024-01-02", "2024-01-03", "23"),
        ("2024-01-02", "2024-01-02", "2"),
        ("2024-01-03", None, "1234"),
        (None, None, "1234"),
    ],
)
def test_date_range_is_inclusive_and_filters_only_with_both_bounds(
    spark, start, end, kept
):
    orders = frame(
        spark, CONVERSIONS, [order(day, day=f"2024-01-0{day}") for day in "1234"]
    )
    assert (
        "".join(row.conv_id for row in DateRange(start, end).select(orders).collect())
        == kept
    )


@pytest.mark.parametrize(
    "bounds",
    [
        ("2024-01-02", "2024-01-01"),
        ("2024-02-30", "2024-03-01"),
        ("20240101", "2024-03-01"),
        (None, "soon"),
    ],
)
def test_date_range_rejects_malformed_or_reversed_bounds(bounds):
    with pytest.raises(ValueError):
        DateRange(*bounds)


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        (" SEO – Brand", "seobrand"),
        ("Cafe\u0301", "café"),
        ("Ｅ_Mail ②", "email2"),
        ("ﬁ", "fi"),
        ("🎁 -", ""),
    ],
)
def test_label_normalisation(label, expected):
    assert normal_form_of(label) == expected
