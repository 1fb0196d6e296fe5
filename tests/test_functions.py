import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, unix_millis

from adweave import NameTag
from adweave.functions import datetimes
from adweave.functions.countries import country_name
from adweave.functions.names import name_matches, extract_name_tag
from adweave.functions.numbers import finite, is_positive
from adweave.functions.text import ascii_lower, word_set


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_country_codes_match_exactly(apply):
    names = apply(
        country_name,
        "string",
        ["US", "CAD", "Amazon.co.mx", "UK", "INR", "CA", "GBP", "us", "", None],
    )
    assert names == [
        "United States",
        "Canada",
        "Mexico",
        "United Kingdom",
        "India",
        "CA",
        "GBP",
        "us",
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("tag", "expected"),
    [
        (NameTag(0), ["Acme", "Solo", ""]),
        (NameTag(1), ["US", "", "x"]),
        (NameTag(9), ["", "", ""]),
        (NameTag(-1), ["campaign", "Solo", "x"]),
        (NameTag(from_table_name=False, default="House"), ["House"] * 3),
    ],
)
def test_extract_name_tag(apply, tag, expected):
    assert (
        apply(
            lambda name: extract_name_tag(name, tag),
            "string",
            ["Acme_US_AdFeed_campaign", "Solo", "_x"],
        )
        == expected
    )


def test_calendar_day_parses_strict_iso_dates_and_truncates_timestamps(apply):
    date_strings = [
        "2024-02-03",
        "2024",
        "2024-2-3",
        "2024-02-03 junk",
        "2024-02-30",
        None,
    ]
    assert apply(datetimes.calendar_day, "string", date_strings) == [
        date(2024, 2, 3),
        *[None] * 5,
    ]
    assert apply(
        datetimes.calendar_day, "timestamp_ntz", [datetime(2024, 2, 3, 23)]
    ) == [date(2024, 2, 3)]


def test_patterns_match_full_name_case_insensitively(apply):
    names = [
        "A_ADFEED_AD_GROUP",
        "adfeedad-group",
        "a_adfeed_ad_group_old",
        "a_adfeed_adgroup",
    ]
    assert apply(
        lambda name: name_matches(name, "%AdFeed%ad_group"), "string", names
    ) == [True, True, False, False]


def test_non_finite_numbers_become_null_and_are_not_positive(apply):
    numbers = [1.5, 0.0, -2.0, math.nan, math.inf, -math.inf, None]
    assert apply(finite, "double", numbers) == [1.5, 0.0, -2.0, None, None, None, None]
    assert apply(is_positive, "double", numbers) == [True] + [False] * 6


def test_epoch_millis_round_trip(apply):
    in_range = [0, -1, 1_704_067_200_123, -62_135_596_800_000, 253_402_300_799_999]
    out_of_range = [-62_135_596_800_001, 253_402_300_800_000, 2**63 - 1, -(2**63), None]
    actual = apply(
        lambda millis: unix_millis(datetimes.timestamp_from_millis(millis)),
        "bigint",
        in_range + out_of_range,
    )
    assert actual == in_range + [None] * 5
    expected_dates = [
        date(1970, 1, 1),
        date(1969, 12, 31),
        date(2024, 1, 1),
        date.min,
        date.max,
    ]
    assert (
        apply(datetimes.date_from_millis, "bigint", in_range + out_of_range)
        == expected_dates + [None] * 5
    )


def test_timestamp_ntz_is_treated_as_utc_even_in_session_dst_gap(apply):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
    ]
    assert apply(datetimes.epoch_millis, "timestamp_ntz", timestamps) == [
        1_710_037_800_000,
        -1,
    ]
    assert apply(
        lambda ts: datetimes.epoch_millis(ts, round_up=True),
        "timestamp_ntz",
        timestamps,
    ) == [1_710_037_800_001, 0]
    expected_hours = [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
    assert apply(datetimes.hour_start, "timestamp_ntz", timestamps) == expected_hours


@pytest.mark.parametrize(
    ("start", "amount", "unit", "expected"),
    [
        (
            datetime(2024, 1, 31, 3, 0, 0, 250),
            1,
            "month",
            datetime(2024, 2, 29, 3, 0, 0, 250),
        ),
        (datetime(2024, 2, 29), 1, "MONTH", datetime(2024, 3, 29)),
        (datetime(2024, 3, 10, 1), 90, "minute", datetime(2024, 3, 10, 2, 30)),
        (datetime(2024, 1, 1, 3), -7, "hour", datetime(2023, 12, 31, 20)),
    ],
)
def test_add_time(apply, start, amount, unit, expected):
    assert apply(
        lambda ts: datetimes.add_time(ts, amount, unit), "timestamp_ntz", [start]
    ) == [expected]


def test_add_time_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="fortnight"):
        datetimes.add_time(col("value"), 1, "fortnight")


def test_word_sets_ignore_case_accents_order_and_punctuation(apply):
    titles = ["Crème Jug, 1L", "1l  jUG (CRÈME) jug", "藍色 \U0001f375", " - "]
    assert apply(word_set, "string", titles) == [
        ["1l", "creme", "jug"],
        ["1l", "creme", "jug"],
        ["藍色"],
        [],
    ]


def test_ascii_lower_preserves_non_ascii_letters(apply):
    assert apply(ascii_lower, "string", ["SKU-É1"]) == ["sku-É1"]
