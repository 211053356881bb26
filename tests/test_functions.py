from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import INFINITY, NAN, at
from tidemark.functions.integers import floor_div, zero_if_null, parity
from tidemark.functions.money import is_above, to_cents
from tidemark.functions.text import tokens
from tidemark.functions.times import DAY, HOUR, add_duration, floor_time, utc_date
from tidemark.plans.spend.settlement import settlement_date
from tidemark.session import temporary_settings


@pytest.fixture
def apply(spark):
    def evaluate(function, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def test_tokens_drops_only_trailing_empty_strings(apply):
    cases = {
        "a,b,a": ["a", "b", "a"],
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
        "": [""],
        ",": None,
        ",,,": None,
        None: None,
        "a, a,A": ["a", " a", "A"],
        "a b": ["a b"],
        "a,\n": ["a", "\n"],
    }
    assert apply(tokens, "string", cases) == list(cases.values())


@pytest.mark.parametrize("separator", ["|", ".", "\\", " ", "d"])
def test_separator_is_not_treated_as_regex(apply, separator):
    line = separator.join(["1", "", "2", ""])
    assert apply(lambda value: tokens(value, separator), "string", [line]) == [
        ["1", "", "2"]
    ]


def test_parity_preserves_sign(apply):
    assert apply(parity, "int", [-3, -2, 0, 3, -(2**31), None]) == [
        -1,
        0,
        0,
        1,
        0,
        None,
    ]


def test_floor_div_is_exact_beyond_double_precision(apply):
    values = [-801, -800, -1, 0, 799, 800, 2**62 + 799]
    assert apply(lambda value: floor_div(value, 800), "bigint", values) == [
        value // 800 for value in values
    ]


def test_zero_if_null_widens_type_to_avoid_overflow(apply):
    assert apply(lambda value: zero_if_null(value) * 2, "int", [2**31 - 1, None]) == [
        2**32 - 2,
        0,
    ]


def test_nan_is_not_above_threshold(apply):
    amounts = [500.0, 500.01, NAN, INFINITY, None]
    expected = [False, True, False, True, None]
    assert apply(lambda amount: is_above(amount, 500), "double", amounts) == expected


def test_to_cents_is_exact_and_maps_null_and_non_finite_to_zero(apply):
    amounts = [0.29, 1.15, -4.35, 999_999_999_999.99, NAN, -INFINITY, None]
    assert apply(to_cents, "double", amounts) == [29, 115, -435, 10**14 - 1, 0, 0, 0]


def test_time_functions_ignore_session_time_zone(spark, apply):
    before_dst_transition = datetime(2024, 4, 6, 12, tzinfo=UTC)
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "Australia/Adelaide"}
    ):
        hours = apply(
            lambda ts: floor_time(ts, HOUR), "timestamp", [at(3599.999), at(3600)]
        )
        dates = apply(
            utc_date, "timestamp", [at(86_399), datetime(1969, 12, 31, 23, tzinfo=UTC)]
        )
        next_day = apply(
            lambda ts: add_duration(ts, DAY), "timestamp", [before_dst_transition]
        )
    assert hours == [at(0), at(3600)]
    assert dates == [date(2024, 1, 1), date(1969, 12, 31)]
    assert next_day == [before_dst_transition + DAY]


def test_settlement_date_rolls_forward_at_cutoff_and_skips_weekends():
    cutoff = datetime(2024, 1, 5, 17, tzinfo=UTC)
    timestamps = [cutoff - timedelta(microseconds=1), cutoff, cutoff + 3 * DAY, None]
    expected = [date(2024, 1, 5), date(2024, 1, 8), date(2024, 1, 9), None]
    assert settlement_date(pa.array(timestamps)).to_pylist() == expected
