import pytest

from tests.support import NAN, at, collect_sorted_rows
from tidemark.operators.patterns import followed_by, pair_outcomes
from tidemark.plans.fraud.rule import DEFAULT_RULE

# Account ID -> (payments as (second, amount), expected outcome of each small payment).
CASES = {
    "a basic match": ([(0, 0.5), (10, 600.0)], ["matched"]),
    "small is strict": ([(0, 1.0), (10, 600.0)], []),
    "large is strict": ([(0, 0.5), (10, 500.0)], ["cleared"]),
    "the pair must be adjacent": ([(0, 0.5), (5, 20.0), (10, 600.0)], ["cleared"]),
    "the deadline is exclusive": ([(0, 0.5), (60, 600.0)], ["expired"]),
    "a microsecond less is in time": ([(0, 0.5), (59.999999, 600.0)], ["matched"]),
    "a small payment rearms": (
        [(0, 0.5), (50, 0.2), (100, 600.0)],
        ["rearmed", "matched"],
    ),
    "a match is used up": ([(0, 0.5), (5, 600.0), (10, 700.0)], ["matched"]),
    "other accounts move the clock": ([(40, 0.5)], ["expired"]),
    "the last minute is undecided": ([(41, 0.5)], ["pending"]),
    "accounts are independent": ([(45, 600.0)], []),
    "refunds are small": ([(0, -5.0), (0, 600.0)], ["matched"]),
    "NaN is not large": ([(0, 0.5), (5, NAN), (6, 600.0)], ["cleared"]),
    "null separates": ([(0, 0.5), (5, None), (6, 600.0)], ["cleared"]),
}


@pytest.fixture
def payments(spark):
    rows = [
        (record_id, account_id, at(second), amount)
        for account_id, (history, _) in CASES.items()
        for record_id, (second, amount) in enumerate(history)
    ]
    schema = "record_id bigint, account_id string, arrival timestamp, amount double"
    return spark.createDataFrame(rows[::-1], schema)


def test_pair_outcomes_classifies_small_payments(payments):
    outcomes_df = pair_outcomes(payments, DEFAULT_RULE.pattern())
    actual = {account_id: [] for account_id in CASES}
    for account_id, _, outcome in collect_sorted_rows(
        outcomes_df, "account_id", "record_id", "outcome"
    ):
        actual[account_id].append(outcome)
    assert actual == {
        account_id: expected for account_id, (_, expected) in CASES.items()
    }


def test_followed_by_returns_the_second_row_of_each_match(payments):
    matches_df = followed_by(payments, DEFAULT_RULE.pattern(), keep=["amount"])
    assert collect_sorted_rows(
        matches_df, "account_id", "previous.amount", "record_id"
    ) == [
        ("a basic match", 0.5, 1),
        ("a match is used up", 0.5, 1),
        ("a microsecond less is in time", 0.5, 1),
        ("a small payment rearms", 0.2, 2),
        ("refunds are small", -5.0, 1),
    ]
