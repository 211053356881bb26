"""Small synthetic test tables made up mostly of edge cases.

They cover tied timestamps, gaps at and one microsecond below each threshold, nulls, NaN, infinities,
pre-epoch timestamps, IDs that lose precision as doubles, and a hot key with half of the rows.
"""

from datetime import UTC, datetime, timedelta
from itertools import accumulate
from pathlib import Path
from random import Random

from tests.support import INFINITY, NAN, START, write_table
from tidemark.sources import tables

KEYS = [2**62 + 1] * 4 + [2**62 + 2, -5, 0, None]
SMALL_OR_LARGE_AMOUNTS = [0.5, 0.99, 0.0, -0.0, -3.0, 500.01, 700.0, 1999.5]
AMOUNTS = SMALL_OR_LARGE_AMOUNTS * 3 + [
    1.0,
    500.0,
    20.1,
    None,
    NAN,
    INFINITY,
    -INFINITY,
]
NUMBERS = [*range(-3, 11), None, 2**31 - 1, -(2**31)]
CONFUSABLE_WORDS = ["A", " a", "\u00e9", "e\u0301"]
WORDS = ["a"] * 8 + ["b", "b", "", "\uff5e", "\U0001f514", '"', "\\", *CONFUSABLE_WORDS]
RANGES = [(0, 1000), (0, 1000), (-4, 2), (5, 5), (6, 5), (None, 3), (3, None)]
EXTREME_RANGES = [(-(2**31), -(2**31) + 1), (19_999, 20_001), (2**31 - 2, 2**31 - 1)]

# Synthetic malformed input lines.
BAD_FIELDS = [None, "", "7,1", "7,1,2,"]
BAD_ACCOUNTS = [",,", " 7,1,2", "\uff17,1,2", "\ufeff7,1,2", f"{'1' * 19},1,2"]
BAD_TIMES = ["7,-1,2", f"7,{'1' * 14},2"]
BAD_AMOUNTS = ["7,1,2\n", "7,1,2.", "7,1,.5", "7,1,1e3", "7,1,NaN", "7,1,0.123"]


def write_edge_tables(folder: Path, seed: int = 1) -> None:
    rng = Random(seed)
    payments = _generate_payments(rng)
    rows_by_table = {
        tables.PAYMENTS: payments,
        tables.FRAUD_REVIEWS: [
            (rng.choice(payments)[0], START, rng.choice([True, False, False, None]))
            for _ in range(400)
        ],
        tables.PAYMENT_LINES: _with_duplicates(rng, _generate_payment_lines(rng)),
        tables.TEXT_LINES: _with_duplicates(rng, _generate_text_lines(rng)),
        tables.READINGS: [row[:-1] for row in _generate_timed_readings(rng)],
        tables.TIMED_READINGS: _generate_timed_readings(rng),
        tables.COUNTERS: list(
            enumerate([*NUMBERS, -101, 999, 1000, 1001, 1999, 2000, 2100, 7])
        ),
        tables.NUMBER_RANGES: [
            (n, *bounds) for n, bounds in enumerate(RANGES + EXTREME_RANGES)
        ],
        tables.EVENTS: _with_duplicates(rng, _generate_events(rng)),
    }
    rows_by_table[tables.FRAUD_REVIEWS] += _generate_reviews_near_deadline(
        Random(seed), payments
    )
    rows_by_table[tables.PAYMENT_LINES] += _replay_payments_as_lines(
        Random(seed), payments
    )
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        write_table(Path(table.path(folder)), table, rows)


def _generate_ids_and_times(
    rng: Random, count: int, start: datetime, gaps: list[float]
) -> list[tuple]:
    steps = (timedelta(seconds=rng.choice(gaps)) for _ in range(count - 1))
    ids = rng.sample(range(2**60, 2**60 + count), count)
    return list(zip(ids, accumulate(steps, initial=start)))


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=30) + [rng.choice(rows)] * 40


def _generate_payments(rng: Random) -> list[tuple]:
    """Generate three bursts of payments, around midnight at the handover and at both cutoffs."""
    gaps = [0, 0, 0, 1, 15, 30, 30, 59.999999, 60] * 8 + [3600]
    lags = [timedelta(seconds=lag) for lag in (0, 0, 0, 0, 30, 60, -2, 3600, 90_000)]
    rows = []
    for day in (7, 10, 12):
        midnight = START + timedelta(days=day)
        burst = _generate_ids_and_times(rng, 200, midnight - timedelta(hours=2), gaps)
        for record_id, arrival_time in burst:
            event_time = rng.choice(
                [arrival_time - lag for lag in lags] * 2
                + [None, _random_pre_epoch_time(rng)]
            )
            payment = (rng.choice(KEYS), event_time, arrival_time, rng.choice(AMOUNTS))
            if rows and rng.random() < 0.2:
                _, account, event_time, _, amount = rng.choice(
                    rows[-3:] + rows[-60:-59]
                )
                payment = (
                    account,
                    event_time,
                    arrival_time,
                    -amount if amount == 0 else amount,
                )
            rows.append((record_id + day * 1000, *payment))
        before_midnight = midnight - timedelta(microseconds=1)
        rows += [
            (day, 8, before_midnight, before_midnight, 0.1),
            (-day, 8, midnight, midnight, 900.0),
        ]
    return rows


def _generate_reviews_near_deadline(rng: Random, payments: list[tuple]) -> list[tuple]:
    delays = [
        timedelta(seconds=delay) for delay in (-0.000001, 0, 600, 86_399.999999, 86_400)
    ]
    return [
        (record_id, arrival_time + rng.choice(delays), rng.choice([True, False, None]))
        for record_id, _, _, arrival_time, _ in rng.choices(payments, k=1500)
    ]


def _replay_payments_as_lines(rng: Random, payments: list[tuple]) -> list[tuple]:
    delays = [timedelta(seconds=delay) for delay in (-1, 0, 3599.999999, 3600)]
    return [
        (
            n,
            arrival_time + rng.choice(delays),
            f"{account},{event_time.timestamp() * 1000:.0f},{amount}",
        )
        for n, (_, account, event_time, arrival_time, amount) in enumerate(payments)
        if account in (0, 8) and event_time is not None
    ]


def _random_pre_epoch_time(rng: Random) -> datetime:
    return datetime(1969, 12, 31, 23, 59, rng.randrange(60), tzinfo=UTC)


def _generate_payment_lines(rng: Random) -> list[tuple]:
    def generate_line() -> str | None:
        if rng.random() < 0.3:
            return rng.choice(BAD_FIELDS + BAD_ACCOUNTS + BAD_TIMES + BAD_AMOUNTS)
        account = rng.choice(["7", "007", "9" * 18])
        amount = rng.choice(
            ["0.5", "-0", "0.99", "1", "500.00", "500.01", "999999999999.99"]
        )
        return f"{account},{rng.choice(['0', '1704067200123', '9' * 13])},{amount}"

    return [
        (*row, generate_line())
        for row in _generate_ids_and_times(rng, 300, START, [0, 0, 10, 59.999999, 60])
    ]


def _generate_text_lines(rng: Random) -> list[tuple]:
    def generate_line() -> str | None:
        words = ",".join(rng.choices(WORDS, k=rng.randrange(9)))
        return rng.choice(
            [words] * 6 + [f"{words},,", None, ",", ",,,", "a,\n", "x\r\ny,z"]
        )

    gaps = [0, 0, 0, 0.5, 0.5, 1, 0.999999, 0.000001] * 3 + [11]
    return [
        (*row, generate_line())
        for row in _generate_ids_and_times(rng, 300, START, gaps)
    ]


def _generate_timed_readings(rng: Random) -> list[tuple]:
    """Generate readings whose event times cross zero, some out of order or far in the future."""
    gaps = [0, 0, 0.2, 0.2, 0.4, 0.399999, 0.000001, 1] * 3 + [3]
    rows = []
    for reading_id, arrival_time in _generate_ids_and_times(rng, 500, START, gaps):
        now_ms = round((arrival_time - START).total_seconds() * 5) * 200 - 30_000
        lag_ms = rng.choice(
            [0, 0, 0, 0, 1, 400, 800, 801, 4800, 60_000] * 5 + [-9000, None]
        )
        event_ms = None if lag_ms is None else now_ms - lag_ms
        rows.append(
            (reading_id, rng.choice(KEYS), arrival_time, rng.choice(NUMBERS), event_ms)
        )
    return rows


def _generate_events(rng: Random) -> list[tuple]:
    """Generate events spanning daylight saving transitions, which must not affect results."""
    event_types = ["view", "view", "purchase", "purchase", "Purchase", "click", None]
    values = [0.25, 19.5, -3.0, None, NAN, INFINITY]
    gaps = [0, 0, 0.000001, 43_200, 86_399.999999, 86_400]
    return [
        (
            rng.randrange(3),
            None if rng.random() < 0.03 else event_time,
            rng.choice(KEYS),
            rng.choice(event_types),
            rng.choice(values),
        )
        for _, event_time in _generate_ids_and_times(
            rng, 500, datetime(2024, 3, 20, 2, 15), gaps
        )
    ]
