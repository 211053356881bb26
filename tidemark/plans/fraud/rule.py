"""The small-then-large fraud detection rule."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import is_above
from tidemark.functions.times import MINUTE
from tidemark.operators.patterns import PairPattern
from tidemark.sources.tables import PAYMENTS
from tidemark.streaming.backfill import BackfillSource


@dataclass(frozen=True)
class FraudRule:
    """Detects card testing: a small payment to verify a stolen card, followed by a large one.

    The rule alerts on a large payment if the account's previous payment was small and occurred less
    than ``within`` earlier. All three thresholds are exclusive. Zero and negative amounts are small.
    Null and NaN are neither small nor large, but prevent the payments around them from matching.
    """

    small_below: float = 1.00
    large_above: float = 500.00
    within: timedelta = MINUTE

    def is_small(self) -> Column:
        return F.col("amount") < self.small_below

    def is_large(self) -> Column:
        return is_above(F.col("amount"), self.large_above)

    def pattern(self, order_by: Sequence[str] = PAYMENTS.arrival_order) -> PairPattern:
        """Build the pair pattern. The first column of ``order_by`` is used as the time column."""
        return PairPattern(
            ["account_id"],
            order_by,
            order_by[0],
            self.is_small(),
            self.is_large(),
            self.within,
        )


DEFAULT_RULE = FraudRule()


def account_payments(payments: DataFrame, clock: str = "arrival") -> DataFrame:
    """Select the rule's input columns, dropping rows with a null account or ``clock`` timestamp."""
    valid_payments = payments.filter(f"account_id IS NOT NULL AND {clock} IS NOT NULL")
    return valid_payments.select("record_id", "account_id", clock, "amount")


ACCOUNT_PAYMENTS = BackfillSource(PAYMENTS, prune=account_payments)
