"""Order-dependent columns: running aggregates and lag/lead values.

Each scan is a window function that also defines how to aggregate a slice and how to resume from
that partial aggregate. This lets ``Ordering.scan`` process the slices of a large key in parallel.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Scan(ABC):
    """A running aggregate of ``value``, which includes the current row if ``inclusive`` is set."""

    value: Column
    inclusive: bool = True
    backward: ClassVar[bool] = False

    @abstractmethod
    def fold(self, value: Column) -> Column:
        """Return the aggregate expression for an ordered frame of rows or slice summaries."""

    @abstractmethod
    def resume(self, carry: Column, local: Column) -> Column:
        """Merge the aggregate of previously scanned slices with the result within this slice."""

    def summary(self, position: Column) -> Column:
        """Aggregate an entire slice, whose rows may arrive in any order."""
        return self.fold(self.value)

    def over(self, window: WindowSpec) -> Column:
        """Return the running aggregate within a single slice."""
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.fold(self.value).over(frame)


class RunningSum(Scan):
    """The cumulative sum; null until the first non-null value."""

    def fold(self, value: Column) -> Column:
        return F.sum(value)

    def resume(self, carry: Column, local: Column) -> Column:
        return F.coalesce(carry + local, local, carry)


class RunningMax(Scan):
    """The cumulative maximum; null until the first non-null value."""

    def fold(self, value: Column) -> Column:
        return F.max(value)

    def resume(self, carry: Column, local: Column) -> Column:
        return F.greatest(carry, local)


@dataclass(frozen=True, eq=False)
class Preceding(Scan):
    """The previous non-null value. For a struct, this is the previous row's value, like ``lag``."""

    inclusive: bool = False

    def fold(self, value: Column) -> Column:
        return F.last(value, ignorenulls=True)

    def resume(self, carry: Column, local: Column) -> Column:
        return F.coalesce(local, carry)

    def summary(self, position: Column) -> Column:
        agg_func = F.min_by if self.backward else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), position))


class Following(Preceding):
    """The next non-null value. For a struct, this is the next row's value, like ``lead``."""

    backward = True
