"""Monetary helpers. Amounts are summed as integer cents, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(amount: Column) -> Column:
    """Return whether ``amount`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(amount) < float("inf")


def is_above(amount: Column, threshold: Column | float) -> Column:
    """Return ``amount > threshold``, but false for NaN, which Spark orders above every number."""
    return (amount > threshold) & ~F.isnan(amount)


def to_cents(amount: Column) -> Column:
    """Convert ``amount`` to bigint cents. Null, NaN and infinite amounts become zero."""
    return F.when(is_finite(amount), F.rint(amount * 100).cast("bigint")).otherwise(0)


def from_cents(cents: Column) -> Column:
    return cents / 100
