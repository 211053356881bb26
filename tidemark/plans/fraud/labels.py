"""Aggregate analyst verdicts into one label per payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_payment_labels(reviews: DataFrame) -> DataFrame:
    """Return ``is_fraud`` for each payment with a verdict: true if any verdict is fraud."""
    verdicts = reviews.filter("is_fraud IS NOT NULL")
    return verdicts.groupBy("record_id").agg(F.bool_or("is_fraud").alias("is_fraud"))
