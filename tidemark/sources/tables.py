"""Source table definitions for the built-in jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A Parquet table's name, schema, and the columns that define its arrival order."""

    name: str
    schema: str
    arrival_order: tuple[str, ...] = ()

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read Parquet files or directories with this table's schema."""
        return spark.read.schema(self.schema).parquet(*paths)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its path under ``data_dir``."""
        return self.read(spark, self.path(data_dir))


PAYMENTS = Table(
    "payments",
    "record_id bigint, account_id bigint, ts timestamp, arrival timestamp, amount double",
    ("arrival", "record_id"),
)
FRAUD_REVIEWS = Table(
    "fraud_reviews",
    "record_id bigint, reviewed_at timestamp, is_fraud boolean",
    ("reviewed_at",),
)
PAYMENT_LINES = Table(
    "payment_lines",
    "line_id bigint, arrival timestamp, line string",
    ("arrival", "line_id"),
)
TEXT_LINES = Table(
    "text_lines",
    "line_id bigint, arrival timestamp, line string",
    ("arrival", "line_id"),
)
READINGS = Table(
    "readings",
    "reading_id bigint, source_id bigint, arrival timestamp, num int",
    ("arrival", "reading_id"),
)
TIMED_READINGS = Table(
    "timed_readings", f"{READINGS.schema}, event_ms bigint", ("arrival", "reading_id")
)
COUNTERS = Table("counters", "counter_id bigint, start_value int")
NUMBER_RANGES = Table("number_ranges", "range_id bigint, lo int, hi int")
EVENTS = Table(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table to parallelize expensive per-row work.

    A table with at least one partition per core, as any large table has, is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
