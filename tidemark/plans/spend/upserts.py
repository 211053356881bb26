"""Jobs that upsert into a stored hourly spend report, so that late payments restate old hours."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import from_cents
from tidemark.functions.times import DAY, utc_date
from tidemark.plans.spend.report import clean_payments_with_hour
from tidemark.sinks.folders import BatchFolderSink, Output
from tidemark.sinks.merged_table import MergedTable, make_key_aggregator
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import PAYMENTS
from tidemark.storage import create_scratch_folder, temporary_tables
from tidemark.streaming.replay import replay_in_order
from tidemark.streaming.runs import StreamRun
from tidemark.streaming.steps import process_micro_batches

CHANGE_LOG_OUTPUT = Output(
    "change_log",
    """
    run_date date, account_id bigint, hour_start timestamp,
    change_type string, added double, total double
    """,
)


def run_report_upsert(spark: SparkSession, run: StreamRun) -> None:
    """Merge every micro-batch of payments into the report. The report itself is the only state."""
    report = _streaming_report_table(spark, run.output)
    changes = clean_payments_with_hour(read_feed(spark, PAYMENTS, run)).selectExpr(
        "account_id", "hour_start", "1L AS n", "cents", "arrival AS last_arrival"
    )
    process_micro_batches(
        changes, lambda batch_df, batch: batch.merge(report, batch_df), run
    )


def read_streamed_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the report that ``run_report_upsert`` maintains under ``output``."""
    report = _streaming_report_table(spark, output).read()
    total = from_cents(F.col("cents")).alias("total")
    return report.select("account_id", "hour_start", "n", total, "last_arrival")


def run_daily_merge(
    spark: SparkSession, payments: str, output: str, run_date: date | None = None
) -> None:
    """Merge the payments that arrived on one UTC date into the report, and log what changed.

    If ``run_date`` is omitted, backfill every date in order from a single read of the payments.
    Dates must be run oldest first. Rerunning a completed or interrupted run is idempotent.
    """
    payments_df = clean_payments_with_hour(PAYMENTS.read(spark, payments))
    if run_date is not None:
        start = datetime.combine(run_date, time(), UTC)
        arrival = F.col("arrival")
        payments_df = payments_df.filter(
            (arrival >= F.lit(start)) & (arrival < F.lit(start + DAY))
        )
    arrival_date = utc_date(F.col("arrival")).alias("run_date")
    grouped = payments_df.groupBy(arrival_date, "account_id", "hour_start")
    with temporary_tables(spark) as save_temp:
        totals = save_temp(
            grouped.agg(F.sum("cents").alias("cents")), partition_by=["run_date"]
        )
        _merge_each_date(totals, output)


def read_daily_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the report that ``run_daily_merge`` maintains under ``output``."""
    total = from_cents(F.col("cents")).alias("total")
    return (
        _daily_report_table(spark, output)
        .read()
        .select("account_id", "hour_start", total)
    )


def stream_spend_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payments into the hourly report and return the result."""
    run = replay_in_order(spark, data_dir, PAYMENTS, run_report_upsert)
    return read_streamed_report(spark, run.output)


def spend_report_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that each daily run inserted or updated, starting from an empty report."""
    output = create_scratch_folder(spark, "daily-report")
    run_daily_merge(spark, PAYMENTS.path(data_dir), output)
    return CHANGE_LOG_OUTPUT.read(spark, output)


def _merge_each_date(totals: DataFrame, output: str) -> None:
    """Merge each run date's totals into the report in date order, and publish its change log.

    The log is derived from the merged report, so the two stay consistent after any interruption.
    """
    report = _daily_report_table(totals.sparkSession, output)
    log_sink = BatchFolderSink(totals.sparkSession, CHANGE_LOG_OUTPUT.path(output))
    changes = totals.selectExpr(
        "*", "run_date AS first_run_date", "cents AS added_cents"
    )
    changes = changes.withColumn("day", utc_date(F.col("hour_start")))
    log_columns = {
        "change_type": F.expr("if(first_run_date = run_date, 'insert', 'update')"),
        "added": from_cents(F.col("added_cents")),
        "total": from_cents(F.col("cents")),
    }
    for run_date, days in sorted(
        changes.groupBy("run_date").agg(F.collect_set("day")).collect()
    ):
        batch_id = int(f"{run_date:%Y%m%d}")
        run_date_filter = F.col("run_date") == run_date
        if not log_sink.has(batch_id):
            report.merge(batch_id, changes.filter(run_date_filter))
            upserted = report.read(batch_id).filter(
                F.col("day").isin(days) & run_date_filter
            )
            log_sink.publish(
                batch_id, CHANGE_LOG_OUTPUT.conform(upserted.withColumns(log_columns))
            )


def _streaming_report_table(spark: SparkSession, output: str) -> MergedTable:
    schema = """
        account_id bigint, hour_start timestamp, n bigint, cents bigint, last_arrival timestamp
    """
    aggregates = [
        "sum(n) AS n",
        "sum(cents) AS cents",
        "max(last_arrival) AS last_arrival",
    ]
    aggregator = make_key_aggregator(
        ["account_id", "hour_start"], *map(F.expr, aggregates)
    )
    return MergedTable(spark, f"{output}/spend_report", schema, aggregator)


def _daily_report_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the report table used by the daily merge.

    Each row also records the run that inserted it, the last run to change it and the amount that
    run added. ``day`` is the date of ``hour_start``, which lets a scan skip unchanged days.
    """
    schema = """
        account_id bigint, hour_start timestamp, day date,
        cents bigint, first_run_date date, run_date date, added_cents bigint
    """
    aggregator = make_key_aggregator(
        ["account_id", "hour_start", "day"],
        F.sum("cents").alias("cents"),
        F.min("first_run_date").alias("first_run_date"),
        F.max("run_date").alias("run_date"),
        F.max_by("added_cents", "run_date").alias("added_cents"),
    )
    return MergedTable(spark, f"{output}/spend_report", schema, aggregator)
