"""The spend report: total spend per account by hour or by a custom period."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import from_cents, is_finite, to_cents
from tidemark.functions.times import HOUR, floor_time, to_micros
from tidemark.operators.user_functions import register_function, register_sql_function
from tidemark.plans.spend.settlement import settlement_date
from tidemark.sources.tables import PAYMENTS
from tidemark.storage import create_scratch_folder

REPORT_SCHEMA = "account_id bigint, hour_start timestamp, total double"


def clean_payments(payments: DataFrame) -> DataFrame:
    """Keep payments with an account, a timestamp and a finite amount, and add a ``cents`` column."""
    amount = F.col("amount")
    valid_payments = payments.filter(
        "account_id IS NOT NULL AND ts IS NOT NULL"
    ).filter(is_finite(amount))
    return valid_payments.withColumn("cents", to_cents(amount))


def clean_payments_with_hour(payments: DataFrame) -> DataFrame:
    """Apply ``clean_payments`` and add ``hour_start``, the event time truncated to the UTC hour."""
    return clean_payments(payments).withColumn(
        "hour_start", floor_time(F.col("ts"), HOUR)
    )


def aggregate_spend_by_period(payments: DataFrame, period_expr: str) -> DataFrame:
    """Compute ``n`` and ``total`` per account and ``period_expr``, a SQL expression that may call UDFs."""
    projected = clean_payments(payments).selectExpr("account_id", period_expr, "cents")
    return projected.groupBy(*projected.columns[:2]).agg(
        F.count("*").alias("n"), from_cents(F.sum("cents")).alias("total")
    )


def register_hour_function(spark: SparkSession) -> None:
    """Register the SQL UDF ``start_of_hour(timestamp)``, which floors in UTC in any session time zone."""
    body = (
        f"timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), {to_micros(HOUR)}))"
    )
    register_sql_function(spark, "start_of_hour", "ts timestamp", "timestamp", body)


def run_spend_report(spark: SparkSession, payments: str, report_table: str) -> None:
    """Insert the hourly totals of stored payments into a catalog table, creating it if needed.

    Rows are appended. See ``upserts`` for jobs that update a report in place.
    """
    PAYMENTS.read(spark, payments).createOrReplaceTempView("reported_payments")
    register_hour_function(spark)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({REPORT_SCHEMA}) USING parquet",
        args={"name": report_table},
    )
    report = aggregate_spend_by_period(
        spark.table("reported_payments"), "start_of_hour(ts) AS hour_start"
    )
    # insertInto resolves columns by position, so select them in the target table's order.
    report.select(*spark.table(report_table).columns).write.insertInto(report_table)


def spend_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly totals per account to ``spend_report`` in a temporary database and return them."""
    database = f"reports_{uuid.uuid4().hex}"
    folder = create_scratch_folder(spark, "reports")
    table = f"{database}.spend_report"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{path}}", path=f"{folder}/database"
    )
    try:
        # Store the table outside the database directory so the result survives DROP DATABASE.
        ddl = f"CREATE TABLE {table} ({REPORT_SCHEMA}) USING parquet LOCATION {{path}}"
        spark.sql(ddl, path=f"{folder}/spend_report")
        run_spend_report(spark, PAYMENTS.path(data_dir), table)
        return spark.table(table)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def user_function_settlement_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend per account and settlement date, using a registered Python UDF."""
    register_function(spark, "settlement_date", settlement_date, "date")
    return aggregate_spend_by_period(
        PAYMENTS.load(spark, data_dir), "settlement_date(ts) AS settlement_date"
    )
