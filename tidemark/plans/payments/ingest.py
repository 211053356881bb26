"""Ingest payments from raw lines in the format ``account_id,epoch_ms,amount``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.rows import split_by
from tidemark.sinks.folders import Output
from tidemark.sources.tables import PAYMENT_LINES
from tidemark.storage import create_scratch_folder

LOADED_PAYMENTS_OUTPUT = Output(
    "payments",
    "line_id bigint, arrival timestamp, account_id bigint, ts timestamp, amount double",
)
QUARANTINE_OUTPUT = Output(
    "quarantine", "line_id bigint, arrival timestamp, line string, status string"
)

# The regex and error status for each field, in order. The first invalid field sets the status.
FIELD_FORMATS = (
    (r"[0-9]{1,18}", "bad_account"),
    (r"[0-9]{1,13}", "bad_time"),
    (r"-?[0-9]{1,12}(\.[0-9]{1,2})?", "bad_amount"),
)


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` and parse ``account_id``, ``ts`` and ``amount`` from "ok" lines.

    Fields are not trimmed or unquoted, and malformed lines never fail the job.
    """
    fields = F.col("_fields")
    status = F.when(~F.array_size(fields).eqNullSafe(len(FIELD_FORMATS)), "bad_fields")
    for index, (pattern, error_status) in enumerate(FIELD_FORMATS):
        status = status.when(~fields[index].rlike(rf"\A{pattern}\z"), error_status)

    is_valid = F.expr("status = 'ok'")
    parsed_columns = {
        "account_id": F.when(is_valid, fields[0].cast("bigint")),
        "ts": F.when(is_valid, F.timestamp_millis(fields[1].cast("bigint"))),
        "amount": F.when(is_valid, fields[2].cast("double")),
    }
    return (
        lines.withColumn("_fields", F.split("line", ",", len(FIELD_FORMATS) + 1))
        .withColumn("status", status.otherwise("ok"))
        .withColumns(parsed_columns)
        .drop("_fields")
    )


def run_line_ingest(spark: SparkSession, lines: str, output: str) -> None:
    """Load valid payment lines into a typed table and quarantine invalid lines unchanged.

    The load is idempotent: each output only receives line ids it does not already contain, so
    rerunning it or resuming after a failure does not create duplicates.
    """
    parsed = parse_payment_lines(PAYMENT_LINES.read(spark, lines))
    for target, df in zip(
        (LOADED_PAYMENTS_OUTPUT, QUARANTINE_OUTPUT),
        split_by(parsed, F.expr("status = 'ok'")),
    ):
        deduplicated = target.conform(df).distinct()
        new_rows = deduplicated.join(target.read(spark, output), "line_id", "left_anti")
        new_rows.write.mode("append").parquet(target.path(output))


def payment_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines and read back one row per line, with its status and parsed values."""
    output = create_scratch_folder(spark, "line-ingest")
    run_line_ingest(spark, PAYMENT_LINES.path(data_dir), output)
    loaded = LOADED_PAYMENTS_OUTPUT.read(spark, output).withColumn(
        "status", F.lit("ok")
    )
    all_lines = loaded.unionByName(
        QUARANTINE_OUTPUT.read(spark, output), allowMissingColumns=True
    )
    return all_lines.select("line_id", "status", "account_id", "ts", "amount")
