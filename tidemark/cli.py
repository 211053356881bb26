"""Command-line interface: ``python -m tidemark COMMAND``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from tidemark.plans import catalog
from tidemark.plans.fraud.alerts import run_fraud_handover
from tidemark.plans.fraud.reviews import run_alert_reviews
from tidemark.plans.fraud.score_model import run_fraud_scoring
from tidemark.plans.loops.countdowns import run_countdown
from tidemark.plans.payments.feeds import run_payment_feeds
from tidemark.plans.payments.ingest import run_line_ingest
from tidemark.plans.spend.forecast import run_spend_forecast
from tidemark.plans.spend.report import run_spend_report
from tidemark.plans.spend.upserts import run_daily_merge
from tidemark.session import build_session
from tidemark.sources.tables import Table
from tidemark.storage import scratch_scope
from tidemark.streaming.backfill import BackfillSource, backfill
from tidemark.streaming.runs import StreamRun

INSTANT_HELP = "an ISO date or time, in UTC unless it has an offset"
LOCATION_HELP = {
    "input": "the folder with the input files",
    "output": "the folder for the results",
    "restart": "the folder for progress and state",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or query, passing each CLI option to the parameter of the same name."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    job = options.pop("job")
    if "restart" in options:
        run_fields = options.keys() & inspect.signature(StreamRun).parameters
        options["run"] = StreamRun(**{name: options.pop(name) for name in run_fields})
    with scratch_scope():
        job(build_session(f"tidemark {command}"), **options)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    """Run a query over a directory of tables, and write its result or show its first rows."""
    result_df = catalog.discover_queries()[name](spark, data_dir)
    if output is None:
        result_df.show()
    else:
        result_df.write.parquet(output)


def run_backfill(spark: SparkSession, name: str, order: str, run: StreamRun) -> None:
    """Replay a stored table in order through a streaming job. Rerun the command to resume."""
    job = catalog.discover_stream_jobs().get(
        name.replace("-", "_")
    ) or pkgutil.resolve_name(name)
    table = Table("input", spark.read.parquet(run.input).schema.toDDL())
    backfill(spark, job, run, BackfillSource(table, order.split(",")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Keyed event analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., None], **required_options: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for option, help_text in required_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    query_parser = add_command(
        "query", run_query, data_dir="the folder that holds the Parquet tables"
    )
    query_parser.add_argument(
        "name",
        choices=list(catalog.discover_queries()),
        metavar="NAME",
        help="%(choices)s",
    )
    query_parser.add_argument("--output", help="a new folder for the result")

    for name, job in sorted(catalog.discover_stream_jobs().items()):
        _add_stream_options(add_command(name, job))
    handover_parser = add_command(
        "fraud_handover", run_fraud_handover, history="the stored payments"
    )
    handover_parser.add_argument(
        "--switch-time", required=True, type=_parse_instant, help=INSTANT_HELP
    )
    _add_stream_options(handover_parser)

    _add_stream_options(
        add_command("payment_feeds", run_payment_feeds, lines="the feed of raw lines")
    )
    _add_stream_options(
        add_command("alert_reviews", run_alert_reviews, reviews="the feed of verdicts")
    )

    backfill_parser = add_command(
        "backfill", run_backfill, **LOCATION_HELP, order="columns, such as arrival,id"
    )
    backfill_parser.add_argument(
        "name", metavar="JOB", help="a stream command, or your module:function"
    )
    backfill_parser.add_argument(
        "--end-of-input", action="store_true", help="no more files will come"
    )

    payments_help = "the payment files"
    output_help = "the folder for the results"
    add_command(
        "spend_report",
        run_spend_report,
        payments=payments_help,
        report_table="a table name",
    )
    add_command(
        "line_ingest",
        run_line_ingest,
        lines="the files of raw lines",
        output=output_help,
    )
    add_command(
        "countdown",
        run_countdown,
        ranges="the files of number ranges",
        output=output_help,
    )
    merge_parser = add_command(
        "daily_merge", run_daily_merge, payments=payments_help, output=output_help
    )
    merge_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="by default, all dates in turn"
    )
    scoring_parser = add_command(
        "fraud_scoring",
        run_fraud_scoring,
        payments=payments_help,
        reviews="the verdicts",
        output=output_help,
    )
    forecast_parser = add_command(
        "spend_forecast", run_spend_forecast, payments=payments_help, output=output_help
    )
    for model_parser in (scoring_parser, forecast_parser):
        model_parser.add_argument(
            "--cutoff", required=True, type=_parse_instant, help=INSTANT_HELP
        )
    return parser


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    for name, help_text in LOCATION_HELP.items():
        parser.add_argument(f"--{name}", required=True, help=help_text)
    parser.add_argument(
        "--max-bytes-per-batch", type=int, help="the size limit of a micro-batch"
    )
    parser.add_argument(
        "--slack",
        type=_parse_seconds,
        default="0",
        metavar="SECONDS",
        help="keep windows open longer",
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--end-of-input", action="store_true", help="no more files will come"
    )
    mode_group.add_argument(
        "--poll-every", type=_parse_seconds, metavar="SECONDS", help="keep running"
    )


def _parse_instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
