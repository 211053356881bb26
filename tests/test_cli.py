import pytest

from tests.support import at, collect_sorted_rows, write_table
from tidemark.cli import main
from tidemark.plans import catalog
from tidemark.plans.readings.windows import WINDOW_SUMS_OUTPUT
from tidemark.plans.spend.upserts import read_daily_report
from tidemark.sources.tables import NUMBER_RANGES, PAYMENTS, TIMED_READINGS


def test_help_lists_every_stream_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "fraud_alerts" in catalog.discover_stream_jobs()
    assert all(
        name.replace("_", "-") in help_text for name in catalog.discover_stream_jobs()
    )


def test_stream_job_runs_to_end_of_input(feed):
    feed.land(TIMED_READINGS, (1, 1, at(0), 5, 4001))
    location_args = [
        f"--{name}={getattr(feed.run, name)}" for name in ("input", "output", "restart")
    ]
    main(["global-windows", *location_args, "--end-of-input"])
    assert feed.delivered(WINDOW_SUMS_OUTPUT) == [(4000, 1, 5)]


def test_daily_merge_uses_run_date(spark, tmp_path):
    rows = [(1, 1, at(0), at(0), 2.0), (2, 1, at(0), at(86_400), 3.0)]
    payments_path = write_table(tmp_path / "payments", PAYMENTS, rows)
    output_path = tmp_path / "report"
    main(
        [
            "daily-merge",
            f"--payments={payments_path}",
            f"--output={output_path}",
            "--run-date=2024-01-02",
        ]
    )
    assert collect_sorted_rows(read_daily_report(spark, output_path)) == [
        (1, at(0), 3.0)
    ]


def test_query_command_writes_result(spark, tmp_path):
    write_table(tmp_path / "number_ranges.parquet", NUMBER_RANGES, [(1, 2, 2)])
    main(
        [
            "query",
            "countdown_job",
            f"--data-dir={tmp_path}",
            f"--output={tmp_path}/result",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (1, 2, 0, 2)
    ]
