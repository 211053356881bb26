from unittest.mock import Mock

import pytest

from tidemark.plans.payments.routing import run_payment_backfill
from tidemark.plans.spend.report import spend_report_job
from tidemark.storage import (
    FileSystem,
    materialize,
    create_scratch_folder,
    scratch_scope,
    temporary_tables,
)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "rows")


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark) as materialize_temp:
        path = materialize_temp(spark.range(3)).inputFiles()[0]
        assert FileSystem(spark, path).exists(path)
    assert not FileSystem(spark, path).exists(path)


def test_scratch_scope_deletes_only_files_written_within_it(spark, sample):
    outer_df = materialize(spark.range(3))
    databases = spark.catalog.listDatabases()
    with scratch_scope():
        report_df = spend_report_job(spark, sample.folder)
        assert report_df.count() > 0 and spark.catalog.listDatabases() == databases
        paths = report_df.inputFiles() + materialize(spark.range(3)).inputFiles()
    assert not any(FileSystem(spark, path).exists(path) for path in paths)
    assert outer_df.count() == 3


def test_preexisting_files_are_not_deleted_or_overwritten(spark, tmp_path):
    (tmp_path / "note").write_text("kept")
    fs = FileSystem(spark, str(tmp_path))
    fs.make_folder(str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.create_text(f"{tmp_path}/note", "lost")
    fs.discard(f"{tmp_path}/note")
    fs.discard(str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["kept"]


def test_streaming_job_leaves_session_config_unchanged(spark, feed):
    original_conf = spark.conf.getAll
    run_payment_backfill(spark, feed.run)
    assert spark.conf.getAll == original_conf
