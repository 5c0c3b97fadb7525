"""Tests for temporary storage and concurrent job execution."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from sqlferry import jvm
from sqlferry.runtime import (
    ensure_rereadable,
    run_concurrently,
    get_checkpoint_dir,
    staged,
)
from tests.frames import create_with_rows


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        staged_file = Path(urlsplit(staged_df.inputFiles()[0]).path)
        assert staged_file.is_relative_to(urlsplit(get_checkpoint_dir(spark)).path)
        assert staged_df.count() == 3
    assert not staged_file.exists()


def test_ensure_rereadable_materializes_only_database_reads(spark, database, warehouse):
    warehouse_df = create_with_rows(warehouse.table("t"), spark.range(3)).read()
    table = create_with_rows(database.table("t"), spark.range(3))
    assert ensure_rereadable(warehouse_df) is warehouse_df
    snapshot_df = ensure_rereadable(table.read())
    table.append(spark.range(1))
    assert snapshot_df.count() == 3


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with pytest.raises(ZeroDivisionError), jvm.temporary_folder(spark, str(tmp_path)):
        raise ZeroDivisionError
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_cluster_requires_explicit_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_pending_jobs_are_skipped_after_failure(spark):
    started = []

    def run_job(job_id):
        started.append(job_id)
        return 1 / (1 - job_id)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_job, range(50), at_once=1)
    assert started == [0, 1]
