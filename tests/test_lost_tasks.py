"""Tests for loads where a task fails after processing some rows, simulating executor loss."""

import pytest
from pyspark import TaskContext

from sqlferry.plans.fan_out import copy_to_targets
from sqlferry.sinks.idempotent import insert_new_rows_with_duplicates
from sqlferry.sinks.json_lines import write_json_lines
from sqlferry.sinks.writing import LoadCounts, append_valid_rows
from tests.comparing import assert_same_rows
from tests.frames import create_with_rows, frame

NUMBERS = [(number,) for number in range(200)]


@pytest.fixture
def flaky(spark):
    """Return ``NUMBERS`` in four partitions, the second of which fails after its last batch on every first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == 1 and task_context.attemptNumber() == 0:
            raise OSError("The executor is gone")

    return spark.range(len(NUMBERS), numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )


@pytest.mark.parametrize("method", ["append", "replace", "recreate"])
def test_rows_are_written_exactly_once(flaky, store, method):
    target = create_with_rows(store.table("t"), frame("id bigint"))
    getattr(target, method)(flaky)
    assert_same_rows(target.read(), NUMBERS)


def test_fan_out_writes_rows_exactly_once_per_target(flaky, database, warehouse):
    targets = [
        create_with_rows(store.table("t"), frame("id bigint"))
        for store in (database, warehouse)
    ]
    copy_to_targets(flaky, targets)
    for target in targets:
        assert_same_rows(target.read(), NUMBERS)


def test_retried_rows_are_not_counted_as_duplicates(flaky, warehouse):
    insert_new_rows_with_duplicates(flaky, warehouse.table("t"))
    assert_same_rows(warehouse.read("t").drop("row_id"), [(1, *row) for row in NUMBERS])


def test_reports_count_each_row_once(spark, flaky, warehouse, tmp_path):
    target = create_with_rows(warehouse.table("t"), frame("id tinyint"))
    assert append_valid_rows(flaky, target, warehouse.table("rejects")) == LoadCounts(
        loaded=128, rejected=72
    )
    assert write_json_lines(flaky, str(tmp_path / "out"), shards=None).exported == len(
        NUMBERS
    )
    assert_same_rows(spark.read.json(str(tmp_path / "out")), NUMBERS)
