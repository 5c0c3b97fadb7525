"""Tests for warehouse table compaction: retained row versions and the shuffle cost of deletes."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from sqlferry import Partitioning
from sqlferry.runtime import shuffle_partitions
from sqlferry.sinks.warehouse_table import WarehouseTable
from tests.comparing import assert_same_rows
from tests.frames import create_with_rows, frame

UPSERTS, DELETES = 200, 20_000
UNITS = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}


@pytest.fixture
def upserts_among_deletes(spark, warehouse, no_broadcast):
    """Return the DataFrame that compaction would write after a delete-heavy merge into a wide table."""
    value_columns = [(F.col("id") + i).alias(f"value_{i}") for i in range(40)]
    df = spark.range(UPSERTS + DELETES).select("id", *value_columns)
    target = create_with_rows(warehouse.table("t"), df)
    target.merge(
        df.filter(F.col("id") < UPSERTS), "id", df.filter(F.col("id") >= UPSERTS)
    )
    with patch.object(WarehouseTable, "_rewrite") as mock_rewrite, patch.object(
        WarehouseTable, "_drop"
    ):
        target.compact()
    return mock_rewrite.call_args.args[0]


def test_deletes_are_shuffled_without_value_columns(upserts_among_deletes, capsys):
    assert sorted(row.id for row in upserts_among_deletes.collect()) == list(
        range(UPSERTS)
    )
    upserts_among_deletes.explain("formatted")
    shuffle_sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)",
        capsys.readouterr().out,
    )
    assert (
        0
        < sum(float(size) * UNITS[unit] for size, unit in shuffle_sizes)
        < 40 * DELETES
    )


def test_changes_are_distributed_across_all_shuffle_partitions(
    spark, upserts_among_deletes
):
    partition_ids = {
        partition_id
        for (partition_id,) in upserts_among_deletes.select(
            F.spark_partition_id()
        ).collect()
    }
    assert len(partition_ids) == shuffle_partitions(spark)


@pytest.mark.parametrize(
    "partitioning",
    [None, Partitioning("parity", "id % 2", "id")],
    ids=["whole", "partitioned"],
)
def test_delete_removes_only_earlier_versions(warehouse, any_size, partitioning):
    ddl = "id bigint, `shop.code` string, name string"
    key = ["id", "shop.code"]

    def make_rows(name, *ids, shop="a"):
        return [(row_id, shop, name) for row_id in ids]

    target = create_with_rows(
        warehouse.table("t", partitioning),
        frame(ddl, *make_rows("stored", 1, 2, 3, 4, 5, 6, 7)),
    )
    for upserts, deleted_ids in [
        (make_rows("first", 1, 3) + make_rows("first", 1, shop="b"), [2, 5, 6]),
        (make_rows("second", 2, 3, 5), [1]),
        (make_rows("third", 4), [4, 5, 8]),
    ]:
        target.merge(
            frame(ddl, *upserts), key, frame(ddl, *make_rows(None, *deleted_ids))
        )
    target.compact()
    assert_same_rows(
        target.read(),
        make_rows("first", 1, shop="b")
        + make_rows("second", 2, 3)
        + make_rows("third", 4)
        + make_rows("stored", 7),
    )
