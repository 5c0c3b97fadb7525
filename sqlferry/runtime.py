"""Helpers for staging data on shared storage and running independent Spark jobs concurrently."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sqlferry import jvm

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sqlferry-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/sqlferry/{unique_name(label)}"


def _through_parquet(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory so that executor loss cannot trigger recomputation."""
    return _through_parquet(rows, new_checkpoint_path(rows.sparkSession, "rows"))


def ensure_rereadable(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if its plan includes a JDBC scan, so that repeated reads are consistent and cheap.

    Otherwise each read would query the database again and could see different data. File sources are returned as is.
    """
    return materialize(rows) if jvm.has_jdbc_scan(rows) else rows


@contextmanager
def staged(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the staged files when the ``with`` block exits.

    Unlike caching, this guarantees that all consumers see the same snapshot even if the source changes.
    """
    spark = rows.sparkSession
    with jvm.temporary_folder(
        spark, f"{get_checkpoint_dir(spark)}/sqlferry"
    ) as temp_dir:
        yield _through_parquet(rows, f"{temp_dir}/rows", partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Use only when recomputation is safe."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run ``job`` for each item on up to ``at_once`` threads, so that small Spark jobs share the cluster.

    After a failure, pending items are skipped and running ones finish before the error is raised.
    """
    failed = threading.Event()

    def run_job(item: Item) -> Result | None:
        try:
            return None if failed.is_set() else job(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_independent_steps(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently, such as writes to different tables."""
    run_concurrently(spark, lambda step: step(), steps)
