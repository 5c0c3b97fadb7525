"""Helpers that require PySpark's JVM gateway: file system access, size estimates and JDBC statements.

No row data passes through this module. Isolating gateway access here keeps the rest of the library on the public API.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system that Spark resolves it to."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory on any file system that Spark can read."""
    file_system, hadoop_path = _hadoop_path(spark, folder)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete only that directory on exit."""
    folder = f"{parent}/stage_{uuid.uuid4().hex}"
    file_system, hadoop_path = _hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def has_jdbc_scan(df: DataFrame) -> bool:
    """Return whether the query plan of ``df`` contains a JDBC scan."""
    return (
        "JDBCRelation" in df._jdf.queryExecution().analyzed().collectLeaves().toString()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Catalyst's size estimate is within the broadcast threshold. JDBC scans count as very large."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= get_broadcast_threshold(df.sparkSession)


@contextmanager
def jdbc_transaction(
    spark: SparkSession, jdbc_class: str, url: str, properties: Mapping[str, str]
) -> Iterator[JavaObject]:
    """Yield a ``java.sql.Connection``, committing on success and rolling back on error."""
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    connection = getattr(spark._jvm, jdbc_class)().connect(url, java_properties)
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()
