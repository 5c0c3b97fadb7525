"""SparkSession setup for the CLI. The library never permanently changes a caller's session configuration."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

REPEATED_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    REPEATED_JSON_KEYS: "true",
    # The Spark UI would expose queries and connection URLs to anyone who can reach its port.
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder preconfigured with :data:`SETTINGS`."""
    return SparkSession.builder.appName("sqlferry").config(map=SETTINGS)


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """Configure an existing session to allow duplicate keys when parsing JSON, keeping the last value."""
    spark.conf.set(REPEATED_JSON_KEYS, "true")


def command_session(with_metastore: bool = False) -> SparkSession:
    """Configure logging to stderr and return the active session, creating one if needed.

    Warehouse tables persist beyond a newly created session only if ``with_metastore`` is set.
    """
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = (
        session_builder().enableHiveSupport() if with_metastore else session_builder()
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
