"""Prebuilt jobs for loyalty scheme tables, which also serve as usage examples for the library.

Every batch job takes a Spark session and the ``location`` of the source tables (a folder of Parquet tables or a JDBC
URL) and returns a DataFrame. Jobs that write return the data read back from their target tables. The targets are in the
job's ``store``, which defaults to a new warehouse database under ``spark.checkpoint.dir``.

The jobs in :mod:`.upkeep` and :mod:`.streams` work on tables that persist across runs, so they take those instead.

``queries/`` holds the SQL that jobs run against their source. ``expected/`` defines expected job output in DuckDB SQL.
"""
