"""Sink for external tables in the Spark catalog.

Data files are never overwritten or deleted. New data is written to a new directory, and the catalog location is updated
once the write completes. A failed job therefore leaves the table unchanged, and in-flight reads are unaffected.

A merge writes only the changed rows, as a delta. Until compaction, the data is stored in ``<table>__base`` and
``<table>__deltas``, and the table name refers to a merge-on-read view over both. A table with a new schema is fully
staged as ``<table>__incoming`` before the old one is dropped. If a job stops mid-swap, the next access completes it.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Collection, Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from sqlferry import jvm
from sqlferry.errors import FerryError, SchemaMismatchError
from sqlferry.functions.logic import is_one_of
from sqlferry.functions.names import (
    Names,
    as_list,
    column,
    columns,
    columns_ddl,
    hashed_name,
    quote_identifier,
    quote_literal,
)
from sqlferry.operators.fitting import conform_to_schema
from sqlferry.operators.frames import observe_metrics
from sqlferry.runtime import run_concurrently, unique_name
from sqlferry.sinks.base import KeySpan, Table, misfits_as_errors
from sqlferry.sinks.deltas import (
    DELTA_PARTITIONING,
    IS_DELETE,
    build_merge_on_read_sql,
    get_latest_upserts,
)
from sqlferry.sinks.partitioning import BY_LOAD, Partitioning, partition_values

# The catalog does not preserve NOT NULL or support derived partition columns, so a table property stores both.
_PROPERTY = "sqlferry.definition"
_KEY_PROPERTY = "sqlferry.merged_by"

MAX_DELTAS = 64
"""Number of deltas at which a merge compacts the table first, to bound read cost for long-running streams."""

# Spark's names for the null partition and for the field metadata key that stores a VARCHAR's length.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VARCHAR_METADATA = "__CHAR_VARCHAR_TYPE_STRING"


@dataclass(frozen=True)
class _TableDefinition:
    """A table's schema and storage layout. ``file_format`` is ``None`` for tables not created by sqlferry."""

    schema: StructType
    partitioning: Partitioning | None
    file_format: str | None

    def clauses(self, spark: SparkSession) -> str:
        """Build the DDL clauses that follow the table name in ``CREATE TABLE``."""
        storage_schema = self.schema.toNullable()
        partitioned_by = ""
        if self.partitioning:
            storage_schema.add(self.partitioning.field(spark, self.schema))
            partitioned_by = (
                f"PARTITIONED BY ({quote_identifier(self.partitioning.name)})"
            )
        table_metadata = {
            "required": [field.name for field in self.schema if not field.nullable],
            "partitioning": self.partitioning and astuple(self.partitioning),
            "format": self.file_format,
        }
        properties = f"TBLPROPERTIES ('{_PROPERTY}' = {quote_literal(json.dumps(table_metadata))})"
        return f"({columns_ddl(storage_schema)}) USING {self.file_format} {partitioned_by} {properties}"

    def completed(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from ``rows`` in schema order, filling missing nullable columns with nulls."""
        missing_fields = [
            field for field in self.schema if field.name not in rows.columns
        ]
        missing_required = [
            field.name for field in missing_fields if not field.nullable
        ]
        if missing_required:
            raise SchemaMismatchError(
                f"The input lacks the required columns {missing_required}"
            )
        null_columns = {
            field.name: F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        }
        return rows.select(
            [
                null_columns.get(name, quote_identifier(name))
                for name in self.schema.names
            ]
        )

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` with the table's columns and, if it is partitioned, prepare them for a partitioned write."""
        rows = self.completed(rows)
        return (
            self.partitioning.arrange(self.partitioning.label(rows))
            if self.partitioning
            else rows
        )


class WarehouseTable(Table):
    """A table in a :class:`~sqlferry.sources.warehouse.Warehouse`. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        file_format: str,
        partitioning: Partitioning | None,
    ) -> None:
        super().__init__(spark, f"{database}.{table}")
        if not (table.isascii() and table.replace("_", "").isalnum()):
            raise ValueError(f"{table!r} is not a valid name for a warehouse table")
        self._database = database
        self._table = table
        self._address = f"{quote_identifier(database)}.{quote_identifier(table)}"
        self._base, self._deltas, self._incoming = (
            f"{quote_identifier(database)}.{quote_identifier(f'{table}__{suffix}')}"
            for suffix in ("base", "deltas", "incoming")
        )
        self._new_format = file_format
        self._new_partitioning = partitioning

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._address) or self._hand_over_name()

    def schema(self) -> StructType:
        return self._definition().schema

    def partitioning(self) -> Partitioning | None:
        """Return the partitioning of the existing table."""
        return self._definition().partitioning

    def read(self) -> DataFrame:
        column_names = self.schema().names
        return self.spark.table(self._address).select(columns(column_names))

    def read_near(
        self, rows: DataFrame, key: Names, span: KeySpan | None = None
    ) -> DataFrame:
        """Read candidate matches for ``rows``, pruning partitions if ``key`` includes the partition source column.

        Key range filtering is skipped for tables small enough to broadcast, where it is not worth the cost.
        """
        partitioning = self.partitioning()
        if partitioning and partitioning.source in as_list(key):
            return self._read_partitions(
                partitioning, partitioning.values_in(rows)
            ).drop(partitioning.name)
        table_df = self.read()
        return (
            table_df
            if jvm.fits_broadcast(table_df)
            else super().read_near(rows, key, span)
        )

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def tracks_loads(self) -> bool:
        return self.partitioning() == BY_LOAD

    def prefer_days(self, timestamp_column: str) -> None:
        self._new_partitioning = self._new_partitioning or Partitioning.by_day(
            timestamp_column
        )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by superseded or failed writes.

        A retention job may delete them while no writer is running. Active directories are looked up in the catalog,
        so their files are never listed.
        """
        table_root = self._home()
        partitioning = self._own_definition().partitioning
        if self._has_deltas():
            active_paths = self._locations(self._base, partitioning) + self._locations(
                self._deltas, DELTA_PARTITIONING
            )
        else:
            active_paths = self._locations(self._address, partitioning)
        active_names = {segment for path in active_paths for segment in path.split("/")}
        return [
            f"{table_root}/{name}"
            for name in jvm.list_folder(self.spark, table_root)
            if name not in active_names
        ]

    def create(self, schema: StructType, track_loads: bool = False) -> None:
        partitioning = BY_LOAD if track_loads else self._new_partitioning
        self._define(
            self._address,
            _TableDefinition(schema, partitioning, self._new_format),
            self._new_folder(),
        )

    def replace_partitions(self, rows: DataFrame, values: Collection[object]) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, leaving all other partitions unchanged.

        Each partition is replaced atomically. Partitions that receive no rows are dropped.
        """
        self.compact()
        definition = self._definition()
        with misfits_as_errors():
            self._switch_partitions(
                definition.arranged(conform_to_schema(rows, definition.schema)),
                definition,
                values,
            )

    def compact(self) -> None:
        """Rewrite the partitions affected by the deltas and replace the merge-on-read view with a regular table.

        Applying a delta is idempotent, so the view remains correct if compaction is interrupted.
        """
        if not (self.exists() and self._has_deltas()):
            return
        key = self._merged_by()
        deltas_df = self.spark.table(self._deltas)
        self._base_table()._rewrite(
            get_latest_upserts(deltas_df, key), deltas_df.select(columns(key))
        )
        self._drop(self._incoming, self._address, self._deltas)
        self._hand_over_name()

    def _full_address(self) -> str:
        return self._address

    def _add_columns(
        self, schema: StructType, defaults: Mapping[str, bool | str]
    ) -> None:
        """Add columns without a backfill: Spark supplies the default when reading files that lack the column."""
        self.compact()
        clauses = {
            name: f" DEFAULT {quote_literal(v) if isinstance(v, str) else v}"
            for name, v in defaults.items()
        }
        column_defs = [
            columns_ddl(StructType([field])) + clauses.get(field.name, "")
            for field in schema
        ]
        self.spark.sql(
            f"ALTER TABLE {self._address} ADD COLUMNS ({', '.join(column_defs)})"
        )

    def _append(self, rows: DataFrame, load_id: str | None) -> int:
        self.compact()
        definition = self._definition()
        if load_id is None:
            rows, observation = observe_metrics(definition.arranged(rows))
            rows.write.insertInto(self._address)
            # A streaming micro-batch runs in its own session, so its write does not refresh this session's cache.
            self.spark.catalog.refreshTable(self._address)
            return observation.get["rows"]
        if definition.partitioning != BY_LOAD:
            raise FerryError(
                f"{self.name} cannot record loads; create it with track_loads=True"
            )
        if self._listed_partitions(
            self._address, _partition_spec(BY_LOAD, hashed_name(load_id))
        ):
            return 0
        folder, row_count = self._write_files(
            definition.completed(rows), definition.file_format
        )
        self._add_partitions(self._address, BY_LOAD, {hashed_name(load_id): folder})
        return row_count

    def _replace(self, rows: DataFrame) -> int:
        definition = self._own_definition()
        if definition.partitioning or self._has_deltas():
            return self._swap_in(rows, definition)
        folder, row_count = self._write_files(
            definition.completed(rows), definition.file_format
        )
        self.spark.sql(
            f"ALTER TABLE {self._address} SET LOCATION {quote_literal(folder)}"
        )
        return row_count

    def _recreate(self, rows: DataFrame, schema: StructType) -> int:
        definition = _TableDefinition(schema, self._new_partitioning, self._new_format)
        if self.exists() and self._definition().clauses(
            self.spark
        ) == definition.clauses(self.spark):
            return self._replace(rows)
        return self._swap_in(rows, definition)

    def _merge(
        self, upserts: DataFrame, key: list[str], deletes: DataFrame | None
    ) -> int:
        definition = self._own_definition()
        delta_df = definition.completed(upserts).withColumn(IS_DELETE, F.lit(False))
        if deletes is not None:
            delta_df = delta_df.unionByName(
                deletes.withColumn(IS_DELETE, F.lit(True)), allowMissingColumns=True
            )
        delta_df, observation = observe_metrics(
            delta_df, upserts=F.count_if(~F.col(IS_DELETE))
        )
        folder, row_count = self._write_files(delta_df, definition.file_format)
        if not row_count:
            return 0
        self._add_delta(folder, key, definition)
        return observation.get["upserts"]

    def _add_delta(
        self, folder: str, key: list[str], definition: _TableDefinition
    ) -> None:
        num_deltas = (
            len(self._listed_partitions(self._deltas)) if self._has_deltas() else 0
        )
        if 0 < num_deltas < MAX_DELTAS and self._merged_by() == key:
            self._add_partitions(
                self._deltas, DELTA_PARTITIONING, {str(num_deltas): folder}
            )
            self.spark.catalog.refreshTable(self._deltas)
            return

        self.compact()
        self._drop(self._incoming, self._base, self._deltas)
        delta_schema = StructType([*definition.schema.toNullable()]).add(
            IS_DELETE, "boolean"
        )
        self._define(
            self._deltas,
            _TableDefinition(delta_schema, DELTA_PARTITIONING, definition.file_format),
            self._new_folder(),
        )
        key_property = f"'{_KEY_PROPERTY}' = {quote_literal(json.dumps(key))}"
        self.spark.sql(f"ALTER TABLE {self._deltas} SET TBLPROPERTIES ({key_property})")
        self._add_partitions(self._deltas, DELTA_PARTITIONING, {"0": folder})
        self.spark.sql(f"ALTER TABLE {self._address} RENAME TO {self._base}")
        self._hand_over_name()

    def _rewrite(self, upserts: DataFrame, keys: DataFrame) -> None:
        """Replace the rows matching ``keys`` with ``upserts`` by rewriting the data files (copy-on-write)."""
        definition, key = self._definition(), keys.columns
        partitioning = definition.partitioning
        upserts = definition.completed(upserts)
        if partitioning is None:
            self._replace(self.read().join(keys, key, "left_anti").unionByName(upserts))
            return

        if partitioning.source in key:
            affected_partitions = partitioning.values_in(keys)
        else:
            affected_partitions = self._partitions_with(
                keys, key, partitioning
            ) | partitioning.values_in(upserts)
        if not affected_partitions:
            return
        unchanged_df = self._read_partitions(partitioning, affected_partitions).join(
            keys, key, "left_anti"
        )
        upserts = partitioning.label(upserts)
        if jvm.fits_broadcast(keys):
            # With a broadcast join, unchanged rows keep their file order and need no shuffle.
            merged_df = partitioning.arrange(upserts, lanes=1).unionByName(unchanged_df)
        else:
            merged_df = partitioning.arrange(upserts.unionByName(unchanged_df))
        self._switch_partitions(merged_df, definition, affected_partitions)

    def _definition(self) -> _TableDefinition:
        table_name = (
            self._base if self.exists() and self._has_deltas() else self._address
        )
        table_metadata = json.loads(self._properties(table_name).get(_PROPERTY, "{}"))
        partitioning = (
            Partitioning(*table_metadata["partitioning"])
            if table_metadata.get("partitioning")
            else None
        )
        schema = StructType()
        for field in self.spark.table(table_name).schema:
            field_metadata = dict(field.metadata)
            varchar_ddl = field_metadata.pop(_VARCHAR_METADATA, None)
            if partitioning is None or field.name != partitioning.name:
                data_type = (
                    DataType.fromDDL(varchar_ddl) if varchar_ddl else field.dataType
                )
                schema.add(
                    field.name,
                    data_type,
                    field.name not in table_metadata.get("required", ()),
                    field_metadata,
                )
        return _TableDefinition(schema, partitioning, table_metadata.get("format"))

    def _own_definition(self) -> _TableDefinition:
        definition = self._definition()
        if definition.file_format is None:
            raise FerryError(
                f"{self.name} was defined elsewhere and its layout is unknown; recreate it first"
            )
        return definition

    def _properties(self, table_name: str) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())

    def _locations(
        self, table_name: str, partitioning: Partitioning | None
    ) -> list[str]:
        """Return the catalog locations of a table and each of its partitions."""

        def get_locations(spec: str) -> list[str]:
            details = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {table_name} {spec}"
            ).collect()
            return [row.data_type for row in details if row.col_name == "Location"]

        values = self._listed_partitions(table_name) if partitioning else ()
        specs = ["", *(_partition_spec(partitioning, value) for value in values)]
        return [
            folder
            for folders in run_concurrently(self.spark, get_locations, specs)
            for folder in folders
        ]

    def _merged_by(self) -> list[str]:
        return json.loads(self._properties(self._deltas)[_KEY_PROPERTY])

    def _kind(self, table_name: str) -> str | None:
        return (
            self.spark.catalog.getTable(table_name).tableType
            if self.spark.catalog.tableExists(table_name)
            else None
        )

    def _has_deltas(self) -> bool:
        return (
            self.spark.catalog.tableExists(self._deltas)
            and self._kind(self._address) == "VIEW"
        )

    def _hand_over_name(self) -> bool:
        """If the table is missing, complete any pending rename or view creation. Return whether it now exists."""
        table_exists = self.spark.catalog.tableExists
        if table_exists(self._address):
            return True
        if table_exists(self._incoming):
            self.spark.sql(f"ALTER TABLE {self._incoming} RENAME TO {self._address}")
        elif table_exists(self._base) and table_exists(self._deltas):
            definition = self._base_table()._definition()
            column_names = definition.schema.names
            view_sql = build_merge_on_read_sql(
                self._base,
                self._deltas,
                column_names,
                self._merged_by(),
                definition.partitioning,
            )
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self._address} AS {view_sql}")
        elif table_exists(self._base):
            self.spark.sql(f"ALTER TABLE {self._base} RENAME TO {self._address}")
        return table_exists(self._address)

    def _base_table(self) -> WarehouseTable:
        base = copy.copy(self)
        base._address = self._base
        return base

    def _drop(self, *table_names: str) -> None:
        """Drop the given tables and views if they exist, preserving their data files."""
        for table_name in table_names:
            table_type = self._kind(table_name)
            if table_type == "MANAGED":
                # Dropping a managed table deletes its directory, so point it at an empty location first.
                self.spark.sql(
                    f"ALTER TABLE {table_name} SET LOCATION {quote_literal(self._new_folder())}"
                )
            if table_type:
                self.spark.sql(
                    f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table_name}"
                )

    def _define(
        self, table_name: str, definition: _TableDefinition, folder: str
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE {table_name} {definition.clauses(self.spark)} LOCATION {quote_literal(folder)}"
        )

    def _swap_in(self, rows: DataFrame, definition: _TableDefinition) -> int:
        """Write ``rows`` to a staging table, then rename it to replace this table."""
        rows = definition.arranged(rows)
        self._drop(self._incoming)
        if definition.partitioning:
            staging_table = (
                f"{quote_identifier(self._database)}.{unique_name('unfinished')}"
            )
            folders, row_count = self._write_partitions(rows, definition)
            self._define(staging_table, definition, self._new_folder())
            self._add_partitions(staging_table, definition.partitioning, folders)
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self._incoming}")
        else:
            folder, row_count = self._write_files(rows, definition.file_format)
            self._define(self._incoming, definition, folder)
        self._drop(self._address, self._base, self._deltas)
        self._hand_over_name()
        return row_count

    def _home(self) -> str:
        return f"{self.spark.catalog.getDatabase(quote_identifier(self._database)).locationUri}/{self._table.lower()}"

    def _new_folder(self) -> str:
        return f"{self._home()}/{unique_name('data')}"

    def _write_files(
        self, rows: DataFrame, file_format: str, partition_by: str | None = None
    ) -> tuple[str, int]:
        """Write ``rows`` to a new directory and return its path and the row count."""
        folder = self._new_folder()
        rows, observation = observe_metrics(rows)
        rows.write.save(folder, file_format, partitionBy=partition_by)
        return folder, observation.get["rows"]

    def _write_partitions(
        self, rows: DataFrame, definition: _TableDefinition
    ) -> tuple[dict[str, str], int]:
        """Like :meth:`_write_files`, but return each partition value's subdirectory along with the row count."""
        column_name = definition.partitioning.name
        folder, row_count = self._write_files(rows, definition.file_format, column_name)
        entries = [
            entry
            for entry in jvm.list_folder(self.spark, folder)
            if entry.startswith(f"{column_name}=")
        ]
        return {
            entry.removeprefix(f"{column_name}="): f"{folder}/{entry}"
            for entry in entries
        }, row_count

    def _read_partitions(
        self, partitioning: Partitioning, values: Collection[str | None]
    ) -> DataFrame:
        partition_filter = is_one_of(column(partitioning.name), values)
        return self.spark.table(self._address).filter(partition_filter)

    def _partitions_with(
        self, keys: DataFrame, key: list[str], partitioning: Partitioning
    ) -> set[str | None]:
        matched_df = self.spark.table(self._address).join(keys, key, "left_semi")
        return partition_values(matched_df, column(partitioning.name))

    def _listed_partitions(self, table_name: str, spec: str = "") -> set[str]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {table_name} {spec}").collect()
        return {partition.partition("=")[2] for (partition,) in partitions}

    def _add_partitions(
        self, table_name: str, partitioning: Partitioning, folders: Mapping[str, str]
    ) -> None:
        clauses = [
            f"{_partition_spec(partitioning, value)} LOCATION {quote_literal(folders[value])}"
            for value in folders
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _switch_partitions(
        self, rows: DataFrame, definition: _TableDefinition, values: Collection[object]
    ) -> None:
        partitioning = definition.partitioning
        to_replace = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        new_locations, _ = self._write_partitions(rows, definition)
        existing = self._listed_partitions(self._address)
        if unexpected := new_locations.keys() - to_replace:
            raise FerryError(
                f"Some rows belong to partitions that are not being replaced: {sorted(unexpected)}"
            )

        if partitioning == BY_LOAD:
            # Each partition marks a completed load, so it must be kept even when empty.
            new_locations = {
                value: self._new_folder() for value in to_replace & existing
            } | new_locations

        def set_partition_location(value: str) -> None:
            spec = _partition_spec(partitioning, value)
            self.spark.sql(
                f"ALTER TABLE {self._address} {spec} SET LOCATION {quote_literal(new_locations[value])}"
            )

        to_add = {
            value: folder
            for value, folder in new_locations.items()
            if value not in existing
        }
        self._add_partitions(self._address, partitioning, to_add)
        run_concurrently(
            self.spark, set_partition_location, new_locations.keys() & existing
        )
        drop_specs = ", ".join(
            _partition_spec(partitioning, value)
            for value in (to_replace & existing) - new_locations.keys()
        )
        if drop_specs:
            self.spark.sql(f"ALTER TABLE {self._address} DROP {drop_specs}")
        self.spark.catalog.refreshTable(self._address)


def _partition_spec(partitioning: Partitioning, value: str) -> str:
    return f"PARTITION ({quote_identifier(partitioning.name)} = {'NULL' if value == _NULL_PARTITION else quote_literal(value)})"
