"""CLI command handlers. Each passes its options to a library job, and its docstring is used as the help text."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.cli.options import (
    OptionSet,
    CommandContext,
    change_time_options,
    feed_options,
    key_option,
    option,
    save_or_show,
    report_option,
    rows_options,
    source_options,
    store_options,
    stream_options,
    target_options,
)
from sqlferry.operators.profile import profile_columns
from sqlferry.operators.reconcile import diff_rows
from sqlferry.plans import incremental
from sqlferry.plans.archiving import archive_rows
from sqlferry.plans.deliveries import DeliveryColumns, load_deliveries
from sqlferry.plans.ingest import import_json_lines
from sqlferry.plans.migration import migrate_table
from sqlferry.plans.repair import repair_copy, repair_page
from sqlferry.plans.resumable import resumable_copy
from sqlferry.plans.snapshot import snapshot_tables
from sqlferry.schema import spark_schema
from sqlferry.sinks.idempotent import (
    insert_new_distinct_rows,
    insert_new_rows_with_duplicates,
    insert_new_keys,
)
from sqlferry.sinks.json_lines import write_json_lines
from sqlferry.sinks.partitioning import Partitioning
from sqlferry.sinks.writing import (
    CreateDisposition,
    WriteDisposition,
    append_valid_rows,
    write,
)
from sqlferry.sources.database import Database
from sqlferry.sources.inventory import describe_tables
from sqlferry.sources.json_lines import parse_json_lines
from sqlferry.sources.warehouse import Warehouse
from sqlferry.streaming.changes import apply_change_stream
from sqlferry.streaming.loads import append_stream, insert_stream
from sqlferry.streaming.runner import StreamSettings
from sqlferry.streaming.totals import AggregationSpec, maintain_totals

Command = Callable[[CommandContext], None]

COMMANDS: dict[str, tuple[Command, tuple[OptionSet, ...]]] = {}


def _register_command(
    name: str, *option_sets: OptionSet
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, option_sets
        return handler

    return register


@_register_command(
    "snapshot",
    rows_options,
    option("--output-table", required=True, metavar="[DATABASE.]TABLE"),
    option(
        "--output-location",
        help="where to create the warehouse database if it is missing",
    ),
    option("--output-format", default="parquet", choices=["parquet", "orc"]),
    option(
        "--partition-by-day",
        metavar="COLUMN",
        help="store by a timestamp's date, so that updates rewrite less",
    ),
)
def _snapshot(request: CommandContext) -> None:
    """Create or replace a warehouse table from a table or query."""
    options = request.options
    database, _, table = options.output_table.rpartition(".")
    warehouse = Warehouse(
        request.spark,
        database or "default",
        options.output_location,
        options.output_format,
    )
    target = warehouse.table(
        table,
        options.partition_by_day and Partitioning.by_day(options.partition_by_day),
    )
    print(f"written={target.recreate(request.rows)}")


@_register_command(
    "snapshot-tables",
    source_options,
    store_options,
    option("--tables", nargs="+", required=True, metavar="TABLE"),
    option("--manifest-table", default="manifest"),
)
def _snapshot_tables(request: CommandContext) -> None:
    """Create or replace snapshots of multiple tables, validate their row counts and write a manifest."""
    manifest = request.store.table(request.options.manifest_table)
    snapshot_tables(request.source, request.options.tables, request.store, manifest)


@_register_command(
    "copy",
    rows_options,
    target_options,
    option(
        "--create-disposition",
        choices=list(CreateDisposition),
        default=CreateDisposition.CREATE_NEVER,
    ),
    option(
        "--write-disposition",
        choices=list(WriteDisposition),
        default=WriteDisposition.WRITE_APPEND,
    ),
    option("--schema", help="the target's columns, such as 'id:INTEGER,name:STRING'"),
)
def _copy(request: CommandContext) -> None:
    """Load a table or query into a target. Any invalid row fails the entire load."""
    options = request.options
    written = write(
        request.rows,
        request.target,
        options.create_disposition,
        options.write_disposition,
        options.schema,
    )
    print(f"written={written}")


@_register_command(
    "copy-valid", rows_options, target_options, option("--rejects-table", required=True)
)
def _copy_valid(request: CommandContext) -> None:
    """Append valid rows to an existing target and write invalid rows to the rejects table with a reason."""
    counts = append_valid_rows(
        request.rows, request.target, request.store.table(request.options.rejects_table)
    )
    print(f"loaded={counts.loaded} rejected={counts.rejected}")


@_register_command(
    "copy-new",
    rows_options,
    target_options,
    option(
        "--key",
        nargs="+",
        metavar="COLUMN",
        help="default: a row_id made from all of a row's values",
    ),
    option(
        "--keep-repeats",
        action="store_true",
        help="without --key, load identical rows as often as they occur",
    ),
)
def _copy_new(request: CommandContext) -> None:
    """Append only the rows missing from the target, so reruns are idempotent."""
    if request.options.key:
        inserted = insert_new_keys(request.rows, request.target, request.options.key)
    elif request.options.keep_repeats:
        inserted = insert_new_rows_with_duplicates(request.rows, request.target)
    else:
        inserted = insert_new_distinct_rows(request.rows, request.target)
    print(f"inserted={inserted}")


@_register_command(
    "load-deliveries",
    rows_options,
    target_options,
    key_option,
    option(
        "--delivery",
        default=DeliveryColumns.name,
        metavar="COLUMN",
        help="names the file that a line came in",
    ),
    option(
        "--line-no",
        default=DeliveryColumns.line_no,
        metavar="COLUMN",
        help="numbers all lines by arrival",
    ),
    option("--rejects-table", required=True),
    option("--journal-table", required=True),
)
def _load_deliveries(request: CommandContext) -> None:
    """Load delivered files not yet in the journal table, deduplicating by key, and record each file's load results."""
    options = request.options
    delivery_columns = DeliveryColumns(options.key, options.delivery, options.line_no)
    rejects, journal = map(
        request.store.table, (options.rejects_table, options.journal_table)
    )
    print(
        f"inserted={load_deliveries(request.rows, delivery_columns, request.target, rejects, journal)}"
    )


@_register_command(
    "copy-resumable",
    rows_options,
    target_options,
    option("--progress-table", required=True),
)
def _copy_resumable(request: CommandContext) -> None:
    """Append a table or query split by split. Rerun the same command to resume after an interruption."""
    progress_table = request.store.table(request.options.progress_table)
    splits = resumable_copy(
        request.source,
        request.relation,
        request.target,
        progress_table,
        request.splitting,
    )
    print(f"splits={splits}")


@_register_command("migrate", rows_options, target_options)
def _migrate(request: CommandContext) -> None:
    """Create or replace a table in another database engine, rejecting lossy column type mappings."""
    if not isinstance(request.store, Database):
        raise ValueError(
            "A migration needs a target database; use snapshot for the warehouse"
        )
    migrate_table(request.rows, {request.target: request.store.dialect})


@_register_command(
    "extract",
    rows_options,
    target_options,
    change_time_options,
    option("--watermark-table", required=True),
)
def _extract(request: CommandContext) -> None:
    """Append the rows that were created or updated since the last run."""
    watermark_table = request.store.table(request.options.watermark_table)
    incremental.extract_since_watermark(
        request.rows, request.change_time, request.target, watermark_table
    )


@_register_command(
    "extract-recent",
    rows_options,
    target_options,
    change_time_options,
    key_option,
    option("--lookback-hours", type=float, required=True),
)
def _extract_recent(request: CommandContext) -> None:
    """Extract incrementally, with a lookback window to capture backdated or late-committed rows."""
    key_columns = request.options.key
    lookback = timedelta(hours=request.options.lookback_hours)
    incremental.extract_with_lookback(
        request.rows, request.change_time, key_columns, request.target, lookback
    )


@_register_command(
    "upsert",
    rows_options,
    target_options,
    key_option,
    option(
        "--version",
        required=True,
        help="a column or Spark SQL expression that rises with each change of a row",
    ),
)
def _upsert(request: CommandContext) -> None:
    """Upsert rows into a target by key, replacing existing rows only when the source version is newer."""
    incremental.upsert_newer(
        request.rows,
        request.target,
        request.options.key,
        F.expr(request.options.version),
    )


@_register_command("mirror", rows_options, target_options, key_option)
def _mirror(request: CommandContext) -> None:
    """Sync a target with a table or query by key, soft-deleting rows missing from the source with is_deleted."""
    incremental.merge_snapshot(request.rows, request.target, request.options.key)


@_register_command("apply-changes", rows_options, target_options, feed_options)
def _apply_changes(request: CommandContext) -> None:
    """Merge a change feed of inserts, updates and deletes into a target by key."""
    incremental.apply_change_feed(request.rows, request.target, request.feed)


@_register_command("compact", target_options)
def _compact(request: CommandContext) -> None:
    """Compact a warehouse table's pending merges into its base files to speed up reads."""
    request.target.compact()


@_register_command("unused-folders", target_options)
def _list_unused_folders(request: CommandContext) -> None:
    """Print the folders that a warehouse table no longer uses, for a retention job to remove."""
    if not isinstance(request.store, Warehouse):
        raise ValueError("Only warehouse tables have folders")
    for folder in request.target.unused_folders():
        print(folder)


@_register_command(
    "archive",
    target_options,
    key_option,
    option(
        "--due", required=True, help="a Spark SQL condition that picks the rows to move"
    ),
    option(
        "--archive-table",
        required=True,
        metavar="[DATABASE.]TABLE",
        help="a table of the warehouse",
    ),
)
def _archive(request: CommandContext) -> None:
    """Move rows from a target to a warehouse archive, deleting them only once their copies are verified."""
    database, _, table = request.options.archive_table.rpartition(".")
    archive_table = Warehouse(request.spark, database or "default").table(table)
    counts = archive_rows(
        request.target, archive_table, request.options.key, F.expr(request.options.due)
    )
    print(f"archived={counts.archived} deleted={counts.deleted}")


@_register_command(
    "repair",
    rows_options,
    target_options,
    report_option,
    option("--key", required=True, metavar="COLUMN", help="the source's primary key"),
    option("--page-size", type=int, default=1000),
    option(
        "--page-offset",
        type=int,
        help="fetch and repair only the page that starts after this many rows",
    ),
)
def _repair(request: CommandContext) -> None:
    """Repair a target to match a table or query, changing only mismatched keys, and report results per page."""
    options = request.options
    if options.page_offset is None:
        report_df = repair_copy(
            request.rows, request.target, options.key, options.page_size
        )
    else:
        page_args = options.page_offset, options.page_size
        report_df = repair_page(
            request.source, request.relation, request.target, options.key, *page_args
        )
    save_or_show(report_df, options.save)


@_register_command("refresh", rows_options, target_options, report_option)
def _refresh(request: CommandContext) -> None:
    """Sync a partitioned warehouse table with a table or query, rewriting only the partitions that differ."""
    if not isinstance(request.store, Warehouse):
        raise ValueError(
            "Only warehouse tables have partitions; use mirror for a database"
        )
    save_or_show(
        incremental.refresh_partitions(request.rows, request.target),
        request.options.save,
    )


@_register_command(
    "deduplicate",
    target_options,
    key_option,
    option("--latest-by", nargs="+", required=True, metavar="COLUMN"),
)
def _deduplicate(request: CommandContext) -> None:
    """Deduplicate a target in place, keeping the latest row for each key."""
    removed = incremental.deduplicate_in_place(
        request.target, request.options.key, request.options.latest_by
    )
    print(f"removed={removed}")


@_register_command(
    "export",
    rows_options,
    option("--output", required=True, help="a folder that does not exist yet"),
    option(
        "--shards", type=int, default=1, help="the number of files; 0 for one per split"
    ),
    option(
        "--strict",
        action="store_true",
        help="fail on NaN and infinities instead of skipping the row",
    ),
)
def _export(request: CommandContext) -> None:
    """Export a table or query as JSON Lines files."""
    write_json_lines(
        request.rows,
        request.options.output,
        request.options.shards,
        request.options.strict,
    )


@_register_command(
    "import",
    target_options,
    option("--input", required=True, help="a folder of JSON lines"),
    option(
        "--schema", required=True, help="the columns, such as 'id:INTEGER,name:STRING'"
    ),
)
def _import(request: CommandContext) -> None:
    """Load JSON Lines files into a target."""
    import_json_lines(request.options.input, request.options.schema, request.target)


@_register_command(
    "stream",
    stream_options,
    target_options,
    option(
        "--key",
        nargs="+",
        metavar="COLUMN",
        help="load each key once, however often it is delivered",
    ),
)
def _stream(request: CommandContext) -> None:
    """Append rows from a file stream to a target without duplicating them after a restart."""
    stream_df, settings = _read_input_stream(request)
    if request.options.key:
        insert_stream(
            stream_df, request.target, request.options.key, settings
        ).awaitTermination()
    else:
        append_stream(stream_df, [request.target], settings).awaitTermination()


@_register_command(
    "stream-changes",
    stream_options,
    target_options,
    feed_options,
    option(
        "--deletions-table",
        help="remembers deleted keys; default: <target table>_deletions",
    ),
)
def _stream_changes(request: CommandContext) -> None:
    """Merge a stream of CDC files into a target by key, handling out-of-order changes."""
    changes_df, settings = _read_input_stream(request)
    tombstones = request.store.table(
        request.options.deletions_table or f"{request.options.target_table}_deletions"
    )
    apply_change_stream(
        changes_df, request.target, tombstones, request.feed, settings
    ).awaitTermination()


@_register_command(
    "stream-totals",
    rows_options,
    stream_options,
    target_options,
    feed_options,
    option("--group-by", nargs="+", required=True, metavar="COLUMN"),
    option(
        "--sum",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="each is kept as <column>_sum",
    ),
    option(
        "--shares-table",
        help="remembers what each row adds; default: <target table>_shares",
    ),
)
def _stream_totals(request: CommandContext) -> None:
    """Incrementally maintain grouped aggregates of a table or query in a target from a stream of CDC files."""
    options = request.options
    changes_df, settings = _read_input_stream(request)
    agg_spec = AggregationSpec(
        options.group_by, {f"{name}_sum": name for name in options.sum}
    )
    state_table = request.store.table(
        options.shares_table or f"{options.target_table}_shares"
    )
    maintain_totals(
        changes_df,
        request.feed,
        request.rows,
        agg_spec,
        state_table,
        request.target,
        settings,
    ).awaitTermination()


def _read_input_stream(request: CommandContext) -> tuple[DataFrame, StreamSettings]:
    options = request.options
    reader = request.spark.readStream
    if options.input_format == "json":
        stream_df = parse_json_lines(reader.text(options.input), options.schema)
    else:
        stream_df = reader.load(
            options.input, options.input_format, spark_schema(options.schema)
        )
    return stream_df, StreamSettings(options.checkpoint, options.interval)


@_register_command(
    "reconcile",
    rows_options,
    target_options,
    key_option,
    report_option,
    option(
        "--latest-by",
        nargs="+",
        metavar="COLUMN",
        help="picks the copy to compare if the target repeats a key",
    ),
)
def _reconcile(request: CommandContext) -> None:
    """Report keys that are missing, extra, mismatched or duplicated in a target."""
    key_columns = request.options.key
    latest_by = request.options.latest_by
    save_or_show(
        diff_rows(
            request.rows, request.target.read(), key_columns, latest_by or key_columns
        ),
        request.options.save,
    )


@_register_command("profile", rows_options, report_option)
def _profile(request: CommandContext) -> None:
    """Profile nulls, distinct values and skew in every column to help choose a key or split column."""
    save_or_show(profile_columns(request.rows), request.options.save)


@_register_command("count", rows_options)
def _count(request: CommandContext) -> None:
    """Print the row count of a table or query."""
    print(request.source.count(request.relation).first().row_count)


@_register_command("describe", rows_options)
def _describe(request: CommandContext) -> None:
    """Print a table's schema. Queries are not supported."""
    for field in describe_tables(request.source, [request.options.table]).collect():
        print(
            f"{field.field_path}:{field.field_type}{' REPEATED' if field.is_repeated else ''}"
        )
