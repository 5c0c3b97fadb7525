"""Tests for the CLI commands, run against an embedded database."""

from datetime import datetime

import pytest

from sqlferry.cli import main
from sqlferry.cli.commands import COMMANDS
from sqlferry.cli.options import save_or_show
from sqlferry.loyalty.__main__ import main as run_loyalty_job
from tests.comparing import assert_same_rows
from tests.frames import create_with_rows, frame

ID_NAME_SCHEMA = "id bigint, name string"
ROWS = [(1, "O'Brien"), (2, None), (3, "")]


@pytest.fixture
def source(database):
    create_with_rows(database.table("people"), frame(ID_NAME_SCHEMA, *ROWS))
    return [
        "--dialect",
        "derby",
        "--database",
        database.database,
        "--rows-per-split",
        "2",
    ]


@pytest.fixture
def target(warehouse):
    return ["--target-warehouse", warehouse.database, "--target-table", "t"]


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert COMMANDS[command][0].__doc__.split()[0] in capsys.readouterr().out


def test_snapshot(source, warehouse):
    main(
        [
            "snapshot",
            *source,
            "--query",
            "SELECT * FROM people;",
            "--output-table",
            f"{warehouse.database}.people",
        ]
    )
    assert_same_rows(warehouse.read("people"), ROWS)


def test_as_written_sends_query_verbatim(source, warehouse, capsys):
    query_args = [
        "--query",
        'SELECT * FROM people ORDER BY "id" FOR READ ONLY WITH UR;',
        "--as-written",
    ]
    main(
        [
            "snapshot",
            *source,
            "--jdbc-option",
            "fetchsize=2",
            *query_args,
            "--output-table",
            f"{warehouse.database}.t",
        ]
    )
    assert capsys.readouterr().out == "written=3\n"
    assert_same_rows(warehouse.read("t"), ROWS)


def test_report_shows_untruncated_values_and_row_count(spark, capsys):
    save_or_show(spark.range(30).selectExpr("repeat('x', 100)"), None)
    output = capsys.readouterr().out
    assert "x" * 100 in output and "30 rows; use --save" in output


def test_copy(source, database):
    target = [
        "--target-url",
        database.url,
        "--target-table",
        "copied",
        "--create-disposition",
        "CREATE_IF_NEEDED",
    ]
    main(["copy", *source, "--table", "people", *target])
    assert_same_rows(database.read("copied"), ROWS)


def test_snapshot_tables(source, warehouse):
    main(
        [
            "snapshot-tables",
            *source[:4],
            "--tables",
            "people",
            "--target-warehouse",
            warehouse.database,
        ]
    )
    assert_same_rows(warehouse.read("people"), ROWS)
    assert_same_rows(warehouse.read("manifest"), [("people", 2, 3, 3, 1, 3)])


def test_copy_valid(source, database, capsys):
    database.execute("CREATE TABLE named (id BIGINT, name VARCHAR(5) NOT NULL)")
    target = [
        "--target-url",
        database.url,
        "--target-table",
        "named",
        "--rejects-table",
        "refused",
    ]
    main(["copy-valid", *source, "--table", "people", *target])
    assert capsys.readouterr().out == "loaded=1 rejected=2\n"
    assert_same_rows(
        database.read("refused"), [(*ROWS[0], "name_length"), (*ROWS[1], "null_name")]
    )


@pytest.mark.parametrize(
    ("identity", "copies"), [(["--key", "id"], 1), ([], 1), (["--keep-repeats"], 2)]
)
def test_copy_new(source, target, warehouse, identity, copies):
    duplicate_rows_query = "SELECT * FROM people UNION ALL SELECT * FROM people"
    for _ in range(2):
        main(["copy-new", *source, "--query", duplicate_rows_query, *target, *identity])
    assert_same_rows(warehouse.read("t").select("id", "name"), ROWS * copies)


def test_copy_resumable(source, target, warehouse, capsys):
    for _ in range(2):
        main(
            [
                "copy-resumable",
                *source,
                "--table",
                "people",
                *target,
                "--progress-table",
                "progress",
            ]
        )
    assert capsys.readouterr().out.split() == ["splits=2", "splits=0"]
    assert_same_rows(warehouse.read("t"), ROWS)


def test_migrate(source, target, database):
    main(
        [
            "migrate",
            *source,
            "--table",
            "people",
            "--target-url",
            database.url,
            "--target-table",
            "moved",
        ]
    )
    assert (
        database.table("moved").schema().simpleString()
        == "struct<id:bigint,name:varchar(32)>"
    )
    with pytest.raises(ValueError, match="database"):
        main(["migrate", *source, "--table", "people", *target])


@pytest.mark.parametrize(
    "command",
    [
        ["extract", "--watermark-table", "marks"],
        ["extract-recent", "--key", "id", "--lookback-hours", "48"],
    ],
)
def test_extract(source, target, database, warehouse, command):
    events = database.table("events")
    for day in (1, 2):
        event_df = frame(
            "id int, made timestamp_ntz, updated_at timestamp_ntz",
            (day, datetime(2024, 1, day), None),
        )
        events.create_if_missing(event_df.schema)
        events.append(event_df)
        main([*command, *source, "--table", "events", *target, "--created", "made"])
    assert_same_rows(warehouse.read("t").select("id"), [(1,), (2,)])


def test_upsert(source, target, warehouse):
    create_with_rows(
        warehouse.table("t"), frame(ID_NAME_SCHEMA, (1, "O"), (3, "longer"))
    )
    main(
        [
            "upsert",
            *source,
            "--table",
            "people",
            *target,
            "--key",
            "id",
            "--version",
            "length(name)",
        ]
    )
    assert_same_rows(warehouse.read("t"), [*ROWS[:2], (3, "longer")])


def test_reconcile_deduplicate_and_mirror_out_of_sync_target(
    spark, source, target, warehouse, tmp_path
):
    create_with_rows(
        warehouse.table("t"),
        frame(ID_NAME_SCHEMA, ROWS[0], ROWS[0], (2, "None"), (4, "gone")),
    )
    main(
        [
            "reconcile",
            *source,
            "--table",
            "people",
            *target,
            "--key",
            "id",
            "--save",
            str(tmp_path / "found"),
        ]
    )
    diff_df = spark.read.parquet(str(tmp_path / "found")).select("id", "status")
    assert_same_rows(
        diff_df, enumerate(["repeated", "changed", "missing", "extra"], start=1)
    )
    main(["deduplicate", *target, "--key", "id", "--latest-by", "name"])
    main(["mirror", *source, "--table", "people", *target, "--key", "id"])
    assert_same_rows(
        warehouse.read("t").filter("NOT is_deleted").drop("is_deleted"), ROWS
    )


def test_refresh_snapshot_partitioned_by_day(
    spark, source, target, database, warehouse, tmp_path
):
    days = [(datetime(2024, 1, day),) for day in (1, 2)]
    events = create_with_rows(
        database.table("events"), frame("at timestamp_ntz", days[0])
    )
    output_args = [
        "--output-table",
        f"{warehouse.database}.t",
        "--partition-by-day",
        "at",
    ]
    main(["snapshot", *source, "--table", "events", *output_args])
    events.append(frame("at timestamp_ntz", days[1]))
    main(
        [
            "refresh",
            *source,
            "--table",
            "events",
            *target,
            "--save",
            str(tmp_path / "days"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "days")).select("action"),
        [("kept",), ("added",)],
    )
    assert_same_rows(warehouse.read("t"), days)


def test_apply_changes(source, target, database, warehouse):
    create_with_rows(
        database.table("log"),
        frame(
            f"lsn int, op string, {ID_NAME_SCHEMA}",
            (2, "D", 1, None),
            (1, "U", 1, "late"),
        ),
    )
    create_with_rows(warehouse.table("t"), frame(ID_NAME_SCHEMA, *ROWS))
    cdc_args = [
        "--key",
        "id",
        "--sequence",
        "lsn",
        "--operation",
        "op",
        "--delete-operation",
        "D",
    ]
    main(["apply-changes", *source, "--table", "log", *target, *cdc_args])
    main(["compact", *target])
    assert_same_rows(warehouse.read("t"), ROWS[1:])


@pytest.mark.parametrize(
    ("command", "change_ids"),
    [
        (["stream"], [2, 1]),
        (["stream", "--key", "id"], [2]),
        (["stream-changes", "--key", "id"], [2]),
    ],
)
def test_streams_resume_from_checkpoint_with_new_files(
    target, warehouse, tmp_path, command, change_ids
):
    (tmp_path / "inbox").mkdir()
    if "stream-changes" in command:
        create_with_rows(warehouse.table("t"), frame("id bigint, change_id bigint"))
    stream_args = [
        "--input",
        str(tmp_path / "inbox"),
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    for change_id in (2, 1):
        (tmp_path / "inbox" / f"{change_id}.json").write_text(
            f'{{"id": 7, "change_id": {change_id}}}\n'
        )
        main(
            [
                *command,
                *stream_args,
                "--schema",
                "id:INTEGER,change_id:INTEGER,change_type:STRING",
                *target,
            ]
        )
    assert_same_rows(warehouse.read("t").select("change_id"), zip(change_ids))


def test_profile(source, capsys):
    main(["profile", *source, "--table", "people"])
    assert "distinct_count" in capsys.readouterr().out


def test_export_and_import(source, database, tmp_path):
    export_dir = str(tmp_path / "out")
    target = ["--target-url", database.url, "--target-table", "restored"]
    main(["export", *source, "--table", "people", "--output", export_dir])
    main(
        ["import", *target, "--input", export_dir, "--schema", "id:INTEGER,name:STRING"]
    )
    assert_same_rows(database.read("restored"), ROWS)


def test_count_and_describe(source, capsys):
    main(["count", *source, "--table", "people"])
    main(["describe", *source, "--table", "people"])
    assert capsys.readouterr().out.split() == ["3", "id:INTEGER", "name:STRING"]


def test_loyalty_job_writes_to_configured_store(
    spark, small_tables, database, tmp_path
):
    run_loyalty_job(
        [
            "write_back_balances",
            small_tables,
            "--store",
            database.url,
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert not database.table("balances").is_empty()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), database.read("balances")
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["--table", "t"],
        ["--output-table", "t"],
        ["--output-table", "t", "--table", "t", "--query", "SELECT 1"],
        ["--output-table", "t", "--table", "t", "--dialect", "paradox"],
    ],
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(["snapshot", "--database", "shop", *arguments])


def test_archive(source, database, warehouse, capsys):
    live_table_args = [
        "--target-url",
        database.url,
        "--target-table",
        "people",
        "--key",
        "id",
    ]
    main(
        [
            "archive",
            *live_table_args,
            "--due",
            "id < 3",
            "--archive-table",
            f"{warehouse.database}.old",
        ]
    )
    assert capsys.readouterr().out == "archived=2 deleted=2\n"
    assert_same_rows(warehouse.read("old"), ROWS[:2])
    assert_same_rows(database.read("people"), ROWS[2:])


def test_repair_single_page_then_full_table(source, target, warehouse):
    create_with_rows(
        warehouse.table("t"), frame(ID_NAME_SCHEMA, (1, "stale"), (9, "gone"))
    )
    repair_args = [
        "repair",
        *source,
        "--table",
        "people",
        *target,
        "--key",
        "id",
        "--page-size",
        "2",
    ]
    main([*repair_args, "--page-offset", "2"])
    assert_same_rows(warehouse.read("t"), [(1, "stale"), ROWS[2]])
    main(repair_args)
    assert_same_rows(warehouse.read("t"), ROWS)


def test_load_deliveries(source, target, capsys):
    query_args = [
        "--query",
        """SELECT "id", "name", 'monday' AS "file_name" FROM people""",
        "--line-no",
        "id",
    ]
    table_args = [*target, "--rejects-table", "rejects", "--journal-table", "journal"]
    for _ in range(2):
        main(["load-deliveries", *source, *query_args, *table_args, "--key", "name"])
    assert capsys.readouterr().out == "inserted=2\ninserted=0\n"


def test_stream_totals(source, target, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.json").write_text(
        '{"change_id": 1, "change_type": "update", "id": 1, "name": ""}\n'
    )
    stream_args = [
        "--input",
        str(tmp_path / "inbox"),
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    schema_args = [
        "--schema",
        "change_id:INTEGER,change_type:STRING,id:INTEGER,name:STRING",
    ]
    agg_args = ["--key", "id", "--group-by", "name", "--sum", "id"]
    main(
        [
            "stream-totals",
            *source,
            "--table",
            "people",
            *stream_args,
            *schema_args,
            *target,
            *agg_args,
        ]
    )
    assert_same_rows(
        warehouse.read("t").select("name", "row_count", "id_sum"),
        [("", 2, 4), (None, 1, 2)],
    )


def test_unused_folders(target, warehouse, capsys):
    table = create_with_rows(warehouse.table("t"), frame(ID_NAME_SCHEMA, *ROWS))
    table.replace(table.read())
    main(["unused-folders", *target])
    (unused_folder,) = capsys.readouterr().out.splitlines()
    assert not any(
        unused_folder.rpartition("/")[2] in file for file in table.read().inputFiles()
    )
