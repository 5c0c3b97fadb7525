"""Tests for the SQL and JDBC settings generated for MySQL, PostgreSQL and SQL Server. No server is required."""

import pytest
from pyspark.sql.types import (
    BooleanType,
    DayTimeIntervalType,
    DecimalType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sqlferry import Database
from sqlferry.errors import LossyMappingError
from sqlferry.operators.ranges import KeyRanges
from sqlferry.sources.dialects import dialect_named

MYSQL, POSTGRESQL, SQL_SERVER, DERBY = map(
    dialect_named, ["mysql", "postgres", "mssql", "derby"]
)


@pytest.mark.parametrize(
    ("dialect", "url"),
    [
        ("mysql", "jdbc:mysql://db.example:3306/shop"),
        ("postgresql", "jdbc:postgresql://db.example:5432/shop"),
        ("sqlserver", "jdbc:sqlserver://db.example:1433;databaseName=shop"),
    ],
)
def test_connection_settings(spark, dialect, url):
    # These are dummy credentials.
    database = Database(
        spark,
        dialect,
        host="db.example",
        database="shop",
        user="reader",
        password="made-up",
    )
    assert database.url == url
    assert database.jdbc_options()["password"] == "made-up"
    assert "made-up" not in repr(database)
    assert Database.from_url(spark, url).dialect.name == dialect


def test_rejects_unknown_dialect(spark):
    with pytest.raises(ValueError, match="Unknown dialect"):
        Database(spark, "paradox", database="shop")


@pytest.mark.parametrize(
    ("dialect", "name", "quoted"),
    [
        (MYSQL, "Order", "`Order`"),
        (MYSQL, "other.`a``b`", "`other`.`a``b`"),
        (POSTGRESQL, "shop.Ledger", '"ledger"'),
        (POSTGRESQL, 'audit."Big.Name"', '"audit"."Big.Name"'),
        (SQL_SERVER, "shop.dbo.[a]]b]", "[dbo].[a]]b]"),
        (SQL_SERVER, "t; DROP TABLE t", "[t; DROP TABLE t]"),
    ],
)
def test_table_names_are_quoted(dialect, name, quoted):
    assert dialect.table_name(name, database="shop") == quoted


def test_rejects_table_name_with_unbalanced_quote():
    with pytest.raises(ValueError):
        POSTGRESQL.table_name('a"b')


@pytest.mark.parametrize(
    ("dialect", "columns"),
    [
        (
            MYSQL,
            "`order` BIGINT NOT NULL, `paid at` DATETIME(6), `ok` BOOLEAN, `raw` LONGBLOB",
        ),
        (
            POSTGRESQL,
            '"order" BIGINT NOT NULL, "paid at" TIMESTAMP(6), "ok" BOOLEAN, "raw" BYTEA',
        ),
        (
            SQL_SERVER,
            "[order] BIGINT NOT NULL, [paid at] DATETIME2(6), [ok] BIT, [raw] VARBINARY(MAX)",
        ),
    ],
)
def test_create_table(dialect, columns):
    schema = StructType.fromDDL(
        "`order` bigint NOT NULL, `paid at` timestamp_ntz, ok boolean, raw binary"
    )
    assert dialect.create_table("t", schema) == f"CREATE TABLE t ({columns})"


@pytest.mark.parametrize(
    ("dialect", "field"),
    [
        (DERBY, StructField("a", DecimalType(38, 9))),
        (MYSQL, StructField("a", DecimalType(38, 31))),
        (SQL_SERVER, StructField("a", DayTimeIntervalType())),
        (POSTGRESQL, StructField("a" * 64, LongType())),
    ],
)
def test_rejects_lossy_column_mappings(dialect, field):
    with pytest.raises(LossyMappingError):
        dialect.column_definition(field)


@pytest.mark.parametrize(
    ("dialect", "above"),
    [
        ("mysql", "`k` > _utf8mb4 X'275c'"),
        ("postgresql", "\"k\" > E'''\\\\'"),
        ("sqlserver", "[k] > N'''\\'"),
    ],
)
def test_string_bounds_are_escaped(spark, dialect, above):
    ranges = KeyRanges(StructType().add("k", "string"), (r"""{"k": "'\\"}""",))
    assert (
        list(Database(spark, dialect, database="shop").range_predicates(ranges))[-1]
        == above
    )


def test_timestamp_bounds_preserve_microseconds():
    timestamp = "2024-05-01T08:30:00.000001"
    timestamp_type = TimestampNTZType()
    assert (
        MYSQL.literal(timestamp, timestamp_type)
        == "TIMESTAMP '2024-05-01 08:30:00.000001'"
    )
    assert (
        SQL_SERVER.literal(timestamp, timestamp_type)
        == "CAST(N'2024-05-01 08:30:00.000001' AS DATETIME2(6))"
    )


@pytest.mark.parametrize(
    ("dialect", "update", "rename"),
    [
        (
            MYSQL,
            "UPDATE t JOIN stage s ON m SET t.`a` = s.`a`",
            "RENAME TABLE `x`.`new` TO `x`.`t`",
        ),
        (
            POSTGRESQL,
            'UPDATE t SET "a" = s."a" FROM stage s WHERE m',
            'ALTER TABLE "x"."new" RENAME TO "t"',
        ),
        (
            SQL_SERVER,
            "MERGE INTO t USING stage s ON m WHEN MATCHED THEN UPDATE SET [a] = s.[a];",
            "EXEC sp_rename N'[x].[new]', N't'",
        ),
    ],
)
def test_update_from_and_rename_table_statements(dialect, update, rename):
    table = dialect.table_name("x.t")
    assert dialect.update_from("t", "stage", "m", ["a"]) == update
    assert dialect.rename_table(dialect.sibling(table, "new"), table) == rename


@pytest.mark.parametrize(
    ("name", "page", "default"),
    [
        ("mysql", "`id` LIMIT 5 OFFSET 20", "`gone` BOOLEAN DEFAULT (FALSE)"),
        (
            "postgresql",
            '"id" OFFSET 20 ROWS FETCH NEXT 5 ROWS ONLY',
            '"gone" BOOLEAN DEFAULT FALSE',
        ),
        (
            "sqlserver",
            "[id] OFFSET 20 ROWS FETCH NEXT 5 ROWS ONLY",
            "[gone] BIT DEFAULT 0 WITH VALUES",
        ),
    ],
)
def test_pagination_and_add_column_with_default(name, page, default):
    dialect = dialect_named(name)
    assert dialect.page("t", ["id"], 20, 5) == f"SELECT * FROM t ORDER BY {page}"
    assert (
        dialect.add_column("t", StructField("gone", BooleanType()), False)
        == f"ALTER TABLE t ADD {default}"
    )
