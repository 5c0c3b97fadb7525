"""Jobs that migrate accounts, merchants and entries while preserving referential integrity."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.loyalty.tables import ACCOUNTS, LEDGER, MERCHANTS
from sqlferry.operators import hierarchy
from sqlferry.operators.frames import labelled_union
from sqlferry.plans.related import (
    ForeignKey,
    RelatedTable,
    copy_sample,
    count_orphans,
    filter_related_rows,
    migrate_related,
)
from sqlferry.plans.renumbering import (
    NEW_ID,
    OLD_ID,
    Destination,
    NumberedTable,
    migrate_renumbered,
)
from sqlferry.runtime import run_independent_steps
from sqlferry.sinks.writing import REASON
from sqlferry.sources.base import Source, Store
from sqlferry.sources.inventory import open_source
from sqlferry.sources.warehouse import Warehouse


def _related_tables(source: Source) -> dict[str, RelatedTable]:
    foreign_keys = [
        ForeignKey("user_id", ACCOUNTS),
        ForeignKey("merchant_id", MERCHANTS),
    ]
    return {
        MERCHANTS: RelatedTable(source.read(MERCHANTS), "merchant_id"),
        ACCOUNTS: RelatedTable(source.read(ACCOUNTS), "user_id", required=["email"]),
        LEDGER: RelatedTable(
            source.read(LEDGER), "entry_id", foreign_keys=foreign_keys
        ),
    }


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count the orphan rows that violate each foreign key, including the self-referencing ``referred_by``."""
    tables = _related_tables(open_source(spark, location))
    tables[ACCOUNTS] = replace(
        tables[ACCOUNTS], foreign_keys=[ForeignKey("referred_by", ACCOUNTS)]
    )
    return count_orphans(tables)


def migrate_related_tables(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Load merchants, accounts with an email, and entries whose parent rows were loaded. Return each row's outcome."""
    store = store or Warehouse.scratch(spark)
    tables = _related_tables(open_source(spark, location))
    targets = {name: store.table(f"migrated_{name}") for name in tables}
    rejects = {name: store.table(f"rejected_{name}") for name in tables}
    migrate_related(tables, targets.get, rejects.get)

    def read_outcomes(name: str) -> DataFrame:
        df = (
            targets[name]
            .read()
            .unionByName(rejects[name].read(), allowMissingColumns=True)
        )
        return df.select(tables[name].key, F.col(REASON).isNull(), REASON).toDF(
            "row_id", "loaded", "reason"
        )

    return labelled_union("table_name", {name: read_outcomes(name) for name in tables})


def migrate_with_new_keys(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Migrate accounts and entries with new surrogate keys in creation order, remapping foreign keys to accounts.

    Return each migrated row's old and new key, its remapped account foreign key, and whether that account was missing.
    """
    source = open_source(spark, location)
    store = store or Warehouse.scratch(spark)
    tables = {
        ACCOUNTS: NumberedTable(
            source.read(ACCOUNTS),
            "user_id",
            "joined_at",
            [ForeignKey("referred_by", ACCOUNTS)],
        ),
        LEDGER: NumberedTable(
            source.read(LEDGER),
            "entry_id",
            "created_at",
            [ForeignKey("user_id", ACCOUNTS)],
        ),
    }
    destinations = {
        name: Destination.named(store, f"renumbered_{name}") for name in tables
    }
    migrate_renumbered(tables, destinations)

    def read_key_mapping(table: NumberedTable, destination: Destination) -> DataFrame:
        df = (
            destination.rows.read()
            .select(table.key, table.foreign_keys[0].column)
            .toDF(NEW_ID, "new_reference")
        )
        dangling = destination.dangling.read().select(
            OLD_ID, F.lit(True).alias("dangling")
        )
        df = df.join(destination.key_map.read(), NEW_ID, "left").join(
            dangling, OLD_ID, "left"
        )
        return df.select(
            OLD_ID,
            NEW_ID,
            "new_reference",
            F.col("dangling").isNotNull().alias("dangling"),
        )

    return labelled_union(
        "table_name",
        {name: read_key_mapping(tables[name], destinations[name]) for name in tables},
    )


def order_self_referencing_load(spark: SparkSession, location: str) -> DataFrame:
    """Assign accounts to load waves in topological order, so each account is inserted after its referrer."""
    return hierarchy.assign_load_waves(
        open_source(spark, location).read(ACCOUNTS), "user_id", "referred_by"
    )


def extract_referential_subset(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Extract the platinum accounts and their transitive referrers, with all their entries and referenced merchants."""
    source = open_source(spark, location)
    store = store or Warehouse.scratch(spark)
    accounts, entries, merchants = (
        store.table(f"subset_{name}") for name in (ACCOUNTS, LEDGER, MERCHANTS)
    )
    all_accounts = source.read(ACCOUNTS)
    subset_keys = hierarchy.find_ancestors(
        all_accounts, "user_id", "referred_by", start=F.col("tier") == "platinum"
    )
    run_independent_steps(
        spark,
        lambda: accounts.recreate(
            filter_related_rows(all_accounts, subset_keys, "user_id")
        ),
        lambda: entries.recreate(
            filter_related_rows(source.read(LEDGER), subset_keys, "user_id")
        ),
    )
    merchants.recreate(
        filter_related_rows(source.read(MERCHANTS), entries.read(), "merchant_id")
    )
    row_ids_by_table = {
        ACCOUNTS: accounts.read()
        .join(subset_keys, "user_id")
        .select(F.col("user_id").alias("row_id"), "distance"),
        LEDGER: entries.read().select(F.col("entry_id").alias("row_id")),
        MERCHANTS: merchants.read().select(F.col("merchant_id").alias("row_id")),
    }
    return labelled_union("table_name", row_ids_by_table)


def sample_accounts_with_entries(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Copy a deterministic 10% sample of accounts and all their entries to a test database. Return account totals."""
    source = open_source(spark, location)
    store = store or Warehouse.scratch(spark)
    accounts, entries = (store.table(f"sample_{name}") for name in (ACCOUNTS, LEDGER))
    copy_sample(
        source.read(ACCOUNTS), source.read(LEDGER), "user_id", 0.1, (accounts, entries)
    )
    agg_exprs = F.count("*").alias("entry_count"), F.sum("points").alias("points_sum")
    totals = entries.read().groupBy("user_id").agg(*agg_exprs)
    return accounts.read().select("user_id").join(totals, "user_id", "left").fillna(0)
