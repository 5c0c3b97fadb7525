"""Spark helpers for the corpus operators: Arrow transforms, document keys and intermediate tables."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sqlferry.llm.texts import iter_text_blocks
from sqlferry.runtime import materialize, staged

Batches = Iterable[pa.RecordBatch]
Materializer = Callable[[DataFrame], DataFrame]

DOC_KEY_COLUMNS = ["doc_rank", "text_hash"]
DOC_KEY_DDL = "doc_rank bigint, text_hash bigint"
MAX_RANK = 2**63 - 1

_BLOOM_FILTER_WORDS = 1 << 18

# Clean up shuffle files when their job completes. Use small batches because rows contain full document texts.
_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def text_column(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def document_key() -> list[Column]:
    """Build the :data:`DOC_KEY_COLUMNS` expressions, which identify documents even with duplicate or null ids."""
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_RANK))
    return [rank.alias("doc_rank"), F.xxhash64(text_column()).alias("text_hash")]


def select_key_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the document key, the text and any extra columns."""
    return docs.select(*document_key(), text_column(), *extra_cols)


def with_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings``, which must be unique on :data:`DOC_KEY_COLUMNS`. Unmatched documents get nulls."""
    output_cols = [name for name in findings.columns if name not in DOC_KEY_COLUMNS]
    # Pack the findings into a struct named after an output column to avoid name collisions during the join.
    findings_struct = F.col(output_cols[0])
    conditions = [
        key_expr == findings_struct[name]
        for name, key_expr in zip(DOC_KEY_COLUMNS, document_key())
    ]
    joined = docs.drop(*output_cols).join(
        findings.select(F.struct("*").alias(output_cols[0])), conditions, "left"
    )
    return joined.withColumns({name: findings_struct[name] for name in output_cols})


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that cannot, so the latter can skip a join's shuffle.

    The keys are broadcast as a fixed-size Bloom filter of 2**24 bits, so more keys mean more false positives.
    """
    key_hash = F.xxhash64(*keys.columns)
    word = F.shiftright(key_hash, 6).bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bit = key_hash.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bloom = keys.groupBy(word.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    probed = df.join(F.broadcast(bloom), word == F.col("sieve_word"), "left")
    might_match = F.getbit("sieve_bits", bit).eqNullSafe(1)
    return probed.where(might_match).drop(*bloom.columns), probed.where(
        ~might_match
    ).drop(*bloom.columns)


def with_document_struct(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack the full row into a ``document`` struct so new columns cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def release_memory() -> None:
    """Return memory freed by a task to the operating system.

    Spark reuses Python workers across tasks, and their allocators retain freed pages. Without this, every idle worker
    holds on to its peak memory usage on the executor.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame, ddl: str, func: Callable[[Batches], Iterable[Sequence]]
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns matching the schema ``ddl``."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def annotate(
    df: DataFrame, ddl: str, func: Callable[..., Sequence], *input_cols: str
) -> DataFrame:
    """Add the ``ddl`` columns by calling ``func(texts, *input_cols)`` per block. Only its inputs leave the JVM."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, block in iter_text_blocks(
            map(pa.RecordBatch.from_struct_array, structs)
        ):
            yield pa.record_batch(
                list(func(texts, *block.columns[1:])), schema=arrow_schema
            ).to_struct_array()
        release_memory()

    # Mark the UDF nondeterministic, or Catalyst would inline and re-evaluate it in every filter on its result.
    udf = F.arrow_udf(process_partition, schema).asNondeterministic()
    annotated = df.drop(*(name for name in schema.names if name not in input_cols))
    annotated = annotated.withColumn(
        schema.names[0], udf(F.struct(text_column(), *input_cols))
    )
    return annotated.withColumns(
        {name: F.col(schema.names[0])[name] for name in schema.names}
    )


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples, converting them to Python in small chunks."""
    for batch in batches:
        for offset in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch[offset : offset + 256].columns)
            )


@contextmanager
def lean(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce memory and disk usage, restoring the session config on exit."""
    with ExitStack() as stack:
        for name, value in _LOW_RESOURCE_CONF.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage for a lazy result to read, and clean up its shuffle files."""
    with lean(df.sparkSession):
        return materialize(df)


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a materializer like :func:`keep` whose tables are deleted when the context exits.

    A materialized table survives executor loss. Its size is also known, so Spark broadcasts it only if it is small
    and otherwise applies skew join optimization, which it cannot do while one side is still an aggregation.
    """
    with ExitStack() as stack:

        def save(df: DataFrame) -> DataFrame:
            with lean(df.sparkSession):
                return stack.enter_context(staged(df))

        yield save
