"""Report queries that run each corpus operator with its production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.llm.decontamination import find_contamination
from sqlferry.llm.jaccard_join import near_duplicate_groups
from sqlferry.llm.licenses import scan_licenses
from sqlferry.llm.line_dedup import remove_repeated_lines
from sqlferry.llm.packing import pack_pieces
from sqlferry.llm.quality import classify_quality
from sqlferry.llm.suffix_dedup import remove_repeated_strings
from sqlferry.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from sqlferry.llm.warc import read_archive, write_archive
from sqlferry.runtime import new_checkpoint_path
from sqlferry.sources.folder import ParquetFolder

SEQUENCE_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, from a classifier trained on the corpus itself."""
    return classify_quality(_read_documents(spark, sf_dir)).select(
        "doc_id", "quality_score", "keep"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    annotated = find_contamination(
        _read_documents(spark, sf_dir),
        ParquetFolder(spark, sf_dir).read("benchmark"),
        window=10,
    )
    return annotated.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of bytes in duplicate 200-byte substrings, and a digest of the remaining bytes."""
    deduped = remove_repeated_strings(_read_documents(spark, sf_dir), length=200)
    n_removed = _total_length("removed_spans")
    return deduped.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best licence match with its excerpt, and all licences detected in the document."""
    best_match = F.get("license_matches", 0)
    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *[
            best_match[name].alias(name)
            for name in ("license", "similarity", "excerpt")
        ],
        F.sort_array(F.array_distinct("license_matches.license")).alias("licenses"),
    )


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.9 on three-word shingles."""
    return near_duplicate_groups(_read_documents(spark, sf_dir), width=3, threshold=0.9)


def first_occurrences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document without the lines and passages that occur earlier in the corpus, and the removed spans."""
    deduped = remove_repeated_lines(_read_documents(spark, sf_dir))
    n_removed = _total_length("removed_spans").alias("n_removed")
    return deduped.select(
        "doc_id", F.col("kept_text").alias("text"), n_removed, "removed_spans"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of each document piece in 2048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, sf_dir),
        resolve_tokenizer_path(VOCABULARY),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a new archive in the shared checkpoint directory, then read back its records."""
    archive_dir = new_checkpoint_path(spark, "archive")
    write_archive(ParquetFolder(spark, sf_dir).read("pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ParquetFolder(spark, sf_dir).read("documents").select("doc_id", "text")


def _array_size(array: str) -> Column:
    return F.size(array).cast("bigint")


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )
