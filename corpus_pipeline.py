"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the full output of the previous
one, and all but the last preserve their input columns, regardless of name. The first stage drops documents with null or
blank text, the second removes duplicate rows, and null ids sort last. Long texts are not truncated, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.llm.decontamination import find_contamination
from sqlferry.llm.frames import with_document_struct, keep
from sqlferry.llm.jaccard_join import drop_near_duplicates
from sqlferry.llm.line_dedup import remove_repeated_lines
from sqlferry.llm.packing import pack_pieces
from sqlferry.llm.quality import classify_quality
from sqlferry.llm.queries import SEQUENCE_TOKENS, VOCABULARY
from sqlferry.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from sqlferry.session import command_session
from sqlferry.sources.folder import ParquetFolder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the input corpus."""
    return (
        classify_quality(with_document_struct(docs)).filter("keep").select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the lowest id in each group."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence. Drop documents left blank as a result."""
    deduped_df = remove_repeated_lines(with_document_struct(docs))
    document = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    should_keep = (F.size("removed_spans") == 0) | F.col("kept_text").rlike(r"\S")
    return (
        deduped_df.filter(should_keep)
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with any benchmark item."""
    flagged_df = find_contamination(
        with_document_struct(docs),
        ParquetFolder(spark, sf_dir).read("benchmark"),
        window=10,
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed 2048-token sequence."""
    return pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(VOCABULARY), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = ParquetFolder(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(command_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
