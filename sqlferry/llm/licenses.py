"""Detect license notices by the Dice coefficient of their word bigrams, using only native column expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.llm.expressions import let
from sqlferry.llm.license_templates import default_templates
from sqlferry.operators.frames import with_column_evaluated_once, literal_frame

MAX_TEMPLATE_CHARS = 4_000_000

# A line with no words, such as a bare comment marker, separates paragraphs within a comment.
_WORDLESS_LINE = r"\n[^\p{L}\p{N}\n]*+\n"

# Delimiters for paragraphs, comment paragraphs, lines, sentences within a line, and sentences spanning lines.
_SEPARATORS = (
    r"\n[ \t\r]*+\n",
    _WORDLESS_LINE,
    "\n",
    r"\n|[.!?] ",
    rf"{_WORDLESS_LINE}|\n(?<=[.!?]\r?\n)|[.!?] ",
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add or replace ``license_matches``, the segments of each text that match a license template, best first.

    ``templates`` holds (license id, text) pairs. A segment is the full text or any paragraph, line or sentence in it.
    Paragraphs are split on blank lines and also on lines with no words, such as bare comment markers. Sentences are
    extracted both within lines and across single line breaks, so a hard-wrapped notice forms one segment.

    Segments and templates are compared as sets of lowercase word bigrams. A segment matches the template with the
    highest Dice coefficient if it is at least ``threshold``; ties go to the license that sorts first. Each match has
    ``license``, ``similarity`` and the segment itself as ``excerpt``.

    Null, empty and single-word texts or templates never match. Each row's result depends only on its text, so null
    ids and duplicate rows are allowed. Empty input gives empty output.

    Templates are embedded in the query plan as a literal, so they are limited to :data:`MAX_TEMPLATE_CHARS`
    characters in total. No shuffle is required.
    """
    templates = default_templates() if templates is None else templates
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and at most at 1")
    if sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    matcher = _TemplateMatcher(docs.sparkSession, templates, threshold)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    segments = F.concat(
        F.array(text), *[F.split(text, separator) for separator in _SEPARATORS]
    )
    matches = F.filter(
        F.transform(F.array_distinct(segments), matcher.best_match),
        lambda match: match.isNotNull(),
    )
    ranked = F.transform(
        F.sort_array(matches), lambda match: match.dropFields("distance")
    )
    return with_column_evaluated_once(docs, "license_matches", ranked)


def _hash_bigrams(text: Column) -> Column:
    """Return the distinct word bigram hashes, ignoring case, punctuation and whitespace."""

    def hash_word_pairs(words: Column) -> Column:
        return F.transform(
            F.slice(words, 2, F.size(words)), lambda word, i: F.xxhash64(words[i], word)
        )

    return F.array_distinct(
        let(
            F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0),
            hash_word_pairs,
        )
    )


class _TemplateMatcher:
    """Holds the template bigrams as literals and builds expressions that match a text segment against them."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[tuple[str, str]],
        threshold: float,
    ) -> None:
        rows = literal_frame(spark, templates, "license string, text string")
        rows = [
            row.asDict()
            for row in rows.select(
                "license", _hash_bigrams(F.col("text")).alias("bigrams")
            ).collect()
        ]
        rows = [row for row in rows if row["bigrams"]]
        self._templates = F.from_json(
            F.lit(json.dumps(rows)),
            "array<struct<license: string, bigrams: array<bigint>>>",
        )
        self._vocabulary = sorted({bigram for row in rows for bigram in row["bigrams"]})
        self._threshold = threshold

    def best_match(self, segment: Column) -> Column:
        """Return the best template match at or above the threshold, or null if there is none."""

        def match_bigrams(bigrams: Column) -> Column:
            known_bigrams = F.filter(
                bigrams, lambda bigram: bigram.isin(self._vocabulary)
            )
            return let(
                known_bigrams,
                lambda known_bigrams: self._closest(
                    segment, known_bigrams, F.size(bigrams)
                ),
            )

        return let(_hash_bigrams(segment), match_bigrams)

    def _closest(
        self, segment: Column, known_bigrams: Column, num_bigrams: Column
    ) -> Column:
        """Find the best match for a segment with ``num_bigrams`` bigrams, of which ``known_bigrams`` occur in templates.

        Only known bigrams can overlap, so sizes alone give an upper bound on the Dice coefficient. The bound is checked
        for a best-case template, then for each real one, and only templates that pass are intersected with the segment.
        """

        def dice(overlap: Column, template_size: Column) -> Column:
            return 2 * overlap / F.greatest(num_bigrams + template_size, F.lit(1))

        def can_meet_threshold(template_size: Column) -> Column:
            return (
                dice(F.least(F.size(known_bigrams), template_size), template_size)
                >= self._threshold
            )

        def match_template(template: Column) -> Column:
            score = dice(
                F.size(F.array_intersect(known_bigrams, template["bigrams"])),
                F.size(template["bigrams"]),
            )
            fields = {
                "distance": -score,
                "license": template["license"],
                "similarity": score,
                "excerpt": segment,
            }
            return F.when(
                score >= self._threshold,
                F.struct(*[field.alias(name) for name, field in fields.items()]),
            )

        candidates = F.filter(
            self._templates,
            lambda template: can_meet_threshold(F.size(template["bigrams"])),
        )
        return F.when(
            can_meet_threshold(F.size(known_bigrams)),
            F.array_min(F.transform(candidates, match_template)),
        )
