"""Small synthetic text corpora, plus the edge-case rows that every operator must handle."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.frames import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba ko ri mu sel tan vo die ür é lan pos wi ge nor fa".split()
_FUNCTION_WORDS = "the of and to in is".split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random lowercase words, about a quarter of which are function words."""
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(count)
    ]


def random_prose(rng: random.Random, count: int) -> str:
    """Generate a single line of ``count`` words, grouped into sentences."""
    sentences = []
    while count > 0:
        length = min(count, rng.randint(4, 16))
        sentences.append(" ".join(words(rng, length)).capitalize() + ".")
        count -= length
    return " ".join(sentences)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to ``text``."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def edge_case_rows(long_words: int = 100_000) -> list[tuple]:
    """Return rows with null, empty, blank and multi-block texts, null and duplicate IDs, and a duplicate row."""
    rng = random.Random(99)
    duplicate_text = random_prose(rng, 70)
    null_id_text = random_prose(rng, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        (9004, "Word"),
        (9005, "Zero\0byte, an emoji 🧾 and 漢字."),
        (9006, random_prose(rng, long_words)),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, random_prose(rng, 70)),
        (None, null_id_text),
        (None, random_prose(rng, 70)),
        (None, None),
        (9008, null_id_text),
        (-(2**63), random_prose(rng, 70)),
    ]


def make_documents(rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a documents DataFrame with three partitions, setting each extra column to the literal ``extra``."""
    return (
        frame(DOCUMENT_SCHEMA, *rows)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in extra_columns})
    )
