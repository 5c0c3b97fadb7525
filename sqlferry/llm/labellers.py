"""Weak supervision for text quality: heuristic labelling functions and a label model that estimates their accuracy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlferry.llm.hashing import PrefixHashes, distinct, run_start_mask, mix_hashes
from sqlferry.llm.texts import NOT_SPACE, Spans, Texts, build_byte_table

GOOD, BAD = 1, -1

SIGNALS_SCHEMA = (
    "n_words bigint, plain double, symbolic double, letterless double, shouted double, doubled_marks double, "
    "stutters double, function_words double, sentence_ends double, repeated_phrases double"
)

# The most frequent words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for with as was on "
    "der die das und den von zu mit ist nicht ein "
    "le la les de des et un une dans pour "
    "el los las y en que del por con"
)

LOWER, UPPER, NON_ASCII, DIGIT, STOP, PAUSE, SYMBOL = (1 << bit for bit in range(7))
_BYTE_CLASSES = build_byte_table(
    rb"[a-z]",
    rb"[A-Z]",
    rb"[\x80-\xFF]",
    rb"[0-9]",
    rb"[.!?]",
    rb"[-,;:'\"()]",
    rb"[#$%&*+/<=>@\[\\\]^_`{|}~]",
)


@dataclass(frozen=True)
class WordShapes:
    """Shape features of whitespace-delimited words: the byte classes in each word and of its first and last byte."""

    words: Spans
    hashes: np.ndarray
    kinds: np.ndarray
    first: np.ndarray
    last: np.ndarray
    opens_text: np.ndarray
    doubles_mark: np.ndarray
    stutters: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> WordShapes:
        """Compute shape features for every word in ``texts``. ``stutters`` flags words that repeat the previous one."""
        words = texts.words(NOT_SPACE)
        classes = texts.classes(_BYTE_CLASSES)
        codes = texts.codes()
        hashes = texts.lower().hashes(words)
        is_first_word = run_start_mask(words.owners())
        ends = words.stops - 1
        return cls(
            words,
            hashes,
            kinds=np.bitwise_or.reduceat(classes, words.starts),
            first=classes[words.starts],
            last=classes[ends],
            opens_text=is_first_word,
            doubles_mark=(classes[ends] >= STOP)
            & (ends > words.starts)
            & (codes[ends] == codes[ends - 1]),
            stutters=~(run_start_mask(hashes) | is_first_word),
        )


def measure_signals(texts: Texts) -> list[np.ndarray]:
    """Compute the :data:`SIGNALS_SCHEMA` columns: each text's word count, then its fraction of words per category."""
    shapes = WordShapes.of(texts)
    words, classes = shapes.words, shapes.kinds
    lexicon = Texts(FUNCTION_WORDS.encode(), np.array([0, len(FUNCTION_WORDS)]))
    has_symbol = classes & SYMBOL > 0
    has_no_letters = classes & (LOWER | UPPER | NON_ASCII) == 0
    is_all_caps = (classes & (LOWER | UPPER) == UPPER) & (
        words.stops - words.starts > 2
    )
    is_plain = ~(
        has_symbol
        | has_no_letters
        | is_all_caps
        | shapes.doubles_mark
        | shapes.stutters
    )
    is_function_word = is_plain & np.isin(
        shapes.hashes, lexicon.hashes(lexicon.words(NOT_SPACE))
    )
    next_starts_sentence = np.roll(
        shapes.opens_text | (shapes.first & (UPPER | NON_ASCII) > 0), -1
    )
    is_sentence_end = is_plain & (shapes.last == STOP) & next_starts_sentence

    masks = (
        is_plain,
        has_symbol,
        has_no_letters,
        is_all_caps,
        shapes.doubles_mark,
        shapes.stutters,
        is_function_word,
        is_sentence_end,
    )
    totals = [*map(words.totals, masks), _count_repeated_trigrams(shapes)]
    return [
        words.counts(),
        *(total / np.maximum(words.counts(), 1) for total in totals),
    ]


def _count_repeated_trigrams(shapes: WordShapes) -> np.ndarray:
    """Count the word trigrams in each text that already occurred earlier in that text."""
    text_indices = shapes.words.owners()
    word_counts = shapes.words.counts()
    trigram_hashes = (mix_hashes(PrefixHashes(shapes.hashes).windows(3)) >> 24).view(
        np.int64
    )
    packed_keys = (text_indices[:-2] << 40 | trigram_hashes)[
        text_indices[:-2] == text_indices[2:]
    ]
    return np.maximum(word_counts - 2, 0) - np.bincount(
        distinct(packed_keys) >> 40, minlength=len(word_counts)
    )


def default_labellers() -> dict[str, Column]:
    """Return named expressions over :data:`SIGNALS_SCHEMA` that vote :data:`GOOD`, :data:`BAD` or null (abstain)."""
    n_words = F.col("n_words")
    plain_ratio = F.col("plain")
    repetition_ratio = F.col("repeated_phrases")
    function_word_ratio = F.col("function_words")
    sentence_ratio = F.col("sentence_ends")
    return {
        "plain_words": F.when(plain_ratio >= 0.85, GOOD).when(
            (plain_ratio < 0.6) & (n_words >= 10), BAD
        ),
        "function_words": F.when(function_word_ratio >= 0.1, GOOD).when(
            (function_word_ratio < 0.02) & (n_words >= 30), BAD
        ),
        "sentences": F.when(sentence_ratio.between(0.02, 0.35), GOOD).when(
            (sentence_ratio < 0.005) & (n_words >= 80), BAD
        ),
        "variety": F.when((repetition_ratio < 0.1) & (plain_ratio >= 0.7), GOOD).when(
            repetition_ratio > 0.5, BAD
        ),
        "symbols": F.when(F.col("symbolic") > 0.3, BAD),
        "no_letters": F.when(F.col("letterless") > 0.3, BAD),
        "shouting": F.when(F.col("shouted") > 0.5, BAD),
        "doubled_marks": F.when(F.col("doubled_marks") > 0.3, BAD),
        "stuttering": F.when(F.col("stutters") > 0.3, BAD),
    }


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability that the text is good for each row of votes (0 means abstain).

    Assumes independent labeller errors and a uniform class prior. A learned prior would let the model explain away
    any labeller that only flags a rare defect.
    """
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> np.ndarray:
    """Estimate each labeller's accuracy, excluding abstentions, by expectation-maximisation over their agreements.

    ``counts[i]`` is the number of texts with vote pattern ``votes[i]``. The prior is 7 correct votes out of 10.
    """
    accuracies = np.full(votes.shape[1], 0.7)
    for _ in range(max_steps):
        p_good = compute_posteriors(votes, accuracies)
        expected_correct = (counts * p_good) @ (votes == GOOD) + (
            counts * (1 - p_good)
        ) @ (votes == BAD)
        previous = accuracies
        accuracies = np.clip(
            (expected_correct + 7) / (counts @ (votes != 0) + 10), 0.001, 0.999
        )
        if np.allclose(accuracies, previous, rtol=0, atol=1e-7):
            break
    return accuracies
