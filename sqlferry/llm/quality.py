"""Weakly supervised quality classifier, trained on the weighted votes of heuristic labellers instead of manual labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.frames import annotate, lean, scratch_tables, text_column
from sqlferry.llm.hashing import run_start_mask, mix_hashes
from sqlferry.llm.labellers import (
    SIGNALS_SCHEMA,
    WordShapes,
    default_labellers,
    estimate_accuracies,
    sigmoid,
    measure_signals,
    compute_posteriors,
)
from sqlferry.llm.texts import Spans, Texts

FEATURES = 1 << 16

# Smoothing term added to each word count, so that a text of one or two words cannot get an extreme score.
_PADDING_WORDS = 10
_STEPS, _STEP_TEXTS, _LEARNING_RATE = 800, 64, 1.5


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Linear model over hashed word and word-shape features, with the estimated accuracy of each labeller."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 for a text without words."""
        words, feature_indices = _extract_features(texts)
        margins = words.totals(self.weights[feature_indices].sum(axis=0)) / (
            words.counts() + _PADDING_WORDS
        )
        return sigmoid(margins + self.bias) * (words.counts() > 0)


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``keep`` (whether the score is at least ``threshold``).

    If no ``model`` is given, one is fitted on ``docs``. Scores depend only on the full text, so duplicate rows get the
    same score and ids may be null. Null, empty or blank text scores 0. Existing columns with either name are replaced,
    and empty input produces empty output. Scoring requires no shuffle.
    """
    model = model or fit_quality_model(docs)
    scored = annotate(
        docs.drop("keep"), "quality_score double", lambda texts: [model.scores(texts)]
    )
    return scored.withColumn("keep", F.col("quality_score") >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    sample_texts: int = 10_000,
    sample_features: int = 8_000_000,
) -> QualityModel:
    """Fit a model on the votes of ``labellers``, which may reference ``text`` and the ``SIGNALS_SCHEMA`` columns.

    Labellers vote on all texts, and their accuracies are estimated from the frequency of each vote pattern. Texts are
    deduplicated so that copies cannot bias the model. The model is then trained on the posterior labels of a hash-based
    sample, capped at ``sample_texts`` texts and ``sample_features`` feature values to bound the data collected to the
    driver. If no text gets a vote, every text with words scores 0.5.
    """
    labellers = labellers or default_labellers()
    texts = docs.select(text_column(), F.xxhash64(text_column()).alias("text_hash"))
    votes = F.array(
        *[F.coalesce(vote, F.lit(0)).cast("tinyint") for vote in labellers.values()]
    )
    labelled = annotate(texts, SIGNALS_SCHEMA, measure_signals).select(
        "text_hash", "n_words", votes.alias("votes")
    )
    with scratch_tables() as save:
        labelled = save(
            labelled.filter(F.exists("votes", lambda vote: vote != 0)).distinct()
        )
        vote_patterns = labelled.groupBy("votes").count().toArrow()
        sample = labelled.orderBy("text_hash").limit(sample_texts).toArrow()

    accuracies = estimate_accuracies(
        _vote_matrix(vote_patterns, len(labellers)), vote_patterns["count"].to_numpy()
    )
    sample = sample.filter(
        np.cumsum(np.minimum(2 * sample["n_words"].to_numpy(), FEATURES))
        <= sample_features
    )
    weights, bias = np.zeros(FEATURES), 0.0
    if len(sample):
        candidates = texts.filter(
            F.col("text_hash") <= sample["text_hash"][-1].as_py()
        ).distinct()
        examples = annotate(
            candidates, "slots array<int>, shares array<float>", _feature_vectors
        ).drop("text")
        with lean(docs.sparkSession):
            examples = examples.toArrow().sort_by("text_hash")
        sample_indices = np.searchsorted(
            sample["text_hash"].to_numpy(), examples["text_hash"].to_numpy()
        )
        has_label = (
            sample["text_hash"].to_numpy()[sample_indices]
            == examples["text_hash"].to_numpy()
        )
        labels = compute_posteriors(_vote_matrix(sample, len(labellers)), accuracies)[
            sample_indices
        ]
        weights, bias = _train(
            examples.append_column("label", [labels]).filter(has_label)
        )
    return QualityModel(weights, bias, dict(zip(labellers, accuracies.tolist())))


def _vote_matrix(table: pa.Table, n_labellers: int) -> np.ndarray:
    return table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_labellers)


def _extract_features(texts: Texts) -> tuple[Spans, np.ndarray]:
    """Return the word spans and two hashed feature indices per word: the word and its (previous, current) shape bigram."""
    shapes = WordShapes.of(texts)
    shape_codes = np.zeros(len(shapes.words), np.uint64)
    for part in (
        shapes.doubles_mark + 2 * shapes.stutters,
        shapes.kinds,
        shapes.first,
        shapes.last,
    ):
        shape_codes = shape_codes << 8 | part.astype(np.uint64)
    bigram_hashes = mix_hashes(
        mix_hashes((np.roll(shape_codes, 1) * ~shapes.opens_text) << 32 | shape_codes)
    )
    return shapes.words, np.stack([shapes.hashes, bigram_hashes]).view(np.int64) & (
        FEATURES - 1
    )


def _feature_vectors(texts: Texts) -> list[pa.ListArray]:
    words, feature_indices = _extract_features(texts)
    flat_indices = np.sort((words.owners() * FEATURES + feature_indices).ravel())
    run_starts = np.flatnonzero(run_start_mask(flat_indices))
    doc_indices, feature_indices = np.divmod(flat_indices[run_starts], FEATURES)
    frequencies = np.diff(run_starts, append=len(flat_indices)) / (
        words.counts()[doc_indices] + _PADDING_WORDS
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return [
        pa.ListArray.from_arrays(offsets, values)
        for values in (feature_indices.astype(np.int32), frequencies.astype(np.float32))
    ]


def _train(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels using mini-batch AdaGrad."""
    batches = [
        (
            batch["label"].to_numpy(),
            np.repeat(np.arange(len(batch)), batch["slots"].value_lengths().to_numpy()),
            batch["slots"].flatten().to_numpy(),
            batch["shares"].flatten().to_numpy(),
        )
        for batch in examples.to_batches(_STEP_TEXTS)
    ]
    # The last weight is the bias.
    weights = np.zeros(FEATURES + 1)
    squared_grad_sum = np.full(FEATURES + 1, 1e-4)
    for step in range(_STEPS):
        labels, doc_indices, feature_indices, frequencies = batches[step % len(batches)]
        margins = (
            np.bincount(
                doc_indices, weights[feature_indices] * frequencies, len(labels)
            )
            + weights[-1]
        )
        errors = (sigmoid(margins) - labels) / _STEP_TEXTS
        gradient = np.append(
            np.bincount(feature_indices, errors[doc_indices] * frequencies, FEATURES),
            errors.sum(),
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights[:-1], float(weights[-1])
