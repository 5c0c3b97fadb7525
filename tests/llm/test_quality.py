"""Tests for the label model against known accuracies, and for the quality classifier against held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlferry.llm.labellers import BAD, GOOD, estimate_accuracies, compute_posteriors
from sqlferry.llm.quality import classify_quality, fit_quality_model
from tests.comparing import physical_plan
from tests.frames import frame
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents,
    edge_case_rows,
    random_prose,
    words,
)


def make_low_quality_text(rng: random.Random) -> str:
    """Generate synthetic text with one of four deliberate quality defects."""
    tokens = words(rng, rng.randint(40, 200))
    return rng.choice(
        [
            " ".join(word + rng.choice(["@@", "~~~", "+++"]) for word in tokens),
            " ".join(word.upper() + "???" for word in tokens[:12] * 8),
            " / ".join(word for word in tokens if len(word) > 3),
            " ".join(word for word in tokens[:6] for _ in range(20)),
        ]
    )


def mixed_corpus(seed: int) -> list[tuple]:
    """Generate a corpus in which every sixth document is low quality."""
    rng = random.Random(seed)
    return [
        (
            doc_id,
            (
                random_prose(rng, rng.randint(1, 200))
                if doc_id % 6
                else make_low_quality_text(rng)
            ),
        )
        for doc_id in range(600)
    ]


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.55, 0.3])
    true_labels = rng.choice([GOOD, BAD], (40_000, 1), p=[0.8, 0.2])
    votes = np.where(
        rng.random((40_000, 6)) < true_accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 6)) < 0.7)
    accuracies = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert accuracies == pytest.approx(true_accuracies, abs=0.02)
    is_good = true_labels[:, 0] == GOOD
    assert (
        np.mean((compute_posteriors(votes, accuracies) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) > 0) == is_good) + 0.1
    )


@pytest.fixture(scope="module")
def model():
    return fit_quality_model(make_documents(mixed_corpus(1)), sample_texts=400)


def test_classifies_held_out_documents_accurately(model):
    scored_rows = classify_quality(make_documents(mixed_corpus(2)), model).collect()
    assert np.mean([row.keep == bool(row.doc_id % 6) for row in scored_rows]) >= 0.99


def test_model_is_invariant_to_partitioning_and_duplicates(model):
    rows = mixed_corpus(1)
    refitted_model = fit_quality_model(
        frame(DOCUMENT_SCHEMA, *rows[::-1], *[rows[0]] * 300), sample_texts=400
    )
    assert refitted_model.accuracies == pytest.approx(model.accuracies)
    assert np.allclose(refitted_model.weights, model.weights, atol=1e-4)


def test_filter_evaluates_scoring_udf_once_without_shuffle(model):
    plan = physical_plan(
        classify_quality(frame(DOCUMENT_SCHEMA, (1, "Text")), model).filter("keep")
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_custom_labellers_determine_classification():
    rng = random.Random(3)
    rows = [
        (doc_id, ("casino bonus " * 10 if doc_id % 2 else "") + random_prose(rng, 40))
        for doc_id in range(200)
    ]
    labellers = {"spam": F.when(F.col("text").contains("casino"), BAD).otherwise(GOOD)}
    scored_rows = classify_quality(
        make_documents(rows), fit_quality_model(make_documents(rows), labellers)
    ).collect()
    assert all(row.keep != bool(row.doc_id % 2) for row in scored_rows)


def test_rejects_only_null_or_blank_text_in_clean_corpus_with_edge_cases():
    rows = [row for row in mixed_corpus(4) if row[0] % 6] + edge_case_rows()
    scored_df = classify_quality(
        make_documents(rows, "keep", "votes", "text_hash", "n_words")
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        "votes",
        "text_hash",
        "n_words",
        "quality_score",
        "keep",
    ]
    result = scored_df.collect()
    assert len(result) == len(rows)
    assert all(
        row.keep == bool((row.text or "").strip()) and row.votes == "extra"
        for row in result
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(rows):
    assert [
        row.quality_score for row in classify_quality(make_documents(rows)).collect()
    ] == [0] * len(rows)
