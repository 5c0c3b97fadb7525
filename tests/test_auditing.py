"""Tests for checksums, sketches, volume baselines and rename detection on inputs with known results."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sqlferry.operators import sketches
from sqlferry.operators.faults import diagnose_faults
from sqlferry.operators.profile import find_key_collisions
from sqlferry.operators.reconcile import compare_checksums
from sqlferry.operators.records import flatten_batches
from sqlferry.operators.renames import match_renamed_columns, undo_renames
from sqlferry.operators.volume import score_daily_volume
from tests.comparing import assert_same_rows
from tests.frames import frame


def test_checksums_detect_differences_missed_by_naive_hashing():
    row = ("a", "b", 1.0, None)
    other_row = ("c", "d", 1.0, None)
    cases = {
        "reordered": ([row, other_row], [other_row, row], True),
        "signed zero": ([("a", "b", 0.0, [0.0])], [("a", "b", -0.0, [-0.0])], True),
        "pairs that cancel": ([row, row], [other_row, other_row], False),
        "null moved": ([("a", None, 1.0, None)], [(None, "a", 1.0, None)], False),
        "null moved in array": (
            [("a", "b", 1.0, [1.0, None])],
            [("a", "b", 1.0, [None, 1.0])],
            False,
        ),
        "text moved": ([("ab", "", 1.0, None)], [row], False),
        "values swapped between rows": (
            [row, other_row],
            [("a", "d", 1.0, None), ("c", "b", 1.0, None)],
            False,
        ),
    }
    schema = "label string, a string, b string, x double, xs array<double>"
    input_dfs = [
        frame(
            schema,
            *[(label, *row) for label, case in cases.items() for row in case[side]],
        )
        for side in (0, 1)
    ]
    comparison_df = compare_checksums(*input_dfs, F.col("label")).select(
        "label", "matches"
    )
    assert_same_rows(comparison_df, [(label, case[2]) for label, case in cases.items()])


def test_checksums_ignore_type_widening_in_replica():
    source_df = frame("k int, v int", (1, 2))
    replica_df = frame("k int, v bigint", (1, 2))
    assert compare_checksums(source_df, replica_df, F.col("k")).first().matches


def test_classifies_each_fault_type():
    noon = datetime(2024, 1, 1, 12, 0, 0, 123456)
    later = datetime(2024, 2, 1)
    base_row = {"note": "whole", "price": Decimal("-1.2345"), "at": noon}
    cases = {
        ("note", "null_as_text"): ({"note": None}, {"note": "None"}),
        ("note", "cut"): ({}, {"note": "who"}),
        ("note", "lost"): ({}, {"note": None}),
        ("price", "rounded"): ({}, {"price": Decimal("-1.23")}),
        ("price", "other"): ({}, {"price": Decimal("-1.25")}),
        ("at", "rounded"): ({}, {"at": noon.replace(microsecond=123000)}),
        ("at", "stale"): ({"at": later}, {}),
    }
    schema = "id int, load int, note string, price decimal(6,4), at timestamp_ntz"
    source_df, replica_df = (
        frame(
            schema,
            *[
                (i, i, *(base_row | case[side]).values())
                for i, case in enumerate(cases.values())
            ],
        )
        for side in (0, 1)
    )
    faults_df = diagnose_faults(
        source_df.drop("load"), replica_df.union(replica_df), "id", "load", F.col("at")
    )
    assert_same_rows(
        faults_df,
        [(*fault, 1, load_id, load_id) for load_id, fault in enumerate(cases)],
    )


def test_key_normalization_uses_unicode_default_lowercasing():
    texts = ["ΟΔΟΣ", "οδος", "οδοσ", "İ", "i̇", "I ", "i"]
    collisions_df = find_key_collisions(
        frame("id int, text string", *enumerate(texts)), "id", "text"
    )
    assert_same_rows(
        collisions_df.select("text", "folded_text"),
        [(t, t.rstrip().lower()) for t in texts if t != "οδοσ"],
    )


class TestSketchesInEstimationMode:
    ROWS = 2_000_000

    def test_split_bounds_are_exact_keys_above_2_to_the_53(self, spark):
        keys_df = spark.range(self.ROWS).select(
            (2 * F.col("id") + 2**60 + 1).alias("k")
        )
        for split_index, bound in sketches.estimate_split_bounds(
            keys_df, "k", 32
        ).collect():
            assert bound % 2 == 1
            assert (bound - 2**60) / 2 == pytest.approx(
                split_index * self.ROWS / 32, abs=self.ROWS / 1000
            )

    def test_distinct_counts(self, spark):
        (row,) = sketches.estimate_distinct_counts(
            spark.range(self.ROWS), ["id"]
        ).collect()
        assert row.distinct_estimate == pytest.approx(self.ROWS, rel=0.03)

    def test_hot_keys_near_frequency_thresholds(self, spark):
        keys_df = spark.range(self.ROWS).selectExpr(
            "IF(id % 100 = 0, -1, IF(id % 201 = 0, -2, id)) AS k"
        )
        ((_, value, estimate),) = sketches.estimate_hot_keys(keys_df, ["k"]).collect()
        assert (value, estimate) == (
            "-1",
            pytest.approx(self.ROWS / 100, abs=self.ROWS / 1000),
        )


def test_volume_baseline_fits_trend_and_weekly_seasonality_without_lookahead():
    start = datetime(2024, 1, 1)
    baseline_counts = [0 if day % 7 == 6 else 40 + day for day in range(70)]
    actual_counts = [
        {50: 3, 60: 200}.get(day, count) for day, count in enumerate(baseline_counts)
    ]
    rows = [
        (1, start + timedelta(days=day))
        for day, count in enumerate(actual_counts)
        for _ in range(count)
    ]
    scored_rows = score_daily_volume(
        frame("shop int, at timestamp_ntz", *rows), "shop", "at"
    ).collect()
    scores_by_day = {(row.day - start.date()).days: row for row in scored_rows}
    assert sorted(scores_by_day) == list(range(41, 69))
    assert {day for day, row in scores_by_day.items() if row.unusual} == {50, 60}
    assert all(
        row.expected_rows == pytest.approx(max(baseline_counts[day], 0.01))
        for day, row in scores_by_day.items()
    )


def test_column_renames_are_distinguished_from_replacements_and_reversible():
    rng = random.Random(5)
    generators = {
        "level": lambda: rng.choice(["basic", "basic", "silver", "gold"]),
        "time": lambda: (
            datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(10**7))
        ).isoformat(),
        "money": lambda: f"{rng.uniform(0, 500):.2f}",
        "town": lambda: rng.choice(["Northby", "Eastwick"]),
    }
    schemas = {
        ("renamed", 1): {"tier": "level", "as_of": "time", "balance": "money"},
        ("renamed", 2): {"read_at": "time", "town": "town", "grade": "level"},
        ("renamed", 3): {"read_at": "time", "town": "town", "rank": "level"},
        ("extended", 1): {"tier": "level"},
        ("extended", 2): {"tier": "level", "last_tier": "level"},
    }
    batches_df = frame(
        "shard string, at int, cursor_columns array<struct<name:string>>, records array<array<string>>",
        *[
            (
                *batch_key,
                list(zip(schema)),
                [
                    [generators[value_type]() for value_type in schema.values()]
                    for _ in range(200)
                ],
            )
            for batch_key, schema in schemas.items()
        ],
    )
    renames_df = match_renamed_columns(batches_df, "shard", "at")
    expected = [("tier", "grade", 2), ("as_of", "read_at", 2), ("grade", "rank", 3)]
    assert_same_rows(
        renames_df.drop("similarity"), [("renamed", *rename) for rename in expected]
    )
    restored_df = flatten_batches(
        undo_renames(batches_df, renames_df, "shard"), ["tier", "grade"]
    )
    assert restored_df.select(F.count("tier"), F.count("grade")).first() == (1000, 0)
