"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from sqlferry.llm import jaccard_join
from sqlferry.llm.components import find_connected_components
from sqlferry.llm.frames import scratch_tables
from sqlferry.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.comparing import assert_same_rows
from tests.frames import frame
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_prose,
)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def reference_edges(shingle_sets, threshold):
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and Fraction(
            overlap, union_size := len(left) + len(right) - overlap
        ) >= Fraction(str(threshold)):
            yield left_id, right_id, overlap / union_size


def reference_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for src, dst, *_ in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components


def reference_groups(rows, width, threshold):
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    groups = reference_components(
        len(rows), reference_edges(enumerate(shingle_sets), threshold)
    )
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        yield doc_id, len(shingles), min(
            {rows[node][0] for node in group} - {None}, default=None
        ), len(group)


def make_near_duplicates(seed):
    """Generate texts of varied length, with variants above and below the threshold, an edit chain and a shared footer."""
    rng = random.Random(seed)
    footer, texts = random_prose(rng, 12), []
    for size in [1, 2, 3, 5, 8, 12, 20, 22, 24, 30, 45, 60, 66, 90, 150, 400]:
        base = random_prose(rng, size) + rng.choice(["", f"\n{footer}"])
        texts += [
            base,
            base.replace(" ", "\t "),
            f"{base} more",
            f"Before {base} after",
        ]
        texts += [
            apply_random_edits(rng, base, rng.randint(1, 1 + size // 20))
            for _ in range(rng.choice([2, 14]))
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 6))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"), [(3, 0.9, None), (5, 0.8, 60)]
)
def test_groups_match_brute_force_join(width, threshold, boundary):
    rows = make_near_duplicates(width) + edge_case_rows()
    docs = make_documents(rows, "size", "row", "set_id", "component_id", "text_hash")
    assert_same_rows(
        near_duplicate_groups(docs, width, threshold, boundary),
        reference_groups(rows, width, threshold),
    )


@pytest.mark.parametrize("boundary", [0, 21, 10**9])
def test_finds_all_similar_pairs_for_any_size_boundary(boundary, no_broadcast):
    rows = sorted(make_near_duplicates(0))
    first_id_by_set = {}
    members = [
        (n, first_id_by_set.setdefault(shingle_set(text, 2), n) if text else n)
        for n, text in rows
    ]
    edges, membership = similar_pairs(make_documents(rows), 2, 0.75, boundary)
    assert_same_rows(
        edges,
        reference_edges(
            [(n, shingles) for shingles, n in first_id_by_set.items()], 0.75
        ),
    )
    assert_same_rows(membership, members)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(monkeypatch):
    pair_counts = []
    original_verified = jaccard_join._JaccardJoin.verified

    def verified_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verified", verified_spy)
    rng = random.Random(2)
    base = random_prose(rng, 150)
    rows = [
        (
            n,
            (
                apply_random_edits(rng, base, rng.randint(1, 4))
                if n % 2
                else random_prose(rng, 150)
            ),
        )
        for n in range(1000)
    ]
    assert_same_rows(
        near_duplicate_groups(make_documents(rows)), reference_groups(rows, 5, 0.8)
    )
    assert sum(pair_counts) < 5 * len(rows)


def test_keeps_one_row_per_group():
    text = random_prose(random.Random(3), 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (4, f"{text} more and more"),
        *edge_case_rows(100),
    ]
    deduplicated = drop_near_duplicates(
        make_documents(rows, "document", "leading_rows")
    )
    expected = set(rows) - {rows[0], rows[2], (None, dict(rows)[9008])}
    assert_same_rows(deduplicated, [(*row, "extra", "extra") for row in expected])


def test_empty_table():
    assert near_duplicate_groups(make_documents([])).collect() == []


def test_size_boundary_minimizes_total_cost():
    assert (
        choose_size_boundary([(40, 30, 90), (10, 1, 5), (20, 9, 2), (80, 500, 100)])
        == 40
    )
    assert choose_size_boundary([(10, 5, 1)]) == choose_size_boundary([]) == 0


def test_connected_components_converge_quickly_on_long_chains():
    shuffled = random.Random(4).sample(range(200, 400), 200)
    edges = [
        (min(pair), max(pair))
        for chain in (range(200), shuffled)
        for pair in zip(chain, chain[1:])
    ]
    tables = []
    with scratch_tables() as save:
        roots = find_connected_components(
            frame("low bigint, high bigint", *edges),
            lambda df: tables.append(df) or save(df),
        )
        assert_same_rows(
            roots, [(node // 200 * 200, node) for node in range(400) if node % 200]
        )
    assert len(tables) <= 2 * 20
