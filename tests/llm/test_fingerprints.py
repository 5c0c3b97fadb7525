"""Test Order MinHash against its definition and check its sensitivity to edits."""

import random
from collections import Counter

from pyspark.sql import functions as F

from sqlferry.llm.fingerprints import (
    CHARACTER_PATTERN,
    minhash_similarity,
    order_minhash,
)
from tests.comparing import physical_plan
from tests.frames import frame
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_prose,
)


def compute_similarities(text, candidates, **options):
    pairs = frame(
        "one string, other string", *[(text, candidate) for candidate in candidates]
    )
    fingerprints = [order_minhash(F.col(name), **options) for name in pairs.columns]
    return [row[0] for row in pairs.select(minhash_similarity(*fingerprints)).collect()]


def hash_rows(hash_fn, ddl, rows):
    """Hash each row with Spark. Only the hash functions are shared with the code under test."""
    df = frame(ddl, *rows)
    return [row[0] for row in df.select(hash_fn(*df.columns)).collect()]


def test_entries_hash_lowest_ranked_kmers_in_text_order():
    words = random.Random(0).choices(["a", "b", "c", "d"], k=90)
    kmers = hash_rows(
        F.hash, "a string, b string", list(zip(words, [*words[1:], None]))
    )
    counts, kmer_occurrences = Counter(), []
    for kmer in kmers:
        counts[kmer] += 1
        kmer_occurrences.append((kmer % 2**32, counts[kmer]))
    ranks = hash_rows(F.hash, "kmer bigint, occurrence int", kmer_occurrences)

    tuples = []
    for point in range(-(2**63) + 1, 2**63, 2**60):
        min_positions = sorted(
            range(len(ranks)), key=lambda i: ((ranks[i] << 32) - point) % 2**64
        )[:3]
        tuples.append((point, [ranks[i] % 2**32 for i in sorted(min_positions)]))
    entries = hash_rows(F.xxhash64, "point bigint, kmers array<bigint>", tuples)
    actual = frame("text string", (" ".join(words),)).select(
        order_minhash(F.col("text"), tuple_size=3, entries=16)
    )
    assert actual.first()[0] == "".join(
        f"{entry % 2**64 >> 32:08x}" for entry in entries
    )


def test_similarity_decreases_with_edit_count():
    rng = random.Random(1)
    text = random_prose(rng, 2000)
    candidates = [
        *(apply_random_edits(rng, text, edits) for edits in (0, 50, 300, 1200)),
        random_prose(rng, 2000),
    ]
    scores = compute_similarities(text, candidates, entries=256)
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[-1] < 0.02
    )


def test_order_and_repetition_affect_similarity_for_identical_kmer_sets():
    words = [f"w{i}" for i in range(1000)]
    reversed_score, doubled_score = compute_similarities(
        " ".join(words), [" ".join(words[::-1]), " ".join(words * 2)], k=1, entries=256
    )
    assert reversed_score == 0 and 0.15 < doubled_score < 0.35


def test_scripts_without_spaces_and_character_kmers():
    text = "".join(map(chr, random.Random(2).choices(range(0x4E00, 0x5000), k=500)))
    assert 0.5 < compute_similarities(text, [text[:450]])[0] < 1
    assert (
        0
        < compute_similarities(
            "internationalisation",
            ["internationalization"],
            k=3,
            symbols=CHARACTER_PATTERN,
        )[0]
        < 1
    )


def test_edge_case_rows():
    rows = (
        make_documents(edge_case_rows(), "x")
        .select("text", order_minhash(F.col("text")))
        .collect()
    )
    assert all(len(fingerprint) == 512 for _, fingerprint in rows)
    pairs = {((text or "").strip(), fingerprint) for text, fingerprint in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert make_documents([]).select(order_minhash(F.col("text"))).collect() == []


def test_null_fingerprint_gives_null_similarity():
    pairs = frame("one string, other string", ("0123abcd", None), (None, "0123abcd"))
    assert pairs.select(minhash_similarity(F.col("one"), F.col("other"))).collect() == [
        (None,),
        (None,),
    ]


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        spark.range(2).select(order_minhash(F.col("id").cast("string")))
    )
    assert "Python" not in plan and "Exchange" not in plan
