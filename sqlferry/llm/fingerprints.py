"""Order MinHash (Marçais et al., 2019): text fingerprints whose similarity decreases as edit distance increases.

Standard MinHash cannot distinguish a text from a copy with shuffled or repeated sentences. Order MinHash tags each
k-mer with its occurrence number, and each fingerprint entry hashes a few minimal k-mers in text order.

Both public functions are native column expressions, so they need no shuffle or Python UDF. Internally, each k-mer is
packed into a 64-bit integer, with its hash in the high bits and its position in the low bits, so they sort together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlferry.llm.expressions import let

# Thai, Lao, kana and Han are written without spaces, so each of their characters counts as a word.
WORD_PATTERN = r"[^\s\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}]+|\S"
CHARACTER_PATTERN = r"(?s)."

_ENTRY_DIGITS = 8


def order_minhash(
    text: Column,
    k: int = 2,
    tuple_size: int = 2,
    entries: int = 64,
    symbols: str = WORD_PATTERN,
) -> Column:
    """Compute the fingerprint of the full text as ``entries`` hashes of eight hexadecimal digits each.

    A k-mer is ``k`` consecutive tokens matched by the regex ``symbols``; k-mers near the end are shorter. Each entry
    uses its own permutation of the numbered k-mers, takes the ``tuple_size`` smallest, and hashes them in text order.
    The permutations are evenly spaced starting points on a single hash ring, so all entries share one sort. A text
    with too few k-mers wraps around the ring and reuses them.

    Identical texts have identical fingerprints, regardless of their length or other columns. Null texts and texts
    without tokens all share one fingerprint.
    """
    if min(k, tuple_size, entries) < 1:
        raise ValueError("k, tuple_size and entries must be positive")
    matches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(symbols), 0)
    kmers = let(matches, lambda symbols: _hash_kmers(symbols, k))
    ring = F.sort_array(let(F.sort_array(kmers), _hash_kmer_occurrences))
    return let(ring, lambda ring: _entries(ring, tuple_size, entries))


def minhash_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching entries in two fingerprints with the same settings, or null if either is null."""

    def compute_match_ratio(pair: Column) -> Column:
        digits = F.lit(_ENTRY_DIGITS)
        positions = F.sequence(F.lit(1), F.octet_length(pair[0]), digits)
        matches = F.filter(
            positions,
            lambda pos: F.substr(pair[0], pos, digits)
            == F.substr(pair[1], pos, digits),
        )
        return F.when(
            pair[1].isNotNull(), F.array_size(matches) / F.array_size(positions)
        )

    return let(F.array(left.cast("binary"), right.cast("binary")), compute_match_ratio)


def _pack_int_pair(high: Column, low: Column) -> Column:
    return F.shiftleft(high.cast("bigint"), 32).bitwiseOR(low)


def _high_bits(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 32)


def _low_bits(packed: Column) -> Column:
    return packed.bitwiseAND(0xFFFFFFFF)


def _hash_kmers(symbols: Column, k: int) -> Column:
    def hash_kmer(symbol: Column, position: Column) -> Column:
        return _pack_int_pair(
            F.hash(
                symbol, *[F.get(symbols, position + offset) for offset in range(1, k)]
            ),
            position,
        )

    return F.when(F.size(symbols) > 0, F.transform(symbols, hash_kmer)).otherwise(
        F.array(F.lit(0).cast("bigint"))
    )


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Rehash sorted k-mers with their occurrence numbers. Equal k-mers must be adjacent and in text order."""
    positions = F.sequence(F.lit(1), F.size(kmers))
    run_ends = F.filter(
        positions,
        lambda i: ~_high_bits(F.get(kmers, i)).eqNullSafe(
            _high_bits(F.get(kmers, i - 1))
        ),
    )

    def enumerate_runs(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, i: F.sequence(
                F.lit(1), end - F.coalesce(F.get(ends, i - 1), F.lit(0))
            ),
        )

    occurrences = F.flatten(let(run_ends, enumerate_runs))
    return F.zip_with(
        kmers,
        occurrences,
        lambda kmer, n: _pack_int_pair(F.hash(_high_bits(kmer), n), _low_bits(kmer)),
    )


def _entries(ring: Column, tuple_size: int, entries: int) -> Column:
    points = F.lit([(2**64 * i // entries) - 2**63 + 1 for i in range(entries)])
    exponents = F.sequence(F.floor(F.log2(F.size(ring) + 0.5)).cast("int"), F.lit(0))

    def hash_entry(point: Column, steps: Column) -> Column:
        start_index = F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                F.get(ring, acc + step - 1) < point, acc + step
            ).otherwise(acc),
        )
        min_kmers = let(
            start_index,
            lambda i: F.array(
                *[ring[(i + n) % F.size(ring)] for n in range(tuple_size)]
            ),
        )
        in_text_order = F.sort_array(
            F.transform(
                min_kmers,
                lambda kmer: _pack_int_pair(_low_bits(kmer), _high_bits(kmer)),
            )
        )
        return F.lpad(
            F.hex(_high_bits(F.xxhash64(point, F.transform(in_text_order, _low_bits)))),
            _ENTRY_DIGITS,
            "0",
        )

    steps = F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
    return F.lower(
        F.array_join(
            let(
                steps,
                lambda steps: F.transform(
                    points, lambda point: hash_entry(point, steps)
                ),
            ),
            "",
        )
    )
