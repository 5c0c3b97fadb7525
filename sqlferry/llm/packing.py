"""Bin packing of token pieces into training sequences, using a lower bound as the stopping criterion."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.frames import keep, scratch_tables
from sqlferry.llm.texts import lengths_to_offsets

_PLACEMENT_COLUMNS = ["sequence_id", "offset", "certified"]
_PLACEMENT_SCHEMA = "row bigint, length bigint, sequence_id bigint, offset bigint, certified boolean, is_full boolean"
_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 50_000,
    max_exchanges: int = 3,
) -> DataFrame:
    """Pack rows with a ``length`` from 1 to ``capacity`` into sequences of at most ``capacity`` tokens.

    Pieces are hash-partitioned into groups of about ``partition_pieces``, and each partition is packed with best-fit
    decreasing. A partition that meets :func:`bin_count_lower_bound` is certified optimal and is final. The underfilled
    sequences of the other partitions are reshuffled and repacked, and a new packing is kept only if it uses fewer
    sequences. This stops when all partitions are certified, when a round saves nothing, or after ``max_exchanges``
    reshuffles.

    Adds or replaces ``sequence_id``, ``offset`` (contiguous from 0) and ``certified`` (whether the partition that
    placed the piece met its bound). Packing uses only the lengths. Duplicate rows are separate pieces, and ties are
    broken by input order. Rows with a null or out-of-range length get a null placement. Empty input produces empty
    output.
    """
    # Each piece starts in its own sequence, so ``sequence_id`` doubles as the row id until placements are known.
    pieces = keep(
        pieces.drop(*_PLACEMENT_COLUMNS).withColumn(
            "sequence_id", F.monotonically_increasing_id()
        )
    )
    valid_pieces = pieces.filter(F.col("length").between(1, capacity))
    pending = valid_pieces.selectExpr(
        "sequence_id AS row", "CAST(length AS bigint)", "sequence_id", "0L AS offset"
    )
    is_final = F.col("certified") | F.col("is_full")
    is_sequence_start = F.col("offset") == 0
    completed, n_pending = [], valid_pieces.count()
    n_pending_sequences = n_pending
    with scratch_tables() as save:
        for iteration in range(max_exchanges + 1):
            partition = F.pmod(
                F.xxhash64("sequence_id", F.lit(iteration)),
                F.lit(n_pending // partition_pieces + 1),
            )
            grouped = pending.withColumn("partition", partition).groupBy("partition")
            packed = save(
                grouped.applyInArrow(
                    lambda table: _repack(table, capacity), _PLACEMENT_SCHEMA
                )
            )
            completed.append(packed.filter(is_final))
            pending, n_sequences_before = packed.filter(~is_final), n_pending_sequences
            count_exprs = map(
                F.count_if,
                (is_sequence_start, is_sequence_start & ~is_final, ~is_final),
            )
            n_sequences_after, n_pending_sequences, n_pending = packed.agg(
                *count_exprs
            ).first()
            if not n_pending or n_sequences_after == n_sequences_before:
                break
        placements = keep(
            reduce(DataFrame.union, completed, pending).select(
                "row", *_PLACEMENT_COLUMNS
            )
        )
    placement = F.col("offset")
    joined = pieces.join(
        placements.select(F.struct("*").alias("offset")),
        F.col("sequence_id") == placement["row"],
        "left",
    )
    return joined.withColumns({name: placement[name] for name in _PLACEMENT_COLUMNS})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``sequence_id``, ``token_ids`` and ``piece_lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "token_ids")))
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that fits it.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        # Bit r of ``free_space_mask`` is set while some bin has a remaining capacity of exactly r.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item_index
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bins needed for ``lengths``, using Fekete and Schepers' dual-feasible functions.

    A dual-feasible function rescales items so that any set that fits in one bin still fits, so the rescaled total
    bounds the bin count. This tries the identity and step functions of up to 20 steps. For each cutoff, items below it
    are dropped, and items that leave less free space than the cutoff count as a whole bin.
    """
    sizes = np.arange(capacity + 1)
    cutoffs = np.arange(capacity // 2 + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    n_large_items = len(lengths) - lengths_to_offsets(counts)[capacity - cutoffs + 1]
    functions = [sizes]
    for steps in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        functions.append(np.where(remainder == 0, sizes * steps, quotient * capacity))
    bounds = []
    for scaled_sizes in functions:
        prefix_sums = lengths_to_offsets(counts * scaled_sizes)
        medium_item_totals = prefix_sums[capacity - cutoffs + 1] - prefix_sums[cutoffs]
        bounds.append(
            (n_large_items - (-medium_item_totals // scaled_sizes[capacity])).max()
        )
    return int(max(bounds))


def _repack(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition with best-fit decreasing if that saves sequences, and flag whether it meets the lower bound."""
    pieces = pieces.sort_by([("length", "descending"), ("row", "ascending")])
    row_ids, lengths, sequence_ids, offsets = (
        pieces[name].to_numpy() for name in ("row", "length", "sequence_id", "offset")
    )
    bin_ids, new_offsets = pack_best_fit(lengths.tolist(), capacity)
    if new_offsets.count(0) < np.count_nonzero(offsets == 0):
        sequence_ids = row_ids[bin_ids]
        offsets = new_offsets
    unique_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    certified = np.full(
        len(row_ids), len(unique_ids) == bin_count_lower_bound(lengths, capacity)
    )
    is_full = np.bincount(sequence_indices, lengths)[sequence_indices] == capacity
    return pa.table(
        [row_ids, lengths, sequence_ids, offsets, certified, is_full],
        ["row", "length", *_PLACEMENT_COLUMNS, "is_full"],
    )
