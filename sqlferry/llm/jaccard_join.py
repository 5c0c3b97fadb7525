"""Exact Jaccard similarity self-join on word shingles, using a size-aware heavy-light algorithm.

Documents with identical shingle sets are deduplicated before the join. If two different sets are similar, their two
rarest shared shingles fall within a short *prefix* of each set in rarity order. Small sets find candidates by
enumerating every two-shingle subset of their prefix. That is quadratic in set size, so large sets instead scan the
posting list of each prefix shingle and count co-occurrences. The boundary between small and large is chosen to
minimize estimated cost. Every candidate pair is then verified against the full texts.

Words are split on whitespace and lowercased (ASCII only); shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlferry.functions.names import Names
from sqlferry.llm.components import find_connected_components
from sqlferry.llm.frames import (
    DOC_KEY_COLUMNS,
    Materializer,
    annotate,
    document_key,
    keep,
    select_key_and_text,
    scratch_tables,
    split_by_bloom_filter,
)
from sqlferry.llm.hot_keys import HotKeys
from sqlferry.llm.shingles import RarityOrder, Shingles, measure_rarity
from sqlferry.llm.texts import Texts

# Tuning parameters; they do not affect results. Sets in long posting lists are first compared with a few pivots,
# and lists are joined in chunks. Shuffling one subset costs about as much as scanning _SUBSET_COST postings.
_LONG_LIST = 8
_PIVOTS_PER_SET = 2
_CHUNK_SETS = 256
_SUBSET_COST = 2
_SHINGLES_PER_FILE = 10_000_000


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> DataFrame:
    """Return one row per document with its connected component, linking pairs with similarity >= ``threshold``.

    The output columns are ``doc_id``, ``n_shingles`` (of ``width`` words each), ``component_id`` (the minimum id in
    the component) and ``component_size``. Other input columns are ignored, and empty input gives empty output.

    A text shorter than ``width`` words is a single shingle. Null or blank texts have no shingles and match nothing.
    Repeated rows are duplicates of each other. Documents with null ids are matched normally but do not determine
    the component id. Sets with at most ``boundary`` shingles are treated as small; the default is cost-based.

    Large near-duplicate groups avoid pairwise enumeration: their members are linked to a pivot, and the search
    then skips pairs that are already connected.
    """
    with scratch_tables() as save:
        members = _JaccardJoin(
            docs, width, threshold, boundary, save
        ).members_with_groups()
        return keep(
            members.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                "component_id",
                "component_size",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`near_duplicate_groups` group, preserving all columns.

    Ties are broken by text hash, then arbitrarily if both id and text are equal. Texts with no words are all kept.
    """
    with scratch_tables() as save:
        members = (
            _JaccardJoin(docs, width, threshold, None, save)
            .members_with_groups()
            .filter("component_size > 1")
        )
        leader_count = F.count_if(F.struct(*DOC_KEY_COLUMNS) == F.col("leader")).alias(
            "leading_rows"
        )
        duplicate_keys = keep(
            members.groupBy(DOC_KEY_COLUMNS)
            .agg(leader_count)
            .filter("leading_rows != 1")
        )
    candidates, unmatched = split_by_bloom_filter(
        docs.select(*document_key(), F.struct("*").alias("document")),
        duplicate_keys.select(DOC_KEY_COLUMNS),
    )
    deduped = unmatched.union(
        _shuffle_join(candidates, duplicate_keys, DOC_KEY_COLUMNS, "left_anti")
    )
    tied_leaders = duplicate_keys.filter("leading_rows > 1")
    if tied_leaders.count():
        deduped = deduped.union(
            _shuffle_join(
                candidates, tied_leaders, DOC_KEY_COLUMNS, "left_semi"
            ).dropDuplicates(DOC_KEY_COLUMNS)
        )
    return deduped.select("document.*")


def similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the member documents of each set.

    A set is identified by its minimum document id. Pairs have ``left_id``, ``right_id`` and ``similarity``; members
    have ``doc_id`` and ``representative_id``. Edge cases are handled as in :func:`near_duplicate_groups`. Prefer that
    function for corpora with large near-duplicate groups, since the number of pairs is quadratic in group size.
    """
    with scratch_tables() as save:
        join = _JaccardJoin(docs, width, threshold, boundary, save)

        def with_doc_id(df: DataFrame, join_key: str, alias: str) -> DataFrame:
            return df.join(
                join.sets.select(
                    F.col("set_id").alias(join_key), F.col("doc_id").alias(alias)
                ),
                join_key,
            )

        pairs = join.verified(
            join.candidates(join.postings.withColumn("label", F.col("set_id")))
        )
        pairs = with_doc_id(with_doc_id(pairs, "low", "one"), "high", "other")
        ids = F.array_sort(F.array("one", "other"))
        members = with_doc_id(join.members, "set_id", "representative_id").select(
            "doc_id", "representative_id"
        )
        return keep(
            pairs.select(
                ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
            )
        ), keep(members)


def choose_size_boundary(costs: Iterable[tuple[int, float, float]]) -> int:
    """Return the largest set size to treat as small, given (size, cost if small, cost if large) tuples."""
    best_size, savings, max_savings = 0, 0, 0
    for size, cost_if_small, cost_if_large in sorted(costs):
        savings += cost_if_large - cost_if_small
        if savings > max_savings:
            best_size, max_savings = size, savings
    return best_size


class _JaccardJoin:
    """The stages and intermediate tables of a Jaccard self-join."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        boundary: int | None,
        save: Materializer,
    ) -> None:
        self.width, self.boundary = width, boundary
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        if width < 1 or not 0.5 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie above 0.5 and at most at 1"
            )
        self.texts = select_key_and_text(docs)
        summaries = save(self._described(select_key_and_text(docs, F.col("doc_id"))))
        # Downstream tables are much smaller than the texts, so the session's partition count would produce tiny files.
        (num_shingles,) = summaries.agg(F.zeroifnull(F.sum("size"))).first()
        num_partitions = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            num_shingles // _SHINGLES_PER_FILE,
        )
        self.save = lambda df: save(df.repartition(num_partitions))
        self.members, self.hot_sets = self._members(summaries)
        self.sets = self.members.filter("row = set_id")
        self.postings, self.hot_tokens = self._shared_postings()

    def _described(self, texts: DataFrame) -> DataFrame:
        """Replace each text with the size, digest and prefix of its shingle set, and add a unique ``row`` id."""
        order = measure_rarity(texts, self.width)
        summarize = partial(
            _summarize_shingle_sets,
            order=order,
            width=self.width,
            threshold=self.threshold,
        )
        summaries = annotate(
            texts, "size bigint, digest binary, prefix array<bigint>", summarize
        )
        return summaries.drop("text").withColumn("row", F.monotonically_increasing_id())

    def _members(self, df: DataFrame) -> tuple[DataFrame, HotKeys]:
        """Add ``set_id``, the row id of the first document with the same set, and find heavily duplicated sets."""
        groups = df.filter("size > 0").groupBy("digest")
        groups = groups.agg(
            F.min_by("row", "doc_rank").alias("set_id"), F.count("*").alias("copies")
        )
        groups = self.save(groups.filter("copies > 1"))
        candidates, unmatched = split_by_bloom_filter(df, groups.select("digest"))
        joined = _salted_join(
            candidates,
            groups.drop("copies"),
            HotKeys.of(groups, "digest", "copies"),
            "row",
            "left",
        )
        df = joined.unionByName(unmatched, allowMissingColumns=True).withColumn(
            "set_id", F.coalesce("set_id", "row")
        )
        return self.save(df.drop("digest")), HotKeys.of(groups, "set_id", "copies")

    def _shared_postings(self) -> tuple[DataFrame, HotKeys]:
        """Return the postings of prefix shingles shared by at least two sets, and the hot keys among those shingles.

        ``reach`` is the maximum size of a matching set for which this shingle can be one of the first two shared.
        A posting list's pivot is the set with the fewest rarer shingles, i.e. the least edited among near-duplicates.
        """
        postings = self.sets.select(
            "set_id", "size", F.posexplode("prefix").alias("position", "token")
        )
        pivot = F.min_by("set_id", "position").alias("pivot")
        token_stats = postings.groupBy("token").agg(F.count("*").alias("length"), pivot)
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = F.expr(
            f"least(size, size - position + 1) * {numerator + denominator} div {numerator} - size"
        )
        token_stats = self.save(token_stats.filter("length > 1"))
        hot_tokens = HotKeys.of(token_stats, "token", "length")
        return (
            self.save(
                _salted_join(postings, token_stats, hot_tokens, "set_id").withColumn(
                    "reach", max_match_size
                )
            ),
            hot_tokens,
        )

    def members_with_groups(self) -> DataFrame:
        """Return the members with the minimum id, minimum key (``leader``) and size of their connected component."""
        pivot_components = find_connected_components(
            self.verified(self._pivot_pairs()), self.save
        )
        edges = self.verified(
            self.candidates(
                self.save(self._labelled(self.postings, pivot_components, "token"))
            )
        )
        components = find_connected_components(
            edges.select(pivot_components.columns).union(pivot_components), self.save
        )
        members = self._labelled(self.members.drop("prefix"), components, "row")
        groups = members.groupBy("label").agg(
            F.min("doc_id").alias("component_id"),
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("leader"),
            F.count("*").alias("component_size"),
        )
        groups = self.save(groups)
        return _salted_join(
            members, groups, HotKeys.of(groups, "label", "component_size"), "row"
        )

    def _labelled(
        self, df: DataFrame, components: DataFrame, salt_by: str
    ) -> DataFrame:
        """Add ``label``, the minimum set id known to be connected to each row's set."""
        joined = _salted_join(
            df,
            components.selectExpr("high AS set_id", "low AS label"),
            self.hot_sets,
            salt_by,
            "left",
        )
        return joined.withColumn("label", F.coalesce("label", "set_id"))

    def _pivot_pairs(self) -> DataFrame:
        """Pair each set in a long posting list with the pivots it co-occurs with most often."""
        long_lists = self.postings.filter(
            (F.col("length") > _LONG_LIST) & (F.col("set_id") != F.col("pivot"))
        )
        cooccurrences = (
            long_lists.groupBy("set_id", "pivot").count().filter("count > 1")
        )
        rank = F.row_number().over(
            Window.partitionBy("set_id").orderBy(F.desc("count"), "pivot")
        )
        top_pivots = cooccurrences.withColumn("choice", rank).filter(
            F.col("choice") <= _PIVOTS_PER_SET
        )
        return top_pivots.select(_canonical_pair("set_id", "pivot")).distinct()

    def candidates(self, postings: DataFrame) -> DataFrame:
        """Return set pairs with different labels that share two prefix shingles and pass the ``reach`` size filter.

        Sets with a posting list's most frequent label skip probing it, because the other side of any relevant pair will.
        """
        signatures = self._signatures(self._open_prefixes(postings))
        probe_side = signatures.filter("probes").withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
        )
        index_side = signatures.withColumn(
            "chunk", F.pmod(F.hash("set_id"), F.col("chunks"))
        )
        matches = (
            _shuffle_join(
                probe_side.alias("a"), index_side.alias("b"), ["signature", "chunk"]
            )
            .filter("a.label != b.label AND (a.set_id < b.set_id OR NOT b.probes)")
            .filter("a.size <= b.reach AND b.size <= a.reach")
        )
        overlaps = matches.groupBy(_canonical_pair("a.set_id", "b.set_id")).agg(
            F.sum("a.shingles").alias("common")
        )
        return overlaps.filter("common >= 2").drop("common")

    def _open_prefixes(self, postings: DataFrame) -> DataFrame:
        """Collect each set's postings that could still match a different label, with the cost of scanning their lists."""
        label_stats = postings.groupBy("token", "label").agg(
            F.count("*").alias("sets"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        token_stats = label_stats.groupBy("token").agg(
            F.max_by("label", "sets").alias("commonest"),
            (F.sum("sets") - F.max("sets")).alias("others"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
        entries = _salted_join(
            postings,
            self.save(token_stats.filter("others > 0")),
            self.hot_tokens,
            "set_id",
        )
        entries = entries.filter("reach >= smallest AND size <= farthest").withColumns(
            {
                "probes": F.expr("label != commonest"),
                "chunks": F.ceil(F.col("length") / _CHUNK_SETS).cast("int"),
            }
        )
        prefixes = entries.groupBy("set_id", "label", "size").agg(
            F.sort_array(
                F.collect_list(
                    F.struct("position", "token", "reach", "probes", "chunks")
                )
            ).alias("entries"),
            F.sum(F.expr("if(probes, length, others)").cast("double")).alias("steps"),
        )
        return self.save(prefixes.filter(F.size("entries") >= 2))

    def _signatures(self, prefixes: DataFrame) -> DataFrame:
        """Build signatures: shingle pairs for small sets, single shingles for large sets and their possible matches."""
        boundary = self.boundary
        if boundary is None:
            subsets = F.size("entries").cast("double") * (F.size("entries") - 1) / 2
            by_size = prefixes.groupBy(F.floor(4 * F.log2("size")).alias("size_class"))
            costs = by_size.agg(
                F.max("size"), _SUBSET_COST * F.sum(subsets), F.sum("steps")
            ).drop("size_class")
            boundary = choose_size_boundary(costs.collect())
        set_cols = ["set_id", "label", "size"]
        common_cols = [*set_cols, "entry.reach", "entry.probes", "entry.chunks"]
        small_sets = prefixes.filter(F.col("size") <= boundary).withColumn(
            "tokens", F.col("entries.token")
        )
        small_sets = small_sets.select(
            *set_cols, "tokens", F.posexplode("entries").alias("n", "entry")
        )
        subsets = small_sets.select(
            *common_cols,
            "entry.token",
            F.explode(F.slice("tokens", 1, F.col("n"))).alias("rarer"),
        )
        subsets = subsets.withColumns(
            {"signature": F.xxhash64("rarer", "token"), "shingles": F.lit(2)}
        )
        large_sets = prefixes.filter(
            F.col("size") >= math.ceil(self.threshold * (boundary + 1))
        )
        singletons = large_sets.select(*set_cols, F.explode("entries").alias("entry"))
        singletons = singletons.select(
            *common_cols,
            F.col("entry.token").alias("signature"),
            F.lit(1).alias("shingles"),
        )
        return singletons.union(subsets.select(singletons.columns))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (low, high) set pairs whose full texts meet the threshold, with their ``similarity``."""
        sides = pairs.withColumn("set_id", F.explode(F.array("low", "high")))
        sides = self.save(
            sides.join(self.sets.select("set_id", *DOC_KEY_COLUMNS), "set_id")
        )
        texts = [
            F.first(F.when(F.col("set_id") == F.col(side), F.col("text")), True)
            for side in ("low", "high")
        ]
        candidate_texts, _ = split_by_bloom_filter(
            self.texts, sides.select(DOC_KEY_COLUMNS)
        )
        # A pivot's text fans out to all of its pairs. Spark would not split that task because its input is small.
        hot_pivots = HotKeys.of(
            sides.groupBy(DOC_KEY_COLUMNS).count(), DOC_KEY_COLUMNS, "count"
        )
        text_pairs = (
            _salted_join(sides, candidate_texts, hot_pivots, ["low", "high"])
            .repartition("low", "high")
            .groupBy("low", "high")
        )
        text_pairs = text_pairs.agg(texts[0].alias("text"), texts[1].alias("other"))
        overlaps = annotate(
            text_pairs,
            "common bigint, total bigint",
            partial(_compute_overlaps, width=self.width),
            "other",
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        matches = overlaps.filter(
            F.col("common") * denominator >= F.col("total") * numerator
        )
        return self.save(
            matches.selectExpr("low", "high", "common / total AS similarity")
        )


def _shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join. Both sides grow with the corpus, so never broadcast, whatever their compressed size."""
    return left.join(right.hint("merge"), on, how)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: HotKeys,
    salt_by: Names,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`_shuffle_join`, salting keys that are skewed in ``left``."""
    return hot_keys.join(left, right.hint("merge"), salt_by, how)


def _canonical_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        F.least(left_col, right_col).alias("low"),
        F.greatest(left_col, right_col).alias("high"),
    ]


def _summarize_shingle_sets(
    texts: Texts, order: RarityOrder, width: int, threshold: Fraction
) -> list:
    sets = list(order.sorted_sets(Shingles(texts, width)))
    numerator, denominator = (1 - threshold).as_integer_ratio()
    prefixes = [tokens[: len(tokens) * numerator // denominator + 2] for tokens in sets]
    return [list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), prefixes]


def _compute_overlaps(texts: Texts, others: pa.Array, width: int) -> list:
    sizes = []
    for left, right in zip(
        Shingles(texts, width).sets(), Shingles(Texts.of(others), width).sets()
    ):
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        sizes.append((intersection_size, len(left) + len(right) - intersection_size))
    return list(zip(*sizes))
