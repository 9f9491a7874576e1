"""Exact Jaccard similarity join on word n-gram sets, using vertical partitioning.

N-grams are ordered globally by their 64-bit hashes, and the hash range is split into equal
fragments. A document's n-grams within one fragment form a segment. The overlap of two documents is
computed independently in each fragment from their segments, and the partial overlaps are summed per
pair (Rong et al., "Fast and Scalable Distributed Set Similarity Joins", 2017).

The following filters prune candidate pairs without introducing false negatives:

- Exact deduplication: documents with identical sets are replaced by one representative.
- Early pruning: the leading part of the hash range is counted first. A document with too many
  unique n-grams there cannot match any other, which eliminates most documents.
- Prefix and positional filters: two documents must share one of their rarest n-grams, early enough
  that the required overlap is still reachable.
- Signature filter: their parity signatures must not differ by more than the allowed set difference.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bolsamart.llm import gram_sets
from bolsamart.llm.frames import add_columns, broadcast_if_small
from bolsamart.operators.components import find_component_roots
from bolsamart.operators.joins import lookup, with_group_totals
from bolsamart.scratch import materialize, short_lived_copies

# Size of the leading hash range, as a multiple of the fraction of n-grams allowed to be unmatched.
_LEAD_MARGIN = 1.5
# A segment is shuffled once per cell containing its candidates, rather than once per candidate.
_CELL_DOCUMENTS = 64
_POSTINGS_PER_SALT = 512
# Hub matching stops once postings average at most this many unconnected candidates.
_PAIRS_PER_POSTING = 32


def _with_component(
    df: DataFrame, roots: DataFrame, node_col: str = "doc"
) -> DataFrame:
    joined = lookup(df, roots.toDF(node_col, "component"), [node_col])
    return joined.withColumn("component", coalesce("component", node_col))


def _as_join_side(
    postings: DataFrame, side: str, keys: Sequence[str] = ("gram",)
) -> DataFrame:
    return postings.select(*keys, struct(*postings.drop(*keys).columns).alias(side))


def _find_cross_component_postings(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the postings of n-grams that span multiple components.

    `outside` flags postings that are not in the component with the most postings for that n-gram.
    """
    labeled = _with_component(postings, roots)
    counts = labeled.groupBy("gram", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    total = F.sum("count")
    n_outside = F.sum("count") - F.max("count")
    stats = counts.groupBy("gram").agg(
        largest, total.alias("listed"), n_outside.alias("others")
    )
    cross_postings = lookup(labeled, stats.where("others > 0"), ["gram"], "inner")
    return cross_postings.withColumn(
        "outside", col("component") != col("largest")
    ).drop("largest")


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with
    fewer than `width` words yields one n-gram. A null text, or one without words, has an empty set
    and matches nothing. Rows with a null id are excluded from matching. Rows sharing an id are
    treated as one document; if their texts differ, the text with the highest hash is used. Other
    columns are ignored.
    """

    threshold: float = 0.8
    width: int = 5
    fragments: int = 4
    id: str = "doc_id"
    text: str = "text"

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1 or self.fragments < 1:
            raise ValueError(
                "threshold must lie in (0, 1]; width and fragments must be positive"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each document's id, `n_shingles` and `component_id` (its component's lowest id)."""
        members = self._grouped(documents).select("doc", "size", "component")
        return members.toDF(self.id, "n_shingles", "component_id")

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and each document's `representative`.

        Documents with identical sets share a representative. Pairs have the columns `one`, `other`
        and `similarity`. Unlike `components`, the output can grow quadratically with the size of a
        near-duplicate cluster.
        """
        members, sets = self._members_and_sets(documents)
        postings = with_group_totals(
            materialize(self._postings(sets)), ["gram"], listed=F.count("*")
        )
        singletons = postings.withColumns(
            {"component": col("doc"), "outside": lit(True)}
        )
        matches = self._verified(self._all_candidates(singletons, sets), sets)
        return matches, members.select(col("doc").alias(self.id), "representative")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row per component, the one with the lowest id. Rows with null ids are all kept."""
        members = self._grouped(documents).where("doc != component OR n_rows > 1")
        duplicates = materialize(members.select("doc", "version", "component"))
        duplicate_ids = broadcast_if_small(duplicates.select(col("doc").alias(self.id)))
        unaffected = documents.join(duplicate_ids, self.id, "left_anti")
        repeated_roots = duplicates.where("doc = component").select("doc", "version")
        if repeated_roots.isEmpty():
            return unaffected
        join_condition = documents[self.id] == repeated_roots["doc"]
        join_condition &= xxhash64(documents[self.text]) == repeated_roots["version"]
        root_rows = documents.join(
            broadcast_if_small(repeated_roots), join_condition, "left_semi"
        )
        return unaffected.unionByName(root_rows.dropDuplicates([self.id]))

    def _reaches(self, overlap: Column, union: Column) -> Column:
        """Check whether `overlap / union` meets the threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return overlap * ratio.denominator >= union * ratio.numerator

    def _may_link(self, *upper_bounds: Column) -> Column:
        """Check whether `one` and `other` can match, assuming this is their rarest shared n-gram."""
        max_overlap = least("one.rest", "other.rest", *upper_bounds)
        return self._reaches(
            max_overlap, col("one.size") + col("other.size") - max_overlap
        )

    def _members_and_sets(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all documents with their representatives, and the segments of unpruned sets."""
        text = col(self.text).cast("string")
        texts = documents.select(self.id, text, xxhash64(text)).toDF(
            "doc", "text", "version"
        )
        members = self._members(texts.where("doc IS NOT NULL"))
        eligible = members.where("doc = representative AND hopeful AND size > 0")
        eligible = broadcast_if_small(eligible.select("doc", "version"))
        selected = texts.join(eligible, ["doc", "version"], "left_semi").dropDuplicates(
            ["doc"]
        )
        to_segments = partial(
            gram_sets.segments, width=self.width, fragments=self.fragments
        )
        sets = add_columns(selected, "text", to_segments, gram_sets.SEGMENTS_SCHEMA)
        return members, materialize(sets.drop("text", "version"))

    def _members(self, texts: DataFrame) -> DataFrame:
        """Return each id's `representative`, with `hopeful` set if it shares enough n-grams."""
        lead_share = _LEAD_MARGIN * (1 - self.threshold)
        summarise = partial(
            gram_sets.summaries, width=self.width, lead_share=lead_share
        )
        summaries = add_columns(
            texts, "text", summarise, gram_sets.SUMMARY_SCHEMA
        ).drop("text")
        with short_lived_copies(texts.sparkSession) as materialize_temp:
            rows = materialize_temp(
                summaries.withColumn("row", monotonically_increasing_id())
            )
            by_ngram = rows.select("row", explode("lead").alias("gram")).groupBy("gram")
            doc_freqs = by_ngram.agg(
                F.min("row").alias("row"), F.count("*").alias("holders")
            )
            unique_counts = (
                doc_freqs.where("holders = 1")
                .groupBy("row")
                .agg(F.count("*").alias("lost"))
            )
            can_match = self._reaches(col("size") - zeroifnull("lost"), col("size"))
            metadata = struct("version", "size", "digest", can_match.alias("hopeful"))
            per_id = materialize_temp(
                rows.join(unique_counts, "row", "left")
                .groupBy("doc")
                .agg(F.max(metadata).alias("facts"), F.count("*").alias("n_rows"))
                .select("doc", "n_rows", "facts.*")
            )
            members = with_group_totals(per_id, ["digest"], first=F.min("doc"))
            min_id = when(col("size") > 0, col("first")).otherwise(col("doc"))
            return materialize(
                members.withColumn("representative", min_id).drop("digest", "first")
            )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Build an inverted index of each set's rarest shared n-grams.

        `rest` counts the n-gram itself plus all more frequent n-grams in its set.
        """
        ngrams = sets.select("doc", explode(flatten("segments")).alias("gram"))
        shared = lookup(
            ngrams, ngrams.groupBy("gram").count().where("count > 1"), ["gram"], "inner"
        )
        frequency_window = Window.partitionBy("doc").orderBy(desc("count"), "gram")
        ranked = shared.withColumn(
            "rest", row_number().over(frequency_window).cast("long")
        )
        with_sizes = ranked.drop("count").join(sets.select("doc", "size"), "doc")
        return with_sizes.where(self._reaches(col("rest"), col("size")))

    def _hub_candidates(self, postings: DataFrame, rank: Column) -> DataFrame:
        """Pair each document with at most one hub: the lowest-`rank` set in its posting lists."""
        ranked = postings.select("gram", rank.alias("rank"), "doc", "size", "rest")
        hubs = (
            _as_join_side(ranked, "other")
            .groupBy("gram")
            .agg(F.min("other").alias("other"))
        )
        joined = lookup(
            _as_join_side(ranked.drop("rank"), "one"), hubs, ["gram"], "inner"
        )
        joined = joined.where((col("one.doc") != col("other.doc")) & self._may_link())
        pairs = (
            joined.groupBy("one.doc").agg(F.min("other")["doc"]).toDF("one", "other")
        )
        return pairs.withColumn("cell", xxhash64("other"))

    def _all_candidates(self, cross_postings: DataFrame, sets: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs that pass the filters."""
        docs = cross_postings.select("doc", "component").distinct()
        docs = with_group_totals(
            docs, ["component"], cells=ceil(F.count("*") / _CELL_DOCUMENTS)
        )
        cell = xxhash64("component", pmod(xxhash64("doc"), "cells")).alias("cell")
        doc_metadata = docs.select("doc", cell).join(
            sets.select("doc", "signature"), "doc"
        )
        postings = materialize(cross_postings.drop("others").join(doc_metadata, "doc"))
        # Salt long posting lists to reduce skew, and replicate `outside` postings to every salt.
        num_salts = ceil(col("listed") / _POSTINGS_PER_SALT)
        salted = postings.withColumn("salt", pmod(xxhash64("doc"), num_salts))
        outside = postings.where("outside")
        replicated = outside.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        keys = ["gram", "salt"]
        joined = _as_join_side(salted, "other", keys).join(
            _as_join_side(replicated, "one", keys), keys
        )
        left, right = col("one"), col("other")
        hamming_distance = sum(
            bit_count(left["signature"][word].bitwiseXOR(right["signature"][word]))
            for word in range(gram_sets.SIGNATURE_WORDS)
        )
        is_candidate = (
            (left["component"] != right["component"])
            & (~right["outside"] | (left["doc"] < right["doc"]))
            & self._may_link()
            & self._may_link(
                shiftright(left["size"] + right["size"] - hamming_distance, 1)
            )
        )
        pairs = joined.where(is_candidate).select("one.doc", "other.doc", "other.cell")
        return materialize(pairs.toDF("one", "other", "cell").distinct())

    def _verified(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Sum per-fragment overlaps for each candidate pair and keep those meeting the threshold."""

        def with_segments(df: DataFrame, side: str) -> DataFrame:
            segments = sets.select("doc", "size", "segments").toDF(
                side, f"{side}_size", "segments"
            )
            exploded = posexplode("segments").alias("fragment", f"{side}_segment")
            return df.join(segments, side).select("*", exploded).drop("segments")

        left = candidates.groupBy("one", "cell").agg(
            collect_list("other").alias("partners")
        )
        right = candidates.select("other", "cell").distinct()
        joined = with_segments(left, "one").join(
            with_segments(right, "other"), ["fragment", "cell"]
        )
        by_fragment = joined.where(array_contains("partners", col("other"))).select(
            "one",
            "other",
            (col("one_size") + col("other_size")).alias("sizes"),
            size(array_intersect("one_segment", "other_segment")).alias("overlap"),
        )
        totals = by_fragment.groupBy("one", "other", "sizes").agg(
            F.sum("overlap").alias("overlap")
        )
        overlap = col("overlap")
        union = col("sizes") - col("overlap")
        matches = totals.where(self._reaches(overlap, union))
        return matches.select("one", "other", (overlap / union).alias("similarity"))

    def _grouped(self, documents: DataFrame) -> DataFrame:
        """Label each document with its connected `component`.

        Edges within a known component are redundant. Each set is therefore first compared with a
        single hub, which connects a near-duplicate cluster in linear time. Only pairs that are
        still in different components are then compared exhaustively.
        """
        members, sets = self._members_and_sets(documents)
        roots = sets.select(col("doc").alias("node"), col("doc").alias("root")).limit(0)

        def merge_components(candidates: DataFrame) -> DataFrame:
            edges = self._verified(candidates, sets).select("one", "other")
            return find_component_roots(edges.union(roots), "one", "other")

        with short_lived_copies(documents.sparkSession) as materialize_temp:
            postings = outside = materialize_temp(self._postings(sets))
            pair_budget, previous_pairs = (
                _PAIRS_PER_POSTING * postings.count(),
                math.inf,
            )
            # Start with hubs that have the fewest rarer n-grams, as original documents tend to.
            # Later attempts pick hubs at random.
            rank = col("size") - col("rest")
            for attempt in count():
                roots = merge_components(
                    materialize_temp(self._hub_candidates(outside, rank))
                )
                postings = materialize_temp(
                    _find_cross_component_postings(
                        postings.select("gram", "doc", "size", "rest"), roots
                    )
                )
                outside, rank = postings.where("outside"), xxhash64("doc", lit(attempt))
                remaining_pairs = (
                    outside.agg(F.sum(col("others").cast("double"))).first()[0] or 0
                )
                if (
                    remaining_pairs <= pair_budget
                    or remaining_pairs > previous_pairs / 2
                ):
                    break
                previous_pairs = remaining_pairs
            if remaining_pairs:
                roots = merge_components(self._all_candidates(postings, sets))
        return _with_component(members, roots, "representative")
