"""Detect and remove benchmark contamination in training texts.

Normalised benchmark items are compiled into generalised suffix automata. Training words are
streamed through the automata while tracking the longest match. A span is contaminated if the match
reaches a minimum word count or covers a given fraction of an item.

Executors build one automaton per benchmark shard, and each worker memory-maps them. The benchmark
is never collected or broadcast, whatever its size, and the corpus is read once without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, pmod, xxhash64

from bolsamart.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    row_sums,
    find_true_runs,
)
from bolsamart.llm.frames import add_columns, repartition_by_keys, unique_column_name
from bolsamart.llm.suffix_automaton import SuffixAutomaton, write_automaton
from bolsamart.llm.words import NOT_ALPHANUMERIC, Words, split_words, word_spans
from bolsamart.scratch import create_scratch_folder

_ITEM_MATCH_SCHEMA = pa.schema({"text": pa.int64(), "item": pa.string()})


def _remove_matched_words(text: bytes, is_hit: np.ndarray) -> bytes:
    """Remove each run of matched words from `text`, including the separators inside the run."""
    starts, ends = word_spans(text, NOT_ALPHANUMERIC)
    run_starts, run_ends = find_true_runs(is_hit)
    return b"".join(
        text[a:b]
        for a, b in zip([0, *ends[run_ends - 1]], [*starts[run_starts], len(text)])
    )


@dataclass(frozen=True)
class BenchmarkIndex:
    """A sharded suffix automaton index of a benchmark, stored in shared scratch space.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null
    items and documents have no words. Texts are never truncated, and each row is processed
    independently, including duplicates. Items with a null id still match but are not reported.
    """

    paths: tuple[str, ...]

    @classmethod
    def build(
        cls,
        items: DataFrame,
        *,
        min_words: int = 10,
        min_item_coverage: float = 1.0,
        item_id: str = "item_id",
        text: str = "text",
        shard_bytes: int = 2**20,
    ) -> BenchmarkIndex:
        """Index `items`. A match must reach `min_words` or `min_item_coverage` of its item."""
        if min_words < 1 or not 0 < min_item_coverage <= 1:
            raise ValueError(
                "min_words must be positive, and min_item_coverage lie in (0, 1]"
            )
        folder = create_scratch_folder(items.sparkSession, "benchmark")
        items = items.select(*(col(name).cast("string") for name in (item_id, text)))
        items = items.toDF("item", "text").where("text IS NOT NULL").distinct()
        num_shards = math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
        )

        def build_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
            words = split_words(shard["text"].combine_chunks(), NOT_ALPHANUMERIC)
            required_words = np.ceil(
                np.round(words.counts * min_item_coverage, 9)
            ).astype(np.int64)
            path = f"{folder}/{key[0]}"
            ids = shard["item"].cast(pa.string()).combine_chunks()
            write_automaton(path, words, ids, np.clip(required_words, 1, min_words))
            return pa.table({"path": [path]})

        sharded_df = repartition_by_keys(
            items.withColumn("shard", pmod(xxhash64("item", "text"), num_shards)),
            "shard",
        )
        paths_df = sharded_df.groupBy("shard").applyInArrow(build_shard, "path string")
        return cls(tuple(row.path for row in paths_df.collect()))

    def scan(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add contamination metrics to each row, replacing existing columns of the same name.

        `n_words` is the word count, and `n_hit` is the number of words in contaminated spans.
        `items` holds the ids of the items matching those spans, as sorted strings. `longest_match`
        is the length in words of the longest contiguous match with any item.
        """
        schema = "n_words long, n_hit long, longest_match long, items array<string>"
        return add_columns(documents, text, self._scan_texts, schema)

    def clean(
        self, documents: DataFrame, text: str = "text", max_coverage: float = 0.5
    ) -> DataFrame:
        """Remove contaminated spans and drop rows that lose over `max_coverage` of their words."""
        cleaned_col = unique_column_name(documents, "rest")
        coverage_col = unique_column_name(documents, "coverage")
        cleaned_df = add_columns(
            documents,
            text,
            self._clean_texts,
            f"{cleaned_col} string, {coverage_col} double",
        )
        filtered_df = cleaned_df.where(col(coverage_col) <= max_coverage)
        return filtered_df.withColumn(text, coalesce(cleaned_col, text)).drop(
            cleaned_col, coverage_col
        )

    def _match(self, words: Words) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """Return the hit mask, the longest match ending at each word, and (text, item) matches."""
        hashes = words.distinct_hashes()
        item_matches = [_ITEM_MATCH_SCHEMA.empty_table()]
        span_deltas = np.zeros(len(words.codes) + 1, np.int64)
        longest_match = np.zeros(len(words.codes), np.int64)
        for automaton in map(SuffixAutomaton.mapped, self.paths):
            states, match_lengths = automaton.stream(words, hashes)
            np.maximum(longest_match, match_lengths, out=longest_match)
            for starts, ends, items in automaton.occurrences(
                states, match_lengths, words.bounds
            ):
                np.add.at(span_deltas, starts, 1)
                np.add.at(span_deltas, ends, -1)
                item_matches.append(items)
        return (
            np.cumsum(span_deltas)[:-1] > 0,
            longest_match,
            pa.concat_tables(item_matches),
        )

    def _scan_texts(self, texts: pa.Array) -> tuple:
        words = split_words(texts, NOT_ALPHANUMERIC)
        is_hit, match_lengths, item_matches = self._match(words)
        longest_match = np.zeros(len(texts), np.int64)
        np.maximum.at(
            longest_match, offsets_to_row_indices(words.bounds), match_lengths
        )
        item_matches = (
            item_matches.drop_null()
            .group_by(["text", "item"], use_threads=False)
            .aggregate([])
        )
        item_matches = item_matches.sort_by(
            [("text", "ascending"), ("item", "ascending")]
        )
        item_offsets = np.searchsorted(
            item_matches["text"].to_numpy(), np.arange(len(texts) + 1)
        )
        items = to_list_array(item_matches["item"].combine_chunks(), item_offsets)
        return words.counts, row_sums(is_hit, words.bounds), longest_match, items

    def _clean_texts(self, texts: pa.Array) -> tuple:
        """Return each cleaned text (null if uncontaminated) and the fraction of words removed."""
        cleaned, removed_counts, row_indices = (
            [None] * len(texts),
            np.zeros(len(texts)),
            np.arange(len(texts)),
        )
        words = split_words(texts, NOT_ALPHANUMERIC)
        word_counts = np.maximum(words.counts, 1)
        # Removing a span can join the surrounding words into a new match, so rescan modified texts.
        while (is_hit := self._match(words)[0]).any():
            hit_counts = row_sums(is_hit, words.bounds)
            for i in np.flatnonzero(hit_counts).tolist():
                word_mask = is_hit[words.bounds[i] : words.bounds[i + 1]]
                cleaned[row_indices[i]] = _remove_matched_words(
                    texts[i].as_buffer().to_pybytes(), word_mask
                )
            removed_counts[row_indices] += hit_counts
            row_indices = row_indices[hit_counts > 0]
            texts = pa.array([cleaned[row] for row in row_indices], pa.large_binary())
            words = split_words(texts, NOT_ALPHANUMERIC)
        decoded = [
            text if text is None else text.decode(errors="replace") for text in cleaned
        ]
        return decoded, removed_counts / word_counts
