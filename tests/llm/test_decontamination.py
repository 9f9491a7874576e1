"""Tests that the decontamination automata flag the same words as a brute-force n-gram search."""

import math
import random
import re

import pytest

from bolsamart.llm.decontamination import BenchmarkIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_by_doc_id,
    make_random_text,
)


def words_of(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def word_ngrams(words, n):
    return [words[i : i + n] for i in range(len(words) - n + 1)]


def brute_force_contamination(text, items, min_words=10, min_item_coverage=1.0):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item_text in items:
        item_words = words_of(item_text)
        n = min(min_words, math.ceil(len(item_words) * min_item_coverage))
        item_ngrams = set(word_ngrams(item_words, n)) - {()}
        for start, ngram in enumerate(word_ngrams(words, n)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
        while set(word_ngrams(item_words, longest_match + 1)) & set(
            word_ngrams(words, longest_match + 1)
        ):
            longest_match += 1
    return (
        len(words),
        len(hit_positions),
        longest_match,
        sorted(str(x) for x in matched_ids - {None}),
    )


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    ("vocabulary", "shard_bytes", "limits"),
    [
        ("ab", 10_000, {}),
        ("abcdé", 200, {}),
        ("abcd", 10_000, {"min_words": 7, "min_item_coverage": 0.5}),
    ],
)
def test_scan_matches_brute_force(spark, vocabulary, shard_bytes, limits):
    rng = random.Random(len(vocabulary))
    items = [
        (item_id, make_random_text(rng, rng.randint(4, 25), vocabulary))
        for item_id in range(25)
    ]
    items += [
        (100, items[0][1]),
        (3, "One"),
        (None, "emoji"),
        (4, None),
        (5, "?!"),
        items[1],
    ]
    texts = [*EDGE_CASE_TEXTS, make_random_text(rng, 5000, vocabulary)]
    for _, item_text in rng.choices(items[:25], k=40):
        passage = ", ".join(item_text.upper().split()[rng.randint(0, 2) :])
        texts.append(
            f"{make_random_text(rng, 8, vocabulary)} {passage}-{make_random_text(rng, 8, 'abxyz')}"
        )
    index = BenchmarkIndex.build(
        make_benchmark(spark, items), shard_bytes=shard_bytes, **limits
    )
    scanned_df = index.scan(make_documents(spark, texts, items="clash"))
    expected = [brute_force_contamination(text, items, **limits) for text in texts]
    assert (
        collect_by_doc_id(scanned_df, "n_words", "n_hit", "longest_match", "items")
        == expected
    )


def test_matches_do_not_cross_document_boundaries(spark):
    index = BenchmarkIndex.build(make_benchmark(spark, [(1, "a b c")]))
    scanned_df = index.scan(
        make_documents(spark, ["a", "", "b c", "a b c"]).coalesce(1)
    )
    assert collect_by_doc_id(scanned_df, "n_hit") == [0, 0, 0, 3]


def test_clean_removes_spans_iteratively_and_drops_mostly_contaminated_documents(spark):
    index = BenchmarkIndex.build(
        make_benchmark(spark, [(1, "red green"), (2, "up down")])
    )
    texts = [
        "Ça va: RED, green! So be it.",
        "a b up red green down c d",
        "red green x",
        "red",
        None,
    ]
    cleaned_df = index.clean(make_documents(spark, texts, items="kept"))
    assert cleaned_df.columns == ["doc_id", "text", "items"]
    assert collect_by_doc_id(cleaned_df, "text") == [
        "Ça va: ! So be it.",
        "a b  c d",
        "red",
        None,
    ]


def test_handles_empty_tables(spark):
    for items in ([], [(1, "...")]):
        index = BenchmarkIndex.build(make_benchmark(spark, items))
        assert collect_by_doc_id(
            index.scan(make_documents(spark, ["a b"])), "n_words", "items"
        ) == [(2, [])]
        assert index.clean(make_documents(spark, [])).collect() == []
