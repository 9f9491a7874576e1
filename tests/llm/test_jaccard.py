"""Tests that the Jaccard join finds the same pairs and connected components as brute force."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from bolsamart.llm import jaccard
from bolsamart.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    make_documents,
    apply_random_edits,
    collect_by_doc_id,
    make_random_text,
)
from tests.support import to_sorted_tuples


def make_shingles(text, width=5):
    words = split_ascii_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def find_all_similar_pairs(shingle_sets, threshold):
    """Return index pairs that meet the Jaccard `threshold`, which must be at least 0.5."""
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if len(b) / 2 <= len(a) <= 2 * len(b)
        and not a.isdisjoint(b)
        and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    }


def by_brute_force(texts, threshold=0.8, width=5):
    shingle_sets = [make_shingles(text, width) for text in texts]
    roots = list(range(len(texts)))
    for pair in find_all_similar_pairs(shingle_sets, threshold):
        min_root, max_root = sorted(roots[doc_id] for doc_id in pair)
        roots = [min_root if root == max_root else root for root in roots]
    return list(zip(map(len, shingle_sets), roots))


def make_mixed_corpus(seed):
    rng = random.Random(seed)
    passage = make_random_text(rng, 70)
    long_text = make_random_text(rng, 30_000)
    chain_text = make_random_text(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    for _ in range(15):
        original = make_random_text(rng, rng.choice([4, 9, 40, 150]))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 3))
            for _ in range(rng.randint(1, 12))
        ]
    texts += [
        f"{make_random_text(rng, rng.randint(0, 14))} {passage}" for _ in range(40)
    ]
    for _ in range(25):
        texts.append(chain_text := apply_random_edits(rng, chain_text, 2))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "width", "fragments"), [(0.8, 5, 4), (0.55, 2, 7)]
)
def test_components_match_brute_force(spark, threshold, width, fragments):
    texts = make_mixed_corpus(width)
    docs = make_documents(
        spark, texts, size="clash", component_id="clash", gram="clash"
    )
    components_df = JaccardJoin(threshold, width, fragments).components(docs)
    assert collect_by_doc_id(
        components_df, "n_shingles", "component_id"
    ) == by_brute_force(texts, threshold, width)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    words = [f"w{i}" for i in range(105)]
    boundary_texts = [" ".join(words[:size]) for size in (84, 104, 105)]
    texts = [*boundary_texts, *make_mixed_corpus(1)]
    pairs_df, members_df = JaccardJoin().pairs(make_documents(spark, texts))
    shingle_sets = [make_shingles(text) for text in texts]
    representatives = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    assert collect_by_doc_id(members_df, "representative") == representatives
    actual = {
        (left, right): similarity
        for left, right, similarity in to_sorted_tuples(pairs_df)
    }
    assert set(actual) == {
        pair
        for pair in find_all_similar_pairs(shingle_sets, 0.8)
        if set(pair) <= set(representatives)
    }
    assert actual[0, 1] == 0.8 and (0, 2) not in actual


def test_large_clusters_need_few_comparisons_with_non_matching_hub(spark, monkeypatch):
    rng = random.Random(3)
    original = make_random_text(rng, 400)
    passage = make_random_text(rng, 500)
    texts = [f"{original} {passage}"] + [f"{original} own{i}" for i in range(300)]
    texts += [f"own{i} {passage}" for i in range(400)]
    candidate_counts = []
    original_verified = JaccardJoin._verified

    def spy_verified(self, candidates, sets):
        candidate_counts.append(candidates.count())
        return original_verified(self, candidates, sets)

    monkeypatch.setattr(jaccard.JaccardJoin, "_verified", spy_verified)
    components_df = JaccardJoin().components(make_documents(spark, texts))
    assert (
        collect_by_doc_id(components_df, "component_id")
        == [0] + [1] * 300 + [301] * 400
    )
    assert sum(candidate_counts) < 2 * len(texts)


def test_deduplicate_keeps_one_row_per_cluster_and_rows_with_null_ids(spark):
    text = make_random_text(random.Random(4), 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (7, "a b"),
        (7, "c d"),
        (8, None),
    ]
    rows += [(9, None), (None, text)]
    docs = spark.createDataFrame(
        [(*row, "x") for row in rows], "doc_id long, text string, doc string"
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [
        (3,),
        (7,),
        (8,),
        (9,),
        (None,),
    ]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(make_documents(spark, [])).collect() == []
