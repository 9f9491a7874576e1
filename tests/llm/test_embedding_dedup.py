"""Tests that sorted projections find the same clusters and neighbor counts as brute force."""

import math

import numpy as np
import pytest

from bolsamart.llm.embedding_dedup import SortedProjections
from tests.support import settings, to_sorted_tuples


def embeddings(spark, rows):
    rows = [(vec_id, vector, "clash") for vec_id, vector in rows]
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, vector string"
    )


def brute_force_clusters(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, roots = unit_vectors @ unit_vectors.T >= 0.95, np.arange(len(vectors))
    while not np.array_equal(
        roots, new_roots := np.where(adjacency, roots, len(roots)).min(axis=1)
    ):
        roots = new_roots
    return [
        (i, adjacency[i].sum() - 1, roots[i], roots[i] == i) for i in range(len(roots))
    ]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(400, 24))
    near_threshold = base[:150] + rng.normal(size=(150, 24)) * 0.31
    dense_cluster = base[0] + rng.normal(size=(400, 24)) * rng.uniform(0, 0.3, (400, 1))
    chain = base[1] + np.cumsum(rng.normal(size=(30, 24)) * 0.2, axis=0)
    combined = np.vstack(
        [base, near_threshold, dense_cluster, chain, dense_cluster[:20], base[:5] * 3]
    )
    return rng.permutation(combined).astype(np.float32).astype(float)


def test_clusters_match_brute_force(spark, vectors):
    clusters_df = SortedProjections(block_rows=64).groups(
        embeddings(spark, enumerate(vectors.tolist()))
    )
    assert to_sorted_tuples(clusters_df) == brute_force_clusters(vectors)


def test_finds_neighbors_across_batch_boundaries(spark, vectors):
    df = embeddings(spark, enumerate(vectors.tolist()))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        assert to_sorted_tuples(SortedProjections().groups(df)) == brute_force_clusters(
            vectors
        )


def test_candidate_filter_selects_similar_sketches_in_different_components():
    sketches = np.random.default_rng(2).integers(2**64, size=(100, 4), dtype=np.uint64)
    sketches[[24, 45, 61]] = sketches[[20, 40, 60]] ^ np.uint64(0xFF)
    components = np.arange(100)
    components[61] = 60
    candidate_mask = SortedProjections(window=4)._may_link(sketches, components)
    assert np.flatnonzero(candidate_mask).tolist() == [
        0,
        1,
        2,
        3,
        20,
        24,
        96,
        97,
        98,
        99,
    ]


def test_counts_neighbors_in_cluster_much_larger_than_window(spark, vectors):
    clusters_df = SortedProjections(window=8).groups(
        embeddings(spark, enumerate(vectors.tolist()))
    )
    actual, exact = (
        np.array(rows)[:, 1]
        for rows in (to_sorted_tuples(clusters_df), brute_force_clusters(vectors))
    )
    assert (actual <= exact).all() and actual.sum() >= 0.999 * exact.sum()


def test_handles_edge_case_vectors_and_pair_at_threshold(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    similar = [
        [1.0, 0.0, 0.0, 0.0, 0.0],
        [19.0, 6.0, 1.0, 1.0, 1.0],
        [3e38, 3e38],
        [1e-40, 1e-40],
    ]
    rows = [*enumerate([*invalid, *similar]), (12, similar[0]), (None, similar[0])]
    actual = to_sorted_tuples(SortedProjections().groups(embeddings(spark, rows)))
    assert actual[:12] == [(vec_id, 0, vec_id, True) for vec_id in range(12)]
    assert actual[12:] == [
        (12, 1, 12, True),
        (13, 1, 12, False),
        (14, 1, 14, True),
        (15, 1, 14, False),
    ]


def test_pass_count_grows_with_vector_count():
    pass_counts = [SortedProjections().pass_count(10**power) for power in (0, 4, 7, 10)]
    assert pass_counts == sorted(set(pass_counts)) and pass_counts[-1] < 200


def test_empty_input_returns_no_clusters(spark):
    assert SortedProjections().groups(embeddings(spark, [])).collect() == []
