"""Tests that trie-based token counts match a reference Viterbi search over each full text."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bolsamart.llm.token_counts import (
    BYTE_PENALTY,
    UnigramVocabulary,
    _count_tokens,
    load_piece_log_probs,
    with_token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_by_doc_id,
    make_random_text,
)


def viterbi(texts, log_probs):
    scores = {
        bytes([byte]): min(log_probs.values(), default=0) - BYTE_PENALTY
        for byte in range(256)
    }
    scores |= {piece.encode(): score for piece, score in log_probs.items()}
    max_piece_len = max(map(len, scores))
    for text in texts:
        data, best = f" {text}".encode() if text else b"", [(0.0, 0)]
        for end in range(1, len(data) + 1):
            starts = (
                i
                for i in range(max(end - max_piece_len, 0), end)
                if data[i:end] in scores
            )
            best.append(
                max((best[i][0] + scores[data[i:end]], best[i][1] - 1) for i in starts)
            )
        yield -best[-1][1], pytest.approx(best[-1][0])


def test_counts_match_viterbi_for_pretrained_vocabulary(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 3000),
        "unbroken" * 400,
        " " * 70,
    ]
    log_probs = load_piece_log_probs()
    counts_df = with_token_counts(
        make_documents(spark, texts, n_tokens="clash"), log_probs
    )
    assert collect_by_doc_id(counts_df, "n_tokens", "log_probability") == list(
        viterbi(texts, log_probs)
    )


def test_prefers_most_likely_segmentation_over_longest_match(spark):
    log_probs = {
        " un": -1.0,
        "do": -1.0,
        " undo": -3.0,
        " und": -1.0,
        "er": -1.0,
        " under": -2.0,
    }
    counts_df = with_token_counts(
        make_documents(spark, ["undo", "under", "under undo é"]), log_probs
    )
    assert collect_by_doc_id(counts_df, "n_pre_tokens", "n_tokens") == [
        (1, 2),
        (1, 1),
        (3, 6),
    ]


@given(
    st.lists(st.none() | st.text("abé ", max_size=12), min_size=1, max_size=30),
    st.dictionaries(
        st.from_regex(r" {0,2}[abé]{1,3}| ", fullmatch=True), st.integers(-4, -1)
    ),
)
@settings(deadline=None)
def test_counts_match_viterbi_for_arbitrary_vocabularies_and_ties(texts, pieces):
    _, counts, scores = _count_tokens(
        pa.array(texts, pa.string()), UnigramVocabulary.of(pieces)
    )
    assert list(zip(counts, scores)) == list(viterbi(texts, pieces))


def test_empty_input_returns_no_counts(spark):
    assert with_token_counts(make_documents(spark, []), {"a": -1.0}).collect() == []
