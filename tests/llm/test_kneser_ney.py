"""Tests for the sharded Kneser-Ney model: reference parity, normalization and held-out scoring."""

import math
import random
from collections import Counter, defaultdict

import pytest

from bolsamart.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    split_ascii_words,
    make_documents,
    collect_by_doc_id,
)

START, END = "start", "end"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        adjusted_counts = raw_counts = Counter(
            ngram for text in texts for ngram in self.grams(text)
        )
        for n in range(order, 0, -1):
            for ngram, count in adjusted_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts = Counter(adjusted_counts.values())
            self.discounts[n] = (
                0,
                *estimate_discounts(
                    *(counts_of_counts[count] for count in (1, 2, 3, 4))
                ),
            )
            raw_counts = Counter(ngram[1:] for ngram in raw_counts.elements())
            adjusted_counts = Counter(ngram[1:] for ngram in adjusted_counts)
            adjusted_counts |= Counter(
                {
                    ngram: freq
                    for ngram, freq in raw_counts.items()
                    if ngram[:1] == (START,)
                }
            )

    def grams(self, text):
        tokens = [*[START] * (self.order - 1), *split_ascii_words(text), END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:])
            if ngram[1:]
            else 1 / (len(self.followers[()]) + 1)
        )
        next_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return backoff_prob
        count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(freq, 3)] for freq in next_counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def make_markov_texts(seed, n_texts):
    """Yield texts from a Markov chain in which each word has a few likely successors."""
    rng = random.Random(seed)
    for _ in range(n_texts):
        state, words = 0, []
        for _ in range(rng.randint(1, 60)):
            state = (state * 7 + int(rng.paretovariate(1))) % 200
            words.append(WORDS[state])
        yield " ".join(words)


TRAINING_TEXTS = [*make_markov_texts(1, 150), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
HELD_OUT_TEXTS = [*make_markov_texts(2, 20), "never seen words", None]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model(spark, order):
    model = KneserNeyModel.fit(
        make_documents(spark, TRAINING_TEXTS), order, shard_grams=700
    )
    texts = [*HELD_OUT_TEXTS, *TRAINING_TEXTS[-30:]]
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    scores = collect_by_doc_id(
        model.score(make_documents(spark, texts, score="clash")), "score", "base_score"
    )
    assert [score for score, _ in scores] == pytest.approx(
        [*map(reference.score, texts)]
    )
    assert tuple(model.discounts[-1]) != FALLBACK_DISCOUNTS
    model_score, unigram_score = map(sum, zip(*scores[:20]))
    assert model_score > 0.7 * unigram_score


def test_probabilities_sum_to_one():
    reference = ReferenceKneserNey(TRAINING_TEXTS, 3)
    for context in [
        (START, START),
        *list(reference.followers)[1:20],
        (b"never", b"seen"),
    ]:
        tokens = [*reference.followers[()], b"unknown"]
        assert sum(
            reference.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


def test_discounts_match_known_values():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(100, 1, 90, 0)
        == estimate_discounts(5, 0, 0, 0)
        == FALLBACK_DISCOUNTS
    )


def test_saved_model_reports_counts_and_perplexity(spark, tmp_path):
    model_dir = str(tmp_path / "a model")
    KneserNeyModel.fit(make_documents(spark, ["a B a", None]), 3, folder=model_dir)
    with pytest.raises(FileExistsError):
        KneserNeyModel.fit(make_documents(spark, []), 3, folder=model_dir)
    scored_df = KneserNeyModel.load(spark, model_dir).score(
        make_documents(spark, ["A z", "b " * 1_500_000])
    )
    short_doc, long_doc = scored_df.drop("text").orderBy("doc_id").collect()
    assert (short_doc.n_tokens, short_doc.n_known, short_doc.train_tokens) == (3, 2, 5)
    assert short_doc.base_score == pytest.approx(
        math.log10(2.5 / 7 * 0.5 / 7 * 2.5 / 7)
    )
    assert short_doc.perplexity == pytest.approx(10 ** (-short_doc.score / 3))
    assert long_doc.n_tokens == long_doc.n_known == 1_500_001


def test_model_fit_on_empty_input_has_single_token_vocabulary(spark):
    model = KneserNeyModel.fit(make_documents(spark, []), 2)
    assert collect_by_doc_id(
        model.score(make_documents(spark, ["a"])), "n_known", "score"
    ) == [(0, 0.0)]
    assert model.score(make_documents(spark, [])).collect() == []
