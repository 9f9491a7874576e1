"""Tests for the toxicity classifier on held-out texts, including misspelled insults."""

import random

import pytest

from bolsamart.llm import toxicity
from bolsamart.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_by_doc_id,
    make_random_text,
)

# These insults and their misspellings are synthetic test data.
INSULTS = ["grumblewit", "snarkfiend", "düffhead"]
MISSPELLED = ["grumblewitt", "gr0mblewit", "SNARKFIENDS", "snarkfiemd", "DÜFFHED"]


def make_text_with_insults(rng, insults):
    words = make_random_text(rng, rng.randint(30, 300)).split()
    for _ in range(max(3, len(words) // 30) if insults else 0):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.2) for _ in range(400)]
    texts = [make_text_with_insults(rng, INSULTS * label) for label in labels]
    edge_case_labels = [0, 0, None, 7, *[0] * (len(EDGE_CASE_TEXTS) - 4), 1]
    return make_documents(
        spark, [*texts, *EDGE_CASE_TEXTS], label="clash"
    ), make_labels_df(spark, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(*training)


@pytest.mark.parametrize(
    ("insults", "least", "most"),
    [([], 0, 2), (INSULTS, 98, 100), (MISSPELLED, 90, 100)],
)
def test_classifies_held_out_texts(spark, model, insults, least, most):
    rng = random.Random(2)
    scored_df = model.score(
        make_documents(
            spark, [make_text_with_insults(rng, insults) for _ in range(100)]
        )
    )
    assert least <= scored_df.where("score >= 0.5").count() <= most


def test_reject_keeps_edge_case_texts_and_scans_long_texts_in_full(spark, model):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 200_000,
        f"{make_random_text(rng, 50_000)} {make_random_text(rng, 2500, INSULTS)}",
    ]
    non_toxic_df = model.reject(make_documents(spark, texts, score="kept"))
    assert collect_by_doc_id(non_toxic_df, "text", "score") == [
        (text, "kept") for text in texts[:-1]
    ]


def test_training_sample_respects_limits_and_is_independent_of_partitioning(
    training, monkeypatch
):
    samples = []

    def capture_sample(sample, totals):
        samples.append(sorted(row.text for row in sample.collect()))

    monkeypatch.setattr(toxicity, "_fitted_in_a_task", capture_sample)
    documents_df, labels_df = training
    ToxicityModel.fit(documents_df, labels_df, max_rows=20)
    ToxicityModel.fit(
        documents_df.union(documents_df).repartition(5),
        labels_df.union(labels_df),
        max_rows=20,
    )
    ToxicityModel.fit(documents_df, labels_df, max_bytes=10_000)
    assert samples[0] == samples[1] and len(samples[0]) == 20
    assert 5_000 < len("".join(samples[2]).encode()) <= 10_000


def test_model_fit_without_labels_rejects_nothing(spark):
    model = ToxicityModel.fit(make_documents(spark, []), make_labels_df(spark, []))
    assert (
        collect_by_doc_id(model.reject(make_documents(spark, INSULTS)), "text")
        == INSULTS
    )
    assert model.score(make_documents(spark, [])).collect() == []
