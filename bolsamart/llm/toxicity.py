"""Toxicity scoring with a subword classifier trained on labelled texts.

The classifier is trained with NumPy in a single task, on a sample capped by row count and byte
size. The model is only a few thousand short vectors, so it is serialized with the scoring tasks.
Scoring does not shuffle any text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from bolsamart.llm.frames import add_columns, unique_column_name
from bolsamart.llm.subword_model import SubwordClassifier
from bolsamart.scratch import short_lived_copies
from bolsamart.workers import iter_with_memory_release

_SAMPLE_SCHEMA = pa.schema(
    {"label": pa.int32(), "text": pa.large_string(), "draw": pa.int64()}
)
_SELECTION_SCHEMA = pa.schema(
    {"label": pa.int32(), "draw": pa.int64(), "size": pa.int32()}
)


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Deduplicate texts and select them in `draw` order, up to `max_bytes` per label."""
    distinct_df = sample.groupBy("label", "text").agg(F.min("draw").alias("draw"))
    sizes = distinct_df.select("label", "draw", octet_length("text")).collect()
    used_bytes, selected_rows = [0, 0], []
    for label, draw, size in sorted(sizes):
        if used_bytes[label] + size <= max_bytes:
            used_bytes[label] += size
            selected_rows.append({"label": label, "draw": draw, "size": size})
    # Use Arrow: a DataFrame built from a list would start a second set of Python workers per executor.
    selected_df = sample.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected_rows, _SELECTION_SCHEMA)
    )
    sized_df = distinct_df.withColumn("size", octet_length("text"))
    return sized_df.join(
        broadcast(selected_df), selected_df.columns, "left_semi"
    ).select(*_SAMPLE_SCHEMA.names)


def _sample_per_label(texts: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return the texts for the `max_rows` ids with the lowest `draw` hash in each label."""
    clean_df, toxic_df = (
        labels.where(col("label") == label).orderBy("draw") for label in (0, 1)
    )
    return texts.join(
        broadcast(clean_df.limit(max_rows).union(toxic_df.limit(max_rows))), "id"
    )


def _fit_classifier(
    batches: Iterable[pa.RecordBatch], label_counts: list[int]
) -> SubwordClassifier:
    sample = pa.Table.from_batches(
        (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
    )
    sample = sample.sort_by([(name, "ascending") for name in _SAMPLE_SCHEMA.names])
    labels = sample["label"].to_numpy()
    classifier = SubwordClassifier.fit(sample["text"].combine_chunks(), labels)
    # The pseudocounts favour the clean class when there is no evidence of toxicity.
    prior_correction = np.log(
        np.add(label_counts, [2, 1]) / (np.bincount(labels, minlength=2) + 1)
    )
    return replace(classifier, bias=classifier.bias + prior_correction)


def _fitted_in_a_task(sample: DataFrame, label_counts: list[int]) -> SubwordClassifier:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"weights": [pickle.dumps(vars(_fit_classifier(batches, label_counts)))]}
        )

    single_partition_df = sample.repartition(1)
    model_rows = single_partition_df.mapInArrow(
        lambda batches: iter_with_memory_release(train(batches)), "weights binary"
    ).collect()
    return (
        SubwordClassifier(**pickle.loads(model_rows[0][0]))
        if model_rows
        else _fit_classifier([], label_counts)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier whose scores depend only on the text.

    Texts are never truncated, and each row is scored independently, including duplicates. Null or
    empty texts get the prior score, as does every text unless both classes were seen in training.
    """

    classifier: SubwordClassifier

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_rows: int = 8000,
        max_bytes: int = 24 * 2**20,
        id: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> ToxicityModel:
        """Train on the `documents` whose id is labelled 0 or 1; other labels are ignored.

        Texts are sampled by id hash and deduplicated, without truncation. The sample is capped at
        `max_rows` and `max_bytes`, with half of each budget per class. The bias is then corrected
        from the sample's class distribution to that of the full labelled set.
        """
        text_col = coalesce(col(text).cast("string"), lit(""))
        texts = documents.select(id, text_col).toDF("id", "text")
        labels = labels.select(id, col(label).cast("int")).toDF("id", "label")
        labels = labels.where("label IN (0, 1)").join(
            texts.select("id"), "id", "left_semi"
        )
        with short_lived_copies(documents.sparkSession) as materialize_temp:
            labels = materialize_temp(
                labels.distinct().withColumn("draw", xxhash64("id"))
            )
            label_counts = dict(labels.groupBy("label").count().collect())
            sample = _limit_sample_bytes(
                materialize_temp(_sample_per_label(texts, labels, max_rows // 2)),
                max_bytes // 2,
            )
            return cls(
                _fitted_in_a_task(
                    sample, [label_counts.get(0, 0), label_counts.get(1, 0)]
                )
            )

    def score(
        self, documents: DataFrame, text: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add or replace `output_col` with the probability that the text is toxic."""
        classifier = self.classifier
        return add_columns(
            documents,
            text,
            lambda texts: [classifier.probabilities(texts)],
            f"`{output_col}` double",
        )

    def reject(
        self, documents: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter out toxic rows, returning those that score below `threshold` unchanged."""
        score_col = unique_column_name(documents, "score")
        return (
            self.score(documents, text, score_col)
            .where(col(score_col) < threshold)
            .drop(score_col)
        )
