"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last return `documents` rows and pass through any extra columns. `n_chars`
is recomputed for rows whose text is trimmed or redacted; other rows are unchanged.

Null and empty texts pass through every stage and are packed as a single EOS token. Nulls in other
columns are preserved. Long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from bolsamart.llm.decontamination import BenchmarkIndex
from bolsamart.llm.frames import unique_column_name
from bolsamart.llm.jaccard import JaccardJoin
from bolsamart.llm.jobs import read_table, read_texts
from bolsamart.llm.packing import MixturePacker
from bolsamart.llm.secrets import SecretScanner
from bolsamart.llm.toxicity import ToxicityModel
from bolsamart.scratch import materialize


def _apply_text_edit(
    docs: DataFrame, edit_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    original_col = unique_column_name(docs, "unedited")
    edited_df = edit_fn(docs.withColumn(original_col, col("text")))
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return edited_df.withColumn("n_chars", n_chars).drop(original_col)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and their `labels`, then drop those predicted toxic."""
    return ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels")).reject(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster."""
    return JaccardJoin().deduplicate(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match `benchmark` items and drop mostly contaminated documents."""
    return _apply_text_edit(
        docs, BenchmarkIndex.build(read_table(spark, sf_dir, "benchmark")).clean
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials without dropping any documents."""
    return _apply_text_edit(docs, SecretScanner().redact)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack sequences that each match the source mixture and return their pieces with token IDs."""
    return MixturePacker().pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in shared scratch space."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
