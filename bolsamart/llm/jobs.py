"""Predefined jobs that run the text operators on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding). Each job reads its tables in full
and outputs counts and digests rather than raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, crc32, sha2, transform

from bolsamart import filesystem
from bolsamart.llm.decontamination import BenchmarkIndex
from bolsamart.llm.embedding_dedup import SortedProjections
from bolsamart.llm.jaccard import JaccardJoin
from bolsamart.llm.kneser_ney import KneserNeyModel
from bolsamart.llm.packing import MixturePacker
from bolsamart.llm.secrets import SecretScanner
from bolsamart.llm.token_counts import load_piece_log_probs, with_token_counts
from bolsamart.llm.toxicity import ToxicityModel

NUM_FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
# The model is not pruned, so order 3 would make it about three times as large.
LANGUAGE_MODEL_ORDER = 2

_BYTES_WORTH_A_TASK = 2**20
_BYTES_THAT_SPARK_SPLITS = 2**28


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a text table, repartitioning it if its files are too few and small to use all cores."""
    df = read_table(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    size = filesystem.size_in_bytes(spark, f"{folder}/{name}.parquet")
    partitions = min(parallelism, size // _BYTES_WORTH_A_TASK)
    return (
        df.repartition(partitions)
        if partitions > 1 and size < _BYTES_THAT_SPARK_SPLITS
        else df
    )


def _in_fold(fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == fold


def _digest(parts: Column | str, separator: str = ",") -> Column:
    return sha2(array_join(parts, separator), 256)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin().components(read_texts(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens using a unigram model with a published vocabulary."""
    token_counts = with_token_counts(read_texts(spark, folder), load_piece_log_probs())
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens", "log_probability")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability and perplexity, training on four of five folds."""
    documents = read_texts(spark, folder).select("doc_id", "text")
    documents = documents.withColumn("held_out", _in_fold(LANGUAGE_MODEL_TEST_FOLD))
    model = KneserNeyModel.fit(documents.where(~col("held_out")), LANGUAGE_MODEL_ORDER)
    return model.score(documents).drop("text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure benchmark contamination per document, counting matched words and test items."""
    index = BenchmarkIndex.build(read_table(spark, folder, "benchmark"))
    return index.scan(read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest("items").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of four of five folds."""
    documents = read_texts(spark, folder)
    held_out = _in_fold(TOXICITY_TEST_FOLD)
    model = ToxicityModel.fit(
        documents, read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's matches at a cosine similarity of 0.95, cluster and keep flag."""
    return SortedProjections().groups(read_table(spark, folder, "embeddings"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in sequences packed to match the corpus source mix."""
    pieces = MixturePacker().pieces(read_texts(spark, folder))
    chunk_cols = (
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(*chunk_cols, "sequence_id", "offset", "source")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as `kind:start:end` spans.

    The counts and digest cover only secrets detected by pattern.
    """

    def format_spans(secrets: Column | str) -> Column:
        return transform(
            secrets, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda x: x["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    pattern_matches = F.filter("secrets", lambda x: x["kind"] != "random")
    return (
        SecretScanner()
        .scan(read_texts(spark, folder))
        .select(
            "doc_id",
            *map(count_secrets, ("assign", "access", "hex")),
            _digest(format_spans(pattern_matches)).alias("base_sha256"),
            array_join(format_spans("secrets"), ",").alias("spans"),
        )
    )
