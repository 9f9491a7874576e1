"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) of any order.

Training counts n-grams in Spark, with one shuffle per order from highest to lowest. Each order is a
table keyed by 64-bit n-gram hash and sharded by hash range, so frequent words and contexts do not
cause skew. Counts are pre-aggregated and shuffled as compressed blocks. The task that aggregates a
shard writes it as sorted arrays and emits the counts needed by the next lower order.

Scoring needs no shuffle: workers memory-map the shards and search them. The model is not pruned,
and only a few statistics per order are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    posexplode,
)

from bolsamart import filesystem
from bolsamart.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    find_sorted,
    concat_ranges,
    row_sums,
    hash_sequences,
)
from bolsamart.llm.frames import add_columns, iter_bounded_batches
from bolsamart.llm.mapped import memory_map_arrays, write_arrays
from bolsamart.llm.words import split_words
from bolsamart.scratch import create_scratch_folder

# Sentinels used in place of word hashes to mark the start and end of a text.
_START, _END = 1, 2

# Fields stored per n-gram. The highest-order table stores only the first.
#   adjusted: Kneser-Ney count; below the highest order, the number of distinct preceding words
#   count: number of occurrences
#   total: sum of the adjusted counts of the n-grams that have it as their context
#   once, twice, more: number of those n-grams with an adjusted count of 1, 2, and 3 or more
_FIELDS = ("adjusted", "count", "total", "once", "twice", "more")

# Used when the corpus is too small or too uniform to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BYTES_PER_TOKEN = 6
_COUNTING_BATCH_BYTES = 8 * 2**20
_BLOCK_DDL = "shard int, grams long, block binary"
_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32(), "grams": pa.int64(), "block": pa.binary()}
)


def _tokenize(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a padded stream of token hashes, the token positions, and per-text token offsets."""
    words = split_words(texts)
    padded_offsets = lengths_to_offsets(words.counts + order)
    stream = np.full(padded_offsets[-1], _START, np.uint64)
    starts = padded_offsets[:-1] + order - 1
    stream[concat_ranges(starts, words.counts)] = words.hashes()
    stream[padded_offsets[1:] - 1] = _END
    return (
        stream,
        concat_ranges(starts, words.counts + 1),
        lengths_to_offsets(words.counts + 1),
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return hash_sequences(ngrams.T, len(ngrams))


def _iter_shard_slices(
    sorted_keys: np.ndarray, shards: int
) -> Iterator[tuple[int, slice]]:
    shard_ids = (sorted_keys >> 32) * shards >> 32
    starts = np.flatnonzero(is_run_start(shard_ids)).tolist()
    return zip(
        shard_ids[starts].tolist(), map(slice, starts, [*starts[1:], len(shard_ids)])
    )


def _sum_by_ngram(rows: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by n-gram and return the sorted keys and aggregated rows.

    Each row holds `order` word hashes followed by its counts.
    """
    keys = _hash_ngrams(rows[:, :order])
    sort_idx = np.argsort(keys)
    keys = keys[sort_idx]
    starts = np.flatnonzero(is_run_start(keys))
    sums = rows.take(sort_idx[starts], axis=0)
    for column in range(order, rows.shape[1]):
        sums[:, column] = np.add.reduceat(rows[sort_idx, column], starts)
    return keys[starts], sums


def _pack_blocks(rows: np.ndarray, order: int, shards: int) -> pa.RecordBatch:
    keys, rows = _sum_by_ngram(rows, order)
    compress = zstandard.ZstdCompressor().compress
    blocks = []
    for shard, shard_slice in _iter_shard_slices(keys, shards):
        # Sort by first word so that repeated values are adjacent and compress well.
        sorted_rows = rows[shard_slice].take(np.argsort(rows[shard_slice, 0]), axis=0)
        block = compress(sorted_rows.T.tobytes())
        blocks.append({"shard": shard, "grams": len(sorted_rows), "block": block})
    return pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for num_ngrams, block in zip(
            batch["grams"].to_pylist(), batch["block"].to_pylist()
        ):
            yield np.frombuffer(zstandard.decompress(block), np.uint64).reshape(
                -1, num_ngrams
            ).T


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches, "text", _COUNTING_BATCH_BYTES):
        stream, positions, _ = _tokenize(batch["text"], order)
        rows = np.ones((len(positions), order + 1), np.uint64)
        rows[:, :order] = sliding_window_view(stream, order)[positions - order + 1]
        yield _pack_blocks(rows, order, shards)


def _compute_lower_order_counts(rows: np.ndarray, order: int) -> np.ndarray:
    """Compute the counts that each distinct n-gram contributes to its suffix and its context."""
    adjusted = rows[:, order]
    count = rows[:, order + 1] if rows.shape[1] > order + 1 else adjusted
    suffixes, contexts = result = np.zeros(
        (2, len(rows), order - 1 + len(_FIELDS)), np.uint64
    )
    # N-grams at the start of a text have no preceding word, so they keep their raw counts.
    is_text_start = rows[:, 1] == _START if order > 1 else False
    suffixes[:, : order - 1] = rows[:, 1:order]
    suffixes[:, order - 1] = np.where(is_text_start, count, 1)
    suffixes[:, order] = count
    contexts[:, : order - 1] = rows[:, : order - 1]
    for column, values in enumerate(
        (adjusted, adjusted == 1, adjusted == 2, adjusted > 2), -4
    ):
        contexts[:, column] = values
    return result.reshape(-1, result.shape[-1])


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the discounts D1, D2 and D3+ from the number of n-grams with counts of 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _NgramTable:
    """N-grams of one order, stored as `shards` files of sorted keys with one array per field."""

    folder: str
    order: int
    shards: int
    fields: tuple[str, ...]

    @classmethod
    def of_model(cls, folder: str, shards: Sequence[int]) -> list[_NgramTable]:
        """Return one table per order, starting at 0, given each order's shard count."""
        fields = [_FIELDS] * (len(shards) - 1) + [_FIELDS[:1]]
        return [
            cls(folder, order, *args) for order, args in enumerate(zip(shards, fields))
        ]

    def _path(self, shard: int) -> str:
        return f"{self.folder}/order-{self.order}/{shard}.arrow"

    def build(
        self, blocks: DataFrame, lower_shards: int, shard_grams: int
    ) -> DataFrame:
        """Return the next lower order's blocks. Evaluating them writes this table's shards."""
        order = self.order
        width = self.order + len(self.fields)

        def build_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            chunks = [np.empty((0, width), np.uint64)]
            pending_rows = 0
            for chunk in _unpack_blocks(batch.drop_null() for batch in batches):
                chunks.append(chunk)
                pending_rows += len(chunk)
                if pending_rows * len(self.fields) > shard_grams:
                    chunks = [_sum_by_ngram(np.concatenate(chunks), order)[1]]
                    pending_rows = 0
            keys, rows = _sum_by_ngram(np.concatenate(chunks), order)
            del chunks
            downcast = (
                x.astype(np.min_scalar_type(x.max(initial=0))) for x in rows.T[order:]
            )
            arrays = {"key": keys, **dict(zip(self.fields, downcast))}
            write_arrays(self._path(key[0].as_py()), arrays)
            if order:
                yield _pack_blocks(
                    _compute_lower_order_counts(rows, order), order - 1, lower_shards
                )

        # Write a file for empty shards too, so that a missing file always means a corrupt model.
        shard_ids = blocks.sparkSession.range(self.shards, numPartitions=1)
        all_shards = shard_ids.select(col("id").cast("int").alias("shard"))
        blocks = blocks.unionByName(all_shards, allowMissingColumns=True)
        by_shard = blocks.repartitionById(self.shards, "shard").groupBy("shard")
        return by_shard.applyInArrow(build_shard, _BLOCK_DDL)

    def count_of_counts(self, spark: SparkSession) -> list[int]:
        """Count the stored n-grams with an adjusted count of 1, 2, 3, 4, and 5 or more."""

        @arrow_udf("array<long>")
        def bin_counts(shards: pa.Array) -> pa.Array:
            adjusted = (
                memory_map_arrays(self._path(shard))["adjusted"]
                for shard in shards.to_pylist()
            )
            capped = (
                np.minimum(counts.to_numpy(), 5).astype(np.uint8) for counts in adjusted
            )
            return pa.array([np.bincount(counts, minlength=6)[1:] for counts in capped])

        bins = spark.range(self.shards).select(
            posexplode(bin_counts.asNondeterministic()("id"))
        )
        return [total for _, total in sorted(bins.groupBy("pos").sum("col").collect())]

    def find(self, ngrams: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the fields of the distinct `ngrams` (0 if unseen) and each input's index in them."""
        keys, inverse_idx = np.unique(_hash_ngrams(ngrams), return_inverse=True)
        field_values = {field: np.zeros(len(keys)) for field in self.fields}
        for shard, shard_slice in _iter_shard_slices(keys, self.shards):
            arrays = memory_map_arrays(self._path(shard))
            positions = find_sorted(arrays["key"].to_numpy(), keys[shard_slice])
            is_seen = positions >= 0
            for field, values in field_values.items():
                values[shard_slice][is_seen] = arrays[field].to_numpy()[
                    positions[is_seen]
                ]
        return field_values, inverse_idx


@dataclass(frozen=True)
class KneserNeyModel:
    """A persisted model, with `shards` per order starting at 0 and `discounts` starting at 1.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end
    token, so a null or empty text has one token. Texts are never truncated, and duplicate rows are
    counted each time they occur.
    """

    folder: str
    shards: list[int]
    discounts: list[list[float]]
    vocabulary_size: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int,
        *,
        text: str = "text",
        folder: str | None = None,
        shard_grams: int = 1_000_000,
    ) -> KneserNeyModel:
        """Train a model on all texts and save it to `folder`, which defaults to scratch storage.

        The folder must not exist yet and must be accessible to all executors.
        """
        spark = documents.sparkSession
        if order < 2:
            raise ValueError("the order must be 2 or more")
        if folder and filesystem.exists(spark, folder):
            raise FileExistsError(f"{folder} exists; a model needs a new folder")
        folder = folder or create_scratch_folder(spark, "language-model")
        texts = documents.select(
            coalesce(col(text).cast("string"), lit("")).alias("text")
        )
        est_tokens = (
            texts.agg(F.sum(octet_length("text") / _BYTES_PER_TOKEN + 1)).first()[0]
            or 1
        )
        max_shards = math.ceil(est_tokens / shard_grams)
        # Unigrams need fewer shards: each bigram shard has far fewer distinct words than bigrams.
        shards = [1, math.ceil(max_shards / 4), *[max_shards] * (order - 1)]
        tables = _NgramTable.of_model(folder, shards)
        blocks = texts.mapInArrow(
            partial(_count_ngrams, order=order, shards=max_shards), _BLOCK_DDL
        )
        for table in reversed(tables):
            blocks = table.build(blocks, shards[table.order - 1], shard_grams)
        blocks.write.format("noop").mode("append").save()
        histograms = [table.count_of_counts(spark) for table in tables[1:]]
        discounts = [
            list(estimate_discounts(*histogram[:4])) for histogram in histograms
        ]
        model = cls(folder, shards, discounts, vocabulary_size=sum(histograms[0]))
        filesystem.create_text_atomically(
            spark, f"{folder}/model.json", json.dumps(asdict(model))
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        """Load the model saved in `folder` by a completed `fit`."""
        metadata = json.loads(filesystem.read_text(spark, f"{folder}/model.json"))
        return cls(**{**metadata, "folder": folder})

    @property
    def order(self) -> int:
        """The number of tokens in the longest n-grams."""
        return len(self.shards) - 1

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add the following columns, replacing any existing columns with the same names.

        - `score`: log10 probability of the text. All out-of-vocabulary words map to one token.
        - `perplexity`: inverse geometric mean of the token probabilities.
        - `n_tokens`: number of tokens in the text.
        - `n_known`: number of those tokens seen in training.
        - `train_tokens`: number of tokens in the training corpus.
        - `base_score`: baseline log10 probability under a unigram model with add-0.5 smoothing.
        """
        schema = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
        scored = add_columns(documents, text, self._score_texts, schema)
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def _score_texts(self, texts: pa.Array) -> tuple:
        stream, positions, offsets = _tokenize(texts, self.order)
        tables = _NgramTable.of_model(self.folder, self.shards)
        num_outcomes = self.vocabulary_size + 1
        probability = np.full(len(positions), 1 / num_outcomes)
        contexts, context_inverse = tables[0].find(sliding_window_view(stream, 0))
        train_tokens = int(contexts["count"][0])
        for n in range(1, self.order + 1):
            ngrams, ngram_inverse = tables[n].find(sliding_window_view(stream, n))
            ngram_idx = ngram_inverse[positions - n + 1]
            context_idx = context_inverse[positions - n + 1]
            if n == 1:
                counts = ngrams["count"][ngram_idx]
            discounts = np.array([0, *self.discounts[n - 1]])
            discounted = (
                ngrams["adjusted"]
                - discounts[np.minimum(ngrams["adjusted"], 3).astype(int)]
            )
            backoff_mass = sum(
                contexts[field] * d for field, d in zip(_FIELDS[-3:], discounts[1:])
            )
            total = contexts["total"][context_idx]
            interpolated = (
                discounted[ngram_idx] + backoff_mass[context_idx] * probability
            )
            np.divide(interpolated, total, out=probability, where=total > 0)
            contexts, context_inverse = ngrams, ngram_inverse
        return (
            np.diff(offsets),
            row_sums(counts > 0, offsets),
            np.full(len(texts), train_tokens),
            row_sums(
                np.log10((counts + 0.5) / (train_tokens + 0.5 * num_outcomes)), offsets
            ),
            row_sums(np.log10(probability), offsets),
        )
