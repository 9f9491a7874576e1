"""Tests that the text operators keep peak memory low and release worker memory after each task."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa

from bolsamart.llm import words
from bolsamart.llm.encoding import BatchEncoder
from bolsamart.llm.frames import add_columns
from bolsamart.llm.subword_model import SubwordBags
from bolsamart.llm.vocabularies import BYTE_BPE
from tests.llm.corpus import make_random_text
from tests.support import to_sorted_tuples, measure_peak_memory

LONG_BATCH = pa.array(["Several ordinary sentences, repeated throughout. " * 50] * 5000)


def test_chunked_word_split_matches_unchunked(monkeypatch):
    monkeypatch.setattr(words, "_PART_BYTES", 300)
    rng = random.Random(1)
    texts = pa.array(
        [None, *(make_random_text(rng, size) for size in range(1, 90)), "", None]
    )
    for batch in (texts, texts[:1], texts[:0]):
        expected = words.split_words(batch)
        actual = words.split_in_chunks(batch, words.split_words)
        assert actual.distinct.equals(expected.distinct)
        assert np.array_equal(actual.codes, expected.codes)
        assert np.array_equal(actual.bounds, expected.bounds)


def test_subword_bags_peak_memory_is_under_twice_input_size():
    bags, peak_bytes = measure_peak_memory(lambda: SubwordBags.of(LONG_BATCH))
    assert set(bags.words.counts) == {250}
    assert peak_bytes < 2 * LONG_BATCH.nbytes


def test_encoding_peak_memory_is_under_twice_input_size():
    encoder = BatchEncoder(BYTE_BPE)
    single_text_ids, _ = encoder.encode(LONG_BATCH[:1])
    (ids, _), peak_bytes = measure_peak_memory(lambda: encoder.encode(LONG_BATCH))
    assert np.array_equal(ids, np.tile(single_text_ids, len(LONG_BATCH)))
    assert peak_bytes < 2 * LONG_BATCH.nbytes


def test_worker_releases_freed_memory_after_task(spark):
    def read_rss_mb(status_path):
        return (
            int(re.search(r"RssAnon:\s+(\d+)", Path(status_path).read_text())[1])
            // 1024
        )

    def fragment_heap(texts):
        blocks = [np.ones(4096) for _ in range(6400)]
        # Keep scattered blocks referenced so the heap cannot shrink automatically.
        np.survivors_of_a_test = blocks[::200]
        status_path = str(Path("/proc/self/status").resolve())
        return [status_path], [read_rss_mb(status_path)]

    df = spark.range(1, numPartitions=1)
    [(_, status_path, task_rss_mb)] = to_sorted_tuples(
        add_columns(df, "id", fragment_heap, "status string, mb long")
    )
    assert read_rss_mb(status_path) < task_rss_mb - 150
