"""Tests that the built-in jobs match pure Python reference implementations on the sample tables."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bolsamart.llm import jobs
from bolsamart.llm.vocabularies import BYTE_BPE, read_vocabulary
from tests.llm import test_embedding_dedup, test_jaccard
from tests.llm.corpus import split_ascii_words, collect_by_doc_id
from tests.llm.test_decontamination import word_ngrams, words_of
from tests.support import to_sorted_tuples

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def read_column_by_id(folder, table_name, column):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


@pytest.fixture(scope="module")
def texts(folder):
    return [
        text or "" for text in read_column_by_id(folder, "documents", "text").values()
    ]


def assign_fold(doc_id):
    return crc32(str(doc_id).encode()) % 5


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def test_near_duplicate_documents(spark, folder, texts):
    components_df = jobs.near_duplicate_documents(spark, folder)
    assert collect_by_doc_id(
        components_df, "n_shingles", "component_id"
    ) == test_jaccard.by_brute_force(texts)


def test_near_duplicate_vectors(spark, folder):
    vectors = np.array([*read_column_by_id(folder, "embeddings", "embedding").values()])
    clusters_df = jobs.near_duplicate_vectors(spark, folder)
    assert to_sorted_tuples(clusters_df) == test_embedding_dedup.brute_force_clusters(
        vectors
    )


def test_language_model_scores(spark, folder, texts):
    tokenized_docs = [[*split_ascii_words(text), "end"] for text in texts]
    counts = Counter(
        token
        for doc_id, doc_tokens in enumerate(tokenized_docs)
        if assign_fold(doc_id) != 1
        for token in doc_tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    scored_rows = jobs.language_model_scores(spark, folder).orderBy("doc_id").collect()
    for doc_id, (row, doc_tokens) in enumerate(
        zip(scored_rows, tokenized_docs, strict=True)
    ):
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert row[:6] == (
            doc_id,
            assign_fold(doc_id) == 1,
            len(doc_tokens),
            n_known,
            total,
            pytest.approx(base_score),
        )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_benchmark_overlap(spark, folder, texts):
    items_by_ngram, expected = defaultdict(set), []
    for item_id, text in read_column_by_id(folder, "benchmark", "text").items():
        for item_ngram in word_ngrams(words_of(text), min(len(words_of(text)), 10)):
            items_by_ngram[item_ngram].add(str(item_id))
    ngram_sizes = set(map(len, items_by_ngram))
    for words in map(words_of, texts):
        matches = [
            (start, ngram)
            for n in ngram_sizes
            for start, ngram in enumerate(word_ngrams(words, n))
            if ngram in items_by_ngram
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        items = sorted({item for _, ngram in matches for item in items_by_ngram[ngram]})
        expected.append(
            (
                len(words),
                len(hit_positions),
                len(items),
                digest(items),
                bool(hit_positions),
            )
        )
    assert [
        row[1:6] for row in to_sorted_tuples(jobs.benchmark_overlap(spark, folder))
    ] == expected
    assert any(row[-1] for row in expected)


def test_toxicity_scores(spark, folder):
    labels = read_column_by_id(folder, "labels", "toxic")
    scored_rows = jobs.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id) == 0) and 0 <= row.score <= 1
        for row in scored_rows
    )
    for label, min_recall in ((0, 0.98), (1, 0.8)):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_packed_pieces(spark, folder, texts):
    encodings = Tokenizer.from_buffer(read_vocabulary(BYTE_BPE)).encode_batch_fast(
        texts
    )
    ids_by_doc = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    n_packed = 0
    for piece in (
        jobs.packed_pieces(spark, folder).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset, piece.doc_tokens) == (
            *divmod(n_packed, 2048),
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(token_ids[piece.start :][: piece.length])
        n_packed += piece.length
    assert n_packed == sum(map(len, ids_by_doc))


def test_secret_findings(spark, folder, texts):
    for row, text in zip(
        to_sorted_tuples(jobs.secret_findings(spark, folder)), texts, strict=True
    ):
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        findings = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        kind_counts = Counter(span[0] for span in spans)
        assert row[1:5] == (
            *map(kind_counts.__getitem__, SECRET_PATTERNS),
            digest(findings),
        )
        assert set(findings) <= set(row[5].split(","))
