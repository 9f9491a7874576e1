"""Tests that packing emits every token exactly once, in sequential deficit round-robin order."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bolsamart.llm.encoding import BatchEncoder
from bolsamart.llm.packing import MixturePacker
from bolsamart.llm.vocabularies import BYTE_BPE, read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_buffer(read_vocabulary(BYTE_BPE))


@pytest.fixture(scope="module")
def encoder():
    return BatchEncoder(BYTE_BPE)


def make_source_documents(spark, rows):
    rows = [(*row, "clash") for row in rows]
    return spark.createDataFrame(
        rows, "doc_id long, source string, text string, ids string"
    )


def make_corpus(sources, n_docs=120):
    rng = random.Random(1)
    return [
        (doc_id, rng.choice(sources), make_random_text(rng, rng.randint(0, 60)))
        for doc_id in range(n_docs)
    ]


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def test_packs_every_token_once_and_pads_only_last_sequence(
    spark, tokenizer, tiny_slices
):
    rows = make_corpus(["hot", "hot", "hot", "cold", None])
    rows += [(200 + i, f"rare{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows.append((300, "cold", make_random_text(random.Random(2), 5000)))
    packer = MixturePacker(window=100, packet=8, partition_rounds=7)
    pieces_df = packer.pieces(make_source_documents(spark, rows)).cache()
    ids_by_doc, token_stream = defaultdict(list), []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert piece.start == len(
            ids_by_doc[piece.doc_id, piece.source, piece.doc_tokens]
        )
        assert divmod(len(token_stream), 100) == (piece.sequence_id, piece.offset)
        assert 0 < len(decode_token_ids(piece)) == piece.length <= 100 - piece.offset
        ids_by_doc[piece.doc_id, piece.source, piece.doc_tokens] += decode_token_ids(
            piece
        )
        token_stream += decode_token_ids(piece)
    encoded = [(row, [*tokenizer.encode(row[2] or "").ids, 1]) for row in rows]
    assert ids_by_doc == {(*row[:2], len(ids)): ids for row, ids in encoded}
    sequences = packer.sequences(pieces_df, pad_id=7).orderBy("sequence_id").collect()
    assert [
        token_id for row in sequences for token_id in decode_token_ids(row)
    ] == token_stream + [7] * (-len(token_stream) % 100)
    pieces_df.unpersist()


def test_partitioned_packing_matches_sequential_deficit_round_robin(spark, tokenizer):
    rows = make_corpus("abc")
    shares = {"a": Fraction(19, 32), "b": Fraction(10, 32), "c": Fraction(3, 32)}
    explicit_shares = {"a": float(shares["a"]), "b": float(shares["b"])}
    layouts = [
        MixturePacker(
            window=64, packet=4, shares=explicit_shares, partition_rounds=rounds
        )
        .pieces(make_source_documents(spark, rows).repartition(n_partitions))
        .orderBy("sequence_id", "offset")
        .collect()
        for rounds, n_partitions in [(3, 5), (10_000, 1)]
    ]
    assert layouts[0] == layouts[1]
    token_sources = [piece.source for piece in layouts[0] for _ in range(piece.length)]
    remaining = Counter(token_sources)
    deficits = Counter()
    expected = []
    while +remaining:
        for source in remaining:
            n_packets, deficits[source] = divmod(
                deficits[source] + 64 * shares[source], 4
            )
            n_emitted = min(4 * n_packets, remaining[source])
            remaining[source] -= n_emitted
            expected += [source] * n_emitted
    assert token_sources == expected
    for start in range(0, 64 * 50, 64):
        window_counts = Counter(token_sources[start : start + 64])
        assert all(
            abs(window_counts[source] - 64 * share) <= 8
            for source, share in shares.items()
        )


def test_packs_duplicate_rows_and_rows_with_null_ids(spark):
    rows = [(1, "a", "word"), (1, "a", "word"), (None, "a", None)]
    pieces_df = MixturePacker().pieces(make_source_documents(spark, rows))
    actual = to_sorted_tuples(pieces_df, "doc_id", "length", "offset")
    assert [row[:2] for row in actual] == [(1, 2), (1, 2), (None, 1)]
    assert {offset + i for _, length, offset in actual for i in range(length)} == set(
        range(5)
    )


def test_rejects_shares_that_leave_a_source_unallocated(spark):
    with pytest.raises(ValueError, match="leave nothing"):
        MixturePacker(shares={"a": 1.0}).pieces(
            make_source_documents(spark, make_corpus("ab", 10))
        )


def test_empty_input_returns_no_pieces(spark):
    assert MixturePacker().pieces(make_source_documents(spark, [])).collect() == []


EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x1c",
    "a",
    "é",
    "7",
    "'s",
    ".",
    "!",
    "<|endoftext|>",
    "語",
]


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_distinct_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    vocab_file = "word_bpe_49k.json"
    texts = ["Hello  World", ""]
    ids, bounds = BatchEncoder(vocab_file).encode(pa.array(texts))
    tokenizer = Tokenizer.from_buffer(read_vocabulary(vocab_file))
    expected = tokenizer.encode(texts[0], add_special_tokens=False)
    assert (ids.tolist(), bounds.tolist()) == (expected.ids, [0, 2, 2])
