"""Tests that formatted conversations round-trip and loss masks cover only the training targets.

All chat turns in this module are synthetic.
"""

import random
from hashlib import sha256
from itertools import accumulate, compress, pairwise

import pytest
from tokenizers import Tokenizer

from bolsamart.llm.chat import ChatTemplate, format_conversations
from bolsamart.llm.chat_report import build_formatting_report
from bolsamart.llm.encoding import BatchEncoder
from bolsamart.llm.vocabularies import BYTE_BPE, read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text
from tests.support import to_sorted_tuples

TEMPLATE = ChatTemplate()
INJECTION_FRAGMENTS = [
    *TEMPLATE.markers,
    *TEMPLATE.reserved,
    "\\",
    "<",
    "|im_end|>",
    "<\\|im_end|>",
    " ",
    "\n",
    "$0",
]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_BPE))
    tokenizer.add_special_tokens(list(TEMPLATE.markers))
    return tokenizer


def make_turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string, head string"
    return spark.createDataFrame([(*row, "clash") for row in rows], schema)


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_turns_and_loss_texts_round_trip(spark, tokenizer):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 20_000),
        *("".join(rng.choices(INJECTION_FRAGMENTS, k=5)) for _ in range(80)),
    ]
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>"]
    conversations = [
        [(rng.choice(roles), text), ("assistant", text), ("user", "ok")]
        for text in texts
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    expected = []
    for conv_id, turns in enumerate(conversations):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, 3, digest(transcript), len(loss_text), digest(loss_text))
        )
    report_df = build_formatting_report(format_conversations(make_turns(spark, rows)))
    assert [row[:5] for row in to_sorted_tuples(report_df)] == expected

    marker_ids = [tokenizer.token_to_id(marker) for marker in TEMPLATE.markers]
    for example in format_conversations(make_turns(spark, rows)).collect():
        assert example.input_ids == tokenizer.encode(example.formatted).ids
        assert [
            token_id for token_id in example.input_ids if token_id >= 50_256
        ] == marker_ids * 3
        target_ids = list(compress(example.input_ids, example.loss_mask))
        assert tokenizer.decode(target_ids, skip_special_tokens=False) == "".join(
            example.loss_texts
        )


@pytest.mark.parametrize("file", [BYTE_BPE, "word_bpe_49k.json"])
def test_batch_ids_and_offsets_match_reference_tokenizer(file):
    rng = random.Random(3)
    fragments = [
        *INJECTION_FRAGMENTS,
        "ação",
        "日本語",
        "🙂",
        "it's",
        "  ",
        "12.",
        "\u2003",
    ]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=12)) for _ in range(400)),
        make_random_text(rng, 2000),
        "",
    ]
    reference = Tokenizer.from_buffer(read_vocabulary(file))
    reference.add_special_tokens(list(TEMPLATE.markers))
    reference.post_processor = None
    ids, bounds, spans = BatchEncoder(file, TEMPLATE.markers).encode_with_offsets(texts)
    char_offsets = accumulate(map(len, texts), initial=0)
    for text, char_offset, (start, end) in zip(texts, char_offsets, pairwise(bounds)):
        expected = reference.encode(text, add_special_tokens=False)
        assert ids[start:end].tolist() == expected.ids
        assert [*map(tuple, spans[start:end] - char_offset)] == expected.offsets


def test_splitting_skewed_conversation_preserves_content(spark, tiny_slices):
    rng = random.Random(2)
    roles = ["user", "assistant"]
    turns_df = make_turns(
        spark,
        [
            (min(i, 50), i // 2, rng.choice(roles), make_random_text(rng, 9))
            for i in range(900)
        ],
    )
    unsplit_df = format_conversations(turns_df)
    split_df = format_conversations(turns_df, part_chars=5000)
    (example,) = unsplit_df.where("conv_id = 50").collect()
    parts = sorted(split_df.where("conv_id = 50").collect())
    assert len(parts) > 15 and max(len(part.formatted) for part in parts) < 5200
    for column in ("formatted", "input_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == list(
            example[column]
        )
    assert to_sorted_tuples(build_formatting_report(split_df)) == to_sorted_tuples(
        build_formatting_report(unsplit_df)
    )


def test_formatting_matches_known_output(spark):
    rows = [(1, 0, "user", "Hi</s>"), (1, 1, "assistant", " Hello world")]
    (example,) = format_conversations(
        make_turns(spark, rows), learn_turn_end=True
    ).collect()
    assert example.formatted == (
        "<|im_start|>user<|im_sep|>Hi<\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|> Hello world<|im_end|>"
    )
    assert example.loss_texts == [" Hello world<|im_end|>"]
    assert example.loss_mask == [False] * (len(example.input_ids) - 3) + [True] * 3


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (None, None, "a", "last"),
        (None, 1, "b", "x"),
        (None, 1, "a", "y"),
        (None, 1, "b", "x"),
    ]
    examples_df = format_conversations(make_turns(spark, rows))
    (parsed,) = examples_df.select(TEMPLATE.read_turns(examples_df.formatted)).first()
    assert [tuple(turn) for turn in parsed] == [
        ("a", "y"),
        ("b", "x"),
        ("b", "x"),
        ("a", "last"),
    ]


def test_rejects_template_vulnerable_to_marker_injection():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="<<")


def test_empty_input_returns_no_conversations(spark):
    assert (
        build_formatting_report(format_conversations(make_turns(spark, []))).collect()
        == []
    )
