"""Batch-tokenize texts with a `tokenizers` file, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bolsamart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    is_run_start,
)
from bolsamart.llm.vocabularies import read_vocabulary
from bolsamart.llm.words import WHITESPACE, Words, split_before, split_in_chunks

_OTHER, _WHITESPACE, _PUNCTUATION, _ALPHANUMERIC, _OPENS_NON_SPACE = range(5)
_CALL_BYTES = 4096


def _classify_byte(byte: int) -> int:
    if byte >= 0x80:
        # These are the lead bytes of the UTF-8 ranges that contain whitespace.
        return _OTHER if byte in b"\xc2\xe1\xe2\xe3" else _OPENS_NON_SPACE
    if byte in WHITESPACE:
        return _WHITESPACE
    return (
        _ALPHANUMERIC
        if chr(byte).isalnum()
        else _PUNCTUATION if byte in b".,;:!?" else _OTHER
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _find_safe_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two byte masks marking positions where a byte-level tokenizer always splits.

    The first marks the last whitespace before a word; the second marks punctuation right after one.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_word_start = (byte_classes == _WHITESPACE) & np.roll(
        byte_classes >= _ALPHANUMERIC, -1
    )
    is_word_start[offsets[1:][np.diff(offsets) > 0] - 1] = False
    return is_word_start, (byte_classes == _PUNCTUATION) & np.roll(
        byte_classes == _ALPHANUMERIC, 1
    )


def _split_at_safe_boundaries(texts: pa.Array) -> Words:
    data, offsets = get_bytes_and_offsets(texts)
    return split_before(
        data, offsets, np.logical_or(*_find_safe_boundaries(data, offsets))
    )


class BatchEncoder:
    """Encode batches to exactly the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Any `special_tokens` are added to the vocabulary first.
    """

    def __init__(self, file: str, special_tokens: Sequence[str] = ()) -> None:
        tokenizer = Tokenizer.from_buffer(read_vocabulary(file))
        tokenizer.add_special_tokens(list(special_tokens))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A post-processor would trim whitespace from the token offsets.
        tokenizer.post_processor = None
        self._definition = tokenizer.to_str()
        self.size = max(tokenizer.get_vocab().values()) + 1
        self._token_bytes = (
            self._byte_lengths(tokenizer) if self._cuts_before_words() else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Null texts have no tokens."""
        if self._token_bytes is None:
            return self._encode_each(*get_bytes_and_offsets(texts))
        words = split_in_chunks(texts, _split_at_safe_boundaries)
        ids = self._encode_words(words.distinct).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def encode_with_offsets(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return token ids, per-text offsets, and character spans in the concatenated texts."""
        if self._token_bytes is None:
            return self._encode_each_with_offsets(texts)
        strings = pa.array(texts, pa.large_string())
        ids, offsets = self.encode(strings)
        # A byte-level token represents a fixed number of bytes and may split a character.
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        cumulative_chars = np.cumsum(get_bytes_and_offsets(strings)[0] & 0xC0 != 0x80)
        starts = cumulative_chars[byte_offsets[:-1]] - 1
        ends = cumulative_chars[byte_offsets[1:] - 1]
        return ids, offsets, np.array([starts, ends]).T

    def _cuts_before_words(self) -> bool:
        """Return whether the tokenizer encodes words independently and preserves every byte."""
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                re.search(r"[\s.,;:!?]", token["content"])
                or token["lstrip"]
                or token["rstrip"]
                for token in config["added_tokens"]
            )
        )

    def _byte_lengths(self, tokenizer: Tokenizer) -> np.ndarray:
        lengths = np.array(
            [len(tokenizer.id_to_token(i) or "") for i in range(self.size)]
        )
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def _encode_each(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        dtype = np.min_scalar_type(self.size - 1)
        texts = (
            str(data[start:end], errors="replace")
            for start, end in pairwise(offsets.tolist())
        )
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, dtype)
            for text in texts
        ]
        return np.concatenate([np.empty(0, dtype), *ids]), lengths_to_offsets(
            np.array([*map(len, ids)])
        )

    def _encode_each_with_offsets(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        ids = [np.empty(0, np.int32)]
        spans = [np.empty((0, 2), np.int64)]
        start = 0
        for text in texts:
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.int32))
            spans.append(np.array(encoding.offsets, np.int64).reshape(-1, 2) + start)
            start += len(text)
        return np.concatenate(ids), np.cumsum([*map(len, ids)]), np.concatenate(spans)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per tokenizer call, then split the ids by word using byte lengths."""
        data, offsets = get_bytes_and_offsets(words)
        starts = offsets[:-1]
        is_word_start, _ = _find_safe_boundaries(data, offsets)
        is_chunk_start = ~is_word_start[starts] | is_run_start(starts // _CALL_BYTES)
        ids, _ = self._encode_each(data, np.append(starts[is_chunk_start], offsets[-1]))
        token_starts = lengths_to_offsets(self._token_bytes[ids])
        if token_starts[-1] != len(data):
            # Invalid UTF-8 was replaced, so byte lengths no longer align. Encode words separately.
            return to_list_array(*self._encode_each(data, offsets))
        return to_list_array(ids, np.searchsorted(token_starts, offsets))
