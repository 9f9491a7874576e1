"""Vectorized, dictionary-encoded tokenization, so each distinct word is processed once per batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from bolsamart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_true_runs,
)
from bolsamart.llm.frames import iter_bounded_slices

# Word separator bytes. All are ASCII, so multi-byte UTF-8 characters are never split.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SPACE = ord(" ")

_PART_BYTES = 2**20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        distinct: The unique words, as bytes.
        codes: Index into `distinct` for each word occurrence, in order across all texts.
        bounds: Offsets into `codes` at which each text's words start.
    """

    distinct: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.LargeBinaryArray, bounds: np.ndarray) -> Words:
        """Build an instance by dictionary-encoding `words`."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def distinct_hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each distinct word."""
        words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word occurrence, in order across all texts."""
        return self.distinct_hashes()[self.codes]


def _normalize_bytes(data: bytes, separators: bytes) -> np.ndarray:
    """Lowercase ASCII letters and replace each separator with a space."""
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    return np.frombuffer(data.translate(table), np.uint8)


def word_spans(text: bytes, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in `text`."""
    return find_true_runs(_normalize_bytes(text, separators) != SPACE)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts on `separators` and lowercase ASCII letters. Null texts produce no words."""
    data, bounds = get_bytes_and_offsets(texts)
    normalized = _normalize_bytes(
        np.insert(data, bounds[1:], SPACE).tobytes(), separators
    )
    in_word = normalized != SPACE
    starts, ends = find_true_runs(in_word)
    words = to_binary_array(normalized[in_word], lengths_to_offsets(ends - starts))
    return Words.of(words, np.searchsorted(starts, bounds + np.arange(len(bounds))))


def split_before(data: np.ndarray, bounds: np.ndarray, split_mask: np.ndarray) -> Words:
    """Split texts before each byte where `split_mask` is true, preserving all bytes."""
    is_boundary = np.append(split_mask, True)
    is_boundary[bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words.of(
        to_binary_array(data, word_offsets), np.searchsorted(word_offsets, bounds)
    )


def split_in_chunks(texts: pa.Array, split_fn: Callable[[pa.Array], Words]) -> Words:
    """Return the same result as `split_fn(texts)`, computed in chunks to limit peak memory."""
    chunks = [
        split_fn(texts[chunk_slice])
        for chunk_slice in iter_bounded_slices(texts, _PART_BYTES)
    ]
    if len(chunks) < 2:
        return chunks[0] if chunks else split_fn(texts)
    dictionaries = [chunk.distinct for chunk in chunks]
    merged = Words.of(
        pa.concat_arrays(dictionaries),
        lengths_to_offsets(np.array([*map(len, dictionaries)])),
    )
    codes = [
        merged.codes[start:][chunk.codes] for start, chunk in zip(merged.bounds, chunks)
    ]
    counts = np.concatenate([chunk.counts for chunk in chunks])
    return Words(merged.distinct, np.concatenate(codes), lengths_to_offsets(counts))
