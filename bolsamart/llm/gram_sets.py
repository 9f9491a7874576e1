"""Build word n-gram sets for a batch of texts, sorted by 64-bit hash."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from bolsamart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    hash_sequences,
)
from bolsamart.llm.words import split_words

SIGNATURE_WORDS = 16
SUMMARY_SCHEMA = "size long, digest binary, lead array<long>"
SEGMENTS_SCHEMA = "size long, segments array<array<long>>, signature array<long>"


def _build_ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array with per-text offsets."""
    words = split_words(texts)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    num_windows = len(padded) - width + 1
    hashes = hash_sequences(
        (padded[shift:][:num_windows] for shift in range(width)), num_windows
    )
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    ngrams = hashes[
        concat_ranges(lengths_to_offsets(words.counts + width - 1)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        ngrams[start:end].sort()
    is_first = is_run_start(ngrams) | is_run_start(offsets_to_row_indices(offsets))
    return ngrams[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def summaries(texts: pa.Array, width: int, lead_share: float) -> tuple:
    """Return each set's size, digest and prefix (n-grams in the lowest `lead_share` of hash space)."""
    ngrams, offsets = _build_ngram_sets(texts, width)
    digests = [
        xxhash.xxh3_128_digest(ngrams[start:end]) for start, end in pairwise(offsets)
    ]
    in_prefix = ngrams < min(int(lead_share * 2**64), 2**64 - 1)
    prefixes = to_list_array(
        ngrams[in_prefix].view(np.int64),
        lengths_to_offsets(row_sums(in_prefix, offsets)),
    )
    return np.diff(offsets), digests, prefixes


def segments(texts: pa.Array, width: int, fragments: int) -> tuple:
    """Return each set's size, n-grams split into `fragments` equal hash ranges, and signature.

    Each n-gram flips one signature bit, so the Hamming distance between two signatures is a lower
    bound on the size of the sets' symmetric difference.
    """
    ngrams, offsets = _build_ngram_sets(texts, width)
    row_offsets = np.arange(len(offsets))
    num_bits = 64 * SIGNATURE_WORDS

    def count_per_bucket(buckets: np.ndarray, buckets_per_text: int) -> np.ndarray:
        flat_indices = offsets_to_row_indices(
            offsets
        ) * buckets_per_text + buckets.astype(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * buckets_per_text)

    lengths = count_per_bucket((ngrams >> 32) * fragments >> 32, fragments)
    by_fragment = to_list_array(
        to_list_array(ngrams.view(np.int64), lengths_to_offsets(lengths)),
        row_offsets * fragments,
    )
    parities = np.packbits(count_per_bucket(ngrams % num_bits, num_bits) & 1).view(
        np.int64
    )
    return (
        np.diff(offsets),
        by_fragment,
        to_list_array(parities, row_offsets * SIGNATURE_WORDS),
    )
