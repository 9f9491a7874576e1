"""Count tokens under a unigram tokenizer, using Viterbi decoding over a prefix trie.

A unigram tokenizer segments each pre-token into the pieces with the highest total log probability.
The best score of a prefix is independent of what follows it, so a batch's distinct pre-tokens are
inserted into a trie and each node's forward score is computed once for all words with that prefix.
A pre-token's terminal node holds its token count, and a text's count is the sum over its
pre-tokens. The trie is built and scored level by level in NumPy. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from bolsamart.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_sorted,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from bolsamart.llm.frames import add_columns
from bolsamart.llm.vocabularies import SENTENCE_PIECES, read_vocabulary
from bolsamart.llm.words import SPACE, Words, split_before

# Byte fallback: an uncovered byte becomes its own token, scored this far below the rarest piece.
BYTE_PENALTY = 10.0
# With this many words or fewer remaining, NumPy overhead outweighs the gain from vectorization.
_FEW_WORDS = 4
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Vocabulary trie state, plus the best score and token count at the start of the piece.
_PartialPiece = tuple[int, float, int]


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their log probabilities, stored as a trie over UTF-8 bytes rooted at state 0.

    Attributes:
        edges: Sorted transition keys, `state * 256 + byte`. Edge `n` leads to state `n + 1`.
        scores: Per state, the log probability of the piece ending there, or -inf if there is none.
    """

    edges: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, log_probs: Mapping[str, float]) -> UnigramVocabulary:
        """Build a vocabulary from the given pieces, with a fallback piece for every byte."""
        fallback_score = min(log_probs.values(), default=0.0) - BYTE_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        pieces |= {piece.encode(): score for piece, score in log_probs.items() if piece}
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        bfs_order = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(bfs_order)}
        edges = [states[prefix[:-1]] * 256 + prefix[-1] for prefix in bfs_order[1:]]
        return cls(
            np.array(edges), np.array([pieces.get(x, -math.inf) for x in bfs_order])
        )

    def advanced(
        self, pieces: list[_PartialPiece], suffix: bytes
    ) -> list[_PartialPiece]:
        """Advance a node's partial pieces through `suffix`. The last entry has the best score."""
        transitions, scores = self._as_plain_values
        for byte in suffix:
            extended = (
                (transitions.get(state * 256 + byte), *rest) for state, *rest in pieces
            )
            pieces = [piece for piece in extended if piece[0]]
            best_score, neg_count = max(
                (score + scores[state], -count) for state, score, count in pieces
            )
            pieces.append((0, best_score, 1 - neg_count))
        return pieces

    @cached_property
    def _as_plain_values(self) -> tuple[dict[int, int], list[float]]:
        return {
            edge: i + 1 for i, edge in enumerate(self.edges.tolist())
        }, self.scores.tolist()


def load_piece_log_probs(model_file: str = SENTENCE_PIECES) -> dict[str, float]:
    """Load a SentencePiece model's pieces, estimating log probabilities from rank by Zipf's law.

    A BPE model stores no probabilities, but it does order its pieces by frequency.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(model_file)
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    regular_ids.sort(key=model.get_score, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(regular_ids) + 1))
    return {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): -math.log(
            rank * harmonic_sum
        )
        for rank, piece_id in enumerate(regular_ids, 1)
    }


def _pre_tokenize(texts: pa.Array) -> Words:
    """Prepend a space to each non-empty text and split before each run of spaces."""
    data, offsets = get_bytes_and_offsets(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
    is_space = data == SPACE
    return split_before(
        data,
        offsets + lengths_to_offsets(is_nonempty),
        is_space & ~np.roll(is_space, 1),
    )


def _score_best_segmentations(
    words: pa.Array, vocabulary: UnigramVocabulary
) -> tuple[np.ndarray, ...]:
    """Return the token count and score of each word's best segmentation. Ties favor fewer tokens.

    Each node at the current depth tracks its partial pieces: the vocabulary `states` reached from
    one of its ancestors, with the best `scores` and `counts` at that ancestor.
    """
    data, offsets = get_bytes_and_offsets(words)
    word_counts = np.zeros(len(words), np.int64)
    word_scores = np.zeros(len(words))
    active_words = np.arange(len(words))
    pos = offsets[:-1]
    nodes = np.zeros(len(words), np.int64)
    partial_offsets = np.array([0, 1])
    scores = np.zeros(1)
    states, counts = np.zeros((2, 1), np.int64)
    while len(active_words) > _FEW_WORDS:
        children, nodes = np.unique(nodes * 256 + data[pos], return_inverse=True)
        parents, labels = np.divmod(children, 256)
        # Each child extends its parent's partial pieces and gets an extra slot to start a new one.
        slot_offsets = lengths_to_offsets(np.diff(partial_offsets)[parents] + 1)
        child_idx = offsets_to_row_indices(slot_offsets)
        new_slots = slot_offsets[1:] - 1
        parent_slots = concat_ranges(partial_offsets[parents], np.diff(slot_offsets))
        parent_slots[new_slots] = 0
        states = (
            find_sorted(
                vocabulary.edges, states[parent_slots] * 256 + labels[child_idx]
            )
            + 1
        )
        states[new_slots] = 0
        scores = scores[parent_slots]
        counts = counts[parent_slots]
        candidate_scores = scores + vocabulary.scores[states]
        best_scores = np.maximum.reduceat(candidate_scores, slot_offsets[:-1])
        candidate_counts = np.where(
            candidate_scores == best_scores[child_idx], counts, len(data)
        )
        best_counts = np.minimum.reduceat(candidate_counts, slot_offsets[:-1]) + 1
        scores[new_slots], counts[new_slots] = best_scores, best_counts

        is_valid = states > 0
        is_valid[new_slots] = True
        partial_offsets = lengths_to_offsets(row_sums(is_valid, slot_offsets))
        states = states[is_valid]
        scores = scores[is_valid]
        counts = counts[is_valid]
        is_done = pos + 1 == offsets[active_words + 1]
        word_counts[active_words[is_done]] = best_counts[nodes[is_done]]
        word_scores[active_words[is_done]] = best_scores[nodes[is_done]]
        active_words = active_words[~is_done]
        pos = pos[~is_done] + 1
        nodes = nodes[~is_done]
    for word, start, node in zip(active_words, pos, nodes):
        new_slots = slice(partial_offsets[node], partial_offsets[node + 1])
        pieces = list(
            zip(
                states[new_slots].tolist(),
                scores[new_slots].tolist(),
                counts[new_slots].tolist(),
            )
        )
        suffix = data[start : offsets[word + 1]].tobytes()
        _, word_scores[word], word_counts[word] = vocabulary.advanced(pieces, suffix)[
            -1
        ]
    return word_counts, word_scores


def _count_tokens(texts: pa.Array, vocabulary: UnigramVocabulary) -> tuple:
    words = _pre_tokenize(texts)
    word_metrics = _score_best_segmentations(words.distinct, vocabulary)
    return words.counts, *(
        row_sums(metric[words.codes], words.bounds) for metric in word_metrics
    )


def with_token_counts(
    documents_df: DataFrame,
    piece_log_probs: Mapping[str, float],
    text_col: str = "text",
) -> DataFrame:
    """Add `n_pre_tokens`, `n_tokens` and total `log_probability` columns using `piece_log_probs`.

    Null and empty texts yield 0 for all three. Texts and pre-tokens are never truncated. Rows are
    counted independently, including duplicates. Existing columns with these names are replaced.
    """
    count_fn = partial(_count_tokens, vocabulary=UnigramVocabulary.of(piece_log_probs))
    schema = "n_pre_tokens long, n_tokens long, log_probability double"
    return add_columns(documents_df, text_col, count_fn, schema)
