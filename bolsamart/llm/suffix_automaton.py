"""A generalized suffix automaton over words, stored as flat arrays for vectorized matching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from bolsamart.llm.arrays import (
    to_list_array,
    find_sorted,
    offsets_to_row_indices,
    concat_ranges,
    find_true_runs,
)
from bolsamart.llm.mapped import memory_map_arrays, write_arrays
from bolsamart.llm.words import Words

_ROOT_STATE = 0
# Spans with more words than this are split into lanes that are matched in parallel.
_LANE_WORDS = 1024


class _AutomatonBuilder:
    """Builds the automaton online (Blumer et al., 1985), restarting at the root for each item."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]

    def extend(self, last: int, word: int) -> int:
        """Append `word` to the item prefix at state `last` and return the resulting state."""
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state(self.lengths[last] + 1, _ROOT_STATE, {})
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the target state for `word`, cloning it if longer sequences also reach it."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], {**self.moves[target]}
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1


def write_automaton(
    path: str, items: Words, item_ids: pa.Array, window_sizes: np.ndarray
) -> None:
    """Build the automaton for `items` and write it to `path`.

    `window_sizes` gives each item's minimum match length in words.
    """
    vocabulary, word_ids = np.unique(items.hashes(), return_inverse=True)
    builder, outputs = _AutomatonBuilder(), set()
    sequences = [word_ids[start:end].tolist() for start, end in pairwise(items.bounds)]
    for sequence in sequences:
        state = _ROOT_STATE
        for word in sequence:
            state = builder.extend(state, word)
    links, lengths = builder.links, builder.lengths
    for item_idx, (sequence, window_size) in enumerate(
        zip(sequences, window_sizes.tolist())
    ):
        state = _ROOT_STATE
        for prefix_length, word in enumerate(sequence, 1):
            state = builder.moves[state][word]
            while lengths[links[state]] >= window_size:
                state = links[state]
            if prefix_length >= window_size:
                outputs.add((state, window_size, item_idx))
    output_states, min_lengths, item_indices = (
        np.array(sorted(outputs), np.int64).reshape(-1, 3).T
    )
    output_offsets = np.searchsorted(output_states, np.arange(len(links) + 1))
    output_links = np.where(
        np.diff(output_offsets) > 0, np.arange(len(links)), _ROOT_STATE
    ).tolist()
    for state in np.argsort(lengths)[1:].tolist():
        output_links[state] = output_links[state] or output_links[links[state]]
    transitions = [
        (state * len(vocabulary) + word, target)
        for state, targets in enumerate(builder.moves)
        for word, target in sorted(targets.items())
    ]
    edges, targets = np.array(transitions, np.int64).reshape(-1, 2).T
    write_arrays(f"{path}/words.arrow", {"hash": vocabulary})
    write_arrays(f"{path}/moves.arrow", {"edge": edges, "target": targets})
    states = {"link": links, "length": lengths, "nearest_marked": output_links}
    states["windows"] = to_list_array(min_lengths, output_offsets)
    states["items"] = to_list_array(item_ids.take(item_indices), output_offsets)
    write_arrays(f"{path}/states.arrow", states)


@dataclass(frozen=True)
class SuffixAutomaton:
    """Matches any contiguous word sequence that occurs in an indexed item.

    Attributes:
        vocabulary: Sorted hashes of the items' words. A word's id is its index in this array.
        edges: Sorted transition keys, `state * len(vocabulary) + word`, aligned with `targets`.
        links: Per state, the suffix link: the state of its longest suffix with more occurrences.
        lengths: Per state, the length in words of the longest sequence that reaches it.
        nearest_marked: Per state, the first state on its suffix link path that has `windows`, or
            the root if there is none.
        windows: Per state, the minimum match length for each of its `items`.
    """

    vocabulary: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    nearest_marked: np.ndarray
    windows: pa.ListArray
    items: pa.ListArray

    @classmethod
    def mapped(cls, path: str) -> SuffixAutomaton:
        """Memory-map the automaton stored at `path` without copying it."""
        files = (
            memory_map_arrays(f"{path}/{name}.arrow")
            for name in ("words", "moves", "states")
        )
        *numeric_columns, windows, items = (
            column for file in files for column in file.columns
        )
        return cls(*(column.to_numpy() for column in numeric_columns), windows, items)

    def stream(
        self, texts: Words, distinct_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state after each word and the length of the longest match ending there."""
        word_ids = find_sorted(self.vocabulary, distinct_hashes)[texts.codes]
        word_states = np.zeros(len(word_ids), np.int64)
        match_lengths = np.zeros(len(word_ids), np.int64)
        pos, output_start, end = self._lanes(word_ids >= 0, texts.bounds)
        state, length = np.zeros_like(pos), np.zeros_like(pos)
        while len(pos):
            edge = find_sorted(self.edges, state * len(self.vocabulary) + word_ids[pos])
            has_edge = edge >= 0
            state = np.where(has_edge, self.targets[edge], self.links[state])
            length = np.where(has_edge, length + 1, self.lengths[state])
            is_output = has_edge & (pos >= output_start)
            word_states[pos[is_output]], match_lengths[pos[is_output]] = (
                state[is_output],
                length[is_output],
            )
            pos = pos + has_edge
            active_lanes = np.flatnonzero(pos < end)
            pos, output_start, end, state, length = (
                x[active_lanes] for x in (pos, output_start, end, state, length)
            )
        return word_states, match_lengths

    def _lanes(
        self, is_known: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split texts into independent lanes and return each one's scan start, output start and end.

        A match never crosses an unknown word or a text boundary, and never exceeds the longest item.
        """
        starts, ends = find_true_runs(is_known)
        splits = text_offsets[(text_offsets > 0) & (text_offsets < len(is_known))]
        splits = splits[is_known[splits] & is_known[splits - 1]]
        starts, ends = (
            np.sort(np.concatenate([x, np.unique(splits)])) for x in (starts, ends)
        )
        overlap = int(self.lengths.max())
        step = max(_LANE_WORDS, overlap)
        lane_counts = -((starts - ends) // step)
        starts, ends = np.repeat(starts, lane_counts), np.repeat(ends, lane_counts)
        output_starts = starts + step * concat_ranges(0, lane_counts)
        return (
            np.maximum(output_starts - overlap, starts),
            output_starts,
            np.minimum(output_starts + step, ends),
        )

    def occurrences(
        self,
        word_states: np.ndarray,
        match_lengths: np.ndarray,
        text_offsets: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Table]]:
        """Yield the starts and ends of matched windows, with a table of (`text`, `item`) pairs."""
        state = self.nearest_marked[word_states]
        pos = np.arange(len(state))
        while (is_marked := state != _ROOT_STATE).any():
            pos, state = pos[is_marked], state[is_marked]
            text_idx = np.searchsorted(text_offsets, pos, "right") - 1
            # Many items can share a window, so deduplicate each text's visits before expanding them.
            visits = np.stack(
                [text_idx, state, np.minimum(match_lengths[pos], self.lengths[state])],
                axis=1,
            )
            visits, inverse_idx = np.unique(visits, axis=0, return_inverse=True)
            windows = self.windows.take(visits[:, 1])
            visit_idx = offsets_to_row_indices(windows.offsets.to_numpy())
            min_lengths = windows.flatten().to_numpy()
            is_match = min_lengths <= visits[visit_idx, 2]
            longest = np.maximum.reduceat(
                min_lengths * is_match, windows.offsets.to_numpy()[:-1]
            )
            items = self.items.take(visits[:, 1]).flatten().filter(is_match)
            matches = pa.table({"text": visits[visit_idx[is_match], 0], "item": items})
            yield pos + 1 - longest[inverse_idx], pos + 1, matches
            state = self.nearest_marked[self.links[state]]
