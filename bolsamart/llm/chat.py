"""Format conversations as training examples, with loss masks aligned by character offsets.

Encoding turns separately can produce different tokens from those the model will see, so each
conversation is rendered in full in Spark and encoded once with offsets. Both the loss spans and the
token spans are sorted, so two binary searches per turn locate its tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bolsamart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_true_runs,
)
from bolsamart.llm.encoding import BatchEncoder
from bolsamart.llm.frames import iter_bounded_batches, to_python_strings
from bolsamart.llm.vocabularies import BYTE_BPE
from bolsamart.operators.running import OrderedGroups, sum_of

_ENCODED_SCHEMA = (
    "input_ids array<int>, loss_mask array<boolean>, loss_texts array<string>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, role, `text_start`, text and `turn_end`.

    Roles and texts are escaped to prevent control string injection: a backslash is inserted after
    the first character of any marker or `reserved` string, and existing backslashes are doubled.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        control_tokens = [*self.markers, *self.reserved]
        if len({*self.markers}) < 3 or any(
            len(token) < 2 or "\\" in token for token in control_tokens
        ):
            raise ValueError(
                "control strings must differ, and have two characters but no backslash"
            )
        if any(
            marker[0] in other[1:] for marker in self.markers for other in self.markers
        ):
            raise ValueError(
                "the character that opens a marker must not occur inside of one"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The control strings emitted by the template."""
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in the text. Reversible with `unescape`."""
        control_tokens = [*self.markers, *self.reserved]
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a rendered conversation into the `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            parts = split(turn, "|".join(map(re.escape, self.markers[1:])))
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        turns = split(formatted, re.escape(self.turn_start))
        return transform(F.filter(turns, lambda _, index: index > 0), parse_turn)


def loss_mask(
    token_spans: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the sorted `token_spans` that overlap any turn's character span."""
    start_indices = np.searchsorted(token_spans[:, 1], starts, "right")
    end_indices = np.searchsorted(token_spans[:, 0], ends, "left")
    mask = np.zeros(len(token_spans), bool)
    mask[
        concat_ranges(
            start_indices, np.where(starts < ends, end_indices - start_indices, 0)
        )
    ] = True
    return mask


def _encode_batch(
    encoder: BatchEncoder, texts: list[str], sizes: pa.ListArray
) -> list[pa.ListArray]:
    """Return token IDs, loss masks and loss texts. Spans index into the concatenated batch text."""
    turn_lengths, header_lengths, loss_lengths = (
        field.to_numpy() for field in sizes.flatten().flatten()
    )
    turn_offsets = lengths_to_offsets(sizes.value_lengths().to_numpy())
    char_offsets = lengths_to_offsets(turn_lengths)
    # Spark may count invalid UTF-8 differently. Realign so later conversations are not shifted.
    offset_corrections = (
        lengths_to_offsets(np.array([*map(len, texts)])) - char_offsets[turn_offsets]
    )
    loss_starts = (
        char_offsets[:-1]
        + offset_corrections[offsets_to_row_indices(turn_offsets)]
        + header_lengths
    )
    token_ids, token_offsets, token_spans = encoder.encode_with_offsets(texts)
    mask = loss_mask(token_spans, loss_starts, loss_starts + loss_lengths)
    batch_text, (run_starts, run_ends) = "".join(texts), find_true_runs(mask)
    loss_segments = [
        batch_text[start:end]
        for start, end in zip(token_spans[run_starts, 0], token_spans[run_ends - 1, 1])
    ]
    loss_texts = to_list_array(
        pa.array(loss_segments, pa.string()), np.searchsorted(run_starts, token_offsets)
    )
    return [
        to_list_array(token_ids, token_offsets),
        to_list_array(mask, token_offsets),
        loss_texts,
    ]


def _render_turns(
    turns: DataFrame,
    template: ChatTemplate,
    loss_roles: Sequence[str],
    learn_turn_end: bool,
    part_chars: int,
) -> DataFrame:
    """Render each part's `formatted` text, with per-turn `sizes` (total, header and loss span)."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    sort_columns = ["is_unnumbered", "turn", "role", "text"]
    normalized_turns = turns.select("conv_id", isnull("turn"), "turn", role, text).toDF(
        "conv_id", *sort_columns
    )
    turn_length = length("role") + length("text") + len("".join(template.markers))
    chunked_turns = (
        OrderedGroups.of(normalized_turns, ["conv_id"], sort_columns)
        .so_far(through=sum_of(turn_length))
        .overall(total=sum_of(turn_length))
        .with_columns(
            part=floor((col("through") - turn_length) / part_chars),
            is_whole=col("total") <= part_chars,
        )
    )
    start, separator, end = map(lit, template.markers)
    header = concat(start, template.escape(col("role")), separator)
    rendered_turn = concat("head", template.escape(col("text")), end)
    excluded_length = length("head") + (0 if learn_turn_end else len(template.turn_end))
    loss_length = when(
        col("role").isin(*loss_roles), length("written") - excluded_length
    )
    sizes = struct(length("written"), length("head"), loss_length.otherwise(0)).alias(
        "sizes"
    )
    return (
        chunked_turns.rows.withColumn("head", header)
        .withColumn("written", rendered_turn)
        .groupBy("conv_id", "part", "is_whole")
        .agg(
            sort_array(collect_list(struct("through", "written", sizes))).alias("turns")
        )
        .withColumns(
            {"formatted": array_join("turns.written", ""), "sizes": col("turns.sizes")}
        )
        .drop("turns")
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    tokenizer: str = BYTE_BPE,
    loss_roles: Sequence[str] = ("assistant",),
    learn_turn_end: bool = False,
    part_chars: int = 2**20,
) -> DataFrame:
    """Build one training example per conversation from `conv_id`, `turn`, `role` and `text` rows.

    Each example has the `formatted` text, its `input_ids`, a `loss_mask` selecting the text of the
    `loss_roles`, and the still-escaped `loss_texts` covered by the selected tokens. Template
    markers are encoded as special tokens.

    Turns are sorted by `turn` (nulls last), then by role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form a single conversation.
    Other columns are ignored.

    Nothing is truncated. A conversation longer than `part_chars` has `is_whole` set to false and is
    split at turn boundaries into examples ordered by `part`, so no task has to hold or encode all
    of it. Tokens never cross a marker, so concatenating the parts gives exactly the unsplit example.
    """
    rendered = _render_turns(turns, template, loss_roles, learn_turn_end, part_chars)
    encoder = BatchEncoder(tokenizer, template.markers)
    encoded_schema = StructType.fromDDL(_ENCODED_SCHEMA)
    encoded_fields = to_arrow_schema(encoded_schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "formatted"):
            columns = _encode_batch(
                encoder, to_python_strings(batch["formatted"]), batch["sizes"]
            )
            batch = batch.drop_columns("sizes")
            for field, values in zip(encoded_fields, columns):
                batch = batch.append_column(field, values.cast(field.type))
            yield batch

    return rendered.mapInArrow(
        encode_partition, StructType([*rendered.drop("sizes").schema, *encoded_schema])
    )
