"""Round-trip digests of formatted examples, used to verify that chat formatting is lossless."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from bolsamart.llm.chat import ChatTemplate

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_ROWS_PER_BATCH = 10_000


def _merge_conversation_parts(parts: Iterable[dict]) -> dict:
    """Merge a conversation's parts into one report row.

    Unless `is_whole` is true, the parts' digest columns hold text that has yet to be hashed.
    """
    counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
        name: sha256() for name in _DIGEST_COLUMNS
    }
    for part in parts:
        if part["is_whole"]:
            return part
        counts = {name: total + part[name] for name, total in counts.items()}
        for name, digest in digests.items():
            digest.update(part[name].encode())
    return (
        part | counts | {name: digest.hexdigest() for name, digest in digests.items()}
    )


def build_formatting_report(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests of each conversation's turns and unescaped loss text.

    A turn is hashed as its role and text, each followed by a newline. Unsplit examples are hashed
    before the shuffle. Longer conversations are hashed incrementally in part order.
    """
    loss_text = array_join(
        transform("loss_texts", lambda text: template.unescape(text)), ""
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    turns_digest, loss_digest = (
        when(col("is_whole"), sha2(text, 256)).otherwise(text).alias(name)
        for name, text in zip(_DIGEST_COLUMNS, (array_join(lines, ""), col("learned")))
    )
    parsed_columns = {
        "turns": template.read_turns(col("formatted")),
        "learned": loss_text,
    }
    parts = examples.withColumns(parsed_columns).select(
        *("conv_id", "part", "is_whole"),
        size("turns").cast("long").alias("n_turns"),
        turns_digest,
        length("learned").cast("long").alias("loss_chars"),
        loss_digest,
        length("formatted").cast("long").alias("formatted_chars"),
        size("input_ids").cast("long").alias("n_tokens"),
    )
    schema = parts.drop("part", "is_whole").schema
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = (
            _merge_conversation_parts(group)
            for _, group in groupby(rows, itemgetter("conv_id"))
        )
        while report_batch := list(islice(reports, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(report_batch, arrow_schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(merge_partition, schema)
