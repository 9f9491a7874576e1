"""Pack documents into fixed-length sequences that each match a target mixture of sources.

Each source is a queue of tokens, with documents ordered by hash and split into small packets. The
queues are scheduled with deficit round-robin (Shreedhar and Varghese, 1995). In each round, a
source's deficit grows by its share of one window, and it emits as many whole packets as the deficit
covers. The remainder carries over to the next window. The emitted packets form a single stream that
is split into sequences, so only the final sequence needs padding.

After `r` rounds, a queue has emitted `r * quantum div cost` packets and its deficit is the
remainder. This closed form lets the rounds be partitioned: each partition derives its exact initial
deficits without waiting for the previous one. A source of any size is spread over all partitions,
and the layout is independent of the input partitioning. The layout is computed from document
lengths, so token ids are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bolsamart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    is_run_start,
    row_sums,
)
from bolsamart.llm.encoding import BatchEncoder
from bolsamart.llm.frames import add_columns, iter_bounded_batches, repartition_by_keys
from bolsamart.llm.vocabularies import BYTE_BPE
from bolsamart.operators.joins import lookup
from bolsamart.operators.running import OrderedGroups, sum_of
from bolsamart.scratch import materialize
from bolsamart.workers import iter_with_memory_release

# Cost of one packet in deficit units. Deficits are integers to avoid floating-point drift.
_PACKET_COST = 2**40
# Larger batches contain more repeated words, which reduces tokenizer calls.
_ENCODING_BATCH_BYTES = 16 * 2**20
_PIECES_SCHEMA = "row long, pieces array<struct<start: long, position: long>>"


def _to_decimal(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("decimal(19, 0)")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _assign_queue_offsets(lengths_df: DataFrame) -> DataFrame:
    """Return the `begin` and `end` token offsets of each `row` within its `queue`.

    The cumulative sum is computed within hash buckets and then across bucket totals, so no single
    task has to process an entire queue.
    """
    num_partitions = int(
        lengths_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_hash = xxhash64("doc", "content")
    keys = ["queue", "stretch"]
    bucketed_df = lengths_df.withColumn(
        "stretch", shiftright(sort_hash, 62 - num_partitions.bit_length())
    )
    totals_df = bucketed_df.groupBy(*keys).agg(F.sum("tokens").alias("total"))
    running_total = F.sum("total").over(Window.partitionBy("queue").orderBy("stretch"))
    offsets_df = totals_df.select(*keys, (running_total - col("total")).alias("offset"))
    end = col("offset") + F.sum("tokens").over(
        Window.partitionBy(*keys).orderBy(sort_hash, "row")
    )
    with_end_df = bucketed_df.join(offsets_df, keys).withColumn("end", end)
    return with_end_df.select(
        "row", "queue", (col("end") - col("tokens")).alias("begin"), "end"
    )


def deficit_round_robin(
    backlog: np.ndarray, quanta: np.ndarray, deficits: np.ndarray, packet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drain queues holding `backlog` tokens and return each turn's queue index and token count."""
    backlog = backlog.copy()
    deficits = deficits.copy()
    turn_queues = []
    turn_sizes = []
    while backlog.any():
        packets, deficits = np.divmod(deficits + quanta, _PACKET_COST)
        sent = np.minimum(packets * packet_size, backlog)
        backlog -= sent
        turn_queues.append(np.flatnonzero(sent))
        turn_sizes.append(sent[turn_queues[-1]])
    return np.concatenate(turn_queues), np.concatenate(turn_sizes)


@dataclass(frozen=True)
class MixturePacker:
    """Packs documents into sequences, using every token exactly once.

    Each document is encoded as its token ids followed by `end_id`, so a null or empty text yields
    one token. Texts are never truncated. Duplicate rows and rows with a null id are packed too. A
    null source is treated as a source of its own. Other columns are ignored.

    Attributes:
        shares: Target proportion of tokens per source. Unlisted sources split the remaining share
            in proportion to their sizes; by default no source is listed, so all are exhausted
            together. Once a source is exhausted, the others fill the windows proportionally.
        packet: Number of tokens a source emits at a time. Controls how closely each window matches
            the target shares.
        partition_rounds: Number of rounds scheduled per partition. Each round produces about one
            window.
    """

    window: int = 2048
    shares: Mapping[str | None, float] | None = None
    packet: int = 16
    tokenizer: str = BYTE_BPE
    end_id: int = 1
    partition_rounds: int = 128
    id: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def __post_init__(self) -> None:
        if not 0 < self.packet <= self.window or self.partition_rounds < 1:
            raise ValueError("a packet must fit a window, and a partition hold a round")
        if any(share <= 0 for share in (self.shares or {}).values()):
            raise ValueError(
                "shares must be positive; filter out the sources that are not wanted"
            )

    def pieces(self, documents_df: DataFrame) -> DataFrame:
        """Return one row per piece, a contiguous span of a document within a sequence.

        Each row has the document's id, source and `doc_tokens`, plus the piece's `start`, `length`,
        `sequence_id`, `offset` and token `ids`, encoded as little-endian 32-bit integers.
        """
        encoder = BatchEncoder(self.tokenizer)
        dtype = np.min_scalar_type(max(encoder.size - 1, self.end_id))

        def encode(texts: pa.Array) -> tuple:
            ids, offsets = encoder.encode(texts)
            ids_with_eos = np.insert(
                ids.astype(dtype, copy=False), offsets[1:], self.end_id
            )
            offsets = offsets + np.arange(len(offsets))
            return np.diff(offsets), to_binary_array(ids_with_eos, offsets)

        df = documents_df.select(self.id, col(self.source).cast("string"), self.text)
        df = df.toDF("doc", "source", "text")
        df = add_columns(
            df, "text", encode, "tokens long, ids binary", _ENCODING_BATCH_BYTES
        )
        key_columns = {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
        encoded_df = materialize(df.drop("text").withColumns(key_columns))
        segments_df = repartition_by_keys(
            self._partitioned(encoded_df.drop("ids")), "partition"
        )
        layout_df = segments_df.groupBy("partition").applyInArrow(
            lambda table: self._lay_out(table), _PIECES_SCHEMA
        )
        layout_df = layout_df.groupBy("row").agg(
            flatten(collect_list("pieces")).alias("pieces")
        )
        joined_df = encoded_df.drop("content").join(
            layout_df.hint("shuffle_hash"), "row"
        )
        schema = (
            f"doc {dict(df.dtypes)['doc']}, source string, doc_tokens long, start long,"
            "length long, sequence_id long, offset long, ids binary"
        )
        pieces_df = joined_df.mapInArrow(
            lambda batches: iter_with_memory_release(self._cut(batches, dtype)), schema
        )
        return pieces_df.toDF(self.id, self.source, *pieces_df.columns[2:])

    def sequences(self, pieces_df: DataFrame, pad_id: int = 0) -> DataFrame:
        """Assemble pieces into sequences with `length`, `piece_offsets` and window-padded `ids`."""
        parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
        grouped_df = pieces_df.groupBy("sequence_id").agg(
            F.sum("length").alias("length"), parts
        )
        ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
        padded_ids = rpad(ids, lit(4 * self.window), lit(pad_id.to_bytes(4, "little")))
        offsets = col("parts.offset").alias("piece_offsets")
        return grouped_df.select(
            "sequence_id", "length", padded_ids.alias("ids"), offsets
        )

    def _quanta(self, lengths_df: DataFrame) -> DataFrame:
        """Return the `quantum` of each `queue`: the amount added to its deficit per round."""
        sizes_df = lengths_df.groupBy("queue", "source").agg(
            F.sum("tokens").alias("size")
        )
        share = lit(None).cast("double")
        for source, target in (self.shares or {}).items():
            share = when(col("source").eqNullSafe(source), target).otherwise(share)
        sizes_df = sizes_df.withColumn("share", share)
        unlisted_size_expr = F.sum(when(isnull("share"), col("size")))
        listed_share, unlisted_size = (
            x or 0 for x in sizes_df.agg(F.sum("share"), unlisted_size_expr).first()
        )
        if unlisted_size and listed_share >= 1:
            raise ValueError(
                "the shares leave nothing for the sources that they do not name"
            )
        share = coalesce(
            "share", (1 - listed_share) * col("size") / max(unlisted_size, 1)
        )
        round_credit = (
            _PACKET_COST
            * self.window
            / self.packet
            / (1 if unlisted_size else listed_share or 1)
        )
        return sizes_df.select("queue", ceil(share * round_credit).alias("quantum"))

    def _partitioned(self, lengths_df: DataFrame) -> DataFrame:
        """Split documents into one segment per partition, with queue offsets `low` to `high`."""
        lengths_df = lengths_df.withColumn(
            "queue", xxhash64("source", isnull("source"))
        )
        queued_df = lookup(
            _assign_queue_offsets(lengths_df), self._quanta(lengths_df), ["queue"]
        )
        credit = _to_decimal(col("quantum") * self.partition_rounds)

        def get_partition(packet: Column) -> Column:
            return _div(_to_decimal(packet + 1) * _PACKET_COST - 1, credit)

        def count_tokens_before(partition: Column) -> Column:
            return _div(_to_decimal(partition) * credit, _PACKET_COST) * self.packet

        first = _div(col("begin"), self.packet)
        last = _div(col("end") - 1, self.packet)
        # A partition emits at least this many packets, so the step skips none a document spans.
        step = greatest(_div(credit, _PACKET_COST), lit(1))
        packets = array_append(sequence(first, last, step), last)
        partition = col("partition")
        exploded_partitions = explode(array_distinct(transform(packets, get_partition)))
        segments_df = queued_df.withColumn("partition", exploded_partitions).select(
            *("row", "queue", "quantum", "begin", "partition"),
            greatest("begin", count_tokens_before(partition)).alias("low"),
            least("end", count_tokens_before(partition + 1)).alias("high"),
            (_to_decimal(partition) * credit % _PACKET_COST)
            .cast("long")
            .alias("deficit"),
        )
        segments_df = materialize(segments_df)
        size = F.sum(col("high") - col("low")).alias("size")
        sizes_df = segments_df.groupBy("partition").agg(size)
        ordered_sizes = OrderedGroups.of(
            sizes_df.withColumn("all", lit(0)), ["all"], ["partition"]
        )
        start_offset = (col("through") - col("size")).alias("before")
        offsets_df = ordered_sizes.so_far(through=sum_of("size")).rows.select(
            "partition", start_offset
        )
        return segments_df.join(offsets_df, "partition")

    def _lay_out(self, segments: pa.Table) -> pa.Table:
        """Schedule one partition's rounds and assign each piece its `position` in the stream."""
        segments = segments.sort_by([("queue", "ascending"), ("low", "ascending")])
        columns = {name: segments[name].to_numpy() for name in segments.column_names}
        # Offsets index this partition's concatenated queues; positions index the output stream.
        segment_offsets = lengths_to_offsets(columns["high"] - columns["low"])
        queue_starts = np.flatnonzero(is_run_start(columns["queue"]))
        backlog = row_sums(
            np.diff(segment_offsets), np.append(queue_starts, len(segments))
        )
        turn_queues, turn_sizes = deficit_round_robin(
            backlog,
            columns["quantum"][queue_starts],
            columns["deficit"][queue_starts],
            self.packet,
        )
        turn_positions = columns["before"][0] + lengths_to_offsets(turn_sizes)
        queue_order = np.argsort(turn_queues, kind="stable")
        turn_offsets = np.empty_like(turn_sizes)
        turn_offsets[queue_order] = lengths_to_offsets(turn_sizes[queue_order])[:-1]
        turn_shifts = turn_positions[:-1] - turn_offsets

        first_window = turn_positions[0] + -turn_positions[0] % self.window
        window_starts = np.arange(first_window, turn_positions[-1], self.window)
        window_offsets = (
            window_starts
            - turn_shifts[np.searchsorted(turn_positions, window_starts, "right") - 1]
        )
        splits = np.unique(
            np.concatenate([segment_offsets[:-1], turn_offsets, window_offsets])
        )
        segment_idx = np.searchsorted(segment_offsets, splits, "right") - 1
        shifts = turn_shifts[
            queue_order[np.searchsorted(turn_offsets[queue_order], splits, "right") - 1]
        ]
        starts = (
            splits
            + (columns["low"] - columns["begin"] - segment_offsets[:-1])[segment_idx]
        )
        pieces = pa.StructArray.from_arrays(
            [starts, splits + shifts], ["start", "position"]
        )
        list_offsets = pa.array(np.searchsorted(splits, segment_offsets), pa.int32())
        return pa.table(
            {
                "row": columns["row"],
                "pieces": pa.ListArray.from_arrays(list_offsets, pieces),
            }
        )

    def _cut(
        self, batches: Iterator[pa.RecordBatch], dtype: np.dtype
    ) -> Iterator[pa.RecordBatch]:
        """Split each document's token ids at its piece boundaries."""
        for batch in iter_bounded_batches(batches, "ids"):
            data, byte_offsets = get_bytes_and_offsets(batch["ids"])
            ids = data.view(dtype).astype("<u4")
            doc_idx = pc.list_parent_indices(batch["pieces"]).to_numpy()
            starts, positions = (
                field.to_numpy() for field in batch["pieces"].flatten().flatten()
            )
            sort_order = np.lexsort([starts, doc_idx])
            starts = starts[sort_order]
            positions = positions[sort_order]
            # Merge a queue's consecutive turns into one piece, except across sequence boundaries.
            is_split = (starts == 0) | (positions % self.window == 0)
            is_split |= is_run_start(positions - starts)
            doc_idx = doc_idx[is_split]
            starts = starts[is_split]
            positions = positions[is_split]
            splits = np.append(
                byte_offsets[doc_idx] // dtype.itemsize + starts, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(doc_idx),
                    "source": batch["source"].take(doc_idx),
                    "doc_tokens": batch["tokens"].take(doc_idx),
                    "start": starts,
                    "length": np.diff(splits),
                    "sequence_id": positions // self.window,
                    "offset": positions % self.window,
                    "ids": to_binary_array(ids, splits).cast(pa.binary()),
                }
            )
