"""Detect near-duplicate vectors using sorted random projections (Charikar, 2002).

Each pass keys every vector by its SimHash, the concatenated signs of its random projections.
Similar vectors tend to sort close together, so each is compared with a bounded window of preceding
rows. The duplicate groups are the connected components of the verified pairs from all passes.

Only a compact sketch of each vector is sorted. The full vector is fetched for exact cosine
similarity only if its window has a similar sketch that the initial passes have not connected to it.

A group of near duplicates can be larger than any window, so the edges within each group are then
counted exactly, tile by tile, without materializing the edge list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from bolsamart.llm.arrays import to_binary_array, to_list_array, get_bytes_and_offsets
from bolsamart.llm.frames import repartition_by_keys
from bolsamart.operators.components import find_component_roots
from bolsamart.operators.joins import lookup, with_group_totals
from bolsamart.operators.numbering import with_dense_ids
from bolsamart.scratch import materialize, short_lived_copies

_KEY_BITS = 64
_SKETCH_WORDS = 4
# False negative rate of the sketch filter for a pair exactly at the similarity threshold.
_SKETCH_MISS_RATE = 1e-6
_INITIAL_PASSES = 2
# Real vectors are skewed towards part of the key space, so neighbours must share a few more bits.
_CROWDING_BITS = 2
_CHUNK_ROWS = 256
# Safety margin so rounding errors cannot decide which vectors are guaranteed to match.
_COSINE_MARGIN = 1e-9


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows of each vector dimension, in input order, with their vectors as a matrix."""
    dimensions = pc.list_value_length(rows["vector"])
    for dimension in pc.unique(dimensions).to_pylist():
        group = rows.filter(pc.equal(dimensions, dimension))
        yield group, pc.list_flatten(group["vector"]).to_numpy().astype(float).reshape(
            -1, dimension
        )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _compute_simhashes(matrix: np.ndarray, seed: list[int]) -> np.ndarray:
    """Pack the signs of 64 random projections of each row into one integer."""
    planes = np.random.default_rng(seed).normal(size=(matrix.shape[1], _KEY_BITS))
    return np.packbits(matrix @ planes > 0).view(">i8").astype(np.int64)


def _build_spanning_edges(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find and pair each non-root node with the smallest node in its component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return non_roots, roots[non_roots]


def _dot(left_col: str, right_col: str) -> Column:
    products = zip_with(
        left_col, right_col, lambda a, b: a.cast("double") * b.cast("double")
    )
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


@dataclass(frozen=True)
class SortedProjections:
    """Match vectors whose double-precision cosine similarity is at least `threshold`.

    There are no false positives. The number of passes is chosen to find a pair exactly at the
    threshold with probability `recall`, unless many near duplicates sort between the two. More
    similar pairs have higher recall, and identical vectors are always found.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match, nor do
    vectors of different dimensions. Rows with a null id are dropped. Rows with the same id are
    deduplicated, keeping the maximum vector. Other columns are ignored.
    """

    threshold: float = 0.95
    window: int = 64
    recall: float = 0.999
    block_rows: int = 2048
    seed: int = 0
    id: str = "vec_id"
    vector: str = "embedding"

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if not 0 < self.window <= self.block_rows:
            raise ValueError("the window must be positive, and fit a block")

    def pass_count(self, num_vectors: int) -> int:
        """Return the number of passes needed to reach `recall`.

        A pair is compared if its keys share a prefix long enough to exclude most other vectors.
        """
        prefix_bits = math.log2(max(num_vectors / self.window, 1)) + _CROWDING_BITS
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** prefix_bits
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))

    @property
    def sketch_distance(self) -> int:
        """The maximum Hamming distance between candidate sketches, as a binomial quantile."""
        bits = _SKETCH_WORDS * _KEY_BITS
        flip_prob = math.acos(self.threshold) / math.pi
        pmf = (
            math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
            for n in range(bits)
        )
        return sum(cdf < 1 - _SKETCH_MISS_RATE for cdf in accumulate(pmf))

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Assign each vector to a near-duplicate group.

        Return its id, its match count (`n_links`), the smallest id in its connected component
        (`component_id`), and whether it has that id (`kept`).
        """
        df = embeddings.select(self.id, self.vector).toDF("member", "vector")
        df = (
            df.dropna(subset="member")
            .groupBy("member")
            .agg(F.max("vector").alias("vector"))
        )
        squared_norm = _dot("vector", "vector")
        is_valid = (squared_norm > 0) & (squared_norm < math.inf)
        digest = when(is_valid, unhex(sha2(col("vector").cast("string"), 256)))
        df = materialize(df.withColumn("digest", digest))
        nodes = df.where("digest IS NOT NULL").groupBy("digest", "vector")
        nodes = materialize(
            nodes.agg(F.min("member").alias("node"), count("*").alias("copies"))
        )
        roots = self._roots(nodes)
        node_results = nodes.drop("vector").join(roots, "node", "left")
        node_results = node_results.join(
            self._neighbour_counts(nodes, roots), "node", "left"
        )
        component_id = coalesce("root", "node", "member")
        # Give invalid vectors unique join keys to avoid skewing all null digests into one task.
        keyed_df = df.withColumn(
            "digest", coalesce("digest", col("member").cast("string").cast("binary"))
        )
        return lookup(keyed_df.drop("vector"), node_results, ["digest"]).select(
            col("member").alias(self.id),
            (coalesce("neighbours", "copies", lit(1)) - 1).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("member")).alias("kept"),
        )

    def _roots(self, nodes: DataFrame) -> DataFrame:
        """Find component roots. Later passes skip pairs already connected by the initial ones."""
        passes = range(self.pass_count(nodes.count()))
        vectors = nodes.select("node", "vector")
        roots = nodes.select("node", col("node").alias("root")).limit(0)
        for pass_group in filter(
            None, (passes[:_INITIAL_PASSES], passes[_INITIAL_PASSES:])
        ):
            with short_lived_copies(nodes.sparkSession) as materialize_temp:
                hashed_df = materialize_temp(
                    self._hashed(vectors, pass_group).join(roots, "node", "left")
                )
                edges = self._window_pairs(
                    self._candidates(hashed_df).join(vectors, "node")
                )
                roots = find_component_roots(edges.union(roots), "one", "other")
        return roots

    def _hashed(self, vectors: DataFrame, passes: range) -> DataFrame:
        """Compute each node's `sketch` and per-pass sort `keys` from independent hyperplanes."""

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group, matrix in (
                part for batch in batches for part in _group_by_dimension(batch)
            ):
                keys, sketches = (
                    np.column_stack(
                        [
                            _compute_simhashes(matrix, [self.seed, i, stream_id])
                            for i in indices
                        ]
                    )
                    for stream_id, indices in enumerate((passes, range(_SKETCH_WORDS)))
                )
                row_offsets = np.arange(len(matrix) + 1)
                yield pa.record_batch(
                    {
                        "node": group["node"],
                        "dimension": np.full(*matrix.shape),
                        "sketch": to_binary_array(
                            sketches, row_offsets * _SKETCH_WORDS
                        ).cast(pa.binary()),
                        "keys": to_list_array(keys.ravel(), row_offsets * len(passes)),
                    }
                )

        hash_schema = "dimension long, sketch binary, keys array<long>"
        return vectors.mapInArrow(
            hash_batches, f"node {dict(vectors.dtypes)['node']}, {hash_schema}"
        )

    def _may_link(self, sketches: np.ndarray, components: np.ndarray) -> np.ndarray:
        """Flag rows whose window contains a similar sketch from another component.

        Rows near either end are always flagged, since their windows extend into other batches.
        """
        words = np.ascontiguousarray(sketches.T)
        max_distance = self.sketch_distance
        is_candidate = np.ones(len(sketches), bool)
        is_candidate[self.window : -self.window] = False
        for lag in range(1, self.window + 1):
            distances = np.bitwise_count(words[:, lag:] ^ words[:, :-lag]).sum(
                0, np.uint16
            )
            is_candidate_pair = (distances <= max_distance) & (
                components[lag:] != components[:-lag]
            )
            is_candidate[lag:] |= is_candidate_pair
            is_candidate[:-lag] |= is_candidate_pair
        return is_candidate

    def _candidates(self, hashed_df: DataFrame) -> DataFrame:
        """Sort each pass and return the candidate nodes, with their sort positions as `id`."""
        keyed_df = hashed_df.select("*", posexplode("keys").alias("pass", "key")).drop(
            "keys"
        )
        ranked_df = with_dense_ids(keyed_df, ["pass", "dimension", "key", "node"])

        def filter_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sketches = (
                    get_bytes_and_offsets(batch["sketch"])[0]
                    .view(np.uint64)
                    .reshape(-1, _SKETCH_WORDS)
                )
                components = pc.coalesce(
                    batch["root"], batch["node"]
                ).dictionary_encode()
                is_candidate = self._may_link(sketches, components.indices.to_numpy())
                yield batch.select(["id", "node"]).filter(is_candidate)

        sketches_df = ranked_df.select("id", "node", "root", "sketch")
        return sketches_df.mapInArrow(
            filter_candidates, ranked_df.select("id", "node").schema
        )

    def _links_in_window(self, matrix: np.ndarray) -> np.ndarray:
        """Return the endpoints of all edges between rows at most `window` positions apart."""
        edges = []
        for start in range(0, len(matrix), _CHUNK_ROWS):
            end = start + _CHUNK_ROWS
            window_start = max(start - self.window, 0)
            is_match = (
                _cosine_similarities(matrix[start:end], matrix[window_start:end])
                >= self.threshold
            )
            in_window = np.triu(
                np.tril(is_match, start - window_start - 1),
                start - window_start - self.window,
            )
            edges.append(np.argwhere(in_window) + [start, window_start])
        return np.concatenate(edges).T

    def _window_pairs(self, ranked_df: DataFrame) -> DataFrame:
        """Return spanning edges with the same components as the in-window matches of all passes."""
        # Overlap consecutive blocks by one window so no pair is lost at a task boundary.
        first_block, last_block = (
            floor((col("id") + offset) / self.block_rows) for offset in (0, self.window)
        )
        blocks = ranked_df.withColumn(
            "block", explode(sequence(first_block, last_block))
        )

        def find_block_edges(block: pa.Table) -> pa.Table:
            edges = []
            for group, matrix in _group_by_dimension(block.sort_by("id")):
                endpoints = _build_spanning_edges(
                    *self._links_in_window(matrix), len(matrix)
                )
                edges.append(
                    pa.table(
                        [group["node"].take(indices) for indices in endpoints],
                        ["one", "other"],
                    )
                )
            return pa.concat_tables(edges)

        schema = "one {0}, other {0}".format(dict(ranked_df.dtypes)["node"])
        return (
            repartition_by_keys(blocks, "block")
            .groupBy("block")
            .applyInArrow(find_block_edges, schema)
        )

    def _neighbour_counts(self, nodes: DataFrame, roots: DataFrame) -> DataFrame:
        """Count the matching vectors in each connected node's group, including the node itself.

        Core nodes lie within half the threshold angle of the group centroid, so they all match each
        other. They need no pairwise comparison, so a tight cluster of any size takes linear time.
        """
        root_nodes = roots.select(col("root").alias("node"), "root").distinct()
        members = nodes.drop("digest").join(roots.union(root_nodes), "node")
        members = materialize(
            members.withColumn("norm", sqrt(_dot("vector", "vector")))
        )
        coordinates = members.select(
            "root", "norm", posexplode("vector").alias("axis", "value")
        )
        axis_sums = coordinates.groupBy("root", "axis").agg(
            F.sum(col("value") / col("norm")).alias("sum")
        )
        centroid = sort_array(collect_list(struct("axis", "sum")))["sum"].alias(
            "centre"
        )
        with_centroid_df = lookup(
            members, axis_sums.groupBy("root").agg(centroid), ["root"]
        )
        core_threshold = math.cos(math.acos(self.threshold) / 2) + _COSINE_MARGIN
        norm_product = col("norm") * sqrt(_dot("centre", "centre"))
        in_core = _dot("vector", "centre") > core_threshold * norm_product
        members = materialize(
            with_centroid_df.withColumn("in_core", in_core).drop("centre", "norm")
        )
        members = with_group_totals(
            members,
            ["root"],
            rim_blocks=ceil(count_if(~col("in_core")) / self.block_rows),
            core_blocks=ceil(count_if("in_core") / self.block_rows),
            core_copies=F.sum(when(col("in_core"), col("copies"))),
        )
        counts = members.where("in_core").select(
            "node", col("core_copies").alias("neighbours")
        )
        counts = counts.union(self._counts_with_rim(members.where("rim_blocks > 0")))
        return counts.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))

    def _counts_with_rim(self, members: DataFrame) -> DataFrame:
        """Return partial neighbour counts from each block pair involving a rim (non-core) block."""
        in_core = col("in_core")
        rim_blocks = col("rim_blocks")
        core_blocks = col("core_blocks")
        salt = xxhash64("node")
        block = when(in_core, rim_blocks + pmod(salt, core_blocks)).otherwise(
            pmod(salt, rim_blocks)
        )
        partners = sequence(
            lit(0).cast("long"),
            when(in_core, rim_blocks).otherwise(rim_blocks + core_blocks) - 1,
        )
        tiles = members.select(
            "root",
            "node",
            "vector",
            "copies",
            block.alias("block"),
            explode(partners).alias("partner"),
        )
        tiles = tiles.withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )

        def count_tile_neighbours(tile: pa.Table) -> pa.Table:
            ((_, matrix),) = _group_by_dimension(tile)
            block, partner, copies = (
                tile[name].to_numpy() for name in ("block", "partner", "copies")
            )
            neighbours = np.zeros(len(tile), np.int64)
            for block_id in {block[0], partner[0]}:
                row_indices = np.flatnonzero(block == block_id)
                partner_mask = partner == block_id
                for chunk in np.split(
                    row_indices, range(_CHUNK_ROWS, len(row_indices), _CHUNK_ROWS)
                ):
                    is_match = (
                        _cosine_similarities(matrix[chunk], matrix[partner_mask])
                        >= self.threshold
                    )
                    neighbours[chunk] = is_match @ copies[partner_mask]
            return pa.table({"node": tile["node"], "neighbours": neighbours})

        schema = f"node {dict(members.dtypes)['node']}, neighbours long"
        tile_key = ("root", "low", "high")
        return (
            repartition_by_keys(tiles, *tile_key)
            .groupBy(*tile_key)
            .applyInArrow(count_tile_neighbours, schema)
        )
