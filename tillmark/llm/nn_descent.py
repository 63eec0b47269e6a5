"""Approximate nearest-neighbour graph construction using NN-descent.

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Starting from random edges, each pass
groups every node with its neighbours and reverse neighbours, compares them pairwise, and keeps each node's top-scoring
edges. Similarity is measured by inner product.
See Dong, Charikar and Li (2011), "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures".

Vectors are partitioned into shards of bounded size and edges never cross shards, which bounds the memory a search task
needs. Vectors from the same region are co-located in the same shards so that a query can prune the rest.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.arrays import (
    as_matrix,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
)
from tillmark.llm.regions import Regions, fit_centres, with_region
from tillmark.llm.saving import ScratchTable, store
from tillmark.llm.tasks import Batches, map_groups
from tillmark.operators.ranking import number_rows

# Each edge is packed into one integer, with the score in the high bits and the neighbour's position within the shard
# in the low bits, so edges sort by score.
_POSITION_MASK = (1 << 32) - 1
_BLOCKS_PER_SHARD = 8
_NODES_PER_PASS = 128
_PAIRS_PER_PASS = 8_192
_CONVERGENCE_THRESHOLD = 0.02


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index over all valid vectors.

    Attributes:
        vectors: DataFrame of ``vec_id`` and ``vector``.
        nodes: One row per distinct vector, with its ``region``, ``shard``, ``position``, smallest ``vec_id``,
            ``vector`` and ``neighbours`` (the positions of both forward and reverse neighbours).
        regions: Metadata for routing queries to shards, or None if all vectors are in one region.
    """

    vectors: DataFrame
    nodes: DataFrame
    shards: int
    dimension: int
    regions: Regions | None


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector``, dropping rows with a null id or a null, zero or non-finite vector.

    Rows with the same id are deduplicated by keeping the lexicographically greatest vector.
    """
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_valid)
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def build_graph(
    embeddings: DataFrame,
    *,
    degree: int = 32,
    max_passes: int = 8,
    shard_size: int = 32_768,
    max_regions: int = 4_096,
    sample_per_region: int = 16,
    seed: int = 0,
) -> NeighbourGraph:
    """Build a neighbour graph over the valid vectors in ``embeddings`` that have the most common dimension.

    Vectors are filtered by ``select_valid_vectors``, and identical vectors share a node. Iteration stops once a pass
    updates less than 2% of the edges. There is one region per shard, up to ``max_regions``. Centroids are fitted on
    ``sample_per_region`` vectors per region, and every vector is then assigned to its region.
    """
    valid_df = store(select_valid_vectors(embeddings), "vectors").frame
    dimension = (
        valid_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    )
    vectors = valid_df.filter(F.size("vector") == dimension)
    distinct_vectors = store(
        vectors.groupBy("vector").agg(F.min("vec_id").alias("vec_id")),
        "distinct-vectors",
    )
    num_shards = max(1, math.ceil(distinct_vectors.rows / shard_size))
    layout = _ShardLayout(
        distinct_vectors.rows,
        max(1, math.ceil(distinct_vectors.rows / num_shards)),
        degree,
    )
    nodes, regions = _assign_node_ids_by_region(
        distinct_vectors, layout, min(num_shards, max_regions), sample_per_region, seed
    )

    random_edges = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(i), "node"), layout.shard_nodes)
        for i in range(degree)
    )
    initial_graph = nodes.select(
        "node",
        F.col("vector").cast("array<float>"),
        F.array_distinct(F.array(*random_edges)).alias("links"),
    )
    graph = store(initial_graph, "graph")
    for iteration in range(max_passes):
        refined_graph = _refine_graph(graph.frame, layout, iteration)
        previous_graph = graph
        graph = store(refined_graph, "graph", renewed=F.sum("renewed"))
        previous_graph.discard()
        if (
            graph.stats["renewed"] or 0
        ) <= _CONVERGENCE_THRESHOLD * degree * graph.rows:
            break

    with_neighbours = nodes.join(
        _build_neighbourhoods(graph.frame, layout, F.desc("back")), "node"
    )
    sharded_nodes = with_neighbours.select(
        "region",
        layout.shard.alias("shard"),
        layout.position.alias("position"),
        "vec_id",
        "vector",
        "neighbours",
    )
    stored_nodes = store(sharded_nodes, "neighbour-graph").frame
    graph.discard()
    return NeighbourGraph(vectors, stored_nodes, num_shards, dimension, regions)


def to_clipped_float32(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float32, clipping values so that inner products cannot overflow."""
    return np.clip(vectors, -1e15, 1e15).astype(np.float32, copy=False)


def padded(lists: pa.Array, fill_value: int) -> np.ndarray:
    """Convert an integer list array to a matrix, right-padding shorter lists with ``fill_value``."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), lengths.max()), fill_value, np.int32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class _ShardLayout:
    """Maps zero-based node ids to shards of ``per_shard`` consecutive nodes. Expressions read the ``node`` column."""

    nodes: int
    per_shard: int
    degree: int

    @property
    def blocks(self) -> int:
        return math.ceil(self.nodes / self.per_shard) * _BLOCKS_PER_SHARD

    @property
    def shard(self) -> Column:
        return F.expr(f"node div {self.per_shard}")

    @property
    def block(self) -> Column:
        return F.expr(f"node * {_BLOCKS_PER_SHARD} div {self.per_shard}")

    @property
    def position(self) -> Column:
        return F.col("node") % self.per_shard

    @property
    def shard_nodes(self) -> Column:
        return F.least(F.lit(self.per_shard), self.nodes - self.node_at(F.lit(0)))

    def node_at(self, position: Column) -> Column:
        return self.shard * self.per_shard + position


def _assign_node_ids_by_region(
    distinct_vectors: ScratchTable,
    layout: _ShardLayout,
    num_regions: int,
    sample_per_region: int,
    seed: int,
) -> tuple[DataFrame, Regions | None]:
    """Add ``region`` and a sequential ``node`` id, ordered by region and randomly within each region.

    Discards the ``distinct_vectors`` scratch table.
    """

    def assign_node_ids(table: ScratchTable, df: DataFrame) -> DataFrame:
        nodes = number_rows(
            df, ["region", F.xxhash64(F.lit(seed), "vec_id"), "vec_id"], "node", start=0
        )
        table.discard()
        return nodes

    if num_regions == 1:
        return (
            assign_node_ids(
                distinct_vectors, distinct_vectors.frame.withColumn("region", F.lit(0))
            ),
            None,
        )
    centroids = fit_centres(
        distinct_vectors, num_regions, num_regions * sample_per_region, seed
    )
    # Materialize before sorting: a retry on a different CPU could round a near tie differently and change the region.
    assigned = store(with_region(distinct_vectors.frame, centroids), "located-vectors")
    distinct_vectors.discard()
    region_counts = dict(assigned.frame.groupBy("region").count().collect())
    sizes = np.array(
        [region_counts.get(region, 0) for region in range(len(centroids.value))]
    )
    return assign_node_ids(assigned, assigned.frame), Regions(
        centroids, sizes, layout.per_shard
    )


def _build_neighbourhoods(
    graph: DataFrame, layout: _ShardLayout, order_by: Column
) -> DataFrame:
    """Return, per ``node``, the positions of the node itself, its neighbours and its top reverse neighbours.

    Reverse neighbours are ranked by ``order_by``, a sort expression over the reverse edge column ``back``. Each task
    applies the per-node limit before the shuffle, so hub nodes do not cause skew.
    """
    edge = F.col("link")
    target = F.col("link").bitwiseAND(_POSITION_MASK)
    reverse_edges = graph.select("node", F.explode("links").alias("link")).select(
        layout.node_at(target).alias("target"),
        (edge - target + layout.position).alias("back"),
    )
    rank = F.row_number().over(Window.partitionBy("target").orderBy(order_by))
    top_reverse_edges = reverse_edges.withColumn("place", rank).filter(
        F.col("place") <= layout.degree
    )
    reverse_adjacency = top_reverse_edges.groupBy("target").agg(
        F.collect_list("back").alias("backs")
    )
    all_edges = F.concat(
        F.array(layout.position), "links", F.coalesce("backs", F.array())
    )
    positions = F.transform(
        all_edges, lambda x: x.bitwiseAND(_POSITION_MASK).cast("int")
    )
    joined = graph.join(reverse_adjacency, F.col("node") == F.col("target"), "left")
    return joined.select(
        "node", F.sort_array(F.array_distinct(positions)).alias("neighbours")
    )


def _refine_graph(graph: DataFrame, layout: _ShardLayout, iteration: int) -> DataFrame:
    """Run one NN-descent pass.

    Neighbourhoods are compared in blocks, so each vector is shuffled once per block rather than once per edge.
    """
    # Resample reverse neighbours on every pass so that all nodes pointing to a hub can be compared with its neighbours.
    neighbourhoods = _build_neighbourhoods(
        graph, layout, F.xxhash64(F.lit(iteration), "back")
    ).withColumn("block", layout.block)
    exploded = neighbourhoods.select(
        "node", "block", F.explode("neighbours").alias("position")
    )
    blocks = exploded.groupBy(layout.node_at(F.col("position")).alias("node")).agg(
        F.collect_set("block").alias("blocks")
    )
    # The initial edges are random and unscored, so they only determine which nodes to compare.
    scored_graph = graph.select(
        "node",
        "vector",
        (F.col("links") if iteration else F.array().cast("array<long>")).alias("links"),
    )
    members = scored_graph.join(blocks, "node").select(
        F.explode("blocks").alias("block"),
        "node",
        "vector",
        F.get("links", layout.degree - 1).alias("worst"),
    )
    block_rows = members.unionByName(neighbourhoods, allowMissingColumns=True)
    candidates = map_groups(
        block_rows,
        "block",
        partial(_compare_neighbourhoods, layout),
        "node long, links array<long>",
        order=["node"],
        groups=layout.blocks,
    )

    candidates_by_node = candidates.groupBy("node").agg(
        F.flatten(F.collect_list("links")).alias("offered")
    )
    all_edges = F.array_distinct(F.concat("links", F.coalesce("offered", F.array())))
    merged = scored_graph.join(candidates_by_node, "node", "left").withColumn(
        "best", F.slice(F.sort_array(all_edges, False), 1, layout.degree)
    )
    return merged.select(
        "node",
        "vector",
        F.size(F.array_except("best", "links")).alias("renewed"),
        F.col("best").alias("links"),
    )


def _compare_neighbourhoods(layout: _ShardLayout, _: int, batches: Batches) -> Batches:
    """Score all pairs in each neighbourhood and yield each node's top candidates that outscore its worst edge."""
    rows = pa.concat_batches(list(batches))
    members = rows.filter(rows["vector"].is_valid())
    nodes = members["node"].to_numpy()
    vectors = to_clipped_float32(as_matrix(members["vector"]))
    positions = nodes % layout.per_shard
    is_full = members["worst"].is_valid().to_numpy(zero_copy_only=False)
    worst_scores = _sortable_float_bits(
        (members["worst"].fill_null(0).to_numpy() >> 32).astype(np.int32)
    ).view(np.float32)
    neighbourhoods = padded(rows["neighbours"].drop_null(), -1)
    pairs = []

    for start in range(0, len(neighbourhoods), _NODES_PER_PASS):
        chunk = neighbourhoods[start : start + _NODES_PER_PASS]
        local_indices = np.searchsorted(positions, chunk)
        is_valid = chunk >= 0
        scores = vectors[local_indices] @ vectors[local_indices].mT
        scores[
            ~(is_valid[:, :, None] & is_valid[:, None])
            | np.eye(chunk.shape[1], dtype=bool)
        ] = -np.inf
        thresholds = worst_scores[local_indices]
        has_capacity = ~is_full[local_indices]
        # Nodes below the degree limit accept only the top few candidates from each neighbourhood.
        thresholds[has_capacity] = (
            np.sort(scores[has_capacity], axis=1)[:, -5]
            if chunk.shape[1] > 5
            else -np.inf
        )
        chunk_rows, sources, targets = np.unravel_index(
            np.flatnonzero(scores > thresholds[:, :, None]), scores.shape
        )
        pairs.append(
            local_indices[chunk_rows, sources] * len(nodes)
            + local_indices[chunk_rows, targets]
        )

    pairs = np.sort(np.concatenate(pairs))
    sources, targets = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(nodes))
    # Rescore row by row so that a pair's score is bit-identical in every task and edges can be deduplicated.
    pair_scores = np.empty(len(sources), np.float32)
    for start in range(0, len(sources), _PAIRS_PER_PASS):
        pair_slice = slice(start, start + _PAIRS_PER_PASS)
        pair_scores[pair_slice] = (
            vectors[sources[pair_slice]] * vectors[targets[pair_slice]]
        ).sum(axis=1)
    edges = (
        _sortable_float_bits(pair_scores.view(np.int32)).astype(np.int64) << 32
        | positions[targets]
    )
    unique_sources, starts, counts = np.unique(
        sources, return_index=True, return_counts=True
    )
    counts = np.minimum(counts, layout.degree)
    top_edges = edges[np.lexsort((-pair_scores, sources))][
        concat_ranges(starts, counts)
    ]
    yield pa.record_batch(
        {
            "node": nodes[unique_sources],
            "links": to_list_array(top_edges, lengths_to_offsets(counts)),
        }
    )


def _sortable_float_bits(bits: np.ndarray) -> np.ndarray:
    """Map float bit patterns to integers with the same sort order. The mapping is its own inverse."""
    return bits ^ (bits >> 31 & 0x7FFFFFFF)
