"""Approximate nearest neighbour (ANN) search using greedy beam search over a neighbour graph."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.arrays import as_matrix, lengths_to_offsets, concat_ranges
from tillmark.llm.nn_descent import (
    NeighbourGraph,
    to_clipped_float32,
    padded,
    select_valid_vectors,
)
from tillmark.llm.saving import save
from tillmark.llm.tasks import Batches, map_groups
from tillmark.llm.totals import with_prefix_sums
from tillmark.operators.joins import lookup_join
from tillmark.runtime import Checkpoint, get_shuffle_partitions

_QUERIES_PER_REPLICA = 128
_NODES_PER_STEP = 16


def search_graph(
    graph: NeighbourGraph,
    queries_df: DataFrame,
    k: int,
    *,
    beam: int | None = 256,
    coverage: float | None = 0.99,
    skip_self: bool = True,
) -> DataFrame:
    """Find the approximate top ``k`` indexed vectors by inner product for each row of ``queries_df``.

    Queries are streamed through the shards that ``route_queries`` selects for ``coverage``. In each shard, the search
    keeps the best ``beam`` visited nodes and expands the best unexpanded ones until none remain. The final beam is
    rescored in double precision, breaking ties by smaller id. Queries that are not valid for indexing return no rows.
    ``skip_self`` excludes a query's own id from its results. Without a ``beam``, this is an exact brute-force search
    of all shards.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    routed = save(
        route_queries(graph, queries_df, k, coverage if beam else None),
        visits=F.sum(F.size("shards")),
    )
    probes_df = routed.frame.select(
        F.explode("shards").alias("shard"), F.col("vec_id").alias("query_id"), "vector"
    )
    allocation = _allocate_shard_replicas(
        probes_df, routed.stats["visits"] or 0, graph.shards
    )
    replicas_df = save(
        with_prefix_sums(allocation.frame, ["shard"], first_lane="lanes")
    ).frame

    # Among identical vectors, only the smallest ids can appear in the results.
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    top_ids_df = graph.vectors.withColumn("place", row_number).filter(
        F.col("place") <= k + 1
    )
    ids_df = top_ids_df.groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.collect_list("vec_id").alias("ids")
    )
    first_replica = F.col("first_lane")
    nodes_df = lookup_join(
        graph.nodes, replicas_df, ["shard"], rows=allocation.rows, row_key=["vec_id"]
    )
    nodes_df = nodes_df.join(ids_df.drop("vector"), "vec_id").select(
        F.explode(F.sequence(first_replica, first_replica + F.col("lanes") - 1)).alias(
            "lane"
        ),
        *("position", "vector", "neighbours", "ids"),
    )
    probes_df = lookup_join(
        probes_df, replicas_df, ["shard"], rows=allocation.rows, row_key=["query_id"]
    ).select(
        (first_replica + F.pmod(F.xxhash64("query_id"), F.col("lanes"))).alias("lane"),
        "query_id",
        "vector",
    )
    candidates_df = map_groups(
        nodes_df.unionByName(probes_df, allowMissingColumns=True),
        "lane",
        partial(_search_replica, k, beam and max(beam, k + 1), skip_self),
        "query_id long, vec_id long, score double",
        order=[F.asc_nulls_last("position")],
        groups=allocation.stats["lanes"] or 0,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def route_queries(
    graph: NeighbourGraph,
    queries_df: DataFrame,
    k: int,
    coverage: float | None,
    *,
    sample_size: int = 256,
) -> DataFrame:
    """Return ``vec_id``, ``vector`` and the ``shards`` to probe for each query that is valid for indexing.

    Each query probes enough of its top-ranked regions to cover the fraction ``coverage`` of the true ``k`` nearest
    neighbours, as estimated by a brute-force search for ``sample_size`` queries. If ``coverage`` is None, all shards
    are probed.
    """
    if coverage is not None and not 0 < coverage <= 1:
        raise ValueError("the coverage must be above 0 and at most 1")
    valid_df = select_valid_vectors(queries_df).filter(
        F.size("vector") == graph.dimension
    )
    if graph.regions and coverage:
        sample = valid_df.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
        if len(sample):
            num_regions = graph.regions.needed(graph.nodes, sample, k, coverage)
            return valid_df.withColumn(
                "shards", graph.regions.shards_for("vector", num_regions, k + 1)
            )
    return valid_df.withColumn("shards", F.expr(f"sequence(0L, {graph.shards - 1})"))


def measure_recall(
    graph: NeighbourGraph, queries_df: DataFrame, k: int, **options
) -> float | None:
    """Return the recall@k of ``search_graph`` with these options, or None if there are no true neighbours."""
    ground_truth_df = search_graph(
        graph, queries_df, k, **options | {"beam": None}
    ).select("query_id", "vec_id")
    joined_df = ground_truth_df.join(
        search_graph(graph, queries_df, k, **options), ["query_id", "vec_id"], "left"
    )
    return joined_df.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]


def _allocate_shard_replicas(
    probes_df: DataFrame, total: int, num_shards: int
) -> Checkpoint:
    """Compute the number of replicas (``lanes``) to split each probed shard's queries across.

    Replicas receive roughly equal numbers of queries, so a hot shard does not cause a straggler task.
    """
    spark = probes_df.sparkSession
    num_tasks = max(
        num_shards,
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    replicas = F.greatest(
        F.round(F.count("*") / max(_QUERIES_PER_REPLICA, total / num_tasks)), F.lit(1)
    ).cast("long")
    return save(
        probes_df.groupBy("shard").agg(replicas.alias("lanes")), lanes=F.sum("lanes")
    )


def _search_replica(
    k: int, beam: int | None, skip_self: bool, _: int, batches: Batches
) -> Batches:
    """Load a shard replica and run its queries. Node rows must precede query rows in ``batches``."""
    node_batches, shard = [], None
    for batch in batches:
        node_count = batch["query_id"].null_count
        if node_count:
            node_batches.append(batch[:node_count])
        query_batch = batch[node_count:]
        if node_batches and len(query_batch):
            shard = shard or _Shard(pa.concat_batches(node_batches))
            query_ids = query_batch["query_id"].to_numpy()
            queries = zip(query_ids, as_matrix(query_batch["vector"]), strict=True)
            ids, scores = zip(
                *(
                    shard.nearest(query, k, beam, qid if skip_self else None)
                    for qid, query in queries
                ),
                strict=True,
            )
            repeated_query_ids = np.repeat(
                query_ids, [len(result_ids) for result_ids in ids]
            )
            yield pa.record_batch(
                {
                    "query_id": repeated_query_ids,
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )


class _Shard:
    def __init__(self, nodes: pa.RecordBatch):
        self._exact = as_matrix(nodes["vector"])
        self._vectors = to_clipped_float32(self._exact)
        # Padding with node 0 is safe: it is an entry point, so it is always already visited.
        self._neighbours = padded(nodes["neighbours"], 0)
        self._ids = nodes["ids"].flatten().to_numpy()
        self._id_counts = nodes["ids"].value_lengths().to_numpy()
        self._id_starts = lengths_to_offsets(self._id_counts)
        self._entries = _select_entry_points(self._neighbours)
        self._entry_vectors = self._vectors[self._entries]

    def nearest(
        self, query: np.ndarray, k: int, beam: int | None, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        scaled_query = (query / np.abs(query).max()).astype(np.float32)
        nodes = self._walk(scaled_query, beam) if beam else np.arange(len(self._exact))
        ids = self._ids[concat_ranges(self._id_starts[nodes], self._id_counts[nodes])]
        scores = np.repeat(
            (self._exact[nodes] * query).sum(axis=1), self._id_counts[nodes]
        )
        order = np.lexsort((ids, -scores))
        top_k = order[ids[order] != excluded_id][:k]
        return ids[top_k], scores[top_k]

    def _walk(self, query: np.ndarray, beam: int) -> np.ndarray:
        """Run a beam search from the entry points and return the nodes in the final beam."""
        nodes = self._entries
        distances = -(self._entry_vectors @ query)
        visited, expanded = np.zeros((2, len(self._vectors)), bool)
        visited[nodes] = True
        while True:
            top_indices = np.argsort(distances)[:beam]
            nodes = nodes[top_indices]
            distances = distances[top_indices]
            frontier = nodes[~expanded[nodes]][:_NODES_PER_STEP]
            if not len(frontier):
                return nodes
            expanded[frontier] = True
            candidates = self._neighbours[frontier].ravel()
            candidates = np.sort(candidates[~visited[candidates]])
            candidates = candidates[np.diff(candidates, prepend=-1) > 0]
            visited[candidates] = True
            nodes = np.concatenate([nodes, candidates])
            distances = np.concatenate(
                [distances, -(self._vectors.take(candidates, axis=0) @ query)]
            )


def _select_entry_points(adjacency: np.ndarray) -> np.ndarray:
    """Greedily select a dominating set. Tight clusters have no outgoing edges, so each needs its own entry point."""
    covered = np.zeros(len(adjacency), bool)
    entry_points = []
    for node, neighbours in enumerate(adjacency):
        if not covered[node]:
            covered[neighbours] = True
            entry_points.append(node)
    return np.array(entry_points)
