"""Cluster vectors into regions by cosine similarity, so a query probes only the shards likely to hold its neighbours.

The number of regions to probe depends on the data: a few for well-clustered vectors, nearly all for uniformly
distributed ones. It is therefore not configured, but estimated by brute-force search on a bounded sample of queries.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import (
    as_matrix,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
)
from tillmark.llm.tasks import Batches, map_batches, ship_package
from tillmark.operators.ranking import top_k
from tillmark.runtime import Checkpoint

_ROWS_PER_BATCH = 1_024
_LLOYD_ITERATIONS = 8


def fit_centres(
    vectors: Checkpoint, num_centres: int, sample_rows: int, seed: int
) -> Broadcast:
    """Fit and broadcast up to ``num_centres`` unit-length centres using spherical k-means.

    At most ``sample_rows`` rows are sampled from ``vectors``, which must not be empty.
    """

    def fit_kmeans(batches: Batches) -> Batches:
        points = np.concatenate(
            [_normalize_vectors(batch["vector"]) for batch in batches]
        )
        centres = _init_kmeans_plus_plus(
            points, num_centres, np.random.default_rng(seed)
        )
        for _ in range(_LLOYD_ITERATIONS):
            sums = np.zeros_like(centres)
            for rows in _batch_slices(len(points)):
                np.add.at(sums, (points[rows] @ centres.T).argmax(axis=1), points[rows])
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            np.divide(sums, norms, out=centres, where=norms > 0)
        yield pa.record_batch(
            {
                "centre": to_list_array(
                    centres.ravel(), np.arange(len(centres) + 1) * centres.shape[1]
                )
            }
        )

    # Downsample first; otherwise every partition would send up to sample_rows rows to the single fitting task.
    sample_hash = F.xxhash64(F.lit(seed), "vec_id")
    stride = max(1, vectors.rows // max(2 * sample_rows, _ROWS_PER_BATCH))
    sample_df = (
        vectors.frame.filter(sample_hash % stride == 0)
        .orderBy(sample_hash)
        .limit(sample_rows)
        .select("vector")
        .coalesce(1)
    )
    fitted_centres = (
        map_batches(sample_df, fit_kmeans, "centre array<float>")
        .toArrow()["centre"]
        .combine_chunks()
    )
    return sample_df.sparkSession.sparkContext.broadcast(as_matrix(fitted_centres))


def with_region(vectors: DataFrame, centres: Broadcast) -> DataFrame:
    """Add a ``region`` column with the index of the centre nearest to ``vector`` by cosine similarity."""

    def find_nearest_centre(column: pa.Array) -> pa.Array:
        region_ids = [
            (_normalize_vectors(column[rows]) @ centres.value.T).argmax(axis=1)
            for rows in _batch_slices(len(column))
        ]
        return pa.array(np.concatenate(region_ids), pa.int32())

    ship_package(vectors.sparkSession)
    return vectors.withColumn(
        "region", F.arrow_udf(find_nearest_centre, "int")("vector")
    )


@dataclass(frozen=True)
class Regions:
    """Mapping from regions to shards. Nodes are numbered in region order and split into shards of ``per_shard``.

    This keeps shards balanced even when region sizes are skewed: a large region simply spans more shards.
    """

    centres: Broadcast
    sizes: np.ndarray
    per_shard: int

    def needed(
        self, nodes: DataFrame, queries: pa.Table, k: int, target_recall: float
    ) -> int:
        """Return the number of nearest regions to probe to reach ``target_recall`` of the true top-``k`` neighbours.

        ``queries`` must be small, as it is broadcast to avoid shuffling the nodes. Self-matches are excluded by id.
        """
        query_vectors = _normalize_vectors(queries["vector"].combine_chunks())
        broadcast_queries = nodes.sparkSession.sparkContext.broadcast(
            (queries["vec_id"].to_numpy(), query_vectors)
        )
        scan = partial(_top_k_in_partition, broadcast_queries, k)
        candidates_df = map_batches(
            nodes.select("vec_id", "region", "vector"),
            scan,
            "query long, region int, score double",
        )
        neighbours = top_k(candidates_df, k, "score", "region", by=["query"]).toArrow()
        region_ranks = np.argsort(self._by_promise(query_vectors), axis=1)
        neighbour_region_ranks = region_ranks[
            neighbours["query"].to_numpy(), neighbours["region"].to_numpy()
        ]
        return 1 + int(
            np.quantile(neighbour_region_ranks, target_recall, method="higher")
        )

    def shards_for(self, vector_col: str, num_probes: int, min_nodes: int) -> Column:
        """Return the ids of the shards covering each vector's ``num_probes`` nearest regions.

        Further regions are added until the selected regions contain at least ``min_nodes`` nodes.
        """
        offsets = lengths_to_offsets(self.sizes)
        first_shards = offsets[:-1] // self.per_shard
        shard_counts = np.where(
            self.sizes > 0, (offsets[1:] - 1) // self.per_shard + 1 - first_shards, 0
        )

        def select_shards(ranking: np.ndarray) -> np.ndarray:
            region_ids = ranking[
                : max(
                    num_probes,
                    1 + np.searchsorted(np.cumsum(self.sizes[ranking]), min_nodes),
                )
            ]
            return np.unique(
                concat_ranges(first_shards[region_ids], shard_counts[region_ids])
            )

        def route_to_shards(column: pa.Array) -> pa.Array:
            rankings = (
                ranking
                for rows in _batch_slices(len(column))
                for ranking in self._by_promise(_normalize_vectors(column[rows]))
            )
            shards = [select_shards(ranking) for ranking in rankings]
            return to_list_array(
                np.concatenate(shards),
                lengths_to_offsets([len(shard_ids) for shard_ids in shards]),
            )

        return F.arrow_udf(route_to_shards, "array<long>")(vector_col)

    def _by_promise(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-unit_vectors @ self.centres.value.T, axis=1, kind="stable")


def _top_k_in_partition(asked: Broadcast, k: int, batches: Batches) -> Batches:
    """Yield the scores and regions of the top ``k`` nodes in one partition for each query in ``asked``."""
    query_ids, query_vectors = asked.value
    scores = np.zeros((len(query_ids), 0))
    regions = np.zeros((len(query_ids), 0), np.int32)
    for chunk in (
        batch[rows] for batch in batches for rows in _batch_slices(len(batch))
    ):
        is_self_match = query_ids[:, None] == chunk["vec_id"].to_numpy()
        scores = np.hstack(
            [
                scores,
                np.where(
                    is_self_match, -np.inf, query_vectors @ as_matrix(chunk["vector"]).T
                ),
            ]
        )
        regions = np.hstack(
            [regions, np.broadcast_to(chunk["region"].to_numpy(), is_self_match.shape)]
        )
        top_indices = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[
            :, :k
        ]
        scores = np.take_along_axis(scores, top_indices, 1)
        regions = np.take_along_axis(regions, top_indices, 1)
    is_valid = scores > -np.inf
    yield pa.record_batch(
        {
            "query": np.nonzero(is_valid)[0],
            "region": regions[is_valid],
            "score": scores[is_valid],
        }
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, num_centres: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centres with k-means++, weighting points by squared distance to the nearest chosen centre."""
    centre_indices = []
    distances = np.full(len(points), 2.0)
    while len(centre_indices) < num_centres and distances.any():
        centre_indices.append(rng.choice(len(points), p=distances / distances.sum()))
        distances = np.clip(1 - points @ points[centre_indices[-1]], 0, distances)
    return points[centre_indices]


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize non-zero vectors, scaling by the largest component first to avoid overflow and underflow."""
    matrix = as_matrix(vectors)
    scaled = (matrix / np.abs(matrix).max(axis=1, keepdims=True)).astype(np.float32)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, num_rows, _ROWS_PER_BATCH)
    ]
