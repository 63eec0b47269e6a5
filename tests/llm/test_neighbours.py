"""Tests for nearest-neighbour graph construction and search, using exact inner products as ground truth."""

import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows
from tillmark.llm import graph_search
from tillmark.llm.graph_search import measure_recall, route_queries, search_graph
from tillmark.llm.nn_descent import build_graph
from tillmark.sources.tables import create_literal_table


def embeddings(spark, rows):
    return create_literal_table(spark, rows, "vec_id long, embedding array<float>")


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate random vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(0)
    result = (rng.normal(size=(4_500, 16)) * rng.uniform(0.7, 1.3, (4_500, 1))).astype(
        np.float32
    )
    result[::3] = result[0]
    return result


@pytest.fixture(scope="module")
def graph(spark, vectors):
    return build_graph(
        embeddings(spark, enumerate(vectors.tolist())), degree=12, shard_size=2_000
    )


def test_nn_descent_has_high_recall_within_shard(graph):
    nodes = graph.nodes.filter("shard = 1").orderBy("position").collect()
    matrix = np.array([node.vector for node in nodes])
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    hits = [
        np.isin(np.argsort(-row)[:12], node.neighbours)
        for row, node in zip(scores, nodes, strict=True)
    ]
    assert (graph.shards, graph.nodes.count()) == (2, 3_001)
    assert np.mean(hits) > 0.9


def test_search_has_high_recall_and_exact_scores_and_breaks_ties_by_smallest_id(
    spark, graph, vectors
):
    queries = embeddings(spark, list(enumerate(vectors.tolist()))[::20])
    results = collect_sorted_rows(search_graph(graph, queries, 10, beam=48))
    matrix = vectors.astype(np.float64)
    recalls = []
    for index, query in enumerate(range(0, len(vectors), 20)):
        query_ids, ranks, ids, scores = zip(
            *results[10 * index : 10 * index + 10], strict=True
        )
        exact_scores = (matrix * matrix[query]).sum(axis=1)
        exact_scores[query] = -np.inf
        assert (set(query_ids), ranks) == ({query}, tuple(range(1, 11)))
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(
            ids, key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        recalls.append(np.isin(np.argsort(-exact_scores, kind="stable")[:10], ids))
    assert np.mean(recalls) > 0.95
    assert measure_recall(graph, queries, 10, beam=48) == pytest.approx(
        np.mean(recalls)
    )


def test_search_reaches_tight_clusters_in_disconnected_graph(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(300, 16))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    df = embeddings(
        spark,
        enumerate(
            (centroids.repeat(10, axis=0) + rng.normal(0, 0.002, (3_000, 16))).tolist()
        ),
    )
    results = search_graph(
        build_graph(df, degree=8), df.filter("vec_id % 20 = 0"), 9, beam=16
    )
    assert (
        np.mean(
            [
                query // 10 == vec_id // 10
                for query, vec_id in collect_sorted_rows(results, "query_id", "vec_id")
            ]
        )
        > 0.95
    )


def test_routing_prunes_most_shards_and_preserves_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(60, 16)).repeat(50, axis=0) + rng.normal(0, 0.2, (3_000, 16))
    ).astype(np.float32)
    df = embeddings(spark, enumerate(points.tolist()))
    graph = build_graph(df, degree=8, max_passes=3, shard_size=100)
    queries = df.filter("vec_id % 5 = 0")
    assert graph.shards == 30
    assert (
        np.mean(
            [
                len(row.shards)
                for row in route_queries(graph, queries, 10, 0.99).collect()
            ]
        )
        < 15
    )

    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query, vec_id)
        for query in range(0, 3_000, 5)
        for vec_id in np.argsort(-scores[query])[:10]
    }
    results = collect_sorted_rows(
        search_graph(graph, queries, 10, beam=32), "query_id", "vec_id"
    )
    assert len(results) == len(ground_truth)
    assert len(ground_truth.intersection(results)) > 0.95 * len(ground_truth)
    assert search_graph(graph, queries.limit(1), 3_000, coverage=0.01).count() == 2_999
    assert search_graph(graph, queries.limit(0), 10).count() == 0


def test_hot_shard_gets_more_replicas(spark):
    routed_queries = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, 1 + id % 20) AS shard"
    )
    replicas = dict(
        collect_sorted_rows(
            graph_search._allocate_shard_replicas(routed_queries, 30_000, 30).frame
        )
    )
    assert replicas == {0: 10} | dict.fromkeys(range(1, 21), 1)


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [(0, [1, 0]), (1, [2, 0]), (1, [2, 0]), (2, [-1, 3e38])]
    invalid_rows = [
        (3, None),
        (4, [0, 0]),
        (5, [1, None]),
        (6, [1, math.nan]),
        (7, [math.inf, 1]),
        (8, []),
        (9, [1, 1, 1]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*valid_rows, *invalid_rows, (None, [1, 1])])
    )
    expected = [
        (0, 1, 1, 2.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 2.0),
        (1, 2, 2, -2.0),
        (2, 1, 0, -1.0),
        (2, 2, 1, -2.0),
    ]
    assert collect_sorted_rows(search_graph(build_graph(df), df, 20)) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    df = embeddings(spark, rows)
    assert search_graph(build_graph(df), df, 20).count() == 0
