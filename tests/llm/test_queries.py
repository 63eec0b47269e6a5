"""Tests for the predefined queries and the corpus pipeline, using sample tables and small edge-case tables."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    token_ids,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from tillmark.llm import queries, queries_sql
from tillmark.sources.tables import create_literal_table, read_table, get_table_path


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def write_tables(spark, folder, rows, labels) -> str:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        get_table_path(folder, "documents")
    )
    create_literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        get_table_path(folder, "labels")
    )
    return str(folder)


def test_exact_duplicates_match_sql(spark, sample_tables):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_tables),
        sample_tables,
        queries_sql.EXACT_DUPLICATES,
    )


def test_near_duplicates_match_sql(spark, sample_tables):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_tables),
        sample_tables,
        queries_sql.NEAR_DUPLICATES,
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_have_high_held_out_accuracy(spark, data_folder, query, label):
    folder = str(data_folder / "sf0.1")
    scored = (
        query(spark, folder)
        .join(read_table(spark, folder, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert len(scored) == read_table(spark, folder, "documents").count()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].dropna()
    assert (held_out.predicted == held_out[label]).mean() > 0.98


def test_nearest_neighbours_have_high_recall(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    vectors = np.array(
        pq.read_table(get_table_path(folder, "embeddings"))
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    retrieved = collect_sorted_rows(
        queries.nearest_neighbours(spark, folder), "query_id", "vec_id"
    )
    assert len(retrieved) == len(ground_truth)
    assert len(ground_truth.intersection(retrieved)) > 0.95 * len(ground_truth)


def test_stored_tokens_match_tokenizer_output(spark, sample_tables):
    ids_by_doc = token_ids(
        text
        for _, text in collect_sorted_rows(
            read_table(spark, sample_tables, "documents"), "doc_id", "text"
        )
    )
    stored_rows = collect_sorted_rows(queries.stored_tokens(spark, sample_tables))
    assert [row[2:] for row in stored_rows] == [
        (len(ids), checksum(ids)) for ids in ids_by_doc
    ]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [prose(rng, 80) for _ in range(120)]
    # "zorx" is a made-up word that stands in for a toxic term.
    toxic_texts = [f"{prose(rng, 40)} zorx {prose(rng, 40)}" for _ in range(40)]
    texts = [
        *clean_texts,
        *toxic_texts,
        clean_texts[0].upper(),
        clean_texts[1] + " more",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    folder = write_tables(
        spark,
        tmp_path,
        [*rows, rows[5]],
        [(doc_id, int(doc_id >= 120)) for doc_id in range(150)],
    )

    docs, id_counts = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == read_table(spark, folder, "documents").columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        )
    assert set(range(len(texts))) - set(id_counts["toxicity"]) == set(range(120, 160))
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter(
        [0, 5, texts.index(None), texts.index("one")]
    )
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([161])
    assert set(id_counts["mixing"]) < set(id_counts["near_dedup"])
    assert set(id_counts["mixing"].values()) == {1, 2}

    ids_by_doc = token_ids(texts)
    expected = sorted(
        (doc_id, checksum(ids_by_doc[doc_id][start : start + 4_096]))
        for doc_id in id_counts["mixing"].elements()
        for start in range(0, len(ids_by_doc[doc_id]), 4_096)
    )
    assert collect_sorted_rows(docs, "doc_id", "ids_crc32") == expected
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(docs)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
