"""Test the shared checkpoint directory, checkpointing and the physical plans of the main queries."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillmark.plans import historical, profiles, segments
from tillmark.runtime import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    run_in_parallel,
    make_run_path,
    get_checkpoint_dir,
)


def mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=Mock(master="yarn", **{"getCheckpointDir.return_value": None}),
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_configured_checkpoint_dir_is_used_for_checkpoints_and_outputs():
    spark = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert make_run_path(spark, "job").startswith("hdfs:///shared/tillmark/job-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_cluster_session({}))


def test_checkpoint_is_reliable_and_stats_match_saved_rows(spark):
    result = checkpoint(
        spark.range(100).selectExpr("reflect('java.lang.Math', 'random') AS x"),
        top=F.max("x"),
    )
    assert collect_sorted_rows(result.frame.agg(F.count("*"), F.max("x"))) == [
        (result.rows, result.stats["top"])
    ]
    assert b"ReliableCheckpointRDD" in result.frame.rdd.toDebugString()


def test_run_in_parallel_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)


def test_filters_are_pushed_down_and_first_shuffle_key_includes_invoice(
    spark, odd_tables
):
    plan = get_executed_plan(historical.customer_totals(spark, odd_tables))
    *_, first_shuffle_keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert "invoice#" in first_shuffle_keys
    assert "PushedFilters: [IsNotNull" in plan


def test_report_prunes_unused_columns(spark, odd_tables):
    assert "struct<description:string,quantity:bigint>" in get_executed_plan(
        profiles.top_products(spark, odd_tables)
    )


def test_scoring_checkpointed_customers_avoids_shuffles_and_python_udfs(
    spark, odd_tables
):
    assert not re.search(
        "Exchange|Window|Join|Python",
        get_executed_plan(segments.rfm_scores(spark, odd_tables)),
    )
