"""Tests for audiences on exports with duplicates and nulls, and for their shuffle volume. All customers are synthetic."""

from datetime import datetime

import pytest

from tests.support import with_read_counter, collect_sorted_rows, count_shuffled_rows
from tillmark.jobs import campaigns
from tillmark.operators import audiences, channel, rfm
from tillmark.operators.audiences import CATEGORIES_COLUMN, Audience
from tillmark.runtime import SMALL_TABLE_ROWS_KEY, session_settings
from tillmark.sources.tables import create_literal_table

STATE_SCHEMA = (
    "master_id string, spend double, update_id bigint, exported_at timestamp_ntz"
)
CAMPAIGN_SCHEMA = "campaign_id bigint, segments array<string>, interests array<string>"
MONDAY = datetime(2012, 1, 2)
TUESDAY = datetime(2012, 1, 3)


def export(spark, num_rows, master_id_expr="concat('c', id)"):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS row_id",
        f"{master_id_expr} AS master_id",
        "string(date_add(DATE '2011-01-01', int(id * 37 % 300))) AS last_order_date",
        "double(id % 7) AS order_num_total_ever_online",
        "1D AS order_num_total_ever_offline",
        "double(id % 50) AS customer_value_total_ever_online",
        "5D AS customer_value_total_ever_offline",
        f"elt(int(id % 3) + 1, '[KADIN]', '[ERKEK]', '[]') AS {CATEGORIES_COLUMN}",
    )


def make_order_updates(customers):
    updated_df = customers.withColumn(
        "order_num_total_ever_offline", customers.order_num_total_ever_offline + 3
    )
    return updated_df.filter("row_id % 10 = 0").selectExpr(
        "* EXCEPT (row_id)",
        "row_id AS update_id",
        f"TIMESTAMP_NTZ '{MONDAY}' AS exported_at",
    )


def test_upsert_keeps_entire_latest_row_with_duplicates_and_nulls(spark, any_size):
    current = [
        ("blanked", 1.0, None, None),
        ("late", 2.0, 5, TUESDAY),
        ("same day", 3.0, 6, MONDAY),
        ("twice", 4.0, 1, TUESDAY),
        ("twice", 5.0, 2, MONDAY),
        ("untouched", 6.0, None, None),
        (None, 7.0, None, None),
    ]
    updates = [
        ("blanked", None, 7, MONDAY),
        ("late", 8.0, 8, MONDAY),
        ("same day", 9.0, 9, MONDAY),
        ("", 10.0, 10, MONDAY),
        (None, 11.0, 11, MONDAY),
    ]

    def run_upsert(current_rows, update_rows):
        return collect_sorted_rows(
            channel.upsert_customers(
                create_literal_table(spark, current_rows, STATE_SCHEMA),
                create_literal_table(spark, update_rows, STATE_SCHEMA),
            )
        )

    assert run_upsert(current, 2 * updates) == [
        updates[3],
        updates[0],
        current[1],
        updates[2],
        current[3],
        current[5],
    ]
    assert run_upsert(current, []) == [*current[:4], current[5]]
    assert run_upsert([], updates) == [updates[3], *updates[:3]]


def test_upsert_shuffles_each_customer_and_update_once(spark, large_tables):
    customers = export(spark, 200)
    current_df = channel.current_customers(customers)
    assert (
        count_shuffled_rows(
            spark,
            lambda: channel.upsert_customers(current_df, make_order_updates(customers)),
        )
        == 200 + 20
    )


@pytest.mark.parametrize(
    ("groups", "join"), [(2, "BroadcastHashJoin"), (50, "SortMergeJoin")]
)
def test_analysis_times_are_broadcast_only_for_low_group_cardinality(
    spark, large_tables, groups, join
):
    customers = export(spark, 200).selectExpr("*", f"row_id % {groups} AS shop")
    assert (
        join
        in rfm.metrics_from_export(customers, by=["shop"])
        .frame._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize("unique", [False, True])
def test_select_audiences_keeps_duplicates_and_drops_null_ids(spark, any_size, unique):
    customer_rows = [
        ("a", "[TOYS]"),
        ("a", "[TOYS]"),
        ("b", None),
        ("c", "[TOYS]"),
        (None, "[TOYS]"),
    ]
    segment_rows = [
        ("a", "champions"),
        ("a", "champions"),
        ("b", "champions"),
        ("c", None),
        (None, "champions"),
    ]
    customers = create_literal_table(
        spark, customer_rows, f"master_id string, {CATEGORIES_COLUMN} string"
    )
    segments = create_literal_table(
        spark, segment_rows, "master_id string, segment string"
    )
    audience_specs = {"toys": Audience(["champions"], ["TOYS"])}
    assert (
        collect_sorted_rows(
            audiences.select_audiences(
                customers, segments, audience_specs, unique=unique
            )
        )
        == [("a", "toys")] * 2
    )


def test_audience_changes_shuffle_only_a_few_rows_per_customer(spark, large_tables):
    customers = export(spark, 10_000)
    with session_settings(spark, {SMALL_TABLE_ROWS_KEY: "2000"}):
        assert (
            count_shuffled_rows(
                spark,
                lambda: campaigns.audience_changes(
                    customers, make_order_updates(customers)
                ),
            )
            < 75_000
        )


@pytest.mark.parametrize("copies", [2, 600])
def test_campaign_audiences_deduplicate_customers_and_match_across_rows(
    spark, any_size, copies
):
    customer_rows = [
        *[
            ("split", "champions", "[]"),
            ("split", "at_risk", None),
            ("split", None, "[TOYS]"),
        ]
        * copies,
        ("blank", "champions", None),
        ("unscored", None, "[TOYS]"),
        ("", "at_risk", "[TOYS]"),
        (None, "champions", "[TOYS]"),
    ]
    customers = create_literal_table(
        spark,
        customer_rows,
        f"master_id string, segment string, {CATEGORIES_COLUMN} string",
    )
    campaign_rows = [
        (1, ["champions", "at_risk"], ["TOYS"]),
        (2, ["champions", None], []),
        (3, None, None),
    ]
    members = audiences.campaign_audiences(
        customers,
        customers,
        create_literal_table(spark, campaign_rows, CAMPAIGN_SCHEMA),
    )
    assert collect_sorted_rows(members) == [
        (1, ""),
        (1, "split"),
        (2, "blank"),
        (2, "split"),
    ]


def test_response_scans_members_once_and_counts_only_known_customers(
    spark, large_tables
):
    member_rows = [(1, "c0"), (1, "c1"), (1, "stranger"), (1, None)]
    members, rows_read = with_read_counter(
        create_literal_table(spark, member_rows, "campaign_id bigint, master_id string")
    )
    outcomes = spark.range(22).selectExpr(
        "concat('c', id) AS master_id",
        "id % 4 = 0 AS bought",
        "if(id % 4 = 0, 2.5D, NULL) AS added_spend",
    )
    response = audiences.campaign_response(
        members, outcomes, spark.range(1, 3).toDF("campaign_id")
    )
    assert collect_sorted_rows(response) == [
        (1, 2, 1, 2.5, 0.5, 0.25, 2.0),
        (2, 0, 0, 0.0, None, 6 / 22, None),
    ]
    assert rows_read.value == len(member_rows)


def test_response_includes_every_campaign_for_empty_export(spark, any_size):
    campaigns_df = create_literal_table(
        spark, [(1, ["champions"], None)], CAMPAIGN_SCHEMA
    )
    response = campaigns.measure_response(
        export(spark, 0), make_order_updates(export(spark, 20)), campaigns_df
    )
    assert collect_sorted_rows(response) == [(1, 0, 0, 0.0, None, None, None)]


@pytest.mark.parametrize(
    "master_id", ["concat('c', id)", "if(id % 5 = 0, 'hot', concat('c', id))"]
)
def test_response_shuffles_only_a_few_rows_per_customer(spark, large_tables, master_id):
    customers = export(spark, 10_000, master_id)
    campaigns_df = create_literal_table(
        spark, [(1, ["champions"], None)], CAMPAIGN_SCHEMA
    )
    with session_settings(spark, {SMALL_TABLE_ROWS_KEY: "2000"}):
        scoring_shuffle_rows = count_shuffled_rows(
            spark, lambda: rfm.build_segment_table(rfm.metrics_from_export(customers))
        )
        total_shuffle_rows = count_shuffled_rows(
            spark,
            lambda: campaigns.measure_response(
                customers, make_order_updates(customers), campaigns_df
            ),
        )
    # Each customer's segment, categories, totals and outcome are shuffled once each.
    # The shuffle count for scoring varies slightly due to sampling.
    assert round((total_shuffle_rows - scoring_shuffle_rows) / 10_000) <= 4
