"""Test reports against hand-calculated results on small tables.

In the ledger, customer n (1 to 5) has n invoices of 10 each: one for a mug, then the rest for jugs on December n.
Each customer's RFM score is therefore nnn. The segments are hibernating (twice), need_attention, loyal_customers and
champions, and historical CLTV is 10 * n^2, in tiers D, D, C, B and A. Export customers a to e have the same scores.
"""

import math
from datetime import date, datetime

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, ledger, line, collect_sorted_rows
from tillmark.jobs.history import restate_segments
from tillmark.jobs.segmentation import segment_ledger
from tillmark.plans.catalog import all_queries
from tillmark.sources.schemas import EXPORT_RECORD_SCHEMA, INVOICE_LINE_SCHEMA
from tillmark.sources.tables import create_literal_table, get_table_path

SEGMENTS = {
    1: "hibernating",
    2: "hibernating",
    3: "need_attention",
    4: "loyal_customers",
    5: "champions",
}
FIRST_PURCHASE_DATES = {n: datetime(2010, 10 if n < 3 else 11, n) for n in SEGMENTS}
PURCHASES = [
    *(line(f"{n}-0", n, day, price=10.0) for n, day in FIRST_PURCHASE_DATES.items()),
    *(
        line(f"{n}-{k}", n, f"2010-12-0{n}", price=10.0, description="jug")
        for n in SEGMENTS
        for k in range(1, n)
    ),
]
REJECTED_LINES = [
    line("9", None, "2010-12-09", price=7.0),
    line("9", 1, "2010-12-09", price=math.nan),
    line("C9", 1, "2010-12-09", quantity=-1, price=10.0),
    line("8", 2, "2010-12-09", quantity=-3),
]


def make_export_record(
    customer_id: str, order_count: int, categories: str, channel: str = "web"
) -> tuple:
    """Build an export record whose last order date is day ``order_count`` of January 2021."""
    totals = order_count - 1.0, 1.0, 5.0, 10.0 * order_count
    return (
        customer_id,
        channel,
        None,
        None,
        f"2021-01-0{order_count}",
        None,
        None,
        *totals,
        categories,
    )


RECORD_SCHEMA = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in EXPORT_RECORD_SCHEMA
)
TABLES = {
    "invoice_lines": (INVOICE_LINE_SCHEMA, PURCHASES + REJECTED_LINES),
    "channel_customers": (
        f"row_id bigint, {RECORD_SCHEMA}",
        [
            (1, *make_export_record("a", 1, "[ERKEK]")),
            (2, *make_export_record("b", 2, "[KADIN]", "Web")),
            (3, *make_export_record("c", 3, "[COCUK]")),
            (4, *make_export_record("d", 4, "[KADIN]")),
            (5, *make_export_record("e", 5, "[KADIN, ERKEK]", None)),
        ],
    ),
    "channel_updates": (
        f"update_id bigint, exported_at timestamp_ntz, {RECORD_SCHEMA}",
        [(1, datetime(2021, 2, 1), *make_export_record("a", 9, "[ERKEK]"))] * 2
        + [(2, datetime(2021, 2, 1), *make_export_record("e", 6, "[KADIN, ERKEK]"))],
    ),
    "campaigns": (
        "campaign_id bigint, segments array<string>, interests array<string>",
        [
            (1, ["hibernating"], []),
            (2, ["hibernating", "champions"], ["KADIN"]),
            (3, ["champions"], None),
            (4, [], []),
        ],
    ),
    "segment_rules": (
        "rule_id bigint, rule_set string, code_pattern string, segment string",
        [
            (2, "mine", "[3-5]", "good"),
            (1, "mine", "^5", "best"),
            (0, "mine", "(", "invalid"),
        ],
    ),
}

OCTOBER = date(2010, 10, 1)
NOVEMBER = date(2010, 11, 1)

EXPECTED = {
    "repeat_churn_rate": [(5, 4, 0.8, 0.2)],
    "cohort_repeat_rates": [
        (OCTOBER, 2, 1, 0.5, 0.5, 30.0),
        (NOVEMBER, 3, 3, 1.0, 0.0, 120.0),
    ],
    "cohort_retention": [
        (OCTOBER, 0, 2, 20.0, 1.0),
        (OCTOBER, 2, 1, 10.0, 0.5),
        (NOVEMBER, 0, 3, 30.0, 1.0),
        (NOVEMBER, 1, 3, 90.0, 1.0),
    ],
    "revenue_concentration": [
        (1, 1, 10.0, 1 / 15, 1.0),
        (3, 1, 20.0, 2 / 15, 14 / 15),
        (5, 1, 30.0, 3 / 15, 12 / 15),
        (8, 1, 40.0, 4 / 15, 9 / 15),
        (10, 1, 50.0, 5 / 15, 5 / 15),
    ],
    # Customer 1 has no purchases in the second year, and the other four score 11, 22, 44 and 55.
    "segment_migration": [
        ("hibernating", "absent", 1, 0.5),
        ("hibernating", "hibernating", 1, 0.5),
        ("need_attention", "hibernating", 1, 1.0),
        ("loyal_customers", "loyal_customers", 1, 1.0),
        ("champions", "champions", 1, 1.0),
    ],
    "segment_top_products": [
        ("hibernating", 1, "mug", 2, 2),
        ("hibernating", 2, "jug", 1, 1),
        *((SEGMENTS[n], 1, "jug", n - 1, 1) for n in (3, 4, 5)),
        *((SEGMENTS[n], 2, "mug", 1, 1) for n in (3, 4, 5)),
    ],
    "segment_labels_by_rules": [
        (1, "mine", "111", None, "111"),
        (2, "mine", "222", None, "222"),
        (3, "mine", "333", 2, "good"),
        (4, "mine", "444", 2, "good"),
        (5, "mine", "555", 1, "best"),
    ],
    "segment_profile": [
        ("lines", "hibernating", (67 + 5) / 2, 2, 1.5, 2, 15.0, 2),
        ("summary", "hibernating", 4.5, 2, 1.5, 2, 20.0, 2),
        *(
            ("lines", SEGMENTS[n], 7.0 - n, 1, 1.0 * n, 1, 10.0 * n, 1)
            for n in (3, 4, 5)
        ),
        *(
            ("summary", SEGMENTS[n], 6.0 - n, 1, 1.0 * n, 1, 10.0 * n + 5, 1)
            for n in (3, 4, 5)
        ),
    ],
    "cleaning_audit": [
        ("incomplete", 2, 1, 7.0),
        ("cancelled", 1, 1, -10.0),
        ("bad_quantity", 1, 1, -3.0),
        ("bad_price", 0, 0, 0.0),
        ("kept", 15, 5, 150.0),
    ],
    "channel_summary": [("Web", 1, 2.0, 25.0), ("web", 3, 8.0, 95.0)],
    # The audiences are {a, b}, {b, e}, {e} and the empty set.
    "audience_overlap": [(1, 2, 2, 2, 1, 1 / 3), (2, 3, 2, 1, 1, 0.5)],
    # Spend increases by 80 for customer a and by 10 for customer e.
    "campaign_response": [
        (1, 2, 1, 80.0, 0.5, 1 / 3, 1.5),
        (2, 2, 1, 10.0, 0.5, 1 / 3, 1.5),
        (3, 1, 1, 10.0, 1.0, 0.25, 4.0),
        (4, 0, 0, 0.0, None, 0.4, None),
    ],
    # Customer a moves to the top rank, so every other customer drops one rank.
    "audience_changes": [
        ("discount", "a", "removed"),
        ("discount", "c", "added"),
        ("new_brand", "d", "removed"),
    ],
}


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("by-hand"))
    for name, (schema, rows) in TABLES.items():
        create_literal_table(spark, rows, schema).coalesce(1).write.parquet(
            get_table_path(tables_dir, name)
        )
    return lambda name: all_queries()[name](spark, tables_dir)


@pytest.fixture(scope="module")
def predictions() -> dict[int, tuple[float, str]]:
    """Return the predicted CLTV and tier of the four repeat customers, using the stored model parameters."""
    clv_by_customer = {}
    for n in (2, 3, 4, 5):
        recency, tenure = (
            (day - FIRST_PURCHASE_DATES[n]).days / 7
            for day in (datetime(2010, 12, n), datetime(2011, 12, 11))
        )
        cumulative_purchases = [
            brute_force.forecast_purchases(
                (1.9, 8.2, 0.8, 4.5), 4.345 * month, n, recency, tenure
            )
            for month in (1, 2, 3)
        ]
        expected_spend = 3.9 * (3.6 + 10 * n) / (3.9 * n + 0.5 - 1)
        clv_by_customer[n] = expected_spend * sum(
            np.diff(cumulative_purchases, prepend=0) / [1.01, 1.01**2, 1.01**3]
        )
    return {
        n: (clv_by_customer[n], tier)
        for n, tier in zip(
            sorted(clv_by_customer, key=clv_by_customer.get), "DCBA", strict=True
        )
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(query, name):
    assert_same_rows(collect_sorted_rows(query(name)), EXPECTED[name])


def test_customer_scorecard(query, predictions):
    historical_rows = [
        (n, 10.0 * n, 10.0 * n * n, "DDCBA"[n - 1], segment)
        for n, segment in SEGMENTS.items()
    ]
    expected = [
        (*row, *predictions.get(row[0], (None, None))) for row in historical_rows
    ]
    assert_same_rows(collect_sorted_rows(query("customer_scorecard")), expected)


def test_segment_tier_crosstab(query, predictions):
    predicted_rows = [
        (SEGMENTS[n], tier, 1, 10.0 * n, clv, 0.5 if n == 2 else 1.0)
        for n, (clv, tier) in predictions.items()
    ]
    assert_same_rows(
        collect_sorted_rows(query("segment_tier_crosstab")),
        [("hibernating", "none", 1, 10.0, 0.0, 0.5), *predicted_rows],
    )


def test_historical_tier_profile_for_lowest_tier(query):
    expected_totals = {
        "total_transaction": 3.0,
        "total_unit": 3.0,
        "total_purchase": 30.0,
        "avg_purchase_value": 20.0,
        "avg_purchase_frequency": 0.6,
        "profit_margin": 3.0,
        "customer_value": 6.0,
        "cltv": 50.0,
    }
    profile_rows = collect_sorted_rows(query("historical_tier_profile"))
    assert len(profile_rows) == 4 * len(expected_totals)
    assert_same_rows(
        profile_rows[-8:],
        [
            ("D", metric, 2, total / 2, total)
            for metric, total in expected_totals.items()
        ],
    )


def test_predicted_tier_profile(query, predictions):
    expected = [
        (tier, metric, 1, value, value)
        for n, (clv, tier) in predictions.items()
        for metric, value in {
            "frequency": 1.0 * n,
            "monetary": 10.0,
            "clv": clv,
        }.items()
    ]
    profile_df = query("predicted_tier_profile").filter(
        "metric IN ('frequency', 'monetary', 'clv')"
    )
    assert_same_rows(collect_sorted_rows(profile_df), expected)


def test_column_profile_counts_missing_values(query):
    all_null_columns = {
        3: "last_order_channel",
        4: "first_order_date",
        6: "last_order_date_online",
        7: "last_order_date_offline",
    }
    expected = [
        ("invoice_lines", "price", 6, "double", 19, 9, 1, 18),
        ("invoice_lines", "customer_id", 7, "bigint", 19, 9, 1, 18),
        ("channel_customers", "order_channel", 3, "string", 5, 13, 1, 4),
        *(
            ("channel_customers", name, index + 1, "string", 5, 13, 5, 0)
            for index, name in all_null_columns.items()
        ),
    ]
    assert_same_rows(
        collect_sorted_rows(query("profile_columns").filter("missing_count > 0")),
        expected,
    )


def test_numeric_profile_computes_summary_statistics(query):
    stats_df = query("profile_numeric").filter(
        "column_name = 'order_num_total_ever_online'"
    )
    assert_same_rows(
        [row[2:] for row in collect_sorted_rows(stats_df)],
        [(5, 2.0, math.sqrt(2.5), 0.0, 1.0, 2.0, 3.0, 4.0)],
    )


def test_spend_independence_detects_negative_correlation(spark, tmp_path):
    lines = [
        line(str(k), n, "2011-01-01", price=8 / n) for n in (2, 4, 8) for k in range(n)
    ]
    ledger(spark, lines).write.parquet(get_table_path(tmp_path, "invoice_lines"))
    assert_same_rows(
        collect_sorted_rows(all_queries()["spend_independence"](spark, tmp_path)),
        [(3, -13 / 14, -1.0)],
    )


def test_late_arriving_line_restates_all_affected_customers(spark, tmp_path):
    lines = [
        line("1", 1, "2021-01-01"),
        line("2", 2, "2021-01-02"),
        line("3", 3, "2021-01-03", loaded="2021-02-01"),
    ]
    january = date(2021, 1, 1)
    expected = [
        (january, 2, "champions", "need_attention", 0),
        (january, 3, None, "champions", 1),
    ]
    assert (
        collect_sorted_rows(restate_segments(ledger(spark, lines), str(tmp_path)))
        == expected
    )


def test_positive_quantity_option_excludes_returns(spark):
    lines = ledger(spark, PURCHASES + REJECTED_LINES)
    for positive_quantity, expected in ((True, (2, 20.0)), (False, (3, 17.0))):
        segments_df = segment_ledger(lines, positive_quantity=positive_quantity)
        assert collect_sorted_rows(
            segments_df.filter("customer_id = 2"), "frequency", "monetary"
        ) == [expected]
