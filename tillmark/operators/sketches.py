"""Approximate aggregations using mergeable sketches: one scan, with a shuffle size independent of the row count."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.columns import nested_literal, quoted
from tillmark.functions.dates import month_start

# 2 ** 14 HyperLogLog (HLL) registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the row count.
_FREQUENCY_ERROR = 3.5
# Quantile sketch accuracy (relative rank error is at most 1 / accuracy) and number of evenly spaced ranks to query.
_QUANTILE_ACCURACY = 10_000
_QUANTILE_POINTS = 2_000
# Merge sketches in batches of this many tasks first, so that no single task merges every sketch from the scan.
_TASKS_PER_MERGE = 1_000


def build_quantile_sketch(frame: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize ``value`` per ``by`` group as sample points, each with the row count it represents as ``weight``.

    The weights sum to the non-null count. Order statistics of the result have a rank error of at most 0.04%
    relative to ``frame``.
    """
    num_points = _QUANTILE_POINTS
    midpoints = nested_literal(
        [(i + 0.5) / num_points for i in range(num_points)], "array<double>"
    )
    partials = frame.groupBy(*by, _merge_group()).agg(
        F.count("value").alias("rows"),
        F.percentile_approx("value", midpoints, _QUANTILE_ACCURACY).alias("grid"),
    )
    start_rank, end_rank = (
        f"((point + {step}) * rows + {num_points // 2}) div {num_points}"
        for step in (0, 1)
    )
    exploded = partials.select(
        *by, "rows", F.posexplode("grid").alias("point", "value")
    )
    return exploded.select(
        *by, "value", F.expr(f"{end_rank} - {start_rank} AS weight")
    ).filter("weight > 0")


def estimate_distinct_by_month(
    lines: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Compute exact line counts and approximate distinct counts per month (``yyyy-MM``) and for ``all`` months.

    ``columns`` maps output names to input columns. The overall row merges the monthly sketches.
    """
    sketches = [
        _distinct_sketch(column).alias(name) for name, column in columns.items()
    ]
    monthly = (
        lines.filter("invoice_date IS NOT NULL")
        .groupBy(month_start(F.col("invoice_date")).alias("month"), _merge_group())
        .agg(F.count("*").alias("lines"), *sketches)
    )
    periods = monthly.withColumn(
        "period_name", F.expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
    )
    estimates = [
        _distinct_estimate(F.hll_union_agg(name)).alias(name) for name in columns
    ]
    return periods.groupBy("period_name").agg(
        F.sum("lines").alias("line_count"), *estimates
    )


def estimate_active_customers(purchases: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Return each trading day's line count and ``active_<span>``, the estimated customers in the last ``span`` days.

    Dates are bucketed into blocks of ``span`` days. The rolling window ending on a day is then a prefix
    of that day's block plus a suffix of the previous block. Both are running unions, so each daily sketch
    is merged twice per span, regardless of the span's length.
    """
    daily_sketches = (
        purchases.groupBy(
            F.col("invoice_date").cast("date").alias("invoice_day"), _merge_group()
        )
        .agg(F.count("*").alias("lines"), _distinct_sketch("customer_id").alias("part"))
        .groupBy("invoice_day")
        .agg(
            F.sum("lines").alias("line_count"), F.hll_union_agg("part").alias("sketch")
        )
    )
    bucketed = (
        daily_sketches.withColumn(
            "span", F.explode(nested_literal(list(spans), "array<int>"))
        )
        .withColumn("carried", F.expr("explode(array(false, true))"))
        .withColumn("day_no", F.expr("pmod(unix_date(invoice_day), span)"))
        .withColumn(
            "block", F.expr("unix_date(invoice_day) - day_no + if(carried, span, 0)")
        )
    )
    block_window = Window.partitionBy("span", "block")
    running_bounds = (Window.unboundedPreceding, Window.currentRow)
    prefix_window = block_window.orderBy("day_no", "carried").rowsBetween(
        *running_bounds
    )
    suffix_window = block_window.orderBy(F.desc("day_no"), "carried").rowsBetween(
        *running_bounds
    )
    unions = bucketed.withColumns(
        {
            "this_block": F.expr("hll_union_agg(if(carried, NULL, sketch))").over(
                prefix_window
            ),
            "block_before": F.expr("hll_union_agg(if(carried, sketch, NULL))").over(
                suffix_window
            ),
            "reaches_back": F.bool_or("carried").over(suffix_window),
        }
    )
    rolling_sketch = F.expr(
        "if(reaches_back, hll_union(this_block, block_before), this_block)"
    )
    estimates = unions.filter("NOT carried").withColumn(
        "active", _distinct_estimate(rolling_sketch)
    )
    return estimates.groupBy("invoice_day", "line_count").agg(
        *(
            F.expr(f"max(if(span = {span}, active, NULL)) AS active_{span}")
            for span in spans
        )
    )


def find_frequent_values(
    frame: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find the values that occur in at least ``share`` of the non-null rows, with their count as ``line_estimate``.

    There are no false negatives, and no value below ``share - error`` is reported. Estimates are accurate
    to within ``error`` times the row count.
    """
    if not 0 < error < share <= 1:
        raise ValueError("the error must be positive and below the share")
    max_items = math.ceil(1 / (share - error))
    num_counters = max(max_items, math.ceil(2 * _FREQUENCY_ERROR / error))
    quoted_col = quoted(column)
    grouped = frame.filter(f"{quoted_col} IS NOT NULL").groupBy(_merge_group())
    partials = grouped.agg(
        F.expr("count(1) AS rows"),
        F.expr(f"approx_top_k_accumulate({quoted_col}, {num_counters}) AS part"),
    )
    top_items = partials.selectExpr(
        "sum(rows) AS total",
        f"approx_top_k_estimate(approx_top_k_combine(part, {num_counters}), {max_items}) AS found",
    )
    frequent = top_items.selectExpr("total", "inline(found)").filter(
        f"count >= total * {share - error / 2!r}D"
    )
    return frequent.selectExpr(f"item AS {quoted_col}", "count AS line_estimate")


def _merge_group() -> Column:
    return F.expr(f"spark_partition_id() div {_TASKS_PER_MERGE} AS merge_group")


def _distinct_sketch(column: str) -> Column:
    # Hash first to support any data type and to count empty strings, which the sketch would otherwise skip.
    quoted_col = quoted(column)
    return F.expr(
        f"hll_sketch_agg(nvl2({quoted_col}, xxhash64({quoted_col}), NULL), {_REGISTER_BITS})"
    )


def _distinct_estimate(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order; a self-union makes it order-independent.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
