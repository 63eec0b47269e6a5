"""Summary reports for products, invoices, segments and tiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.operators.cleaning import keep_positive, line_total
from tillmark.operators.joins import broadcast_if_small
from tillmark.operators.quantiles import exact_quantiles, unpivot_numeric
from tillmark.operators.ranking import top_k
from tillmark.operators.rfm import METRICS
from tillmark.sources.tables import create_literal_table

ABSENT = "absent"


def product_quantities(lines: DataFrame) -> DataFrame:
    """Compute the net ``total_quantity`` per product name, including returns."""
    products = lines.filter("description IS NOT NULL").groupBy("description")
    return products.agg(F.expr("coalesce(sum(quantity), 0) AS total_quantity"))


def filter_invoiced_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with an invoice number and a positive quantity, guest purchases included, and add ``total_price``."""
    valid_lines = keep_positive(lines.filter("invoice IS NOT NULL"), "quantity")
    return valid_lines.withColumn("total_price", F.coalesce(line_total(), F.lit(0.0)))


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Sum revenue per invoice as ``total_price``. Lines without a price count as zero."""
    return (
        filter_invoiced_lines(lines)
        .groupBy("invoice")
        .agg(F.sum("total_price").alias("total_price"))
    )


def revenue_quantiles(purchases: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute exact revenue quantiles at line, invoice and customer grain in a single scan."""
    grains = {"line": "amount", "invoice": "invoice", "customer": "customer_id"}
    when_clauses = " ".join(
        f"WHEN grouping({key}) = 0 THEN '{name}'" for name, key in grains.items()
    )
    lines = purchases.withColumn("amount", F.col("total_price"))
    totals = lines.groupingSets(
        [[key] for key in grains.values()], *grains.values()
    ).agg(
        F.expr(f"CASE {when_clauses} END AS measure"),
        F.expr("if(grouping(amount) = 0, amount, sum(total_price)) AS revenue"),
        F.expr("if(grouping(amount) = 0, count(1), 1) AS weight"),
    )
    quantiles = exact_quantiles(
        totals,
        "revenue",
        [pct / 100 for pct in percentiles],
        ["measure"],
        weight="weight",
    )
    rows = [(name, i, pct) for name in grains for i, pct in enumerate(percentiles)]
    requested = create_literal_table(
        purchases.sparkSession, rows, "measure string, slot int, pct int"
    )
    return requested.join(quantiles, "measure", "left").selectExpr(
        "measure",
        "pct",
        "coalesce(value_count, 0) AS value_count",
        "quantiles[slot] AS quantile_value",
    )


def segment_profile(segments: DataFrame) -> DataFrame:
    """Compute the mean and count of recency, frequency and monetary per segment."""
    aggs = []
    for name in METRICS:
        aggs += [
            F.avg(name).alias(f"{name}_mean"),
            F.count(name).alias(f"{name}_count"),
        ]
    return segments.filter("segment IS NOT NULL").groupBy("segment").agg(*aggs)


def tier_profile(customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Compute the count, mean and sum per tier and ``metric`` (every column except ``key`` and ``segment``)."""
    metrics = {name: name for name in customers.columns if name not in (key, "segment")}
    unpivoted = unpivot_numeric(
        customers.filter("segment IS NOT NULL"), metrics, "metric", keep=["segment"]
    )
    return unpivoted.groupBy("segment", "metric").agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.sum("value").alias("sum_value"),
    )


def segment_top_products(
    purchases: DataFrame, segments: DataFrame, k: int, *, rows: int | None = None
) -> DataFrame:
    """Return each segment's top ``k`` products by ``total_quantity``, with their customer counts.

    Lines are pre-aggregated per customer and product before the join. ``rows`` is an upper bound on the
    row count of ``segments``, if known.
    """
    quantities = purchases.groupBy("customer_id", "description").agg(
        F.sum("quantity").alias("quantity")
    )
    joined = quantities.join(
        broadcast_if_small(segments.select("customer_id", "segment"), rows),
        "customer_id",
    )
    totals = joined.groupBy("segment", "description").agg(
        F.sum("quantity").alias("total_quantity"), F.count("*").alias("customer_count")
    )
    return top_k(totals, k, "total_quantity", "description", by=["segment"])


def segment_migration(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Count customers per ``from_segment`` and ``to_segment``, using ``absent`` where one table lacks the customer."""
    transitions = earlier.selectExpr("customer_id", "segment AS from_segment").join(
        later.selectExpr("customer_id", "segment AS to_segment"), "customer_id", "full"
    )
    group_cols = ["from_segment", "to_segment"]
    counts = (
        transitions.na.fill(ABSENT, group_cols)
        .groupBy(group_cols)
        .agg(F.count("*").alias("customer_count"))
    )
    return _with_share(counts, "from_segment", "from_share")


def segment_tier_crosstab(scorecard: DataFrame) -> DataFrame:
    """Aggregate customer count, past spend and predicted value per ``rfm_segment`` and ``predicted_tier``."""
    group_cols = ["rfm_segment", "predicted_tier"]
    grouped = scorecard.na.fill("none", group_cols).groupBy(group_cols)
    totals = grouped.agg(
        F.count("*").alias("customer_count"),
        F.sum("total_purchase").alias("total_purchase"),
        F.expr("coalesce(sum(clv), 0) AS total_clv"),
    )
    return _with_share(totals, "rfm_segment", "segment_share")


def _with_share(counts: DataFrame, partition_col: str, output_col: str) -> DataFrame:
    group_total = F.sum("customer_count").over(Window.partitionBy(partition_col))
    return counts.withColumn(output_col, F.col("customer_count") / group_total)


def spend_by_rating(ratings: DataFrame, method_cols: Sequence[str]) -> DataFrame:
    """Compute customer count, mean ``actual_spend`` and spend share per ``method`` (rating column) and ``label``.

    Customers that a method did not rate have a null label.
    """
    grouped = ratings.unpivot(
        ["actual_spend"], list(method_cols), "method", "label"
    ).groupBy("method", "label")
    totals = grouped.agg(
        F.count("*").alias("customer_count"), F.sum("actual_spend").alias("spend")
    )
    return totals.withColumns(
        {
            "mean_actual_spend": F.col("spend") / F.col("customer_count"),
            "spend_share": F.try_divide(
                "spend", F.sum("spend").over(Window.partitionBy("method"))
            ),
        }
    ).drop("spend")
