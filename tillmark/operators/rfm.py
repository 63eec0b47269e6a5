"""Recency, frequency and monetary value (RFM): metrics, quintile scores and segments.

The input is either aggregated invoice lines or a pre-aggregated customer export. Both produce
``Metrics``, which ``score_customers`` turns into scores, codes and segments.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import round_for_comparison, nested_literal
from tillmark.functions.dates import elapsed_days, timestamp_ntz_literal, add_days
from tillmark.functions.labels import (
    SCORE_LEVELS,
    SEGMENT_RULES,
    Rules,
    all_codes,
    score_code,
    segment_label,
)
from tillmark.operators.binning import (
    Edges,
    Measure,
    apply_edges,
    compute_exact_edges,
    assign_quantile_bins,
)
from tillmark.operators.channel import prepare_customers
from tillmark.operators.cleaning import clean_transactions, filter_before
from tillmark.operators.customers import customer_totals
from tillmark.operators.joins import lookup_join
from tillmark.quality import TypeFamily, require_columns
from tillmark.runtime import checkpoint, is_small_table

# Days from the latest purchase to the analysis time.
LEDGER_OFFSET_DAYS = 2
EXPORT_OFFSET_DAYS = 1

METRICS = ("recency", "frequency", "monetary")
SCORES = ("recency_score", "frequency_score", "monetary_score")


@dataclass(frozen=True)
class Metrics:
    """A checkpointed table with ``recency``, ``frequency`` and ``monetary``, and the settings for ranking its rows.

    Attributes:
        rows: an upper bound on the row count of ``frame``, or of each of its groups.
        by: the grouping columns within which customers are scored.
        tie_break: the column that breaks frequency ties.
        summed: whether ``monetary`` was summed in nondeterministic order, and so is compared at four decimals.
    """

    frame: DataFrame
    rows: int
    by: Sequence[str]
    tie_break: str
    summed: bool


def analysis_time(
    df: DataFrame, column: str, offset_days: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return a column's ``latest`` timestamp and the ``analysis_time`` ``offset_days`` later, overall or per group."""
    latest = F.max(F.col(column).cast("timestamp_ntz"))
    return df.groupBy(*by).agg(
        latest.alias("latest"), add_days(latest, offset_days).alias("analysis_time")
    )


def metrics_from_totals(
    totals: DataFrame,
    *,
    by: Sequence[str] = (),
    as_of: datetime | None = None,
    offset_days: int = LEDGER_OFFSET_DAYS,
) -> Metrics:
    """Compute RFM metrics for customers with positive spend from the output of ``customer_totals``.

    Recency is measured at ``as_of``, which defaults to ``offset_days`` after the group's latest purchase.
    """
    selected = totals.select(
        *by, "customer_id", "last_purchase", "total_transaction", "total_purchase"
    )
    dated_totals, row_count = _with_analysis_time(selected, by, as_of, offset_days)
    return metrics_from_dated_totals(dated_totals, row_count, by)


def metrics_from_dated_totals(
    totals: DataFrame, rows: int, by: Sequence[str]
) -> Metrics:
    """Like ``metrics_from_totals``, for checkpointed totals with ``analysis_time`` and at most ``rows`` per group."""
    metrics = totals.filter(round_for_comparison("total_purchase") > 0).select(
        *by,
        "customer_id",
        _recency().alias("recency"),
        F.col("total_transaction").alias("frequency"),
        F.col("total_purchase").alias("monetary"),
    )
    return Metrics(metrics, rows, by, tie_break="customer_id", summed=True)


def metrics_from_lines(
    lines: DataFrame,
    *,
    by: Sequence[str] = (),
    as_of: datetime | None = None,
    positive_quantity: bool = True,
) -> Metrics:
    """Compute RFM metrics for customers with positive spend from raw invoice lines, before ``as_of`` if given."""
    purchases = clean_transactions(lines, positive_quantity=positive_quantity)
    filtered = purchases if as_of is None else filter_before(purchases, as_of)
    return metrics_from_totals(customer_totals(filtered, by), by=by, as_of=as_of)


def metrics_from_export(
    customers: DataFrame,
    *,
    by: Sequence[str] = (),
    tie_break: str = "row_id",
    as_of: datetime | None = None,
    offset_days: int = EXPORT_OFFSET_DAYS,
) -> Metrics:
    """Compute RFM metrics for each row of a customer export, keeping ``master_id``. No rows are merged or dropped.

    DataFrames are unordered, so ``tie_break`` names a unique column that breaks frequency ties.
    """
    require_columns(customers, {tie_break: TypeFamily.NUMBER_OR_TEXT})
    keys = list(dict.fromkeys([*by, tie_break, "master_id"]))
    prepared = prepare_customers(customers).select(
        *keys,
        F.col("last_order_date").cast("timestamp_ntz").alias("last_purchase"),
        F.col("order_num_total").alias("frequency"),
        F.col("customer_value_total").alias("monetary"),
    )
    dated_totals, row_count = _with_analysis_time(prepared, by, as_of, offset_days)
    metrics = dated_totals.withColumn("recency", _recency()).select(*keys, *METRICS)
    return Metrics(metrics, row_count, by, tie_break, summed=False)


def score_customers(
    metrics: Metrics,
    *,
    rules: Rules = SEGMENT_RULES,
    approximate: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add the three scores from 1 to 5, the codes ``rf_score`` and ``rfm_score``, and ``segment``.

    The most recent customers score 5. Tied recency or monetary values share a score. Frequency
    has too many ties for that, so they are broken by the tie-break column.
    """
    segmented = _assign_segments(
        metrics, SCORES, rules, approximate=approximate, strict=strict
    )
    return segmented.withColumn("rfm_score", score_code(*SCORES))


def build_segment_table(
    metrics: Metrics, *, rules: Rules = SEGMENT_RULES, strict: bool = False
) -> DataFrame:
    """Add each customer's ``segment`` to the metrics. ``monetary`` does not affect segments, so it is not ranked."""
    return _assign_segments(metrics, SCORES[:2], rules, strict=strict).select(
        *metrics.frame.columns, "segment"
    )


def score_edges(metrics: Metrics) -> Edges:
    """Compute the quintile edges of the three metrics, without tie-breaking, for scoring other periods."""
    return compute_exact_edges(
        metrics.frame,
        _build_measures(metrics, split_ties=False),
        SCORE_LEVELS,
        rows=metrics.rows,
    )


def score_with_edges(metrics: Metrics, edges: Edges) -> DataFrame:
    """Add the three scores using the ``score_edges`` of another period."""
    return _invert_recency_score(
        apply_edges(metrics.frame, _build_measures(metrics, split_ties=False), edges)
    )


def label_by_rules(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``scores`` row once per ``rule_set``, with the ``rule_id`` and ``segment`` for its ``rfm_score``.

    The matching rule with the lowest ID takes precedence. If none matches, the label falls back to the code. Invalid
    patterns match nothing. Rules are evaluated against the 125 possible codes rather than per customer.
    """
    is_valid_regex = "try_reflect('java.util.regex.Pattern', 'matches', code_pattern, '') IS NOT NULL"
    validated_rules = rules.withColumn(
        "code_pattern", F.expr(f"if({is_valid_regex}, code_pattern, NULL)")
    )
    candidates = validated_rules.withColumn(
        "rfm_score", F.explode(nested_literal(all_codes(3), "array<string>"))
    )
    first_matches = candidates.groupBy("rule_set", "rfm_score").agg(
        F.expr(
            "min(if(rfm_score RLIKE code_pattern, struct(rule_id, segment), NULL)) AS rule"
        )
    )
    labels = first_matches.selectExpr(
        "rule_set",
        "rfm_score",
        "rule.rule_id",
        "coalesce(rule.segment, rfm_score) AS segment",
    )
    return lookup_join(scores.drop("segment"), labels, ["rfm_score"])


def _with_analysis_time(
    customers: DataFrame, by: Sequence[str], as_of: datetime | None, offset_days: int
) -> tuple[DataFrame, int]:
    """Checkpoint the customers, add ``analysis_time``, and return the result with its row count."""
    checkpointed = checkpoint(customers, latest=F.max("last_purchase"))
    if by and as_of is None:
        analysis_times = analysis_time(
            checkpointed.frame, "last_purchase", offset_days, by
        )
        # A large customer count may far exceed the group count, so omit the bound and let the join count the groups.
        max_groups = (
            checkpointed.rows
            if is_small_table(customers.sparkSession, checkpointed.rows)
            else None
        )
        return (
            lookup_join(
                checkpointed.frame, analysis_times, by, "left", rows=max_groups
            ),
            checkpointed.rows,
        )
    analysis_ts = (
        timestamp_ntz_literal(as_of)
        if as_of
        else add_days(timestamp_ntz_literal(checkpointed.stats["latest"]), offset_days)
    )
    return (
        checkpointed.frame.withColumn("analysis_time", analysis_ts),
        checkpointed.rows,
    )


def _recency() -> Column:
    return elapsed_days(F.col("last_purchase"), F.col("analysis_time"))


def _assign_segments(
    metrics: Metrics,
    score_cols: Sequence[str],
    rules: Rules,
    *,
    approximate: bool = False,
    strict: bool = False,
) -> DataFrame:
    measures = {
        name: measure
        for name, measure in _build_measures(metrics, split_ties=True).items()
        if name in score_cols
    }
    binned = assign_quantile_bins(
        metrics.frame,
        measures,
        SCORE_LEVELS,
        by=metrics.by,
        rows=metrics.rows,
        approximate=approximate,
        strict=strict,
    )
    scored = _invert_recency_score(binned).withColumn(
        "rf_score", score_code(*SCORES[:2])
    )
    return scored.withColumn("segment", segment_label(F.col("rf_score"), rules))


def _build_measures(metrics: Metrics, *, split_ties: bool) -> dict[str, Measure]:
    return {
        "recency_score": Measure("recency"),
        "frequency_score": Measure(
            "frequency", metrics.tie_break if split_ties else None
        ),
        "monetary_score": Measure(
            round_for_comparison("monetary") if metrics.summed else "monetary"
        ),
    }


def _invert_recency_score(binned: DataFrame) -> DataFrame:
    return binned.withColumn("recency_score", SCORE_LEVELS + 1 - F.col("recency_score"))
