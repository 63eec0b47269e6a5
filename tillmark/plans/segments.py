"""RFM (recency, frequency, monetary) customer segmentation and segment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.jobs import segmentation
from tillmark.jobs.history import SegmentHistory, SnapshotTable, restate_segments
from tillmark.operators import reports, rfm
from tillmark.operators.cleaning import (
    clean_transactions,
    filter_before,
    filter_on_or_after,
)
from tillmark.operators.clustering import cluster_customers
from tillmark.plans.inputs import (
    FIRST_YEAR_SHEET,
    SECOND_YEAR_START,
    channel_customers,
    invoice_lines,
    purchases,
)
from tillmark.runtime import run_in_parallel, make_run_path
from tillmark.sources.tables import read_table

_EXPORT_KEYS = ("row_id", "master_id AS customer_id")


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment ledger customers by recency and frequency, and export the segment table."""
    return segmentation.segment_ledger(
        invoice_lines(spark, folder), csv=True, output=make_run_path(spark, "segments")
    )


def rfm_segments_from_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Score and segment every row of the customer export."""
    scored_df = segmentation.segment_export(channel_customers(spark, folder))
    return scored_df.selectExpr(
        *_EXPORT_KEYS, *rfm.METRICS, "rf_score", "rfm_score", "segment"
    )


def rfm_segments_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Segment first-year customers from the ledger workbooks, and export the segments and new customers."""
    workbooks_df = read_table(spark, folder, "workbooks")
    return segmentation.segment_workbooks(
        workbooks_df, FIRST_YEAR_SHEET, make_run_path(spark, "workbook_segments")
    )


def rfm_segments_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw CSV customer exports, segment the customers and export the segment table."""
    return segmentation.segment_csv(
        read_table(spark, folder, "channel_csv_lines"),
        make_run_path(spark, "csv_segments"),
    )


def rfm_segments_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Segment customers within each country, processing all countries together."""
    return rfm.build_segment_table(
        rfm.metrics_from_lines(invoice_lines(spark, folder), by=["country"])
    )


def analysis_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger's latest purchase timestamp and the analysis time used to compute recency."""
    return rfm.analysis_time(
        purchases(spark, folder), "invoice_date", rfm.LEDGER_OFFSET_DAYS
    )


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unscored RFM metrics for each ledger customer."""
    return _ledger_metrics(spark, folder).frame


def rfm_metrics_from_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unscored RFM metrics for each export row."""
    return rfm.metrics_from_export(channel_customers(spark, folder)).frame.selectExpr(
        *_EXPORT_KEYS, *rfm.METRICS
    )


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three quintile scores and the combined RF and RFM codes for each ledger customer."""
    scored_df = rfm.score_customers(_ledger_metrics(spark, folder))
    return scored_df.select("customer_id", *rfm.SCORES, "rf_score", "rfm_score")


def rfm_scores_frozen_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Save the first year's quintile edges, and score the second year's customers against them."""
    lines_df = invoice_lines(spark, folder)
    edges_path = make_run_path(spark, "score_edges")
    second_year_metrics, _ = run_in_parallel(
        spark,
        lambda: rfm.metrics_from_lines(filter_on_or_after(lines_df, SECOND_YEAR_START)),
        lambda: segmentation.save_quintile_edges(
            filter_before(lines_df, SECOND_YEAR_START), edges_path
        ),
    )
    return segmentation.score_with_saved_edges(second_year_metrics, edges_path).select(
        "customer_id", *rfm.SCORES
    )


def segment_labels_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Label each ledger customer using the first matching regex rule in each marketing rule set."""
    labelled_df = rfm.label_by_rules(
        rfm_scores(spark, folder), read_table(spark, folder, "segment_rules")
    )
    return labelled_df.select(
        "customer_id", "rule_set", "rfm_score", "rule_id", "segment"
    )


def rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group ledger customers into five clusters by their RFM metrics."""
    return cluster_customers(_ledger_metrics(spark, folder))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size and mean RFM metrics of each segment, for both the ledger and the export."""
    ledger_profile_df, export_profile_df = run_in_parallel(
        spark,
        lambda: reports.segment_profile(
            rfm.build_segment_table(_ledger_metrics(spark, folder))
        ),
        lambda: reports.segment_profile(
            rfm.build_segment_table(
                rfm.metrics_from_export(channel_customers(spark, folder))
            )
        ),
    )
    return ledger_profile_df.select(F.lit("lines").alias("origin"), "*").union(
        export_profile_df.select(F.lit("summary"), "*")
    )


def segment_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by quantity for each segment."""
    lines_df = invoice_lines(spark, folder)
    metrics = rfm.metrics_from_lines(lines_df)
    return reports.segment_top_products(
        clean_transactions(lines_df),
        rfm.build_segment_table(metrics),
        5,
        rows=metrics.rows,
    )


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer transitions between segments from the first trading year to the second."""
    lines_df = invoice_lines(spark, folder)
    first_year_df, second_year_df = run_in_parallel(
        spark,
        lambda: segmentation.segment_ledger(filter_before(lines_df, SECOND_YEAR_START)),
        lambda: segmentation.segment_ledger(
            filter_on_or_after(lines_df, SECOND_YEAR_START)
        ),
    )
    return reports.segment_migration(first_year_df, second_year_df)


def rfm_monthly_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill month-end snapshots of the segment table."""
    table = SnapshotTable(spark, make_run_path(spark, "monthly_segments"))
    table.backfill(invoice_lines(spark, folder))
    return table.read()


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of customer segments, and merge in the latest month."""
    history = SegmentHistory(spark, make_run_path(spark, "segment_history"))
    history.update(invoice_lines(spark, folder))
    return history.read()


def segment_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose segment in a closed month changes once late-arriving lines are included."""
    return restate_segments(
        invoice_lines(spark, folder), make_run_path(spark, "restatements")
    )


def _ledger_metrics(spark: SparkSession, folder: str) -> rfm.Metrics:
    return rfm.metrics_from_lines(invoice_lines(spark, folder))
