"""RFM segmentation jobs, from raw input to the exported segment table."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillmark.functions.labels import SEGMENT_RULES, Rules
from tillmark.jobs.campaigns import export_new_customers
from tillmark.jobs.ingest import ingest_valid_records, sheet_lines
from tillmark.models.store import load_edges, save_edges
from tillmark.operators import rfm
from tillmark.operators.channel import check_dates, parse_date_columns
from tillmark.runtime import run_in_parallel
from tillmark.sources.sinks import write_keyed_csv


def segment_ledger(
    lines: DataFrame,
    *,
    csv: bool = False,
    output: str | None = None,
    as_of: datetime | None = None,
    positive_quantity: bool = True,
    rules: Rules = SEGMENT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Compute RFM metrics and a segment for each customer with positive spend in the raw invoice lines.

    If ``csv`` is set, the table is also written to ``rfm_segments`` under ``output``. Duplicate bin edges caused by
    ties are reported, or raise if ``strict``. Set ``positive_quantity=False`` to include returns.
    """
    if csv and not output:
        raise ValueError("writing CSV needs an output folder")
    metrics = rfm.metrics_from_lines(
        lines, as_of=as_of, positive_quantity=positive_quantity
    )
    segments = rfm.build_segment_table(metrics, rules=rules, strict=strict)
    if csv:
        write_keyed_csv(segments, f"{output}/rfm_segments")
    return segments


def segment_workbooks(
    files: DataFrame, sheet: str, output: str, **options
) -> DataFrame:
    """Run ``segment_ledger`` on ``sheet`` across all workbooks, writing ``rfm_segments`` and ``new_customers``."""
    segments = segment_ledger(
        sheet_lines(files, sheet, output), csv=True, output=output, **options
    )
    export_new_customers(segments, output)
    return segments


def segment_export(
    customers: DataFrame,
    *,
    tie_break: str = "row_id",
    offset_days: int = rfm.EXPORT_OFFSET_DAYS,
    date_format: str | None = None,
    rules: Rules = SEGMENT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Compute RFM metrics, scores, codes and a segment for each row of a customer export.

    Unparseable dates and duplicate bin edges are reported, or raise if ``strict``. See ``parse_timestamp`` for
    ``date_format``.
    """
    parsed = parse_date_columns(customers, date_format)
    metrics, _ = run_in_parallel(
        customers.sparkSession,
        lambda: rfm.metrics_from_export(
            parsed, tie_break=tie_break, offset_days=offset_days
        ),
        lambda: check_dates(customers, date_format, strict=strict),
    )
    return rfm.score_customers(metrics, rules=rules, strict=strict)


def segment_csv(
    lines: DataFrame,
    output: str,
    *,
    date_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Segment raw CSV exports and write ``rfm_segments`` as CSV under ``output``, with one row per valid record.

    ``lines`` is raw text, e.g. from ``read_csv_lines`` on a folder of plain exports. Frequency ties are broken by
    ``line_id``, which in that case orders by file name, then line number. Malformed lines are quarantined and do not
    affect scores.
    """
    scored = segment_export(
        ingest_valid_records(lines, output),
        tie_break="line_id",
        date_format=date_format,
        strict=strict,
    )
    segments = scored.selectExpr(
        "line_id",
        "master_id AS customer_id",
        *rfm.METRICS,
        "rf_score",
        "rfm_score",
        "segment",
    )
    write_keyed_csv(segments, f"{output}/rfm_segments")
    return segments


def save_quintile_edges(lines: DataFrame, path: str) -> None:
    """Compute RFM quintile edges from invoice lines and save them for ``score_with_saved_edges``."""
    save_edges(lines.sparkSession, rfm.score_edges(rfm.metrics_from_lines(lines)), path)


def score_with_saved_edges(metrics: rfm.Metrics, path: str) -> DataFrame:
    """Score customers against saved bin edges, so that scores are comparable across periods."""
    return rfm.score_with_edges(metrics, load_edges(metrics.frame.sparkSession, path))
