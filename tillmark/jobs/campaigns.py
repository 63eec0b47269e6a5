"""Marketing audience selection and CSV export."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.jobs.ingest import ingest_valid_records
from tillmark.operators import audiences, channel, rfm
from tillmark.operators.audiences import CATEGORIES_COLUMN, STANDING_AUDIENCES, Audience
from tillmark.operators.contacts import build_mailing_list
from tillmark.quality import log
from tillmark.runtime import checkpoint, run_in_parallel
from tillmark.sources.sinks import write_csv, write_header_only, write_numbered_csv

# Days from the latest order to the analysis time, when segmenting for audiences.
_OFFSET_DAYS = 2


def export_new_customers(segments: DataFrame, output: str) -> DataFrame:
    """Write and return ``new_customers``: the IDs in that segment, numbered from 0 in ascending order."""
    ids = segments.filter("segment = 'new_customers'").selectExpr(
        "customer_id AS new_customer_id"
    )
    return write_numbered_csv(ids, f"{output}/new_customers", "new_customer_id")


def export_audiences(
    customers: DataFrame,
    output: str,
    definitions: Mapping[str, Audience] = STANDING_AUDIENCES,
    *,
    tie_break: str = "row_id",
    strict: bool = False,
) -> DataFrame:
    """Segment a customer export, write each audience's IDs to ``<name>_audience``, and log its row count.

    Returns ``audience``, the tie-break column and ``master_id`` for every selected row.
    """
    segments = _segment_customers(customers, tie_break=tie_break, strict=strict)
    keys = list(dict.fromkeys([tie_break, "master_id"]))
    selected = audiences.select_audiences(
        customers.select(*keys, CATEGORIES_COLUMN), segments, definitions
    )
    members = checkpoint(selected.select("audience", *keys)).frame
    run_in_parallel(
        customers.sparkSession,
        *(partial(_write_audience, members, name, output) for name in definitions),
    )
    return members


def audiences_from_csv(
    lines: DataFrame,
    output: str,
    *,
    date_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run ``ingest_exports``, then ``export_audiences``. Report unparseable dates, or raise if ``strict``."""
    records = ingest_valid_records(lines, output)
    channel.check_dates(records, date_format, strict=strict)
    parsed = channel.parse_date_columns(records, date_format)
    return export_audiences(parsed, output, tie_break="line_id", strict=strict)


def select_campaign_members(customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Segment a customer export and select the audience for each row of ``campaigns``."""
    segments = _segment_customers(customers)
    return audiences.campaign_audiences(
        customers, segments, campaigns, rows=segments.count()
    )


def export_campaigns(
    customers: DataFrame, campaigns: DataFrame, output: str
) -> DataFrame:
    """Write campaign members to ``campaign_audiences``, partitioned by campaign, and return them.

    An empty campaign gets a header-only file to distinguish it from a failed export.
    """
    members = checkpoint(select_campaign_members(customers, campaigns)).frame
    path = f"{output}/campaign_audiences"
    write_csv(members, path, partition_by=["campaign_id"])
    empty_campaigns = campaigns.select("campaign_id").subtract(
        members.select("campaign_id").distinct()
    )
    for (campaign_id,) in empty_campaigns.toLocalIterator():
        write_header_only(
            customers.sparkSession, f"{path}/campaign_id={campaign_id}", ["master_id"]
        )
    return members


def measure_response(
    customers: DataFrame, updates: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compare the response of each campaign's members and non-members, based on orders in later exports."""
    outcomes = channel.orders_since_export(customers, updates)
    return audiences.campaign_response(
        select_campaign_members(customers, campaigns), outcomes, campaigns
    )


def export_mailing_lists(
    segments: DataFrame, contacts: DataFrame, output: str
) -> DataFrame:
    """Write and return ``mailing_lists``: names and addresses, partitioned by segment."""
    mailing_list = checkpoint(build_mailing_list(segments, contacts)).frame
    write_csv(mailing_list, f"{output}/mailing_lists", partition_by=["segment"])
    return mailing_list


def audience_changes(
    customers: DataFrame,
    updates: DataFrame,
    definitions: Mapping[str, Audience] = STANDING_AUDIENCES,
) -> DataFrame:
    """Return the customers ``added`` to or ``removed`` from each audience after upserting the updates.

    Scores are relative, so both snapshots are fully segmented, and membership can also change for customers
    without an update.
    """
    required_cols = [*channel.EXPORT_COLUMNS, CATEGORIES_COLUMN]
    old = channel.current_customers(customers.select("row_id", *required_cols))
    new = channel.upsert_customers(old, updates)
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    snapshots = checkpoint(combined.select("is_new", *required_cols)).frame
    segments = rfm.build_segment_table(
        rfm.metrics_from_export(snapshots, by=["is_new"], tie_break="master_id")
    )
    members = audiences.select_audiences(
        snapshots.select("is_new", "master_id", CATEGORIES_COLUMN),
        segments,
        definitions,
        ["is_new"],
        unique=True,
    )
    return audiences.find_membership_changes(members, "is_new")


def _segment_customers(
    customers: DataFrame, *, tie_break: str = "row_id", strict: bool = False
) -> DataFrame:
    metrics = rfm.metrics_from_export(
        customers, tie_break=tie_break, offset_days=_OFFSET_DAYS
    )
    return rfm.build_segment_table(metrics, strict=strict)


def _write_audience(members: DataFrame, name: str, output: str) -> None:
    row_count = write_csv(
        members.filter(F.col("audience") == name).select("master_id"),
        f"{output}/{name}_audience",
    )
    log.info("audience %s has %d rows", name, row_count)
