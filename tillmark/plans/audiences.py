"""Campaign audience queries."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.jobs import campaigns
from tillmark.jobs.segmentation import segment_ledger
from tillmark.operators import audiences
from tillmark.plans.inputs import channel_customers, invoice_lines
from tillmark.runtime import make_run_path
from tillmark.sources.tables import read_table


def audience_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ledger's new-customer segment with row numbers."""
    segments = segment_ledger(invoice_lines(spark, folder))
    return campaigns.export_new_customers(
        segments, make_run_path(spark, "new_customers")
    )


def audience_contact_list(spark: SparkSession, folder: str) -> DataFrame:
    """Export a mailing list per ledger segment, with normalized names and email addresses."""
    segments = segment_ledger(invoice_lines(spark, folder))
    contacts = read_table(spark, folder, "contacts")
    return campaigns.export_mailing_lists(
        segments, contacts, make_run_path(spark, "mailing_lists")
    )


def filter_interests(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the customer export by interest in men's or children's categories, regardless of segment."""
    return audiences.filter_interests(
        channel_customers(spark, folder), audiences.DISCOUNT.interests
    )


def audience_new_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Export the brand launch audience: loyal customers interested in women's categories."""
    return _export_standing_audience(spark, folder, "new_brand")


def audience_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Export the discount audience: lapsed and new customers interested in men's or children's categories."""
    return _export_standing_audience(spark, folder, "discount")


def audiences_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Build and export the new-brand and discount audiences from raw CSV exports."""
    return campaigns.audiences_from_csv(
        read_table(spark, folder, "channel_csv_lines"),
        make_run_path(spark, "audiences"),
    )


def campaign_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Select and export the audiences for all requested campaigns in one run."""
    customers = channel_customers(spark, folder)
    requests = read_table(spark, folder, "campaigns")
    return campaigns.export_campaigns(
        customers, requests, make_run_path(spark, "campaigns")
    )


def campaign_response(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign audience's response rate with that of untargeted customers."""
    updates = read_table(spark, folder, "channel_updates")
    requests = read_table(spark, folder, "campaigns")
    return campaigns.measure_response(
        channel_customers(spark, folder), updates, requests
    )


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the audience overlap for each pair of campaigns."""
    members = campaigns.select_campaign_members(
        channel_customers(spark, folder), read_table(spark, folder, "campaigns")
    )
    return audiences.audience_overlap(members)


def audience_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List customers added to or removed from the new-brand and discount audiences after upserting later exports."""
    return campaigns.audience_changes(
        channel_customers(spark, folder), read_table(spark, folder, "channel_updates")
    )


def _export_standing_audience(spark: SparkSession, folder: str, name: str) -> DataFrame:
    audience_specs = {name: audiences.STANDING_AUDIENCES[name]}
    members = campaigns.export_audiences(
        channel_customers(spark, folder), make_run_path(spark, name), audience_specs
    )
    return members.select("master_id")
