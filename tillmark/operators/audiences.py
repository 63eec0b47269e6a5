"""Campaign audience selection by customer segment and product category interest."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.text import contains_any
from tillmark.operators.joins import is_balanced, semi_join, lookup_join
from tillmark.runtime import checkpoint

CATEGORIES_COLUMN = "interested_in_categories_12"


@dataclass(frozen=True)
class Audience:
    """Targeting criteria: customers in any of ``segments`` whose categories contain any substring in ``interests``."""

    segments: Sequence[str]
    interests: Sequence[str]


# The two predefined campaigns. KADIN, ERKEK and COCUK are the women's, men's and children's categories.
NEW_BRAND = Audience(segments=("champions", "loyal_customers"), interests=("KADIN",))
DISCOUNT = Audience(
    segments=("cant_loose", "hibernating", "new_customers"),
    interests=("ERKEK", "COCUK"),
)
STANDING_AUDIENCES = {"new_brand": NEW_BRAND, "discount": DISCOUNT}


def filter_interests(customers: DataFrame, interests: Sequence[str]) -> DataFrame:
    """Keep rows whose categories contain any of ``interests``, including as a substring of a longer name."""
    return customers.filter(contains_any(F.col(CATEGORIES_COLUMN), interests))


def select_audiences(
    customers: DataFrame,
    segments: DataFrame,
    audiences: Mapping[str, Audience],
    by: Sequence[str] = (),
    *,
    unique: bool = False,
) -> DataFrame:
    """Return each row of ``customers`` once per matching ``audience``, without the categories column.

    The interest must match on the row itself; the segment can match on any ``segments`` row with its ``master_id``.
    Set ``unique`` to avoid a shuffle when ``segments`` has one row per customer and group.
    """
    interest_filters = {
        name: contains_any(F.col(CATEGORIES_COLUMN), spec.interests)
        for name, spec in audiences.items()
    }
    segment_filters = {
        name: F.col("segment").isin(*spec.segments) for name, spec in audiences.items()
    }
    interested = _explode_audiences(customers, interest_filters).drop(CATEGORIES_COLUMN)
    return semi_join(
        interested,
        _explode_audiences(segments, segment_filters),
        [*by, "audience", "master_id"],
        unique=unique,
    )


def campaign_audiences(
    customers: DataFrame,
    segments: DataFrame,
    campaigns: DataFrame,
    *,
    rows: int | None = None,
) -> DataFrame:
    """Return one row per ``campaign_id`` and ``master_id`` matching one of its ``segments`` and one of its ``interests``.

    The two conditions may be met by different rows of the same customer. A campaign with no interests matches
    everyone in its segments, and one with no segments matches nobody. Customers are equi-joined to campaigns
    on segment, so their categories are only checked against campaigns that target their segment.

    ``rows`` is an upper bound on the row count of ``segments``. Passing it avoids a checkpoint and a shuffle.
    """
    # Segments have low cardinality, so collect them per customer to deduplicate within the join's own shuffle.
    by_customer = segments.filter("master_id IS NOT NULL").groupBy("master_id")
    customer_segments = by_customer.agg(
        F.explode(F.collect_set("segment")).alias("segment")
    )
    targets = campaigns.select(
        "campaign_id",
        "interests",
        F.explode(F.array_distinct("segments")).alias("segment"),
    )
    profiles = customers.filter("master_id IS NOT NULL").select(
        "master_id", CATEGORIES_COLUMN
    )
    # The final distinct handles duplicate profiles. Deduplicating earlier is only worth a shuffle for skewed ids.
    balanced = is_balanced(profiles, ["master_id"])
    if not balanced:
        profiles = checkpoint(profiles.distinct()).frame
    segmented = lookup_join(
        profiles,
        customer_segments,
        ["master_id"],
        rows=rows,
        row_key=[CATEGORIES_COLUMN],
        balanced=balanced,
    )
    candidates = lookup_join(
        segmented, targets, ["segment"], row_key=["master_id", CATEGORIES_COLUMN]
    )
    no_interests = "interests IS NULL OR size(interests) = 0"
    matching = candidates.filter(
        f"{no_interests} OR exists(interests, text -> contains({CATEGORIES_COLUMN}, text))"
    )
    return matching.select("campaign_id", "master_id").distinct()


def audience_overlap(members: DataFrame) -> DataFrame:
    """Compute audience sizes, shared customer count and Jaccard similarity for each pair of overlapping campaigns.

    Customers are pre-aggregated by their set of campaigns, so pairs are generated per set, not per customer.
    """
    per_customer = members.groupBy("master_id").agg(
        F.sort_array(F.collect_set("campaign_id")).alias("campaigns")
    )
    campaign_sets = checkpoint(
        per_customer.groupBy("campaigns").agg(F.count("*").alias("customers"))
    ).frame
    exploded = campaign_sets.selectExpr(
        "*", "posexplode(campaigns) AS (position, campaign_a)"
    )
    sizes = exploded.groupBy("campaign_a").agg(F.sum("customers").alias("size_a"))
    overlaps = (
        exploded.withColumn(
            "campaign_b",
            F.expr("explode(slice(campaigns, position + 2, size(campaigns)))"),
        )
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("customers").alias("shared_count"))
    )
    joined = overlaps.join(sizes, "campaign_a").join(
        sizes.toDF("campaign_b", "size_b"), "campaign_b"
    )
    return joined.selectExpr(
        "campaign_a",
        "campaign_b",
        "size_a",
        "size_b",
        "shared_count",
        "shared_count / (size_a + size_b - shared_count) AS overlap_share",
    )


def campaign_response(
    members: DataFrame, outcomes: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute response rate, added spend and lift over non-members for every campaign, including empty ones.

    ``outcomes`` has ``bought`` and ``added_spend`` for every customer. Non-member counts are the totals minus the
    audience, so non-members are never materialized per campaign. Ratios with a zero denominator are null.
    """
    checkpointed = checkpoint(outcomes, buyers=F.count_if("bought"))
    # A customer appears at most once per campaign, so the join has no hot keys.
    member_outcomes = lookup_join(
        members,
        checkpointed.frame,
        ["master_id"],
        rows=checkpointed.rows,
        balanced=True,
    )
    totals = member_outcomes.groupBy("campaign_id").agg(
        F.count("*").alias("audience_size"),
        F.count_if("bought").alias("buyer_count"),
        F.sum("added_spend").alias("added_spend"),
    )
    response_rate = F.try_divide("buyer_count", "audience_size")
    baseline_rate = F.try_divide(
        checkpointed.stats["buyers"] - F.col("buyer_count"),
        checkpointed.rows - F.col("audience_size"),
    )
    rates = {
        "response_rate": response_rate,
        "rest_rate": baseline_rate,
        "lift": F.try_divide(response_rate, baseline_rate),
    }
    return (
        campaigns.select("campaign_id")
        .join(totals, "campaign_id", "left")
        .na.fill(0)
        .withColumns(rates)
    )


def find_membership_changes(members: DataFrame, is_new_column: str) -> DataFrame:
    """Find audience members added or removed between two snapshots, identified by the boolean ``is_new_column``."""
    membership = members.groupBy("audience", "master_id").agg(
        F.bool_or(is_new_column).alias("in_new"),
        F.bool_and(is_new_column).alias("only_new"),
    )
    changed = membership.filter("only_new OR NOT in_new")
    return changed.selectExpr(
        "audience", "master_id", "if(in_new, 'added', 'removed') AS change_type"
    )


def _explode_audiences(frame: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return frame.withColumn("audience", F.explode(names)).filter(
        "audience IS NOT NULL AND master_id IS NOT NULL"
    )
