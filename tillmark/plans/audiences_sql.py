"""DuckDB SQL equivalents of the ``audiences`` queries."""

from tillmark.plans.loading_sql import INGEST_CHANNEL_CSV
from tillmark.plans.segments_sql import RFM_SEGMENTS, score_export_sql
from tillmark.plans.text_sql import CLEAN_CONTACTS
from tillmark.plans.upkeep_sql import UPSERT_CHANNEL_CUSTOMERS

_MEN_OR_CHILDREN_FILTER = "regexp_matches(interested_in_categories_12, 'ERKEK|COCUK')"


def _standing_audiences_sql(customers_sql: str, tiebreaker: str) -> str:
    return f"""
        WITH scored AS ({score_export_sql(customers_sql, tiebreaker)})
        SELECT 'new_brand' AS audience, * FROM scored
        WHERE contains(interested_in_categories_12, 'KADIN') AND master_id IN (
            SELECT master_id FROM scored WHERE segment IN ('champions', 'loyal_customers'))
        UNION ALL
        SELECT 'discount' AS audience, * FROM scored
        WHERE {_MEN_OR_CHILDREN_FILTER} AND master_id IN (
            SELECT master_id FROM scored WHERE segment IN ('cant_loose', 'hibernating', 'new_customers'))"""


AUDIENCE_NEW_CUSTOMERS = f"""
    SELECT row_number() OVER (ORDER BY customer_id) - 1 AS row_no, customer_id AS new_customer_id
    FROM ({RFM_SEGMENTS}) WHERE segment = 'new_customers'"""

AUDIENCE_CONTACT_LIST = f"""
    SELECT customer_id, segment, id IS NOT NULL AS has_contact, last_name, email
    FROM ({RFM_SEGMENTS}) LEFT JOIN ({CLEAN_CONTACTS}) ON id = customer_id"""

FILTER_INTERESTS = f"SELECT * FROM channel_customers WHERE {_MEN_OR_CHILDREN_FILTER}"

_EXPORT_AUDIENCES = _standing_audiences_sql("FROM channel_customers", "row_id")

AUDIENCE_NEW_BRAND = (
    f"SELECT master_id FROM ({_EXPORT_AUDIENCES}) WHERE audience = 'new_brand'"
)

AUDIENCE_DISCOUNT = (
    f"SELECT master_id FROM ({_EXPORT_AUDIENCES}) WHERE audience = 'discount'"
)

_VALID_RECORDS = f"FROM ({INGEST_CHANNEL_CSV}) WHERE status = 'ok'"

AUDIENCES_FROM_CSV = f"SELECT audience, line_id, master_id FROM ({_standing_audiences_sql(_VALID_RECORDS, 'line_id')})"

CAMPAIGN_AUDIENCES = f"""
    SELECT campaign_id, master_id
    FROM campaigns JOIN ({score_export_sql("FROM channel_customers", "row_id")}) ON list_contains(segments, segment)
    WHERE master_id IS NOT NULL
    INTERSECT
    SELECT campaign_id, master_id
    FROM campaigns, channel_customers
    WHERE coalesce(len(interests), 0) = 0
       OR len(list_filter(interests, lambda entry: contains(interested_in_categories_12, entry))) > 0"""

AUDIENCE_OVERLAP = f"""
    WITH members AS (SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size FROM ({CAMPAIGN_AUDIENCES}))
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.size AS size_a, b.size AS size_b,
           count(*) AS shared_count, shared_count / (size_a + size_b - shared_count) AS overlap_share
    FROM members AS a JOIN members AS b ON a.master_id = b.master_id AND a.campaign_id < b.campaign_id
    GROUP BY 1, 2, 3, 4"""

_LATEST_CUSTOMER_ROWS = """
    FROM channel_customers WHERE master_id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY master_id)"""

AUDIENCE_CHANGES = f"""
    WITH earlier AS (SELECT audience, master_id FROM ({_standing_audiences_sql(_LATEST_CUSTOMER_ROWS, "master_id")})),
         later AS (SELECT audience, master_id FROM ({_standing_audiences_sql(UPSERT_CHANNEL_CUSTOMERS, "master_id")}))
    SELECT *, 'added' AS change_type FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'removed' AS change_type FROM (FROM earlier EXCEPT FROM later)"""

_TOTALS = """
    SELECT master_id, order_num_total_ever_online + order_num_total_ever_offline AS orders,
           customer_value_total_ever_online + customer_value_total_ever_offline AS spend"""

CAMPAIGN_RESPONSE = f"""
    WITH outcomes AS (
        SELECT master_id, later.spend - earlier.spend AS added,
               (later.orders > earlier.orders AND NOT isnan(later.orders)) IS TRUE AS bought
        FROM ({_TOTALS} {_LATEST_CUSTOMER_ROWS}) AS earlier
        JOIN ({_TOTALS} FROM ({UPSERT_CHANNEL_CUSTOMERS})) AS later USING (master_id))
    SELECT campaign_id, count(chosen) AS audience_size, count(chosen) FILTER (bought) AS buyer_count,
           coalesce(sum(added) FILTER (chosen AND bought AND NOT isnan(added)), 0) AS added_spend,
           avg(bought::INTEGER) FILTER (chosen) AS response_rate,
           avg(bought::INTEGER) FILTER (chosen IS NULL) AS rest_rate, response_rate / nullif(rest_rate, 0) AS lift
    FROM campaigns LEFT JOIN outcomes ON true
    LEFT JOIN (SELECT *, true AS chosen FROM ({CAMPAIGN_AUDIENCES})) USING (campaign_id, master_id)
    GROUP BY campaign_id"""
