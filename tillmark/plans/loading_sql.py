"""DuckDB SQL equivalents of the ``loading`` queries. Workbook queries are omitted because SQL cannot read workbooks."""

from tillmark.plans.historical_sql import CUSTOMER_TOTALS
from tillmark.sources.schemas import EXPORT_RECORD_SCHEMA

# A line is well-formed if it splits into 12 fields that reproduce the raw line when rejoined.
_FIELDS = """
    SELECT line_id,
           CASE WHEN len(pieces) = 12 AND array_to_string(pieces, ',') = raw_line THEN list_transform(
               pieces, lambda p: CASE WHEN p LIKE '"%' THEN replace(p[2:-2], '""', '"') ELSE p END) END AS fields
    FROM (SELECT *, regexp_extract_all(raw_line || ',', '((?:"[^"]*")+|[^",]*),', 1) AS pieces FROM channel_csv_lines)
    WHERE line_no <> 1 AND raw_line <> ''"""

_VALUES = ", ".join(
    f"(CASE WHEN status = 'ok' THEN nullif(fields[{position}], '') END)::{field.dataType.simpleString()} AS {field.name}"
    for position, field in enumerate(EXPORT_RECORD_SCHEMA, start=1)
)

INGEST_CHANNEL_CSV = rf"""
    SELECT line_id, status, {_VALUES}
    FROM (
        SELECT *, CASE WHEN fields IS NULL THEN 'bad_shape'
                       WHEN regexp_full_match(array_to_string(fields[8:11], '|') || '|', '((-?\d+(\.\d+)?)?\|){{4}}')
                       THEN 'ok' ELSE 'bad_number' END AS status
        FROM ({_FIELDS}))"""

INFER_CSV_TYPES = rf"""
    SELECT column_no::INTEGER AS column_no, column_name,
           count(*) FILTER (field = '') AS empty_count,
           count(*) FILTER (regexp_full_match(field, '-?\d+')) AS whole_count,
           count(*) FILTER (regexp_full_match(field, '-?\d+\.\d+')) AS decimal_count,
           count(field) - empty_count - whole_count - decimal_count AS text_count,
           CASE WHEN text_count > 0 THEN 'string'
                WHEN count(field) > 0 AND whole_count = count(field) THEN 'bigint'
                ELSE 'double' END AS inferred_type
    FROM (SELECT unnest(range(1, 13)) AS column_no, unnest({EXPORT_RECORD_SCHEMA.names}) AS column_name)
    LEFT JOIN (SELECT unnest(range(1, 13)) AS column_no, unnest(fields) AS field FROM ({_FIELDS})) USING (column_no)
    GROUP BY column_no, column_name"""

SINK_CSV_KEYED = CUSTOMER_TOTALS

SINK_CSV_NUMBERED = f"SELECT row_number() OVER (ORDER BY customer_id) - 1 AS row_no, * FROM ({CUSTOMER_TOTALS})"

SINK_CSV_IDS = "SELECT master_id FROM channel_customers WHERE master_id IS NOT NULL"
