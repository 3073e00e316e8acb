"""DuckDB reference queries for the layer jobs, written against the input tables.

The tests compare each job's output with these queries. The first few constants are common table
expressions reused by the other packages.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from quayflow.schemas import EVENTS, RAW_TABLES, SHIPMENT_COLUMNS, SHIPMENTS

COLUMNS = ", ".join(SHIPMENT_COLUMNS)

VALID_WEIGHT = "coalesce(weight_kg > 0 OR isnan(weight_kg), false)"
KNOWN_ORIGIN = "coalesce(origin_port IN (SELECT port_code FROM raw_ports), false)"
KNOWN_DEST = "coalesce(dest_port IN (SELECT port_code FROM raw_ports), false)"
VALID_SHIPMENT = (
    f"(shipment_id IS NOT NULL AND {VALID_WEIGHT} AND {KNOWN_ORIGIN} AND {KNOWN_DEST})"
)

SILVER_CTES = f"""
ports AS (SELECT DISTINCT port_code, region FROM raw_ports),
customers AS (
    SELECT * FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) = 1),
silver AS (
    SELECT * FROM raw_shipments WHERE {VALID_SHIPMENT}
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1)"""

# All valid snapshots, then silver under each merge policy: latest batch wins, or latest update wins.
UPDATED_SILVER_CTES = f"""{SILVER_CTES},
snapshots AS (
    SELECT *, NULL::DATE AS batch_date FROM raw_shipments WHERE {VALID_SHIPMENT}
    UNION ALL SELECT * FROM shipment_updates WHERE {VALID_SHIPMENT}),
overwritten AS (
    SELECT * FROM snapshots QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY batch_date DESC NULLS LAST, updated_at DESC) = 1),
newest AS (
    SELECT * FROM snapshots QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY updated_at DESC, batch_date DESC NULLS LAST) = 1)"""


def hours_between_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


def month(timestamp: str) -> str:
    return f"date_trunc('month', {timestamp})::DATE"


TRANSIT_HOURS = hours_between_sql("actual_departure_ts", "actual_arrival_ts")
PLANNED_MONTH = month("planned_departure_ts")

LANE_MEASURES = f"""
    count(shipment_id) AS shipments,
    avg({TRANSIT_HOURS}) AS avg_transit_hours,
    avg((actual_arrival_ts <= planned_arrival_ts)::INT) AS on_time_rate,
    sum(total_cost_usd) AS total_spend_usd"""


def lane_kpis_sql(shipments_table: str) -> str:
    return f"""
    SELECT origin_port, o.region AS origin_region, dest_port, d.region AS dest_region,
           service_level, {LANE_MEASURES}
    FROM {shipments_table}
    JOIN ports o ON o.port_code = origin_port JOIN ports d ON d.port_code = dest_port
    GROUP BY ALL"""


def customer_monthly_kpis_sql(
    shipments_table: str, customers_table: str = "customers"
) -> str:
    return f"""
    SELECT s.customer_id, customer_name, segment, industry, {PLANNED_MONTH} AS month,
           count(*) AS shipments,
           sum(total_cost_usd) AS total_spend_usd,
           avg(total_cost_usd) AS avg_shipment_cost_usd,
           avg((actual_arrival_ts <= planned_arrival_ts)::INT) AS on_time_rate,
           avg(coalesce(status = 'Delivered', false)::INT) AS delivered_rate
    FROM {shipments_table} s LEFT JOIN {customers_table} c ON c.customer_id = s.customer_id
    GROUP BY ALL"""


def parsed_lines_sql(dataset: str, schema: StructType, keep: str = "file_name") -> str:
    """Build a query that parses a dataset's landing lines into typed fields with a regex."""
    timestamp_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z?"
    type_formats = {
        "double": (r"[+-]?\d+(\.\d+)?|NaN", "DOUBLE"),
        "int": (r"[+-]?\d+", "INT"),
        "timestamp_ntz": (timestamp_pattern, "TIMESTAMP"),
    }
    select_exprs = []
    corrupt_conditions = [f"len(f) != {len(schema)}"]
    for index, field in enumerate(schema, start=1):
        expr = f"f[{index}]"
        if field.dataType.simpleString() in type_formats:
            pattern, sql_type = type_formats[field.dataType.simpleString()]
            cast = f"try_cast(rtrim({expr}, 'Z') AS {sql_type})"
            expr = f"if(regexp_full_match({expr}, '{pattern}'), {cast}, NULL)"
            corrupt_conditions.append(f"(f[{index}] != '' AND {expr} IS NULL)")
        select_exprs.append(f"{expr} AS {field.name}")
    return rf"""
    SELECT {keep}, {", ".join(select_exprs)},
           if({" OR ".join(corrupt_conditions)}, line_text, NULL) AS corrupt_line
    FROM (
        SELECT {keep}, line_text, [
            CASE WHEN x = '' THEN NULL
                 WHEN x LIKE '"%"' THEN regexp_replace(x[2:-2], '\\(["\\])', '\1', 'g')
                 ELSE x END
            FOR x IN regexp_extract_all(line_text || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS f
        FROM landing_lines
        WHERE dataset = '{dataset}' AND line_no != 1 AND regexp_matches(line_text, '\S'))"""


BRONZE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table.replace("raw_", "bronze_")}' AS table_name, '{field.name}' AS column_name,
        count(*) AS row_count, count(*) - count({field.name}) AS null_count,
        {f"coalesce(sum(length({field.name})), 0)" if field.dataType.typeName() == "string"
         else "NULL"}::BIGINT AS total_chars
    FROM {table}"""
    for table, schema in RAW_TABLES.items()
    for field in schema
)

LATEST_RAW_SHIPMENTS = (
    "SELECT * FROM raw_shipments ORDER BY updated_at DESC, shipment_id LIMIT 5"
)

ALL_EVENTS = "SELECT * FROM raw_events"

LANDED_SHIPMENTS = parsed_lines_sql("shipments", SHIPMENTS)

LANDED_EVENTS = parsed_lines_sql("events", EVENTS)

SILVER_SHIPMENTS = f"WITH {SILVER_CTES} SELECT * FROM silver"

SILVER_CUSTOMERS = f"WITH {SILVER_CTES} SELECT * FROM customers"

ENRICHED_SHIPMENTS = f"""
WITH {SILVER_CTES}
SELECT s.*, o.region AS origin_region, d.region AS dest_region, customer_name, segment, industry,
       {TRANSIT_HOURS} AS transit_hours,
       (actual_arrival_ts <= planned_arrival_ts)::INT AS on_time_flag,
       coalesce(status = 'Delivered', false)::INT AS delivered_flag,
       total_cost_usd AS shipment_cost_usd,
       planned_departure_ts::DATE AS shipment_date
FROM silver s
JOIN ports o ON o.port_code = origin_port
JOIN ports d ON d.port_code = dest_port
LEFT JOIN customers c ON c.customer_id = s.customer_id"""

LANE_KPIS = f"WITH {SILVER_CTES} {lane_kpis_sql('silver')}"

CUSTOMER_MONTHLY_KPIS = f"WITH {SILVER_CTES} {customer_monthly_kpis_sql('silver')}"

LATEST_EVENT_STATUS = """
SELECT shipment_id, event_ts AS latest_event_ts, event_type AS latest_event_type,
       event_location_port AS latest_event_location_port, event_notes AS latest_event_notes
FROM raw_events
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY event_ts DESC NULLS LAST, event_type DESC NULLS LAST,
             event_location_port DESC NULLS LAST, event_notes DESC NULLS LAST) = 1"""

REFRESHED_ROW_COUNTS = f"""
WITH {SILVER_CTES},
kpis(table_name, row_count) AS (
    SELECT 'gold_lane_kpis', count(*) FROM ({lane_kpis_sql("silver")})
    UNION ALL SELECT 'gold_customer_monthly_kpis', count(*) FROM ({customer_monthly_kpis_sql("silver")})
    UNION ALL SELECT 'gold_latest_shipment_event_status', count(DISTINCT shipment_id)
    FROM raw_events)
SELECT 'gold' AS layer, * FROM kpis
UNION ALL SELECT 'warehouse', * FROM kpis
UNION ALL SELECT 'silver', 'silver_shipments', count(*) FROM silver
UNION ALL SELECT 'silver', 'silver_customers', count(*) FROM customers
UNION ALL SELECT 'bronze', 'bronze_shipments', count(*) FROM raw_shipments
UNION ALL SELECT 'bronze', 'bronze_customers', count(*) FROM raw_customers
UNION ALL SELECT 'bronze', 'bronze_events', count(*) FROM raw_events
UNION ALL SELECT 'bronze', 'bronze_ports', count(*) FROM raw_ports"""

INCREMENTAL_REFRESH_GROWTH = f"""
WITH {UPDATED_SILVER_CTES},
sizes(table_name, rows_before, rows_after) AS (
    SELECT 'silver_shipments', (SELECT count(*) FROM silver), (SELECT count(*) FROM overwritten)
    UNION ALL SELECT 'gold_lane_kpis',
        (SELECT count(*) FROM ({lane_kpis_sql("silver")})),
        (SELECT count(*) FROM ({lane_kpis_sql("overwritten")}))
    UNION ALL SELECT 'gold_customer_monthly_kpis',
        (SELECT count(*) FROM ({customer_monthly_kpis_sql("silver")})),
        (SELECT count(*) FROM ({customer_monthly_kpis_sql("overwritten")})))
SELECT *, (SELECT count(*) FROM overwritten) AS shipments_after,
       (SELECT coalesce(sum(total_cost_usd), 0) FROM overwritten) AS spend_after_usd
FROM sizes"""

DISTINCT_VALID_SCANS = """
SELECT *, count(*) AS deliveries FROM raw_events
WHERE event_ts IS NOT NULL AND event_type IS NOT NULL
    AND event_location_port IN (SELECT port_code FROM raw_ports)
GROUP BY ALL"""

PUBLISHED_TABLE_METRICS = f"""
WITH built AS ({REFRESHED_ROW_COUNTS}),
grown AS ({INCREMENTAL_REFRESH_GROWTH}),
at_first AS (
    WITH {SILVER_CTES} SELECT count(*) AS n, coalesce(sum(total_cost_usd), 0) AS spend FROM silver),
widths(table_name, column_count) AS (VALUES
    ('bronze_shipments', 17), ('bronze_customers', 6), ('bronze_events', 5), ('bronze_ports', 4),
    ('silver_shipments', 17), ('silver_customers', 6), ('gold_lane_kpis', 9),
    ('gold_customer_monthly_kpis', 10), ('gold_latest_shipment_event_status', 5))
SELECT phase, layer, table_name,
       if(phase = 'full', row_count, coalesce(rows_after, row_count)) AS row_count, column_count,
       if(phase = 'full' AND rows_after IS NOT NULL, n, shipments_after) AS shipments,
       if(phase = 'full' AND rows_after IS NOT NULL, spend, spend_after_usd) AS spend_usd
FROM built JOIN widths USING (table_name) LEFT JOIN grown USING (table_name), at_first,
     (VALUES ('full'), ('incremental')) phases(phase)"""
