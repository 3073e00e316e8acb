"""DuckDB reference queries that give the expected results of the incremental jobs in tests."""

from __future__ import annotations

from quayflow.plans.layers.expected_sql import (
    COLUMNS,
    PLANNED_MONTH,
    SILVER_CTES,
    UPDATED_SILVER_CTES,
    VALID_SHIPMENT,
    customer_monthly_kpis_sql,
    hours_between_sql,
    lane_kpis_sql,
    month,
    parsed_lines_sql,
)
from quayflow.schemas import SHIPMENT_COLUMNS, SHIPMENTS

# The latest row per shipment in each batch (or the raw table), paired with the row it replaces.
_MERGE_SOURCE_CTES = f"""{UPDATED_SILVER_CTES},
sources AS (
    SELECT *, lag(s) OVER (PARTITION BY shipment_id ORDER BY batch_date NULLS FIRST) AS old
    FROM (SELECT * FROM snapshots QUALIFY row_number() OVER (
        PARTITION BY shipment_id, batch_date ORDER BY updated_at DESC) = 1) s),
compared AS (
    SELECT *, old IS NULL AS is_new, concat_ws(',', {", ".join(
        f"if({name} IS DISTINCT FROM old.{name}, '{name}', NULL)" for name in SHIPMENT_COLUMNS
    )}) AS differing
    FROM sources)"""

_WATERMARKS_CTE = """
marks AS (
    SELECT batch_date, greatest(
        (SELECT max(updated_at) FROM raw_shipments),
        (SELECT max(updated_at) FROM shipment_updates e WHERE e.batch_date < b.batch_date)) AS mark
    FROM (SELECT DISTINCT batch_date FROM shipment_updates) b)"""

OVERWRITTEN_SHIPMENTS = f"WITH {UPDATED_SILVER_CTES} SELECT {COLUMNS} FROM overwritten"

LATEST_SHIPMENTS = f"WITH {UPDATED_SILVER_CTES} SELECT {COLUMNS} FROM newest"

LATEST_LANE_KPIS = f"WITH {UPDATED_SILVER_CTES} {lane_kpis_sql('newest')}"

MERGE_ATTEMPTS = f"""
WITH {_MERGE_SOURCE_CTES},
first_attempts AS (
    SELECT b.batch_date,
           count(*) FILTER (is_new) AS inserted,
           count(*) FILTER (NOT is_new AND differing != '') AS changed,
           count(*) FILTER (NOT is_new AND differing = '') AS unchanged,
           (SELECT count(DISTINCT shipment_id) FROM snapshots s
            WHERE s.batch_date IS NULL OR s.batch_date <= b.batch_date) AS target_rows
    FROM (SELECT DISTINCT batch_date FROM shipment_updates) b
    LEFT JOIN compared c ON c.batch_date = b.batch_date
    GROUP BY b.batch_date)
SELECT batch_date, 1 AS attempt, inserted, changed, unchanged, target_rows FROM first_attempts
UNION ALL
SELECT batch_date, 2, 0, 0, inserted + changed + unchanged, target_rows FROM first_attempts"""

MERGE_SOURCE_VALIDATION_RESULTS = """
WITH ids AS (
    SELECT batch_date, shipment_id, count(*) AS copies, count(DISTINCT updated_at) AS snapshots
    FROM shipment_updates GROUP BY ALL)
SELECT batch_date, sum(copies)::BIGINT AS row_count,
       sum(if(shipment_id IS NULL, copies, 0))::BIGINT AS null_keys,
       count(shipment_id) FILTER (copies > 1) AS duplicate_keys,
       count(shipment_id) FILTER (snapshots > 1) AS conflicting_keys,
       null_keys = 0 AND duplicate_keys = 0 AS accepted
FROM ids GROUP BY batch_date"""

CHANGE_LOG = f"""
WITH {_MERGE_SOURCE_CTES}
SELECT batch_date, shipment_id, if(is_new, 'insert', 'update') AS action,
       if(is_new, NULL, differing) AS changed_columns,
       old.updated_at AS old_updated_at, updated_at AS new_updated_at,
       coalesce(updated_at < old.updated_at, false) AS went_back
FROM compared WHERE batch_date IS NOT NULL AND differing != ''"""

SHIPMENTS_AFTER_WATERMARK = f"""
WITH {_WATERMARKS_CTE},
taken AS (
    SELECT *, NULL::DATE AS batch_date FROM raw_shipments
    UNION ALL
    SELECT u.* FROM shipment_updates u JOIN marks USING (batch_date)
    WHERE mark IS NULL OR updated_at > mark - INTERVAL 24 HOUR)
SELECT {COLUMNS} FROM taken WHERE {VALID_SHIPMENT}
QUALIFY row_number() OVER (
    PARTITION BY shipment_id ORDER BY updated_at DESC, batch_date DESC NULLS LAST) = 1"""

LATE_ROWS = f"""
WITH {_WATERMARKS_CTE}
SELECT batch_date, mark, count(*) AS row_count,
       count(*) FILTER (updated_at <= mark) AS late_rows,
       count(*) FILTER (updated_at <= mark - INTERVAL 24 HOUR) AS missed_rows,
       max({hours_between_sql("updated_at", "mark")}) FILTER (updated_at <= mark) AS max_late_hours
FROM shipment_updates JOIN marks USING (batch_date) GROUP BY batch_date, mark"""

SHIPMENT_VERSIONS = f"""
WITH {UPDATED_SILVER_CTES}
SELECT {COLUMNS}, (row_number() OVER w)::INT AS version, lead(updated_at) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM (SELECT * FROM snapshots QUALIFY row_number() OVER (
    PARTITION BY shipment_id, updated_at ORDER BY batch_date DESC NULLS LAST) = 1)
WINDOW w AS (PARTITION BY shipment_id ORDER BY updated_at)"""

MONTH_END_STATUSES = f"""
WITH {UPDATED_SILVER_CTES},
months AS (
    SELECT unnest(generate_series(
        {month("min(updated_at)")}, {month("max(updated_at)")}, INTERVAL 1 MONTH))::DATE AS month
    FROM snapshots),
states AS (
    SELECT month, status FROM months JOIN snapshots ON updated_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month, shipment_id ORDER BY updated_at DESC, batch_date DESC NULLS LAST) = 1)
SELECT month, status, count(*) AS shipments FROM states GROUP BY ALL"""

RESTATED_CUSTOMER_MONTHS = f"""
WITH {UPDATED_SILVER_CTES},
states AS (
    SELECT false AS is_after, {COLUMNS} FROM silver UNION ALL SELECT true, {COLUMNS} FROM newest),
costs AS (SELECT *, coalesce(try_cast(total_cost_usd AS DECIMAL(38, 2)), 0) AS cost FROM states)
SELECT customer_id, {PLANNED_MONTH} AS month,
       count(*) FILTER (NOT is_after) AS shipments_before,
       count(*) FILTER (is_after) AS shipments_after,
       sum(if(is_after, 0, cost)) AS spend_before_usd,
       sum(if(is_after, cost, 0)) AS spend_after_usd
FROM costs GROUP BY 1, 2
HAVING shipments_before != shipments_after OR spend_before_usd != spend_after_usd"""

STATUS_TRANSITIONS = f"""
WITH versions AS ({SHIPMENT_VERSIONS})
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
       avg({hours_between_sql("a.updated_at", "b.updated_at")}) AS avg_hours,
       coalesce(a.status IN ('Delivered', 'Cancelled'), false) AS reopens
FROM versions a JOIN versions b ON b.shipment_id = a.shipment_id AND b.version = a.version + 1
WHERE a.status IS DISTINCT FROM b.status GROUP BY a.status, b.status"""

LANDED_RECORD_OUTCOMES = f"""
WITH {SILVER_CTES},
records AS ({parsed_lines_sql("shipments", SHIPMENTS, keep="file_name, line_id")}),
winners AS (
    SELECT line_id FROM records WHERE corrupt_line IS NULL AND {VALID_SHIPMENT} QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY updated_at DESC, line_id DESC) = 1),
outcomes AS (
    SELECT file_name, CASE
        WHEN corrupt_line IS NOT NULL THEN 'malformed'
        WHEN NOT {VALID_SHIPMENT} THEN 'rejected'
        WHEN line_id NOT IN (FROM winners) OR updated_at <= held_since THEN 'superseded'
        WHEN held_since IS NULL THEN 'inserted'
        ELSE 'updated' END AS outcome
    FROM records
    LEFT JOIN (SELECT shipment_id, updated_at AS held_since FROM silver) USING (shipment_id))
SELECT file_name, count(*) AS records,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated
FROM outcomes GROUP BY file_name"""

ROLLED_BACK_BATCH_CHANGES = f"""
WITH {_MERGE_SOURCE_CTES},
undone AS (
    SELECT * FROM compared
    QUALIFY batch_date = DATE '2026-01-22'
        AND batch_date = max(batch_date) OVER (PARTITION BY shipment_id))
SELECT {COLUMNS}, 'delete' AS action FROM undone WHERE is_new
UNION ALL
SELECT {", ".join(f"old.{name}" for name in SHIPMENT_COLUMNS)}, 'restore'
FROM undone WHERE NOT is_new AND differing != ''"""

RENAMED_CUSTOMER_MONTHS = f"""
WITH {SILVER_CTES},
changed AS (
    FROM (FROM raw_customers UNION ALL BY NAME FROM customer_updates)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY created_at DESC, batch_date DESC NULLS LAST) = 1)
{customer_monthly_kpis_sql("silver", "changed")}"""
