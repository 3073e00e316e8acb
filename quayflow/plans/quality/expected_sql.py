"""DuckDB reference queries that the tests use to verify the output of the data quality jobs."""

from __future__ import annotations

from quayflow.plans.layers.expected_sql import (
    CUSTOMER_MONTHLY_KPIS,
    VALID_WEIGHT,
    KNOWN_DEST,
    KNOWN_ORIGIN,
    LANE_KPIS,
    LATEST_EVENT_STATUS,
    PLANNED_MONTH,
    SILVER_CTES,
    VALID_SHIPMENT,
)
from quayflow.schemas import RAW_TABLES, SHIPMENT_COLUMNS

WEIGHT_AND_DUPLICATE_COUNTS = f"WITH {SILVER_CTES} " + " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, count(*) AS row_count,
        count(*) FILTER (weight_kg <= 0 AND NOT isnan(weight_kg)) AS invalid_weights,
        (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY shipment_id HAVING count(*) > 1))
            AS duplicate_ids
    FROM {table}"""
    for layer, table in [("bronze", "raw_shipments"), ("silver", "silver")]
)

RULE_FAILURES = f"""
WITH failures(rule, checked, failed) AS (
    SELECT 'weight_positive', count(*), count(*) FILTER (NOT {VALID_WEIGHT}) FROM raw_shipments
    UNION ALL
    SELECT 'origin_known', count(*), count(*) FILTER (NOT {KNOWN_ORIGIN}) FROM raw_shipments
    UNION ALL SELECT 'dest_known', count(*), count(*) FILTER (NOT {KNOWN_DEST}) FROM raw_shipments
    UNION ALL SELECT 'row_valid', count(*), count(*) FILTER (NOT {VALID_SHIPMENT}) FROM raw_shipments
    UNION ALL
    SELECT 'one_row_per_shipment', count(*), count(*) - count(DISTINCT shipment_id)
    FROM raw_shipments)
SELECT *, failed / nullif(checked, 0) AS failure_rate FROM failures"""

REQUIRED_NULLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS checked,
        count(*) - count({name}) AS null_count, count(*) = count({name}) AS passed
    FROM {table}"""
    for table, schema in RAW_TABLES.items()
    for name in schema.names
    if name not in ("actual_departure_ts", "actual_arrival_ts", "event_notes")
)

DUPLICATE_IDS = """
SELECT shipment_id, count(*) AS row_count, count(DISTINCT updated_at) AS snapshots,
       row_count - snapshots AS exact_copies,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM raw_shipments GROUP BY shipment_id HAVING count(*) > 1"""

UNKNOWN_PORTS = """
WITH uses(column_name, port_code, shipment_id) AS (
    SELECT 'origin_port', origin_port, shipment_id FROM raw_shipments
    UNION ALL SELECT 'dest_port', dest_port, shipment_id FROM raw_shipments
    UNION ALL SELECT 'event_location_port', event_location_port, shipment_id FROM raw_events)
SELECT column_name, port_code, count(*) AS row_count, count(DISTINCT shipment_id) AS shipments
FROM uses ANTI JOIN raw_ports USING (port_code) GROUP BY ALL"""

REJECTED_SHIPMENTS = f"""
SELECT *, concat_ws(',', if({VALID_WEIGHT}, NULL, 'bad_weight'),
                    if({KNOWN_ORIGIN}, NULL, 'unknown_origin'),
                    if({KNOWN_DEST}, NULL, 'unknown_dest')) AS reasons
FROM raw_shipments WHERE NOT {VALID_SHIPMENT}"""

REPLAYED_SHIPMENTS = f"""
WITH {SILVER_CTES},
known AS (SELECT port_code FROM raw_ports UNION SELECT port_code FROM port_additions),
candidates AS (
    SELECT * FROM raw_shipments
    WHERE NOT {VALID_SHIPMENT} AND {VALID_WEIGHT}
        AND origin_port IN (FROM known) AND dest_port IN (FROM known)
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1)
SELECT c.*, if(s.shipment_id IS NULL, 'insert', 'update') AS action
FROM candidates c LEFT JOIN silver s ON s.shipment_id = c.shipment_id
WHERE s.shipment_id IS NULL OR c.updated_at > s.updated_at"""

ORPHAN_EVENTS = f"""
WITH {SILVER_CTES}
SELECT shipment_id,
       if(shipment_id IN (SELECT shipment_id FROM raw_shipments), 'rejected', 'unknown') AS cause,
       count(*) AS event_count, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM raw_events ANTI JOIN silver USING (shipment_id) GROUP BY shipment_id"""

MONTHLY_RECONCILIATION = f"""
WITH judged AS (
    SELECT {PLANNED_MONTH} AS month, total_cost_usd, valid,
           valid AND row_number() OVER (
               PARTITION BY shipment_id, valid ORDER BY updated_at DESC) = 1 AS kept
    FROM (SELECT *, {VALID_SHIPMENT} AS valid FROM raw_shipments))
SELECT month, count(*) AS raw_rows, count(*) FILTER (NOT valid) AS rejected_rows,
       count(*) FILTER (valid AND NOT kept) AS superseded_rows,
       count(*) FILTER (kept) AS silver_rows,
       coalesce(sum(total_cost_usd) FILTER (kept), 0) AS silver_spend_usd,
       silver_rows AS gold_shipments, silver_spend_usd AS gold_spend_usd
FROM judged GROUP BY month"""

WAREHOUSE_RECONCILIATION = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS gold_rows, count(*) AS loaded_rows,
        0::BIGINT AS missing_keys, 0::BIGINT AS surplus_keys, 0::BIGINT AS differing_keys,
        true AS matches
    FROM ({query})"""
    for table, query in [
        ("gold_lane_kpis", LANE_KPIS),
        ("gold_customer_monthly_kpis", CUSTOMER_MONTHLY_KPIS),
        ("gold_latest_shipment_event_status", LATEST_EVENT_STATUS),
    ]
)

PORT_REMEDIES = f"""
WITH known(suggested_code) AS (
    SELECT port_code FROM raw_ports UNION SELECT port_code FROM port_additions)
SELECT port_code,
       CASE WHEN suggested_code = port_code THEN 'replay'
            WHEN suggested_code IS NOT NULL THEN 'respell'
            WHEN port_code IS NULL OR trim(port_code, ' ') = '' THEN 'ask_sender'
            ELSE 'list_port' END AS remedy,
       suggested_code, sum(row_count)::BIGINT AS row_count
FROM ({UNKNOWN_PORTS}) LEFT JOIN known ON suggested_code = upper(trim(port_code, ' '))
GROUP BY ALL"""

CONSISTENCY_FAILURES = f"""
WITH {SILVER_CTES},
faults AS (
    SELECT coalesce(service_level NOT IN ('Standard', 'Express'), true) AS service_level_allowed,
           coalesce(container_type NOT IN ('20GP', '40GP', '40HC'), true) AS container_type_allowed,
           coalesce(status NOT IN ('Planned', 'In Transit', 'Delivered', 'Delayed', 'Cancelled'),
                    true) AS status_allowed,
           abs(total_cost_usd - base_cost_usd - fuel_surcharge_usd) >= 0.015 AS cost_adds_up,
           planned_departure_ts > planned_arrival_ts AS plan_in_order,
           actual_departure_ts > actual_arrival_ts AS voyage_in_order,
           status = 'Delivered' AND actual_arrival_ts - actual_departure_ts IS NULL
               AS delivery_has_voyage,
           coalesce(customer_id NOT IN (SELECT customer_id FROM customers), true) AS customer_known
    FROM silver),
counts AS (
    SELECT count(*) AS checked, count(nullif(COLUMNS(*), false))
    FROM (SELECT *, greatest(*COLUMNS(*)) AS row_valid FROM faults))
SELECT rule, checked, failed, failed / nullif(checked, 0) AS failure_rate
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked) INTO NAME rule VALUE failed)"""

UNKNOWN_CUSTOMERS = f"""
WITH {SILVER_CTES}
SELECT customer_id, count(*) AS shipments, sum(total_cost_usd) AS total_spend_usd,
       min(planned_departure_ts) AS first_departure_ts,
       max(planned_departure_ts) AS last_departure_ts
FROM silver ANTI JOIN customers USING (customer_id) GROUP BY customer_id"""

CONFLICTING_RESENDS = f"""
WITH deliveries AS (
    SELECT *, DATE '0001-01-01' AS batch_date FROM raw_shipments UNION FROM shipment_updates)
SELECT later.shipment_id, later.updated_at, later.batch_date,
       nullif(earlier.batch_date, DATE '0001-01-01') AS previous_batch_date,
       concat_ws(',', {", ".join(
           f"if(later.{name} IS DISTINCT FROM earlier.{name}, '{name}', NULL)"
           for name in SHIPMENT_COLUMNS
       )}) AS changed_columns
FROM deliveries later ASOF JOIN deliveries earlier
    ON earlier.shipment_id = later.shipment_id AND earlier.updated_at = later.updated_at
    AND later.batch_date > earlier.batch_date
WHERE changed_columns != ''"""

DAILY_FEED_VOLUMES = """
WITH counted AS (
    SELECT feed, day, count(*) AS n
    FROM (SELECT 'raw_shipments' AS feed, updated_at::DATE AS day FROM raw_shipments
          UNION ALL SELECT 'raw_events', event_ts::DATE FROM raw_events
          UNION ALL SELECT 'shipment_updates', updated_at::DATE FROM shipment_updates)
    WHERE day IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT feed, first_day + unnest(generate_series(0, clock - first_day))::INT AS day
    FROM (SELECT feed, min(day) AS first_day, max(max(day)) OVER () AS clock
          FROM counted GROUP BY feed)),
compared AS (
    SELECT d.feed, d.day, coalesce(max(n) FILTER (e.day = d.day), 0) AS row_count,
           (d.day - max(e.day))::INT AS silent_days,
           if(d.day - min(e.day) >= 28,
              coalesce(sum(n) FILTER (d.day - e.day BETWEEN 1 AND 28), 0) / 28, NULL) AS usual_rows
    FROM calendar d JOIN counted e ON e.feed = d.feed AND e.day <= d.day
    GROUP BY d.feed, d.day)
SELECT *, CASE WHEN row_count = 0 THEN 'silent' WHEN row_count > usual_rows * 2 THEN 'surge'
               WHEN row_count < usual_rows / 2 THEN 'drop' END AS alert
FROM compared"""
