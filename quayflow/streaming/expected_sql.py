"""DuckDB reference queries for the streaming jobs' output after all input is processed.

Tests compare job output against these. Jobs with the same result as a batch job reuse its query.
"""

from __future__ import annotations

from quayflow.plans.layers.expected_sql import (
    VALID_WEIGHT,
    KNOWN_DEST,
    KNOWN_ORIGIN,
    LANDED_EVENTS,
    LANDED_SHIPMENTS,
    UPDATED_SILVER_CTES,
    VALID_SHIPMENT,
    customer_monthly_kpis_sql,
    hours_between_sql,
)

LATEST_CUSTOMER_MONTHLY_KPIS = (
    f"WITH {UPDATED_SILVER_CTES} {customer_monthly_kpis_sql('newest')}"
)

LINES_PER_LANDED_FILE = f"""
SELECT dataset, file_name, count(*) - count(corrupt_line) AS loaded,
       count(corrupt_line) AS quarantined
FROM (SELECT 'shipments' AS dataset, file_name, corrupt_line FROM ({LANDED_SHIPMENTS})
      UNION ALL SELECT 'events', file_name, corrupt_line FROM ({LANDED_EVENTS}))
GROUP BY ALL"""

DAILY_PORT_ACTIVITY = """
SELECT port_code, event_ts::DATE AS event_date, region, count(*) AS event_count,
       count(*) FILTER (event_type = 'Arrived') AS arrivals,
       count(*) FILTER (event_type = 'Departed') AS departures,
       count(*) FILTER (event_type = 'Exception') AS exceptions
FROM (SELECT DISTINCT * FROM raw_events)
JOIN (SELECT DISTINCT port_code, region FROM raw_ports) ON port_code = event_location_port
WHERE event_ts IS NOT NULL GROUP BY ALL"""

ERRORS_PER_BATCH = f"""
SELECT batch_date, count(*) AS row_count, count(*) - count(shipment_id) AS null_ids,
       count(*) FILTER (NOT {VALID_WEIGHT}) AS bad_weights,
       count(*) FILTER (NOT ({KNOWN_ORIGIN} AND {KNOWN_DEST})) AS unknown_ports,
       count(*) FILTER (NOT {VALID_SHIPMENT}) AS quarantined
FROM shipment_updates GROUP BY batch_date"""

OVERDUE_SHIPMENTS = f"""
WITH departures AS (
    SELECT shipment_id, max(event_ts) AS departed_ts,
           (SELECT max(event_ts) FROM raw_events) AS clock
    FROM raw_events WHERE event_type = 'Departed' GROUP BY shipment_id)
SELECT shipment_id, departed_ts, {hours_between_sql("departed_ts", "clock")} AS hours_at_sea
FROM departures d
WHERE departed_ts < clock - INTERVAL 720 HOUR AND NOT EXISTS (
    SELECT 1 FROM raw_events e
    WHERE e.shipment_id = d.shipment_id AND event_type IN ('Arrived', 'Delivered')
        AND event_ts >= departed_ts)"""
