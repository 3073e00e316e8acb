"""DuckDB reference queries for the non-approximate reports, used by tests to verify job output."""

from __future__ import annotations

from quayflow.plans.layers.expected_sql import (
    LANE_MEASURES,
    LATEST_EVENT_STATUS,
    PLANNED_MONTH,
    SILVER_CTES,
    hours_between_sql,
    month,
)

SHIPMENTS_WITH_LATEST_SCAN = f"""
WITH {SILVER_CTES}
SELECT shipment_id, customer_id, status, planned_arrival_ts,
       latest_event_ts, latest_event_type, latest_event_location_port,
       coalesce(latest_event_type = 'Delivered', false) AND status IS DISTINCT FROM 'Delivered'
           AS status_behind
FROM silver LEFT JOIN ({LATEST_EVENT_STATUS}) USING (shipment_id)"""

_AS_OF_TIMESTAMP = f"(WITH {SILVER_CTES} SELECT max(updated_at) FROM silver)"

STALLED_SHIPMENTS = f"""
SELECT * EXCLUDE (status_behind),
       {hours_between_sql("planned_arrival_ts", _AS_OF_TIMESTAMP)} AS hours_overdue,
       CASE WHEN status_behind THEN 'record_behind'
            WHEN latest_event_ts IS NULL THEN 'never_scanned' ELSE 'trail_ends' END AS finding
FROM ({SHIPMENTS_WITH_LATEST_SCAN})
WHERE status IN ('Planned', 'In Transit')
    AND planned_arrival_ts + INTERVAL 30 DAY < {_AS_OF_TIMESTAMP}"""

MILESTONE_TIMES = """
SELECT *, coalesce(
    loaded_ts < booked_ts OR departed_ts < greatest(booked_ts, loaded_ts)
    OR arrived_ts < greatest(booked_ts, loaded_ts, departed_ts)
    OR delivered_ts < greatest(booked_ts, loaded_ts, departed_ts, arrived_ts),
    false) AS out_of_order
FROM (
    SELECT shipment_id,
           min(event_ts) FILTER (event_type = 'Booked') AS booked_ts,
           min(event_ts) FILTER (event_type = 'Loaded') AS loaded_ts,
           min(event_ts) FILTER (event_type = 'Departed') AS departed_ts,
           max(event_ts) FILTER (event_type = 'Arrived') AS arrived_ts,
           max(event_ts) FILTER (event_type = 'Delivered') AS delivered_ts,
           count(*) AS event_count, count(*) FILTER (event_type = 'Exception') AS exception_count
    FROM (SELECT DISTINCT * FROM raw_events) GROUP BY shipment_id)"""

MONTHLY_PORT_DWELL = f"""
WITH calls AS (
    SELECT DISTINCT shipment_id, event_location_port AS port_code, event_type, event_ts
    FROM raw_events
    WHERE event_type IN ('Arrived', 'Departed') AND event_ts IS NOT NULL
        AND event_location_port IS NOT NULL),
stays AS (
    SELECT port_code, event_ts, {hours_between_sql("event_ts", "lead(event_ts) OVER w")} AS dwell FROM calls
    WINDOW w AS (PARTITION BY shipment_id, port_code ORDER BY event_ts, event_type)
    QUALIFY event_type = 'Arrived' AND lead(event_type) OVER w = 'Departed')
SELECT port_code, {month("event_ts")} AS month, count(*) AS stays,
       avg(dwell) AS avg_dwell_hours, max(dwell) AS max_dwell_hours
FROM stays GROUP BY ALL"""

REGION_ROLLUP = f"""
WITH {SILVER_CTES}
SELECT (3 - bit_count(grouping(o.region, d.region, service_level)))::INT AS depth,
       o.region AS origin_region, d.region AS dest_region, service_level, {LANE_MEASURES}
FROM silver JOIN ports o ON o.port_code = origin_port JOIN ports d ON d.port_code = dest_port
GROUP BY ROLLUP (o.region, d.region, service_level) HAVING count(*) > 0"""

LANES_WITH_MOST_DELAYS = f"""
WITH {SILVER_CTES},
lanes AS (
    SELECT region AS origin_region, origin_port, dest_port, count(*) AS arrivals,
           count(*) FILTER (actual_arrival_ts > planned_arrival_ts) AS late_shipments,
           avg({hours_between_sql("planned_arrival_ts", "actual_arrival_ts")})
               FILTER (actual_arrival_ts > planned_arrival_ts) AS avg_late_hours
    FROM silver JOIN ports ON port_code = origin_port
    WHERE actual_arrival_ts IS NOT NULL AND planned_arrival_ts IS NOT NULL GROUP BY ALL)
SELECT origin_region,
       (row_number() OVER (
           PARTITION BY origin_region ORDER BY late_shipments DESC, origin_port, dest_port))::INT
           AS position,
       * EXCLUDE (origin_region)
FROM lanes WHERE late_shipments > 0 QUALIFY position <= 10"""

CUSTOMER_TRENDS = f"""
WITH {SILVER_CTES},
months AS (
    SELECT customer_id, {PLANNED_MONTH} AS month, count(*) AS shipments,
           sum(coalesce(total_cost_usd, 0)) AS spend_usd
    FROM silver WHERE customer_id IS NOT NULL AND planned_departure_ts IS NOT NULL GROUP BY ALL)
SELECT m.*, coalesce(p.shipments, 0) AS previous_shipments,
       m.spend_usd + coalesce(p.spend_usd, 0) + coalesce(q.spend_usd, 0) AS spend_3m_usd,
       m.spend_usd / nullif(sum(m.spend_usd) OVER (PARTITION BY m.month), 0) AS spend_share
FROM months m
LEFT JOIN months p ON p.customer_id = m.customer_id AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months q ON q.customer_id = m.customer_id AND q.month = m.month - INTERVAL 2 MONTH"""

MONTHLY_SEGMENTS = f"""
WITH {SILVER_CTES}
SELECT month, held.segment, count(*) AS customers, sum(shipments)::BIGINT AS shipments,
       sum(spend_usd) AS spend_usd,
       sum(if(held.segment IS DISTINCT FROM today.segment, shipments, 0))::BIGINT
           AS reclassified_shipments
FROM ({CUSTOMER_TRENDS}) m
ASOF LEFT JOIN raw_customers held
    ON held.customer_id = m.customer_id AND m.month + INTERVAL 1 MONTH > held.created_at
LEFT JOIN customers today ON today.customer_id = m.customer_id
GROUP BY month, held.segment"""
