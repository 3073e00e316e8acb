"""Reference DuckDB SQL for the warehouse jobs, used as the expected results in tests."""

from __future__ import annotations

from collections.abc import Mapping

from quayflow.layouts import (
    COUNT,
    CUSTOMER,
    DATE,
    EVENT,
    LANE,
    LAYOUTS,
    NUMBER,
    TEXT,
    FieldType,
    TableLayout,
)
from quayflow.plans.layers.expected_sql import (
    CUSTOMER_MONTHLY_KPIS,
    LANE_KPIS,
    LANE_MEASURES,
    UPDATED_SILVER_CTES,
)

_NUMBER_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?"
_JSON_TYPES = {"text": "('VARCHAR')", "number": "('UBIGINT', 'BIGINT', 'DOUBLE')"}

# ``doc`` is the payload if it is a valid JSON object, otherwise NULL.
_RECORDS_CTE = """
records AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*\\{')
                   THEN payload END AS doc
    FROM stage_records)"""


def _extract_text_sql(name: str) -> str:
    return f"json_extract_string(doc, '$.{name}')"


def _cast_field_sql(name: str, field_type: FieldType) -> str:
    text_sql = _extract_text_sql(name)
    timestamp_sql = f"if(regexp_full_match({text_sql}, '{_TIMESTAMP_PATTERN}'), try_cast({text_sql} AS TIMESTAMP), NULL)"
    if field_type is TEXT:
        return text_sql
    if field_type in (COUNT, NUMBER):
        number_sql = f"try_cast({text_sql} AS {field_type.data_type})"
        return f"if(regexp_full_match({text_sql}, '{_NUMBER_PATTERN}'), {number_sql}, NULL)"
    if field_type is DATE:
        return f"{timestamp_sql}::DATE"
    epoch_sql = f"make_timestamp(try_cast({text_sql} AS BIGINT))"
    return (
        f"if(regexp_full_match({text_sql}, '\\d{{16}}'), {epoch_sql}, {timestamp_sql})"
    )


def _cast_failure_predicates(fields: Mapping[str, FieldType]) -> list[str]:
    return [
        f"({_extract_text_sql(name)} IS NOT NULL AND {_cast_field_sql(name, field_type)} IS NULL)"
        for name, field_type in fields.items()
        if not field_type.lenient
    ]


def _loaded_records_sql(
    layout: TableLayout, fields: Mapping[str, FieldType], filter_clause: str
) -> str:
    select_list = ", ".join(
        f"{_cast_field_sql(name, field_type)} AS {name}"
        for name, field_type in fields.items()
    )
    return f"""
    WITH {_RECORDS_CTE} SELECT record_id, {select_list} FROM records WHERE stage_name = '{layout.stage}'
    {filter_clause}"""


def _exclude_invalid_files_sql(error_predicates: list[str]) -> str:
    is_invalid = " OR ".join(["doc IS NULL", *error_predicates])
    return f"QUALIFY count(*) FILTER ({is_invalid}) OVER (PARTITION BY file_name) = 0"


def _case_by_stage_sql(exprs_by_stage: Mapping[str, str]) -> str:
    return (
        "CASE stage_name "
        + " ".join(
            f"WHEN '{stage}' THEN {expr}" for stage, expr in exprs_by_stage.items()
        )
        + " END"
    )


_SELECT_WITH_SHIPMENTS_CAST = (
    "SELECT * REPLACE (shipments::DECIMAL(38, 0) AS shipments)"
)

WAREHOUSE_LANES = f"{_SELECT_WITH_SHIPMENTS_CAST} FROM ({LANE_KPIS})"

WAREHOUSE_CUSTOMER_MONTHS = (
    f"{_SELECT_WITH_SHIPMENTS_CAST} FROM ({CUSTOMER_MONTHLY_KPIS})"
)

STAGE_CONTROL_TOTALS = f"""
SELECT 'lane' AS stage_name, count(*) AS row_count, 9 AS column_count,
       coalesce(sum(shipments), 0)::BIGINT AS shipments, sum(total_spend_usd) AS total_spend_usd
FROM ({LANE_KPIS})
UNION ALL
SELECT 'customer', count(*), 10, coalesce(sum(shipments), 0)::BIGINT, sum(total_spend_usd)
FROM ({CUSTOMER_MONTHLY_KPIS})
UNION ALL SELECT 'event', count(DISTINCT shipment_id), 5, NULL, NULL FROM raw_events"""

AFFECTED_LANES = f"""
WITH {UPDATED_SILVER_CTES},
updated AS (SELECT * FROM newest WHERE batch_date IS NOT NULL),
touched AS (
    SELECT origin_port, dest_port, service_level FROM updated
    UNION SELECT origin_port, dest_port, service_level
    FROM silver SEMI JOIN updated USING (shipment_id))
SELECT t.origin_port, o.region AS origin_region, t.dest_port, d.region AS dest_region,
       t.service_level, {LANE_MEASURES}, if(shipments = 0, 'delete', 'upsert') AS action
FROM touched t
JOIN ports o ON o.port_code = t.origin_port
JOIN ports d ON d.port_code = t.dest_port
LEFT JOIN newest n ON n.origin_port = t.origin_port AND n.dest_port = t.dest_port
    AND n.service_level IS NOT DISTINCT FROM t.service_level
GROUP BY 1, 2, 3, 4, 5"""

BRANCH_LANES = _loaded_records_sql(
    LANE, LANE.fields, _exclude_invalid_files_sql(_cast_failure_predicates(LANE.fields))
)

BRANCH_CUSTOMER_MONTHS = _loaded_records_sql(
    CUSTOMER,
    CUSTOMER.fields,
    _exclude_invalid_files_sql(_cast_failure_predicates(CUSTOMER.fields)),
)

BRANCH_EVENT_STATUSES = _loaded_records_sql(EVENT, EVENT.fields, "AND doc IS NOT NULL")

_EVOLVED_LANE_FIELDS = {**LANE.fields, "co2_tonnes": NUMBER, "source_branch": TEXT}

EVOLVED_BRANCH_LANES = _loaded_records_sql(
    LANE,
    _EVOLVED_LANE_FIELDS,
    _exclude_invalid_files_sql(
        [
            f"NOT list_has_all(json_keys(doc), {LANE.columns})",
            f"NOT list_has_all({list(_EVOLVED_LANE_FIELDS)}, json_keys(doc))",
            *[
                f"nullif(json_type(doc, '$.{name}'), 'NULL') NOT IN {_JSON_TYPES[field_type.json_type]}"
                for name, field_type in _EVOLVED_LANE_FIELDS.items()
            ],
        ]
    ),
)

QUALITY_GATE_RESULTS = f"""
WITH {_RECORDS_CTE},
judged AS (
    SELECT stage_name, file_name,
           {_case_by_stage_sql({layout.stage: f"[{', '.join(map(_extract_text_sql, layout.keys))}]" for layout in LAYOUTS})}
               AS key,
           list_count(key) = len(key) AS whole,
           {_cast_field_sql("shipments", NUMBER)} < 1 OR {_cast_field_sql("total_spend_usd", NUMBER)} < 0
               OR {_cast_field_sql("on_time_rate", NUMBER)} NOT BETWEEN 0 AND 1
               OR {_cast_field_sql("delivered_rate", NUMBER)} NOT BETWEEN 0 AND 1 AS implausible
    FROM records WHERE stage_name IN ('lane', 'customer', 'event'))
SELECT stage_name, file_name, count(*) AS records, count(*) FILTER (NOT whole) AS null_keys,
       count(DISTINCT key) FILTER (whole AND copies > 1) AS duplicate_keys,
       count(*) FILTER (implausible) AS out_of_range,
       null_keys + duplicate_keys + out_of_range = 0 AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY stage_name, file_name, key) AS copies FROM judged)
GROUP BY stage_name, file_name"""

INGESTION_AUDIT = f"""
WITH {_RECORDS_CTE},
days AS (
    SELECT stage_name, uploaded_at::DATE AS upload_date, count(DISTINCT file_name) AS files,
           count(*) AS records, count(*) - count(doc) AS unreadable,
           min(key) AS min_key, max(key) AS max_key
    FROM (SELECT *, {_case_by_stage_sql({layout.stage: _extract_text_sql(layout.keys[0]) for layout in LAYOUTS})} AS key
          FROM records)
    GROUP BY 1, 2)
SELECT *, (upload_date - lag(upload_date) OVER (PARTITION BY stage_name ORDER BY upload_date))::INT
              AS days_since_previous
FROM days"""

SCHEMA_DRIFT = f"""
WITH {_RECORDS_CTE},
drifts(stage_name, file_name, field_name, drift) AS ({" UNION ALL ".join(
    [
        f'''SELECT stage_name, file_name,
                   unnest([k FOR k IN list_distinct(json_keys(doc)) IF k NOT IN {layout.columns}]),
                   'added'
            FROM records WHERE stage_name = '{layout.stage}' '''
        for layout in LAYOUTS
    ]
    + [
        f'''SELECT stage_name, file_name, '{name}', CASE
                WHEN NOT list_contains(json_keys(doc), '{name}') THEN 'missing'
                WHEN nullif(json_type(doc, '$.{name}'), 'NULL') NOT IN {_JSON_TYPES[field_type.json_type]}
                    THEN 'retyped' END
            FROM records WHERE stage_name = '{layout.stage}' '''
        for layout in LAYOUTS
        for name, field_type in layout.fields.items()
    ]
)})
SELECT *, count(*) AS records FROM drifts WHERE drift IS NOT NULL GROUP BY ALL"""
