"""Helpers for building small input datasets and comparing results."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayflow.schemas import INPUT_TABLES

Record = Mapping[str, Any]


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_shipment(shipment_id: str | None = "S1", **changed: Any) -> dict[str, Any]:
    """Build a valid snapshot of a shipment delivered from port A to B, with column overrides."""
    row = {
        "shipment_id": shipment_id,
        "customer_id": "C1",
        "origin_port": "A",
        "dest_port": "B",
        "service_level": "Standard",
        "container_type": "40GP",
        "weight_kg": 1000.0,
        "distance_km": 500,
        "base_cost_usd": 90.0,
        "fuel_surcharge_usd": 10.0,
        "total_cost_usd": 100.0,
        "planned_departure_ts": "2025-01-10",
        "actual_departure_ts": "2025-01-10",
        "planned_arrival_ts": "2025-01-20",
        "actual_arrival_ts": "2025-01-19",
        "status": "Delivered",
        "updated_at": "2025-01-21",
        **changed,
    }
    ts_columns = [
        name
        for name in row
        if name.endswith(("_ts", "_at")) and isinstance(row[name], str)
    ]
    return {**row, **{name: parse_ts(row[name]) for name in ts_columns}}


def update(day: int, shipment_id: str | None = "S1", **changed: Any) -> dict[str, Any]:
    """Build a shipment snapshot whose ``batch_date`` is the given day of January 2026."""
    return {**make_shipment(shipment_id, **changed), "batch_date": date(2026, 1, day)}


def make_event(
    shipment_id: str,
    event_ts: str | None,
    event_type: str | None = "Arrived",
    port: str | None = "A",
    notes: str | None = None,
) -> dict[str, Any]:
    return {
        "shipment_id": shipment_id,
        "event_ts": event_ts and parse_ts(event_ts),
        "event_type": event_type,
        "event_location_port": port,
        "event_notes": notes,
    }


def make_port(code: str, region: str | None = "EMEA") -> dict[str, Any]:
    return {
        "port_code": code,
        "port_name": f"Port {code}",
        "country": "Utopia",
        "region": region,
    }


def add_file(
    source: Path | str, table_name: str, rows: Iterable[Record] | pa.Table
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(source) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(INPUT_TABLES[table_name].toNullable())
        )
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )


def write_inputs(source: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables. Omitted tables are empty, except ``raw_ports`` (ports A, B and C)."""
    tables.setdefault(
        "raw_ports", [make_port("A"), make_port("B", "APAC"), make_port("C", None)]
    )
    for table_name in INPUT_TABLES:
        add_file(source, table_name, tables.get(table_name, []))
    return str(source)


def list_table_commits(namespace: str) -> list[Path]:
    """List the commit files of all tables in a namespace. An unchanged list means no table changed."""
    return sorted(Path(namespace).glob("**/_journal/*.json"))


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables of ``source`` loaded under their names."""
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        path = Path(source) / f"{table_name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE {table_name} AS FROM read_parquet(?)", [str(file_pattern)]
        )
    return connection


def create_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), flags=re.MULTILINE)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ], f"{left.schema}\nis not\n{right.schema}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame, source: str, sql: str) -> None:
    assert_same_rows(actual, connect_duckdb(source).sql(sql).to_arrow_table())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by float columns last so that rounding error cannot reorder rows with distinct keys.
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_indices = sorted(range(table.num_columns), key=lambda index: is_float[index])
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in sort_indices]
    )


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
