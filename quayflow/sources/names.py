"""Catalog views that expose a stored table's current rows to SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Patch metadata columns: a tombstone flag, and a version used to pick the latest row per key.
DELETED_COLUMN = "_deleted"
VERSION_COLUMN = "_version"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def create_or_replace_view(
    spark: SparkSession,
    view_name: str,
    schema: StructType,
    keys: Sequence[str],
    base_folders: Mapping[str, int],
    patch_folders: Mapping[str, int],
) -> None:
    """Create or replace a view that merges ``patch_folders`` into ``base_folders`` on read.

    Both arguments map a folder to the number of leading schema columns it contains. The remaining
    columns are read as null. No data is copied.
    """
    visible_fields = [
        (index, field)
        for index, field in enumerate(schema)
        if not field.name.startswith("_")
    ]

    def build_select_list(num_columns: int) -> str:
        return ", ".join(
            (
                quoted(field.name)
                if index < num_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            )
            for index, field in visible_fields
        )

    def build_union_sql(folders: Mapping[str, int], extra_columns: str = "") -> str:
        scans = [
            f"SELECT {build_select_list(num_columns)}{extra_columns} FROM parquet.{quoted(path)}"
            for path, num_columns in folders.items()
        ]
        return " UNION ALL ".join(scans) or f"SELECT {build_select_list(0)} WHERE false"

    query = build_union_sql(base_folders)
    if patch_folders:
        join_condition = " AND ".join(
            f"base.{key} <=> patch.{key}" for key in map(quoted, keys)
        )
        window_spec = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {VERSION_COLUMN} DESC"
        query = f"""
            WITH patch AS ({build_union_sql(patch_folders, f", {DELETED_COLUMN}, {VERSION_COLUMN}")})
            SELECT * FROM ({query}) base LEFT ANTI JOIN patch ON {join_condition}
            UNION ALL
            SELECT {build_select_list(len(schema))}
            FROM (SELECT *, row_number() OVER ({window_spec}) AS _place FROM patch)
            WHERE _place = 1 AND {DELETED_COLUMN} IS NOT TRUE"""
    if spark.catalog.tableExists(view_name):
        spark.sql(f"ALTER VIEW {view_name} AS {query}")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {view_name.rpartition('.')[0]}")
        spark.sql(f"CREATE VIEW {view_name} AS {query}")
