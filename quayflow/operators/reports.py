"""Helpers for building summary reports over large tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def build_report(df: DataFrame, row_specs: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Compute all aggregates in one pass and return one report row per entry in ``row_specs``.

    Each spec maps column names to aggregates or literals, and yields a row even if ``df`` is empty.
    """
    structs = [
        F.struct(*[expr.alias(name) for name, expr in spec.items()])
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))


def build_named_report(
    df: DataFrame, label_column: str, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Like :func:`build_report`, but with each row's name stored in ``label_column``."""
    return build_report(
        df, [{label_column: F.lit(name), **spec} for name, spec in metrics.items()]
    )


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns to ``df``."""
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    combined, *remaining = dfs
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer can recognize as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).limit(0).select().to(struct_type.toNullable())
