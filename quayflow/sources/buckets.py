"""Parquet folders bucketed by key to avoid a shuffle when joining on that key.

A config setting determines whether a keyed table is bucketed on its first write, and the choice is
fixed from then on. Spark keeps bucketing metadata only in the catalog, so writers register the
folder as an external table. Readers use that entry if it exists and otherwise fall back to plain
Parquet, without side effects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayflow.sources.files import Folder
from quayflow.sources.names import quoted

BUCKETS_SETTING = "spark.quayflow.tables.buckets"


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for new keyed tables. The default, 0, disables bucketing."""
    return int(spark.conf.get(BUCKETS_SETTING, "0"))


def write_bucketed(
    df: DataFrame, folder: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new ``folder``, one sorted file per bucket, and register it in the catalog.

    If the bucket count is a multiple of the shuffle partition count, data already shuffled by key
    needs no second shuffle, because each task already holds complete buckets.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = df.repartition(
        num_buckets if num_buckets % shuffle_partitions else shuffle_partitions, *keys
    )
    writer = repartitioned_df.write.bucketBy(num_buckets, *keys).sortBy(*keys)
    writer.saveAsTable(
        _get_catalog_table_name(folder),
        format="parquet",
        path=Folder(spark, folder).location(),
    )


def declare(
    spark: SparkSession, folder: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Re-register a bucketed folder if its entry is missing, as with a new in-memory catalog."""
    table_folder = Folder(spark, folder)
    if spark.catalog.tableExists(
        _get_catalog_table_name(folder)
    ) or not table_folder.has_match("*.parquet"):
        return
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_get_catalog_table_name(folder)} "
        f"({spark.read.parquet(folder).schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({', '.join(map(quoted, keys))}) INTO {num_buckets} BUCKETS LOCATION :folder",
        {"folder": table_folder.location()},
    )


def unregister_bucketed_table(spark: SparkSession, folder: str) -> None:
    """Drop the catalog entry for an unused folder without deleting its files."""
    spark.sql(f"DROP TABLE IF EXISTS {_get_catalog_table_name(folder)}")


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read ``folder`` as a bucketed table, or return ``None`` if it is not in the catalog."""
    return (
        spark.table(_get_catalog_table_name(folder))
        if spark.catalog.tableExists(_get_catalog_table_name(folder))
        else None
    )


def _get_catalog_table_name(folder: str) -> str:
    return "quayflow_" + "".join(filter(str.isalnum, folder.rpartition("/")[2]))
