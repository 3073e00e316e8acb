"""Read input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.schemas import BRONZE_TABLES, INPUT_TABLES, RELEASED_RECORDS
from quayflow.sources.files import Folder
from quayflow.sources.landing import LANDING_FOLDERS, resolve_landing_path, read_landing
from quayflow.sources.namespace import Namespace

CATALOG_PREFIX = "catalog:"
LANDING_PREFIX = "landing:"
LAKE_PREFIX = "lake:"

# Maps each input name to its stored table in a lake source.
_LAKE_TABLES = {
    **{raw: bronze for bronze, raw in BRONZE_TABLES.items()},
    "stage_records": RELEASED_RECORDS,
}


class Inputs:
    """Reader for the input tables at ``source``, which takes one of four forms.

    * ``<folder>`` holds each table as ``<name>.parquet``, a file or a folder of files.
    * ``catalog:<database>`` names a database in the session's catalog.
    * ``landing:<folder>`` holds the four raw tables as CSV landing folders. A malformed record
      fails the read, since there is no quarantine table to write it to.
    * ``lake:<namespace>`` holds the output of upstream jobs. Its bronze tables serve as the raw
      tables, and its stage records are those that passed the load gate.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source.rstrip("/")

    @property
    def lake(self) -> Namespace | None:
        """The namespace of a lake source, or ``None`` for other source types."""
        if self.source.startswith(LAKE_PREFIX):
            return Namespace(self.spark, self.source.removeprefix(LAKE_PREFIX))
        return None

    def __getitem__(self, name: str) -> DataFrame:
        schema = INPUT_TABLES[name]
        if self.source.startswith(CATALOG_PREFIX):
            return self.spark.table(self._catalog_name(name)).to(schema.toNullable())
        if self.source.startswith(LANDING_PREFIX):
            return self._read_landed(name)
        if self.lake:
            return self.lake.table(self._place_of(name, _LAKE_TABLES)).read()
        return self.spark.read.schema(schema).parquet(f"{self.source}/{name}.parquet")

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Read the table as a file stream, with at most ``max_files`` files per micro-batch."""
        if self.source.startswith((LANDING_PREFIX, LAKE_PREFIX)):
            raise ValueError(
                f"The tables of {self.source} are replaced whole and make no stream."
            )
        reader = self.spark.readStream
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if self.source.startswith(CATALOG_PREFIX):
            return reader.table(self._catalog_name(name)).to(
                INPUT_TABLES[name].toNullable()
            )
        path = f"{self.source}/{name}.parquet"
        if not Folder(self.spark, path).exists():
            # A file stream requires a folder or a glob, so match a single file with a glob.
            path = f"{self.source}/{{{name}.parquet}}"
        return reader.schema(INPUT_TABLES[name]).parquet(path)

    def _read_landed(self, name: str) -> DataFrame:
        schema = INPUT_TABLES[name]
        folder = self._place_of(name, LANDING_FOLDERS)
        path = resolve_landing_path(
            self.spark, self.source.removeprefix(LANDING_PREFIX), folder
        )
        error_message = F.concat_ws(
            ": ", F.lit("Malformed record"), "file_name", "corrupt_line"
        )
        is_well_formed = F.isnull(
            F.assert_true(F.isnull("corrupt_line"), error_message)
        )
        return (
            read_landing(self.spark, path, schema)
            .where(is_well_formed)
            .select(*schema.names)
        )

    def _place_of(self, name: str, locations: Mapping[str, str]) -> str:
        if name not in locations:
            raise LookupError(
                f"{self.source} has no {name}, only {', '.join(locations)}."
            )
        return locations[name]

    def _catalog_name(self, name: str) -> str:
        return f"{self.source.removeprefix(CATALOG_PREFIX)}.{name}"
