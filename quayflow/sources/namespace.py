"""The root directory for all job outputs and state."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from quayflow.runtime import new_temp_path
from quayflow.sources.files import Folder, CommitLog
from quayflow.sources.names import quoted
from quayflow.sources.tables import Table

_PUBLISHED_LAYER_PREFIXES = ("bronze_", "silver_", "gold_")


class Namespace:
    """Tables, stages, warehouse tables and job progress under one ``root``.

    Without a root, a new temporary path in the cluster's shared directory is used, so the job
    starts with no state. Reusing a root lets jobs resume from the state stored there.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_temp_path(spark)

    def table(self, name: str) -> Table:
        is_published = self.database and name.startswith(_PUBLISHED_LAYER_PREFIXES)
        view = f"{quoted(self.database)}.{name}" if is_published else None
        return Table(self.spark, f"{self.root}/tables/{name}", view)

    @cached_property
    def database(self) -> str | None:
        """The catalog database that the tables are published in, if any."""
        commit_log = self.journal("publish")
        return commit_log.read(commit_log.last_number()).get("database")

    def tables(self) -> dict[str, Table]:
        """Return the existing tables directly under this namespace, keyed by name."""
        names = Folder(self.spark, f"{self.root}/tables").names()
        return {name: table for name in names if (table := self.table(name)).exists}

    def all_tables(self) -> list[Table]:
        """Return all layer, staging and warehouse tables."""
        namespaces = (self, self.stages, self.warehouse)
        return [
            table for namespace in namespaces for table in namespace.tables().values()
        ]

    @property
    def stages(self) -> Namespace:
        """The namespace of exports staged for loading into the warehouse."""
        return Namespace(self.spark, f"{self.root}/stages")

    @property
    def warehouse(self) -> Namespace:
        """The namespace of strictly typed tables that analysts query."""
        return Namespace(self.spark, f"{self.root}/warehouse")

    @property
    def landing(self) -> str:
        """The landing directory for CSV exports."""
        return f"{self.root}/landing"

    def journal(self, job: str) -> CommitLog:
        """Return the commit log that records a job's runs."""
        return CommitLog(self.spark, f"{self.root}/runs/{job}")

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/checkpoints/{job}"

    def publish(self, database: str) -> list[str]:
        """Register layer views in ``database`` and warehouse views in ``<database>_warehouse``.

        The database name is persisted, so every later write by any job creates or updates its
        table's view. Returns the view names of the tables that already exist.
        """
        views = []
        for namespace, db_name in (
            (self, database),
            (self.warehouse, f"{database}_warehouse"),
        ):
            if namespace.database != db_name:
                commit_log = namespace.journal("publish")
                commit_log.write(commit_log.last_number() + 1, {"database": db_name})
                namespace.database = db_name
            for table in namespace.tables().values():
                table.declare()
                views += [table.view] if table.view else []
        return views


def find_table(name: str, *namespaces: Namespace | None) -> Table | None:
    """Return the table ``name`` from the first of ``namespaces`` that contains it, or None."""
    tables = (namespace.table(name) for namespace in namespaces if namespace)
    return next((table for table in tables if table.exists), None)
