"""A set of tables that is replaced as a whole.

Each version is written under a number of its own, its marker last. Readers
take the highest version with a marker, so they see all tables of the old
state or all of the new one, never a mixture, and a writer that dies leaves
the old state as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from presswork.sources.store import list_names, put_marker


class Snapshots:
    """Versions of a set of tables at ``root``; before the first one, ``base`` is the state."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def versions(self) -> list[str]:
        """Names of the complete versions, oldest first."""
        return sorted(list_names(self.spark, f"{self.root}/_complete"))

    def read(self, version: str | None = None) -> dict[str, DataFrame]:
        """All tables of a version, by default the latest."""
        names = self.versions()
        if not names:
            return self.base
        folder = f"{self.root}/{version or names[-1]}"
        return {table: self.spark.read.parquet(f"{folder}/{table}") for table in list_names(self.spark, folder)}

    def replace(self, tables: dict[str, DataFrame]) -> str:
        """Write ``tables`` as the next version and make it the current one; returns its name."""
        name = f"{len(self.versions()):08d}-{uuid.uuid4().hex[:8]}"
        for table, rows in tables.items():
            rows.write.parquet(f"{self.root}/{name}/{table}")
        put_marker(self.spark, f"{self.root}/_complete/{name}")
        return name
