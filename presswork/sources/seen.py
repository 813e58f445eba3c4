"""The seen URLs as a bucketed table.

The seen set only grows and is far larger than what one run finds. Its files
are bucketed by the whole row, so looking links up moves the links to the
buckets and leaves the set where it lies.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession

KEY = ["source", "kind", "url"]


class SeenSet:
    """Distinct ``(source, kind, url)`` rows stored at ``root`` in ``buckets`` buckets.

    The number of buckets is fixed when the set is first written. It bounds
    the tasks of a lookup, so choose it for the size that the set will reach.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.name = f"seen_{md5(root.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (source STRING, kind STRING, url STRING) USING parquet CLUSTERED BY ({', '.join(KEY)}) INTO {buckets} BUCKETS LOCATION '{root}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``source``, ``kind`` and ``url``) that the set doesn't hold; only they are shuffled."""
        return rows.join(self.read(), KEY, "left_anti")

    def add(self, rows: DataFrame) -> None:
        """Append the rows that are new; nothing stored is written again."""
        new = self.unseen(rows.select(*KEY).distinct()).repartition(self.buckets, *KEY)
        new.write.mode("append").format("parquet").bucketBy(self.buckets, *KEY).saveAsTable(self.name)
