"""Dense, gap-free numbering of rows in a global order, without one-task windows.

``row_number().over(Window.orderBy(...))`` pulls every row into a single
task. Here the rows are range-partitioned and sorted within partitions;
each row's partition and place in it are written out together with the
row, so the sampled range boundaries stay fixed, and each row's number is
its partition's offset (a running sum over one count per partition) plus
its place inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its low 33 bits


def number_rows(
    df: DataFrame,
    order_cols: list[str | Column],
    name: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add column ``name`` numbering ``df``'s rows start, start+1, ... in ``order_cols`` order.

    ``order_cols`` must order the rows totally (a unique key), or ties are
    numbered in an arbitrary order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = cut_lineage(
        ordered.withColumn("_np_pid", F.spark_partition_id()).withColumn(
            "_np_row", F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        )
    )
    counts = tagged.groupBy("_np_pid").agg(F.count(F.lit(1)).alias("_np_n"))
    before = Window.orderBy("_np_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_np_pid", F.coalesce(F.sum("_np_n").over(before), F.lit(0)).alias("_np_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_np_pid")
        .withColumn(name, (F.col("_np_off") + F.col("_np_row")).cast("long") + start_col)
        .drop("_np_pid", "_np_row", "_np_off")
    )
