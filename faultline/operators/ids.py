"""Dense, ordered id assignment without a single-task window.

A global ``row_number`` moves every row into one task. Instead rows are
range-partitioned on the order, the partitioning is pinned with a reliable
checkpoint (range bounds come from sampling and would differ on a retry),
each row takes its position inside its partition, and partition offsets
come from a small per-partition count table. The result equals global
numbering in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.scalars import attach_scalars
from faultline.session import checkpoint_dir


def dense_sequence(df: DataFrame, order: list[Column], start, id_col: str = "id",
                   num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order``.

    ``order`` must be a total order (unique keys). ``start`` is an int or a
    one-row DataFrame with a single column holding the base value.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    local = (pinned.withColumn("_pid", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    if isinstance(start, DataFrame):
        base = start.select(F.col(start.columns[0]).cast("bigint").alias("_base"))
        offsets = attach_scalars(offsets, base)
    else:
        offsets = offsets.withColumn("_base", F.lit(int(start)).cast("bigint"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, (F.col("_base") + F.col("_off") + F.col("_pos") + 1).cast("bigint"))
            .drop("_pid", "_pos", "_off", "_base"))
