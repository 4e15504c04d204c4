"""Exact order statistics that stay correct and balanced under skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import checkpoint_dir


def exact_median_by(df: DataFrame, group: str, value: str, num_partitions: int | None = None) -> DataFrame:
    """Per ``group``: ``n`` (non-NULL values) and the exact median of
    ``value`` (the mean of the two middle values for even ``n``).

    Equal values are counted first, so a value that most rows share is one row.
    The counts are range-partitioned on (group, value), so a group with very many
    values is spread over many tasks. The partitioning is pinned with a reliable
    checkpoint (range bounds are sampled and would differ on a retry). Running
    totals over each partition's share of a group tell which partitions hold the
    one or two middle positions; only there are counts added up value by value.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = (df.filter(F.col(value).isNotNull()).groupBy(F.col(group).alias("_group"), F.col(value).alias("_value"))
              .agg(F.count(F.lit(1)).alias("_rows"))
              .repartitionByRange(n, F.col("_group").asc_nulls_last(), F.col("_value").asc())
              .checkpoint(eager=True))
    counts = pinned.withColumn("_part", F.spark_partition_id())
    by_group = Window.partitionBy("_group")
    shares = (counts.groupBy("_part", "_group").agg(F.sum("_rows").alias("_share"))
              .withColumn("_before", F.sum("_share").over(by_group.orderBy("_part")) - F.col("_share"))
              .withColumn("_total", F.sum("_share").over(by_group)))
    # The middle positions; equal for an odd number of rows.
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    holding = (shares.filter((high > F.col("_before")) & (low <= F.col("_before") + F.col("_share")))
               .select(F.col("_part").alias("_at"), F.col("_group").alias("_of"), "_before", "_total"))
    upto = F.sum("_rows").over(Window.partitionBy("_part", "_group").orderBy("_value")) + F.col("_before")
    middle = (counts.join(holding, (F.col("_part") == F.col("_at")) & F.col("_group").eqNullSafe(F.col("_of")))
              .withColumn("_upto", upto)
              .filter((high > F.col("_upto") - F.col("_rows")) & (low <= F.col("_upto"))))
    return middle.groupBy(F.col("_group").alias(group)).agg(
        F.first("_total").alias("n"), ((F.min("_value") + F.max("_value")) / 2).alias("median"))
