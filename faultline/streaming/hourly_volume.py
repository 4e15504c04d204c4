"""Landing volume per hour from the raw record stream.

Each batch stores its rows, valid rows and newly seen complaint ids per hour.
An id is new when no earlier batch stored the same (hour, complaint id) pair,
so the distinct count is exact. An hour is emitted once to the closed-hours
table, when the highest landing time seen has passed its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.scalars import attach_scalars
from faultline.operators.cleaning import required_present
from faultline.streaming.common import read_before, read_log, run_to_end, write_batch

_IDS = "hour timestamp, complaint_id string, day date"
_COUNTS = ["rows", "valid_rows", "distinct_ids"]
_VOLUME = "hour timestamp, " + ", ".join(f"{c} bigint" for c in _COUNTS)


def _new_ids(hourly: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the batch's (hour, id) pairs that no earlier batch had; their number per hour.

    Pairs are sorted by landing day, so that row-group statistics let later
    batches skip every day they do not touch."""
    spark = hourly.sparkSession
    pairs = (hourly.filter(F.col("complaint_id").isNotNull()).select("hour", "complaint_id").distinct()
             .withColumn("day", F.to_date("hour")))
    # Landing days in this batch: bounded by the batch's time span.
    days = [r["day"] for r in pairs.select("day").distinct().collect()]
    earlier = read_before(spark, path, batch_id, _IDS).filter(F.col("day").isin(days) | F.col("day").isNull())
    seen = earlier.select(F.col("hour").alias("_hour"), F.col("complaint_id").alias("_id"))
    # Ids grow with the landing, so they are sorted and not gathered in the driver.
    fresh = pairs.join(seen.hint("merge"), F.col("hour").eqNullSafe(F.col("_hour")) & (F.col("complaint_id") == F.col("_id")), "left_anti")
    write_batch(fresh.sortWithinPartitions("day", "hour"), path, batch_id)
    return read_log(spark, path, _IDS).filter(F.col("batch_id") == batch_id).select("hour", F.lit(1).alias("distinct_ids"))


def _totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("hour").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in _COUNTS])


def hourly_volume_handler(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hourly = batch.withColumn("hour", F.date_trunc("hour", "ingested_at"))
        rows = hourly.select("hour", F.lit(1).alias("rows"), F.coalesce(required_present(), F.lit(False)).cast("int").alias("valid_rows"))
        write_batch(_totals(rows.unionByName(_new_ids(hourly, f"{root}/ids", batch_id), allowMissingColumns=True)),
                    f"{root}/partials", batch_id)
        write_batch(batch.agg(F.max("ingested_at").alias("hwm")), f"{root}/progress", batch_id)
        newest = read_log(spark, f"{root}/progress", "hwm timestamp").filter(F.col("batch_id") <= batch_id).agg(F.max("hwm").alias("hwm"))
        open_hours = (read_log(spark, f"{root}/partials", _VOLUME).filter(F.col("batch_id") <= batch_id)
                      .join(read_before(spark, f"{root}/closed_hours", batch_id, _VOLUME), "hour", "left_anti"))
        closed = attach_scalars(_totals(open_hours), newest).filter(F.timestamp_add("HOUR", F.lit(1), "hour") <= F.col("hwm"))
        write_batch(closed.drop("hwm"), f"{root}/closed_hours", batch_id)
    return handle


def hourly_volume_view(spark: SparkSession, root: str) -> DataFrame:
    """Rows, valid rows and distinct ids of every hour so far, open ones included."""
    return _totals(read_log(spark, f"{root}/partials", _VOLUME))


def run_hourly_volume(records: DataFrame, root: str, checkpoint: str) -> DataFrame:
    run_to_end(records, hourly_volume_handler(root), checkpoint)
    return hourly_volume_view(records.sparkSession, root)
