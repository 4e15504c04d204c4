"""Daily counts by complaint day from the kept stream, with late data.

A row is on time when it lands before the start of its day plus eight
days (within seven days after the day ends); later rows count as late and
are also written to a late-data table. After each batch, days whose
on-time window has passed the highest landing time seen so far are emitted
once to the closed-days table; their on-time count can no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.scalars import attach_scalars
from faultline.functions.dates import parse_day
from faultline.streaming.common import kept_at_hand, read_all, read_before, read_log, run_to_end, write_batch

LATENESS_DAYS = 8
_PARTIALS = "day date, cnt bigint, late_cnt bigint"


def _classified(batch: DataFrame) -> DataFrame:
    """``batch`` with ``day`` and ``on_time``, which are NULL without a real day."""
    closes = F.timestamp_add("DAY", F.lit(LATENESS_DAYS), F.to_timestamp("day"))
    return batch.withColumn("day", parse_day("complaint_date")).withColumn("on_time", F.col("ingested_at") < closes)


def _late_whole(rows: DataFrame) -> DataFrame:
    """Classified ``rows``, with the texts of late ones only: the others are just counted."""
    return rows.select(*[F.when(~F.col("on_time"), F.col(c)).alias(c) if t == "string" else c for c, t in rows.dtypes])


def _partial(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("day").isNotNull()).groupBy("day")
            .agg(F.count_if("on_time").cast("bigint").alias("cnt"), F.count_if(~F.col("on_time")).cast("bigint").alias("late_cnt")))


def daily_counts_handler(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with kept_at_hand(_late_whole(_classified(batch))) as rows:
            write_batch(_partial(rows), f"{root}/partials", batch_id)
            write_batch(rows.filter(~F.col("on_time")).drop("on_time"), f"{root}/late_rows", batch_id)
            write_batch(rows.agg(F.max("ingested_at").alias("hwm")), f"{root}/progress", batch_id)
        upto = read_log(spark, f"{root}/partials", _PARTIALS).filter(F.col("batch_id") <= batch_id)
        hwm = read_log(spark, f"{root}/progress", "hwm timestamp").filter(F.col("batch_id") <= batch_id).agg(F.max("hwm").alias("hwm"))
        totals = upto.groupBy("day").agg(F.sum("cnt").cast("bigint").alias("cnt"))
        closed = (attach_scalars(totals, hwm)
                  .filter(F.timestamp_add("DAY", F.lit(LATENESS_DAYS), F.to_timestamp("day")) <= F.col("hwm"))
                  .select("day", "cnt"))
        emitted = read_before(spark, f"{root}/closed_days", batch_id, "day date, cnt bigint")
        write_batch(closed.join(emitted, "day", "left_anti"), f"{root}/closed_days", batch_id)
    return handle


def daily_counts_view(spark, root: str, more: DataFrame | None = None) -> DataFrame:
    """Per-day on-time and late counts over every processed batch and the rows of
    ``more``, which no batch has brought yet."""
    partials = read_all(spark, f"{root}/partials", _PARTIALS)
    if more is not None:
        partials = partials.unionByName(_partial(_classified(more)))
    return (partials.groupBy("day")
            .agg(F.sum("cnt").cast("bigint").alias("cnt"), F.sum("late_cnt").cast("bigint").alias("late_cnt")))


def run_daily_counts(kept: DataFrame, root: str, checkpoint: str) -> DataFrame:
    run_to_end(kept, daily_counts_handler(root), checkpoint)
    return daily_counts_view(kept.sparkSession, root)
