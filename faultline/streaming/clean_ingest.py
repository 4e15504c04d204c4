"""Continuous cleaning: keep valid rows and the first arrival per id.

A row is kept when its required fields are present and no earlier row of
its complaint id was kept (all NULL ids form one group). Among rows of one
id the earliest ``ingested_at`` wins, ties falling to the cleaning order.

Per micro-batch, in two steps whose cost follows the batch, not the history:

1. The batch is reduced to one candidate per id with a partial aggregate in
   the JVM (a hot id is collapsed inside every task). Invalid rows and rows
   that lose to their candidate go to quarantine. Candidates are appended
   under the batch id; they are never rewritten, so a replayed batch only
   adds identical candidates.
2. A streaming ``dropDuplicates`` on complaint id, run once per upstream
   batch over exactly the new candidates, keeps an id's first candidate.
   Its state store holds every kept id and is consulted only for the ids in
   the batch; since each run sees at most one candidate per id (or identical
   copies after a replay), the survivor is exact. Candidates of the batch
   whose id was kept earlier are quarantined as later arrivals.

Rows that landed at the newest time seen wait in a pending table, because a row
of the same time may still follow in the next batch and win the tie. They are
settled by the first batch with a later time, or by the end of the run when the
caller says that the landing is complete. Rows without a landing time come last
and wait as well. Readers see the waiting winners as part of the table.

Outputs are partitioned by batch id (and dedup run), written with dynamic
partition overwrite or append, and read back with partition pruning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.operators.cleaning import first_per_key, repeat_rows, required_present
from faultline.schemas import RECORD_COLUMNS
from faultline.streaming.common import RECORD_STREAM_SCHEMA, kept_at_hand, limited, read_log, run_to_end, write_batch

_ROW_COLUMNS = RECORD_COLUMNS + ["ingested_at"]
_ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_STREAM_SCHEMA.fields)
_ORDER = ["ingested_at"] + [c for c in RECORD_COLUMNS if c != "complaint_id"]

CANDIDATE_SCHEMA = T.StructType(list(RECORD_STREAM_SCHEMA.fields) + [T.StructField("batch_id", T.LongType(), True)])
KEPT_TABLE_SCHEMA = T.StructType(list(CANDIDATE_SCHEMA.fields) + [T.StructField("run", T.LongType(), True)])


def _rivals(valid: DataFrame) -> DataFrame:
    """The rows whose complaint id has several rows; most have none to compare with."""
    repeated = valid.groupBy(F.col("complaint_id").alias("_kid")).agg(F.count(F.lit(1)).alias("_filed")).filter("_filed > 1")
    return valid.join(repeated, F.col("complaint_id").eqNullSafe(F.col("_kid")), "left_semi")


def _later_arrivals(rivals: DataFrame, open_row: Column) -> DataFrame:
    """Every rival except one copy of its id's candidate. Copies are counted, so a
    hot id is never sorted in one task."""
    best = first_per_key(rivals.withColumn("_open", open_row), ["complaint_id", "_open"], _ORDER)
    counted = (rivals.select(*_ROW_COLUMNS, F.lit(1).alias("_n"))
               .unionByName(best.select(*_ROW_COLUMNS, F.lit(-1).alias("_n"))))
    return repeat_rows(counted.groupBy(*_ROW_COLUMNS).agg(F.sum("_n").alias("_n")), "_n")


def _kept_writer(table_path: str):
    def write(kept: DataFrame, run_id: int) -> None:
        (kept.withColumn("run", F.lit(run_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "run").parquet(table_path))
    return write


def _of_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    return read_log(spark, path, _ROWS).filter(F.col("batch_id") == batch_id).select(*_ROW_COLUMNS)


def _without(rows: DataFrame, kept: DataFrame, how: str = "left_anti") -> DataFrame:
    """``rows`` whose complaint id is not in ``kept``; NULL ids are one group."""
    ids = kept.select(F.col("complaint_id").alias("_kid"))
    return rows.join(ids, F.col("complaint_id").eqNullSafe(F.col("_kid")), how)


def _within(rows: DataFrame, some: DataFrame) -> DataFrame:
    """``rows`` whose complaint id is in ``some``; NULL ids are one group."""
    return _without(rows, some, "left_semi")


def _settle(best: DataFrame, batch_id: int, table_path: str, quarantine: str, state_root: str) -> None:
    """Offer candidates, one per id, to the cleaned table; those whose id it
    already holds go to ``quarantine``."""
    spark, offers = best.sparkSession, f"{state_root}/candidates"
    (best.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("append").partitionBy("batch_id").parquet(offers))
    fresh = spark.readStream.schema(CANDIDATE_SCHEMA).parquet(offers).dropDuplicates(["complaint_id"])
    run_to_end(fresh, _kept_writer(table_path), f"{state_root}/dedup")
    offered = _of_batch(spark, offers, batch_id)
    with kept_at_hand(_without(offered.select("complaint_id"), _of_batch(spark, table_path, batch_id))) as refused:
        # Once counted, Spark knows that they are few, and looks them up without sorting all candidates.
        refused.count()
        write_batch(_within(offered, refused).distinct().withColumn("reason", F.lit("later_arrival")), quarantine, batch_id)


def _waiting(spark: SparkSession, state_root: str, before: int | None = None) -> tuple[int, DataFrame]:
    """The newest batch (before ``before``) and the rows that wait since then."""
    seen = read_log(spark, f"{state_root}/progress", "hwm timestamp")
    if before is not None:
        seen = seen.filter(F.col("batch_id") < before)
    newest = seen.agg(F.coalesce(F.max("batch_id"), F.lit(-1)).alias("newest")).first()["newest"]
    return newest, _of_batch(spark, f"{state_root}/pending", newest)


def ingest_handler(table_path: str, quarantine_path: str, state_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with kept_at_hand(batch.select(*_ROW_COLUMNS).unionByName(_waiting(spark, state_root, batch_id)[1])) as rows:
            newest = rows.agg(F.max("ingested_at").alias("hwm"))
            write_batch(newest, f"{state_root}/progress", batch_id)
            micros = newest.select(F.unix_micros("hwm").alias("hwm")).first()["hwm"]
            open_row = F.coalesce(F.unix_micros("ingested_at") >= F.lit(micros), F.lit(True))
            valid = rows.filter(required_present())
            # Of the waiting rows only the best of each id and time can still win.
            write_batch(first_per_key(valid.filter(open_row), "complaint_id", _ORDER), f"{state_root}/pending", batch_id)
            with kept_at_hand(_rivals(valid)) as rivals:
                dropped = (rows.filter(~required_present()).withColumn("reason", F.lit("invalid"))
                           .unionByName(_later_arrivals(rivals, open_row).withColumn("reason", F.lit("later_arrival"))))
                write_batch(dropped, f"{quarantine_path}/stage1", batch_id)
            best = first_per_key(valid.filter(~open_row), "complaint_id", _ORDER)
            _settle(best, batch_id, table_path, f"{quarantine_path}/stage2", state_root)
    return handle


def settle_waiting(spark: SparkSession, table_path: str, quarantine_path: str, state_root: str) -> None:
    """Settle the waiting rows of a landing that is complete: nothing may land after this."""
    newest, waiting = _waiting(spark, state_root)
    # A batch id of its own, which no micro-batch has: the next one never comes.
    _settle(waiting, newest + 1, table_path, f"{quarantine_path}/stage2", state_root)


def waiting_winners(spark: SparkSession, table_path: str, state_root: str) -> DataFrame:
    """The rows that belong to the cleaned table unless a better one of the same
    landing time follows; streams that follow the table have not seen them yet."""
    waiting = _waiting(spark, state_root)[1]
    # The table holds every id ever kept, so it is cut to the few waiting ones first.
    return _without(waiting, _within(read_log(spark, table_path, _ROWS).select("complaint_id"), waiting))


def read_kept(spark: SparkSession, table_path: str, state_root: str) -> DataFrame:
    """The cleaned table written by the stream (record columns and landing
    time), with the winners among the rows that still wait."""
    settled = read_log(spark, table_path, _ROWS).select(*_ROW_COLUMNS)
    return settled.unionByName(waiting_winners(spark, table_path, state_root))


def kept_stream(spark: SparkSession, table_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The cleaned table as a stream, for downstream streaming jobs."""
    reader = spark.readStream.schema(KEPT_TABLE_SCHEMA)
    return limited(reader, files_per_batch).parquet(table_path).select(*_ROW_COLUMNS)


def run_clean_ingest(records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                     complete: bool = False) -> DataFrame:
    """Drain ``records`` (a streaming DataFrame) into the cleaned table and
    return the table's contents. ``complete`` says that no more rows will land,
    so streams that follow the table get its last rows too."""
    spark = records.sparkSession
    run_to_end(records, ingest_handler(table_path, quarantine_path, checkpoint), f"{checkpoint}/ingest")
    if complete:
        settle_waiting(spark, table_path, quarantine_path, checkpoint)
    return read_kept(spark, table_path, checkpoint)
