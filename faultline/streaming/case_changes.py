"""Continuous case-table maintenance from streams of change requests.

Insert, edit and delete requests arrive as one stream of tagged rows. Each
micro-batch only appends to per-batch logs: rejected requests, delete ids,
valid edits, and the new cases of valid inserts with their ids (above every
id assigned so far, tracked in a one-row-per-batch progress log). Logs are
written per batch id with dynamic partition overwrite, so a replayed batch
rewrites exactly its own entries.

Edits are logged with the time they were processed at. At the end of each batch
the logs are merged onto the starting table with the batch rules and the result
is stored: deleted cases are removed whatever the order, each case takes its
valid edit with the highest seq, and logged inserts are added. The result
therefore does not depend on arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import maintenance
from faultline.schemas import CASE_COLUMNS, CASE_SCHEMA, EDITABLE_COLUMNS
from faultline.streaming.common import read_all, read_before, read_log, run_to_end, write_batch

REQUEST_COLUMNS = ["kind", "request_id", "seq", "id", "submitted_at", "brand", "series", "model", "description",
                   "problem_category", "problem_type", "complaint_date", "status", "remark", "operator"]
UPDATE_COLUMNS = ["id", "seq", *EDITABLE_COLUMNS, "processed_at"]
_CASES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CASE_SCHEMA.fields)
_UPDATES = "id bigint, seq bigint, " + ", ".join(f"{c} string" for c in EDITABLE_COLUMNS) + ", processed_at timestamp"


def tag_requests(inserts: DataFrame, updates: DataFrame, deletes: DataFrame) -> DataFrame:
    """One request stream (or table) with a ``kind`` column."""
    none = {"string": F.lit(None).cast("string"), "bigint": F.lit(None).cast("bigint")}

    def shape(df: DataFrame, kind: str) -> DataFrame:
        cols = []
        for c in REQUEST_COLUMNS:
            if c == "kind":
                cols.append(F.lit(kind).alias("kind"))
            elif c in df.columns:
                cols.append(F.col(c))
            elif c == "submitted_at" and "requested_at" in df.columns:
                cols.append(F.col("requested_at").alias("submitted_at"))
            else:
                cols.append((none["bigint"] if c in ("request_id", "seq", "id") else none["string"]).alias(c))
        return df.select(*cols)

    return shape(inserts, "insert").unionByName(shape(updates, "update")).unionByName(shape(deletes, "delete"))


def _of_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    return read_log(spark, path, _CASES).filter(F.col("batch_id") == batch_id).select(*CASE_COLUMNS)


def case_changes_handler(start: DataFrame, root: str, now):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deletes = batch.filter(F.col("kind") == "delete").select("id")
        updates = batch.filter(F.col("kind") == "update").drop("kind", "request_id", "operator")
        inserts = batch.filter(F.col("kind") == "insert").drop("kind", "seq", "id")
        write_batch(maintenance.validate_case_batch(inserts, updates), f"{root}/rejected", batch_id)
        write_batch(deletes, f"{root}/deletes", batch_id)
        stamped = maintenance.valid_only(updates).withColumn("processed_at", maintenance.moment(now))
        write_batch(stamped.select(*UPDATE_COLUMNS), f"{root}/updates", batch_id)
        # New ids continue above the highest id so far; only the first batch
        # has to look for it in the starting table.
        highest = read_before(spark, f"{root}/progress", batch_id, "id bigint").agg(F.max("id").alias("id")).first()["id"]
        if highest is None:
            highest = maintenance.highest_id(start).first()["max_id"]
        base = spark.range(1).select(F.lit(highest).cast("bigint").alias("id"))
        new = maintenance.new_cases_from_inserts(maintenance.assign_case_ids(base, inserts), now)
        write_batch(new, f"{root}/inserts", batch_id)
        taken = _of_batch(spark, f"{root}/inserts", batch_id).select("id")
        write_batch(base.unionByName(taken).agg(F.max("id").alias("id")), f"{root}/progress", batch_id)
        current_table(start, root)
    return handle


def current_table(start: DataFrame, root: str) -> DataFrame:
    """The case table: the starting table merged with every logged batch. It is
    stored once for each state of the logs, so every reader sees the same table."""
    spark = start.sparkSession
    newest = read_log(spark, f"{root}/progress", "id bigint").agg(F.max("batch_id").alias("newest")).first()["newest"]
    if newest is None:
        return start.select(*CASE_COLUMNS)
    if _of_batch(spark, f"{root}/merged", newest).isEmpty():
        cases = maintenance.delete_cases(start, read_all(spark, f"{root}/deletes", "id bigint"))
        cases = maintenance.update_cases(cases, read_all(spark, f"{root}/updates", _UPDATES))
        write_batch(cases.unionByName(read_all(spark, f"{root}/inserts", _CASES)), f"{root}/merged", newest)
    return _of_batch(spark, f"{root}/merged", newest)


def run_case_changes(start: DataFrame, requests: DataFrame, root: str, checkpoint: str, now) -> DataFrame:
    run_to_end(requests, case_changes_handler(start, root, now), checkpoint)
    return current_table(start, root)
