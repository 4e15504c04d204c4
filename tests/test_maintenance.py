"""Case maintenance: validation, ids, inserts, edits, deletes and sync."""

import datetime as dt

from pyspark.sql import functions as F

from faultline.operators import maintenance
from faultline.operators.ids import dense_sequence
from faultline.schemas import CASE_SCHEMA

NOW = dt.datetime(2024, 5, 1)
OLD = dt.datetime(2024, 1, 1)

INSERT_SCHEMA = ("request_id bigint, submitted_at timestamp, brand string, series string, model string, "
                 "description string, problem_category string, problem_type string, complaint_date string, "
                 "status string, remark string, operator string")
UPDATE_SCHEMA = ("id bigint, seq bigint, submitted_at timestamp, brand string, series string, model string, "
                 "description string, problem_category string, problem_type string, complaint_date string, "
                 "status string, remark string")


def _cases(spark):
    rows = [(i, f"c{i}", "甲", "S", "M", "d", "body", "t", dt.date(2024, 4, 1), "待处理", None, None, OLD, OLD)
            for i in (1, 2, 5)]
    return spark.createDataFrame(rows, CASE_SCHEMA)


def _inserts(spark):
    return spark.createDataFrame([
        (10, NOW, "甲", None, None, "x", "body", None, "2024-4-9", None, "ignored", None),
        (11, NOW, None, None, None, "y", "body", None, None, None, None, "agent"),
        (12, OLD, "长" * 101, None, None, "z", "body", None, "2024-02-30", "x" * 21, None, None),
        (13, OLD, "乙", None, None, "w", "body", None, "", "已处理", None, "agent"),
        (14, OLD, "乙" * 100, None, None, "v", "body", None, None, None, None, None),
    ], INSERT_SCHEMA)


def test_violations(spark):
    got = {r["request"]: r["violations"] for r in
           maintenance.validate_case_batch(_inserts(spark), _inserts(spark).limit(0).selectExpr(
               "request_id AS id", "request_id AS seq", "submitted_at", "brand", "series", "model", "description",
               "problem_category", "problem_type", "complaint_date", "status", "remark")).collect()}
    assert got == {11: ["brand_null"], 12: ["brand_too_long", "status_too_long", "bad_date"], 13: ["bad_date"]}


def test_insert_defaults_and_ids(spark):
    out = maintenance.insert_cases(_cases(spark), _inserts(spark), NOW)
    new = {r["id"]: r for r in out.filter("id > 5").collect()}
    assert sorted(new) == [6, 7]
    assert new[6]["brand"] == "乙" * 100
    row = new[7]
    assert (row["status"], row["created_by"], row["remark"], row["complaint_no"]) == ("待处理", "system", None, None)
    assert row["complaint_date"] == dt.date(2024, 4, 9)
    assert row["created_at"] == NOW and row["updated_at"] == NOW


def test_ids_continue_above_deleted_newest(spark):
    cases = _cases(spark).filter("id < 5")
    ids = sorted(r["id"] for r in maintenance.assign_case_ids(cases, _inserts(spark)).collect())
    assert ids == [3, 4]


def test_update_replaces_fields(spark):
    updates = spark.createDataFrame([
        (1, 3, NOW, "甲", None, "M", "d", "body", "t", "2024-04-01", None, None),
        (1, 2, NOW, "乙", "S", "M", "d", "body", "t", "2024-04-01", "已处理", "r"),
        (2, 4, NOW, "甲", "S", "M", "d", "body", "t", "2024-04-01", "待处理", None),
        (5, 9, NOW, "甲", "S", "M", "d", "body", "t", "bad", "待处理", None),
        (99, 1, NOW, "甲", "S", "M", "d", "body", "t", None, None, None),
    ], UPDATE_SCHEMA)
    out = {r["id"]: r for r in maintenance.update_cases(_cases(spark), updates, NOW).collect()}
    assert sorted(out) == [1, 2, 5]
    assert out[1]["series"] is None and out[1]["status"] == "待处理" and out[1]["remark"] == ""
    assert out[1]["updated_at"] == NOW and out[1]["created_at"] == OLD and out[1]["complaint_no"] == "c1"
    assert out[2]["remark"] == "" and out[2]["updated_at"] == NOW
    assert out[5]["updated_at"] == OLD
    again = maintenance.update_cases(maintenance.update_cases(_cases(spark), updates, NOW), updates, NOW)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.values()))


def test_unchanged_edit_keeps_updated_at(spark):
    same = spark.createDataFrame([(1, 1, NOW, "甲", "S", "M", "d", "body", "t", "2024-04-01", "待处理", None)],
                                 UPDATE_SCHEMA)
    cases = _cases(spark).withColumn("remark", F.when(F.col("id") == 1, F.lit("")).otherwise(F.col("remark")))
    out = {r["id"]: r for r in maintenance.update_cases(cases, same, NOW).collect()}
    assert out[1]["updated_at"] == OLD


def test_delete_is_idempotent(spark):
    deletes = spark.createDataFrame([(2, NOW, None), (2, NOW, "a"), (42, NOW, None)],
                                    "id bigint, requested_at timestamp, operator string")
    once = maintenance.delete_cases(_cases(spark), deletes)
    assert sorted(r["id"] for r in once.collect()) == [1, 5]
    assert maintenance.delete_cases(once, deletes).count() == 2


def test_sync_is_idempotent(spark):
    clean = spark.createDataFrame([("c1", "甲", None, None, None, "body", None, "2024-04-01"),
                                   ("c9", "甲", None, None, None, "body", None, "2024-4-9"),
                                   ("c7", "乙", None, None, None, "body", None, "unknown"),
                                   (None, "乙", None, None, None, "body", None, "2024-04-01")],
                                  "complaint_id string, brand string, series string, model string, "
                                  "description string, problem_category string, problem_type string, "
                                  "complaint_date string")
    once = maintenance.sync_cases(_cases(spark), clean, NOW)
    new = {r["complaint_no"]: r for r in once.filter("id > 5").collect()}
    assert {k: v["id"] for k, v in new.items()} == {"c7": 6, "c9": 7}
    assert new["c7"]["complaint_date"] is None and new["c9"]["complaint_date"] == dt.date(2024, 4, 9)
    assert maintenance.sync_cases(once, clean, NOW).count() == once.count()


def test_dense_sequence_matches_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    seq = dense_sequence(df, [F.col("k").asc()], 100, num_partitions=7)
    got = sorted((r["k"], r["id"]) for r in seq.collect())
    assert got == [(k, 101 + k) for k in range(5000)]


def test_exact_median_under_skew(spark):
    import numpy as np

    from faultline.operators.stats import exact_median_by

    # One hot group spread over many partitions, several small ones, NULLs.
    hot = spark.range(0, 20001).select(F.lit("hot").alias("g"), ((F.col("id") * 7919) % 20001).cast("double").alias("v"))
    small = spark.createDataFrame([("a", 1.0), ("a", 5.0), ("b", 2.0), ("b", None), ("c", 3.0), ("c", 4.0),
                                   ("c", 10.0), ("c", 11.0), (None, 7.0)], "g string, v double")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median_by(hot.unionByName(small), "g", "v", 9).collect()}
    assert got["hot"] == (20001, float(np.median(np.arange(20001))))
    assert got["a"] == (2, 3.0) and got["b"] == (1, 2.0) and got["c"] == (4, 7.0) and got[None] == (1, 7.0)
