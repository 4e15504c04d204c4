"""A cleaned complaint table and its brand rollup, kept up to date by increments.

The table lies in buckets by complaint id. An increment reads and rewrites only the
buckets that hold its ids, and of these only those where something changed take
effect; all others keep their files. Beside the table, the store counts for each
brand how many complaints have each category and each type. A complaint that is
added or replaced moves these counts by one, so a value can also disappear, and no
brand is ever counted again from its complaints.

Each run writes a folder of its own. The log in ``published`` says which parts it
replaced, as its last step: a failed run changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from faultline.functions.ordering import nulls_last_key
from faultline.operators.cleaning import clean_complaints
from faultline.schemas import RECORD_COLUMNS
from faultline.session import job_dir
from faultline.sources.tables import complaint_records

#: Buckets of the cleaned table; fixed for the life of a store.
BUCKETS = 64

_ORDER = [c for c in RECORD_COLUMNS if c != "complaint_id"]
_COUNTED = ("brand", "problem_category", "problem_type")
_ROW = ", ".join(f"{c} string" for c in RECORD_COLUMNS) + ", bucket int"
_LOG = "number bigint, name string, part string"
_VALUES = "brand string, field string, value string, n bigint"
_BRANDS = "name string, cnt bigint, problem_category_count bigint, problem_type_count bigint"


def _parts(spark: SparkSession, folder: str) -> dict[str, Row]:
    """The run (number, name) that wrote each part of the store last: a bucket, or a
    table of counts."""
    try:
        log = spark.read.schema(_LOG).parquet(f"{folder}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {row["part"]: row["run"] for row in log.groupBy("part").agg(F.max(F.struct("number", "name")).alias("run")).collect()}


def _read(spark: SparkSession, folder: str, parts: dict[str, Row], names: list[str], schema: str) -> DataFrame:
    paths = [f"{folder}/runs/{parts[name]['name']}/{name}" for name in names if name in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def stored_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned complaints in the store."""
    parts = _parts(spark, folder)
    return _read(spark, folder, parts, [p for p in parts if p.startswith("complaints/")], _ROW).select(*RECORD_COLUMNS)


def stored_brands(spark: SparkSession, folder: str) -> DataFrame:
    """The brand rollup of the store."""
    return _read(spark, folder, _parts(spark, folder), ["brands"], _BRANDS)


def _counts(rows: DataFrame, source: Column, n: int) -> DataFrame:
    """``n`` for the complaint itself and for each value that it has."""
    value = lambda field, of: F.struct(F.lit(field).alias("field"), of.cast("string").alias("value"))
    each = F.array(value("complaint", F.lit(None)), *(value(c, source[c]) for c in _COUNTED[1:]))
    return (rows.select(source["brand"].alias("brand"), F.explode(each).alias("of")).select("brand", "of.*", F.lit(n).cast("bigint").alias("n"))
            .filter("field = 'complaint' or value is not null"))


def _profile(values: DataFrame) -> DataFrame:
    different = lambda field: F.count_if(F.col("field") == field).cast("bigint").alias(f"{field}_count")
    return values.groupBy(F.col("brand").alias("name")).agg(
        F.sum(F.when(F.col("field") == "complaint", F.col("n"))).alias("cnt"), different("problem_category"), different("problem_type"))


def merge_landed(raw: DataFrame, folder: str) -> list[int]:
    """Merge newly landed raw records into the store in ``folder``, which may be new,
    and bring its brand rollup up to date. Returns the buckets that changed.

    A valid record replaces the stored one of its complaint id only if it comes
    first in the cleaning order. Merging the same records again changes nothing.
    """
    spark, parts = raw.sparkSession, _parts(raw.sparkSession, folder)
    number, name = max((run["number"] for run in parts.values()), default=0) + 1, uuid.uuid4().hex
    target, bucket = f"{folder}/runs/{name}", F.pmod(F.xxhash64("complaint_id"), F.lit(BUCKETS)).cast("int")
    fresh = clean_complaints(raw).withColumn("bucket", bucket)
    hit = [f"complaints/bucket={row['bucket']}" for row in fresh.select("bucket").distinct().collect()]
    if not hit:
        return []
    # A bucket's number is the name of its folder, not a column of its files.
    stored = _read(spark, folder, parts, hit, _ROW).withColumn("bucket", bucket)
    key = nulls_last_key(_ORDER)
    best = (stored.withColumn("old", F.lit(True)).unionByName(fresh.withColumn("old", F.lit(False)))
            .groupBy("bucket", "complaint_id").agg(F.min(key).alias("best"), F.min(F.when(F.col("old"), key)).alias("was")))
    field = lambda key, c: F.col(key).getField(f"v{_ORDER.index(c)}").alias(c)
    changed = ~F.col("best").eqNullSafe(F.col("was"))
    (best.select("complaint_id", *(field("best", c) for c in _ORDER), "bucket", changed.alias("changed"),
                 F.when(changed & F.col("was").isNotNull(), F.struct(*(field("was", c) for c in _COUNTED))).alias("replaced"))
     .repartition("bucket").write.partitionBy("bucket").parquet(f"{target}/complaints"))
    moved = spark.read.parquet(f"{target}/complaints").filter("changed")
    buckets = sorted(row["bucket"] for row in moved.select("bucket").distinct().collect())
    if not buckets:
        return []
    now = F.struct(*_COUNTED)
    change = _counts(moved, now, 1).unionByName(_counts(moved.filter("replaced is not null"), F.col("replaced"), -1))
    touched = change.select("brand").distinct()
    values = _read(spark, folder, parts, ["values"], _VALUES).unionByName(change)
    values.groupBy("brand", "field", "value").agg(F.sum("n").alias("n")).filter("n > 0").write.parquet(f"{target}/values")
    untouched = _read(spark, folder, parts, ["brands"], _BRANDS).join(touched, F.col("name") == F.col("brand"), "left_anti")
    counted = _profile(spark.read.parquet(f"{target}/values").join(touched, "brand", "left_semi"))
    untouched.unionByName(counted).write.parquet(f"{target}/brands")
    log = [(number, name, part) for part in ["values", "brands", *(f"complaints/bucket={b}" for b in buckets)]]
    spark.createDataFrame(log, _LOG).coalesce(1).write.mode("append").parquet(f"{folder}/published")
    return buckets


def incremental_rollup_merge(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """The brand rollup after rows landed from ``cutoff`` on were merged, as one
    increment, into a store of all earlier ones."""
    folder, landed = job_dir(spark, "incremental_rollup_merge", fresh=True), complaint_records(spark, data_dir)
    split = F.col("ingested_at") < F.lit(cutoff).cast("timestamp")
    for part in (landed.filter(split), landed.filter(~split)):
        merge_landed(part.select(*RECORD_COLUMNS), folder)
    return stored_brands(spark, folder)
