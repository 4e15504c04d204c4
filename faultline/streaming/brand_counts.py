"""Live brand rollup maintained by upserts after every micro-batch.

State: the distinct (brand, category) and (brand, type) pairs first seen in
each batch. A batch adds its rows and its new pairs to the counts of the
brands it touches and writes a new version of the brand table (copy-on-write:
untouched rows are carried over), so readers always see a complete table and a
batch never recounts what earlier ones counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.streaming.common import kept_at_hand, read_before, read_log, run_to_end, write_batch

_PAIRS = "brand string, value string"
_COUNTS = ["cnt", "problem_category_count", "problem_type_count"]
_TABLE = "name string, " + ", ".join(f"{c} bigint" for c in _COUNTS)


_VALUES = {"problem_category": "problem_category_count", "problem_type": "problem_type_count"}


def _unseen_pairs(rows: DataFrame, col: str, seen: DataFrame) -> DataFrame:
    """The pairs of (brand, ``col``) that ``seen`` does not have."""
    pairs = rows.filter(F.col(col).isNotNull()).select("brand", F.col(col).alias("value")).distinct()
    return pairs.join(seen, ["brand", "value"], "left_anti")


def _new_pairs(batch: DataFrame, path: str, batch_id: int, col: str) -> DataFrame:
    """Store the pairs of (brand, ``col``) that no earlier batch had, and read them back."""
    spark = batch.sparkSession
    write_batch(_unseen_pairs(batch, col, read_before(spark, path, batch_id, _PAIRS)), path, batch_id)
    return read_log(spark, path, _PAIRS).filter(F.col("batch_id") == batch_id)


def _with_added(table: DataFrame, rows: DataFrame, new_pairs: dict[str, DataFrame]) -> DataFrame:
    """The brand ``table`` after ``rows``, which bring ``new_pairs`` for each column."""
    name = F.col("brand").alias("name")
    added = rows.groupBy(name).agg(F.count(F.lit(1)).alias("cnt"))
    for col, pairs in new_pairs.items():
        added = added.join(pairs.groupBy(name).agg(F.count(F.lit(1)).alias(_VALUES[col])), "name", "left")
    return (table.unionByName(added).groupBy("name")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in _COUNTS]))


def brand_counts_handler(state_root: str, table_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        with kept_at_hand(batch.select("brand", *_VALUES)) as rows:
            pairs = {col: _new_pairs(rows, f"{state_root}/{col}", batch_id, col) for col in _VALUES}
            earlier = latest_version(batch.sparkSession, table_root, before=batch_id)
            write_batch(_with_added(earlier, rows, pairs), table_root, batch_id)
    return handle


def latest_version(spark: SparkSession, table_root: str, before: int | None = None) -> DataFrame:
    """The newest complete version of the brand table (optionally older
    than ``before``); no rows before any brand was seen."""
    versions = read_log(spark, table_root, _TABLE)
    if before is not None:
        versions = versions.filter(F.col("batch_id") < before)
    newest = versions.agg(F.max("batch_id").alias("newest")).first()["newest"]
    return versions.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def run_brand_counts(kept: DataFrame, state_root: str, table_root: str, checkpoint: str) -> DataFrame:
    run_to_end(kept, brand_counts_handler(state_root, table_root), checkpoint)
    return latest_version(kept.sparkSession, table_root)


def brand_counts_with(rows: DataFrame, state_root: str, table_root: str) -> DataFrame:
    """The newest brand table as it would be after ``rows``, without storing them."""
    spark = rows.sparkSession
    pairs = {col: _unseen_pairs(rows, col, read_log(spark, f"{state_root}/{col}", _PAIRS)) for col in _VALUES}
    return _with_added(latest_version(spark, table_root), rows, pairs)
