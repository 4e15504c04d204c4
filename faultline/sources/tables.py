"""Access to the landed tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.schemas import RECORD_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Landed timestamps are UTC and days, hours and ages are cut in UTC, so
    the session's time zone is pinned to UTC before anything is read.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def complaint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw complaint rows as landed, with their ``ingested_at`` time."""
    return read_table(spark, data_dir, "complaint_records")


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight record columns of the raw complaints, without landing time."""
    return complaint_records(spark, data_dir).select(*RECORD_COLUMNS)


def case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_records")
