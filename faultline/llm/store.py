"""Reading the documents and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.sources.files import stored
from faultline.sources.tables import read_table

__all__ = ["documents", "stored"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
