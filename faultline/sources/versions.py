"""Folders whose content is replaced as a whole, while it may still be read.

Every run writes a version of its own below ``<folder>/versions`` and, once that
is complete, adds its name to the log in ``<folder>/published``. The newest entry
is what the folder holds. So a reader gets either all of the old content or all
of the new, a failed run changes nothing, and results that still read an older
version stay valid. Versions that nobody reads any more may be deleted by hand.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "number bigint, version string"


def _newest(spark: SparkSession, folder: str):
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{folder}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.agg(F.max(F.struct("number", "version")).alias("newest")).first()["newest"]


def new_version(folder: str) -> str:
    """A new path to write the next content of ``folder`` to."""
    return f"{folder}/versions/{uuid.uuid4().hex}"


def publish(spark: SparkSession, folder: str, path: str) -> None:
    """Make ``path``, a complete version, the content of ``folder``."""
    newest = _newest(spark, folder)
    entry = [(newest["number"] + 1 if newest else 1, path.rsplit("/", 1)[1])]
    spark.createDataFrame(entry, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/published")


def current(spark: SparkSession, folder: str) -> str:
    """Where the content of ``folder`` lies now."""
    newest = _newest(spark, folder)
    if newest is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return f"{folder}/versions/{newest['version']}"


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Make ``df`` the table in ``folder``, stored as ORC, and read it back. ``df``
    may read the table that it replaces."""
    path = new_version(folder)
    df.write.orc(path)
    publish(df.sparkSession, folder, path)
    return read_current(df.sparkSession, folder)


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The table in ``folder``, as ``replace_table`` last left it."""
    return spark.read.orc(current(spark, folder))
