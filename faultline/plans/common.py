"""Shared steps of the jobs: the stored cleaned table and rollup outputs."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from faultline.operators.cleaning import clean_complaints
from faultline.session import job_dir
from faultline.sources.files import read_orc, write_headerless_csv, write_orc
from faultline.sources.tables import raw_records

#: The newest cleaned table of each data folder in this session, with the raw
#: files it was made from.
_STORED: dict[tuple[str, str], tuple[list[str], str]] = {}
_LOG = logging.getLogger(__name__)


def data_tag(data_dir: str) -> str:
    """Short stable tag of a data folder, naming its outputs."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def store_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records, store them as a new ORC table and return it;
    reports how many rows there were, stayed and went. Earlier tables stay, so
    results that still read them remain valid."""
    raw = raw_records(spark, data_dir)
    path = f"{job_dir(spark, f'cleaned/{data_tag(data_dir)}', fresh=True)}/complaints"
    write_orc(clean_complaints(raw), path)
    _STORED[(spark.sparkContext.applicationId, data_dir)] = (sorted(raw.inputFiles()), path)
    stored = read_orc(spark, path)
    before, after = raw.count(), stored.count()
    _LOG.info("%s: %d raw rows, %d clean, %d removed", data_dir, before, after, before - after)
    return stored


def stored_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cleaned table of ``data_dir``, cleaning first if this session
    has not, or if raw files have landed or gone since. Every rollup starts from
    this table, so the raw rows are shuffled once."""
    files, path = _STORED.get((spark.sparkContext.applicationId, data_dir), (None, None))
    if files != sorted(raw_records(spark, data_dir).inputFiles()):
        return store_cleaned(spark, data_dir)
    return read_orc(spark, path)


def write_rollup(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> str:
    """Write an ordered rollup as headerless CSV to a new folder of its own."""
    path = f"{job_dir(spark, f'rollups/{data_tag(data_dir)}/{name}', fresh=True)}/rows"
    write_headerless_csv(df, path)
    return path
