"""File sources and sinks: raw CSV in, ORC for the cleaned table, CSV out.

Raw complaint files carry a header line whose names are not trusted;
columns bind by position to the declared eight-column string schema and
nothing is inferred. Multi-line mode keeps quoted line breaks inside one
record and a doubled quote inside a quoted value is read as a quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.schemas import RAW_SCHEMA
from faultline.session import job_dir

#: A multi-line file is read by one task, so that a large table is written as many files.
ROWS_PER_FILE = 200_000

_RAW_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_raw_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read raw complaint CSV files with the declared schema.

    The header line is skipped, fields bind by position, empty fields read
    as NULL, short lines are padded with NULLs and long lines are cut.
    Extra reader options override the defaults.
    """
    opts = dict(_RAW_CSV_OPTIONS)
    opts.update({k: str(v) for k, v in options.items()})
    raw = spark.read.schema(RAW_SCHEMA).options(**opts).csv(path)
    # A quoted empty field reads as an empty string; both forms mean "absent".
    return raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns])


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """The raw complaint records of all CSV files in a folder."""
    only = {"pathGlobFilter": "*.csv"}
    if not spark.read.options(**only).text(path).inputFiles():
        raise FileNotFoundError(f"{path} holds no CSV file")
    return read_raw_csv(spark, path, **only)


def write_raw_csv(df: DataFrame, path: str, header_names: list[str] | None = None) -> None:
    """Write rows as raw-complaint CSV with a header line.

    Every value is quoted so commas, quotes and line breaks survive a
    multi-line read. ``header_names`` renames the header only.
    """
    out = df
    if header_names:
        out = df.toDF(*header_names)
    (out.write.option("header", "true").option("quoteAll", "true")
        .option("escape", '"').option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))


def write_orc(df: DataFrame, path: str) -> None:
    """Store a table as ORC in a new folder."""
    df.write.orc(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write a rollup as headerless CSV to a new folder.

    The frame's sort order is kept: a globally sorted frame is written
    range-partitioned, so the part files read in name order give rows in
    that order. Column order is the file's contract.
    """
    (df.write.option("header", "false").option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_headerless_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a rollup as it was written; quoted line breaks stay in their value."""
    return (spark.read.schema(schema).option("header", "false").option("multiLine", "true")
            .option("escape", '"').csv(path))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared output root and read
    it back: later steps start from files that outlive any executor, and
    Spark knows the true size of what it joins."""
    path = job_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
