"""Helpers for idempotent micro-batch sinks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from faultline.schemas import RAW_SCHEMA

#: Parquet that one micro-batch takes in at most. Each batch has a fixed cost, so a
#: backlog is cut by its size and not by its number of files.
BATCH_BYTES = 512 * 1024 * 1024

RECORD_STREAM_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("ingested_at", T.TimestampType(), True)])


@contextmanager
def kept_at_hand(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` of a micro-batch for several steps, which would each read them from
    the source again."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing only
    that partition."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of every batch written to ``path``, with their ``batch_id``. The
    schema is declared, so a log that no batch has put a row into reads as empty."""
    columns = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # An empty list would be sent through Python workers each time it is read.
        return spark.range(0).select(F.from_json(F.lit("{}"), columns).alias("row")).select("row.*")


def read_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id``."""
    return read_log(spark, path, schema).filter(F.col("batch_id") < batch_id).drop("batch_id")


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_log(spark, path, schema).drop("batch_id")


def table_pattern(data_dir: str, name: str) -> str:
    """A pattern that matches only table ``name``. Streams read a folder by its
    path but a single file only through a pattern; this serves both."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def limited(reader: DataStreamReader, files_per_batch: int | None = None) -> DataStreamReader:
    """``reader`` with micro-batches of ``files_per_batch`` files, else of ``BATCH_BYTES``."""
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def record_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Landing complaint rows as a stream of Parquet files in ``folder``."""
    reader = spark.readStream.schema(RECORD_STREAM_SCHEMA).option("pathGlobFilter", file_glob)
    return limited(reader, files_per_batch).parquet(folder)


def run_to_end(stream: DataFrame, handler, checkpoint: str, name: str | None = None):
    """Process everything available now through ``handler`` and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
