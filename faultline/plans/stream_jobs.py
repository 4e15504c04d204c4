"""Streaming jobs over the landed complaint table.

The complaint table is read as a file stream and drained with an ``availableNow``
trigger. Each call continues from the checkpoint of the last one and takes in
what has landed since, also after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faultline.plans.common import data_tag
from faultline.session import job_dir
from faultline.streaming.brand_counts import brand_counts_with, run_brand_counts
from faultline.streaming.clean_ingest import kept_stream, read_kept, run_clean_ingest, waiting_winners
from faultline.streaming.common import read_log, record_stream, table_pattern
from faultline.streaming.daily_counts import daily_counts_view, run_daily_counts
from faultline.streaming.hourly_volume import run_hourly_volume


# Kept rows: valid, and per complaint id the earliest landing, ties to the
# cleaning order.
_KEPT_CTE = """
WITH kept AS (
  SELECT complaint_id, brand, series, model, description, problem_category, problem_type, complaint_date, ingested_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY complaint_id
      ORDER BY ingested_at, brand NULLS LAST, series NULLS LAST, model NULLS LAST, description NULLS LAST,
               problem_category NULLS LAST, problem_type NULLS LAST, complaint_date NULLS LAST) AS rn
    FROM complaint_records
    WHERE brand <> '' AND problem_category <> '' AND complaint_date <> ''
  ) t WHERE rn = 1
)
"""

HOURLY_INGEST_VOLUME_SQL = """
SELECT CAST(date_trunc('hour', ingested_at) AS TIMESTAMP) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE brand <> '' AND problem_category <> '' AND complaint_date <> '') AS valid_rows,
       count(DISTINCT complaint_id) AS distinct_ids
FROM complaint_records GROUP BY 1
"""

STREAMING_CLEAN_INGEST_SQL = _KEPT_CTE + """
SELECT complaint_id, brand, series, model, description, problem_category, problem_type, complaint_date,
       CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM kept
"""

STREAMING_BRAND_COUNTS_SQL = _KEPT_CTE + """
SELECT brand AS name, count(*) AS cnt, count(DISTINCT problem_category) AS problem_category_count,
       count(DISTINCT problem_type) AS problem_type_count
FROM kept GROUP BY brand
"""

STREAMING_DAILY_COUNTS_SQL = _KEPT_CTE + """
, dated AS (
  SELECT *, try_strptime(complaint_date, '%Y-%m-%d')::DATE AS day FROM kept
  WHERE regexp_full_match(complaint_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(complaint_date, '0000')
)
SELECT day, count(*) FILTER (WHERE ingested_at < day + INTERVAL 8 DAY) AS cnt,
       count(*) FILTER (WHERE ingested_at >= day + INTERVAL 8 DAY) AS late_cnt
FROM dated WHERE day IS NOT NULL GROUP BY day
"""


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_stream(spark, table_pattern(data_dir, "complaint_records"))


def _state(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` keeps its tables and checkpoint for the rows landing in
    ``data_dir``. The name never changes, so every call, in this process or
    another, continues where the last one stopped."""
    return job_dir(spark, f"{job}/{data_tag(data_dir)}")


def _ingest(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Clean what has landed since the last call; the cleaned table, which all
    streams below follow, and the state of the stream that writes it."""
    root = _state(spark, "continuous_cleaning", data_dir)
    run_clean_ingest(_records(spark, data_dir), f"{root}/cleaned", f"{root}/quarantine", f"{root}/_ckpt")
    return f"{root}/cleaned", f"{root}/_ckpt"


def _follow(spark: SparkSession, table: str, run: Callable[[DataFrame], DataFrame]) -> None:
    """Drain the cleaned ``table`` through ``run``, once it has any rows."""
    if not read_log(spark, table, "complaint_id string").isEmpty():
        run(kept_stream(spark, table))


def streaming_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows (first valid arrival per id) appended by the stream; the
    cleaned table is shared with the downstream streaming jobs."""
    return read_kept(spark, *_ingest(spark, data_dir))


def streaming_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand rollup upserted as kept rows stream in."""
    root, kept = _state(spark, "streaming_brand_counts", data_dir), _ingest(spark, data_dir)
    _follow(spark, kept[0], lambda rows: run_brand_counts(rows, f"{root}/state", f"{root}/brands", f"{root}/_ckpt"))
    return brand_counts_with(waiting_winners(spark, *kept), f"{root}/state", f"{root}/brands")


def streaming_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and late counts per complaint day from the kept stream."""
    root, kept = _state(spark, "streaming_daily_counts", data_dir), _ingest(spark, data_dir)
    _follow(spark, kept[0], lambda rows: run_daily_counts(rows, f"{root}/daily", f"{root}/_ckpt"))
    return daily_counts_view(spark, f"{root}/daily", waiting_winners(spark, *kept))


def hourly_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, valid rows and distinct ids per landing hour, from the stream."""
    root = _state(spark, "hourly_ingest_volume", data_dir)
    return run_hourly_volume(_records(spark, data_dir), f"{root}/hourly", f"{root}/_ckpt")


def _request_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    from faultline.sources.tables import read_table
    schema = read_table(spark, data_dir, name).schema
    return spark.readStream.schema(schema).parquet(table_pattern(data_dir, name))


def streaming_case_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case table after applying the streamed insert, edit and delete
    requests, merged micro-batch by micro-batch."""
    from faultline.plans.case_jobs import resolve_now
    from faultline.sources.tables import case_records
    from faultline.streaming.case_changes import run_case_changes, tag_requests
    root = _state(spark, "streaming_case_changes", data_dir)
    requests = tag_requests(_request_stream(spark, data_dir, "case_inserts"),
                            _request_stream(spark, data_dir, "case_updates"),
                            _request_stream(spark, data_dir, "case_deletes"))
    return run_case_changes(case_records(spark, data_dir), requests, f"{root}/cases", f"{root}/_ckpt",
                            resolve_now(spark))
