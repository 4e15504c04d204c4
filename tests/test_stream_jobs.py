"""Streaming jobs go on where they stopped and take in what landed since."""

import datetime as dt

import pytest

from faultline.operators import maintenance
from faultline.plans import stream_jobs
from faultline.plans.common import data_tag
from faultline.session import output_root
from faultline.sources.tables import case_records, complaint_records, read_table
from faultline.streaming.common import RECORD_STREAM_SCHEMA
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("name", ["streaming_clean_ingest", "streaming_brand_counts", "streaming_daily_counts", "hourly_ingest_volume"])
def test_rows_that_land_between_calls(spark, sf_small, scratch, name):
    job, sql = getattr(stream_jobs, name), getattr(stream_jobs, f"{name.upper()}_SQL")
    times = [r[0] for r in complaint_records(spark, sf_small).select("ingested_at").orderBy("ingested_at").collect()]
    middle = times[len(times) // 2]
    records, con = complaint_records(spark, sf_small), duck(sf_small)
    records.filter(records["ingested_at"] <= middle).coalesce(1).write.parquet(f"{scratch}/complaint_records.parquet")
    some = sql.replace("FROM complaint_records", f"FROM (SELECT * FROM complaint_records WHERE ingested_at <= '{middle}+00') complaint_records")
    assert_same(job(spark, scratch), con, some)
    records.filter(records["ingested_at"] > middle).coalesce(1).write.mode("append").parquet(f"{scratch}/complaint_records.parquet")
    assert_same(job(spark, scratch), con, sql)
    assert_same(job(spark, scratch), con, sql)


def test_requests_that_land_between_calls(spark, sf_small, scratch):
    case_records(spark, sf_small).write.parquet(f"{scratch}/case_records.parquet")
    tables = {name: read_table(spark, sf_small, name) for name in ("case_inserts", "case_updates", "case_deletes")}
    for part in (0, 1):
        for name, table in tables.items():
            table.filter(f"{table.columns[0]} % 2 = {part}").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        live = stream_jobs.streaming_case_changes(spark, scratch)
        landed = [read_table(spark, scratch, name) for name in tables]
        want = maintenance.apply_case_changes(case_records(spark, scratch), *landed, "2025-01-01")
        open_fields = ["id", "created_at", "updated_at"]
        assert rows_of_spark(live.drop(*open_fields)) == rows_of_spark(want.drop(*open_fields))


@pytest.mark.parametrize("job, log", [
    ("streaming_clean_ingest", "continuous_cleaning/{tag}/_ckpt/progress"),
    ("streaming_brand_counts", "streaming_brand_counts/{tag}/brands"),
    ("streaming_daily_counts", "streaming_daily_counts/{tag}/daily/partials"),
    ("hourly_ingest_volume", "hourly_ingest_volume/{tag}/hourly/partials"),
])
def test_a_backlog_of_small_files_is_one_batch(spark, scratch, job, log):
    landed = complaint_rows(spark, scratch, files=6)
    getattr(stream_jobs, job)(spark, landed).collect()
    batches = spark.read.parquet(f"{output_root(spark)}/{log.format(tag=data_tag(landed))}").select("batch_id").distinct()
    assert batches.count() == 1


def complaint_rows(spark, folder, files):
    """A folder whose complaint table has so many files, one row in each."""
    for i in range(files):
        rows = [(f"2024010{i}", "b", "s", "m", "d", "c", "t", "2024-01-02", dt.datetime(2024, 1, 3, i))]
        spark.createDataFrame(rows, RECORD_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/complaint_records.parquet")
    return folder
