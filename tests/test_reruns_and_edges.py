"""Results that outlive later runs, tables stored as folders, and odd values."""

import datetime as dt

from faultline.functions.dates import date_format_class
from faultline.operators import  reports, trends
from faultline.operators.graph import connected_components
from faultline.plans import analysis, stream_jobs
from faultline.schemas import RAW_SCHEMA
from faultline.sources.tables import complaint_records


def test_cleaning_again_keeps_earlier_results_and_sees_new_rows(spark, sf_small, scratch):
    records = complaint_records(spark, sf_small)
    records.limit(300).write.parquet(f"{scratch}/complaint_records.parquet")
    earlier = analysis.top_brands(spark, scratch)
    before = analysis.clean_audit(spark, scratch).first()["raw_cnt"]
    records.limit(40).write.mode("append").parquet(f"{scratch}/complaint_records.parquet")
    assert analysis.clean_audit(spark, scratch).first()["raw_cnt"] == before + 40
    analysis.clean_complaints(spark, scratch)
    assert earlier.count() > 0


def test_quarantines_of_two_folders_do_not_meet(spark, sf_small, sf_odd):
    first = analysis.rejected_complaints(spark, sf_small)
    expected = first.count()
    analysis.rejected_complaints(spark, sf_odd)
    assert first.count() == expected


def test_streams_read_files_and_folders_alike(spark, sf_small, scratch):
    complaint_records(spark, sf_small).repartition(3).write.parquet(f"{scratch}/complaint_records.parquet")
    one, many = (sorted(map(tuple, stream_jobs.hourly_ingest_volume(spark, d).collect())) for d in (sf_small, scratch))
    assert one == many and one


def test_a_day_before_a_line_break_is_no_day(spark):
    df = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",)], "d string")
    assert [r[0] for r in df.select(date_format_class("d")).collect()] == ["other", "iso"]


def test_reply_followed_by_text_is_no_json(spark):
    reply = '{"choices":[{"message":{"content":"hi"}}]}'
    df = spark.createDataFrame([(reply,), (reply + " and more",), (None,)], "body string")
    assert [r[0] for r in df.select(reports.reply_content(df["body"])).collect()] == ["hi", reply + " and more", None]


def test_a_mistyped_year_does_not_move_the_forecast(spark):
    start = dt.date(2024, 1, 1)
    rows = [(str(i), "b", "s", "m", "d", "c", "t", str(start + dt.timedelta(i))) for i in range(60)] + [("x", "b", "s", "m", "d", "c", "t", "2999-01-01")]
    last = spark.createDataFrame([(start + dt.timedelta(59),)], "hi date")
    days = [r["day"] for r in trends.complaint_volume_forecast(spark.createDataFrame(rows, RAW_SCHEMA), last).collect()]
    assert min(days) == start + dt.timedelta(60)


def test_long_chains_are_one_component(spark):
    chain = spark.range(300).selectExpr("id AS src", "id + 1 AS dst")
    assert {r["component"] for r in connected_components(chain).collect()} == {0}
