"""Streaming jobs give the same result for any micro-batch split and
across a restart from the checkpoint."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from faultline.operators import rollups
from faultline.streaming.brand_counts import run_brand_counts
from faultline.streaming import clean_ingest, daily_counts
from faultline.streaming.clean_ingest import ingest_handler, kept_stream, read_kept, run_clean_ingest
from faultline.streaming.common import RECORD_STREAM_SCHEMA
from faultline.streaming.daily_counts import run_daily_counts
from faultline.streaming.hourly_volume import run_hourly_volume
from faultline.operators.quality import hourly_volume
from faultline.sources.tables import complaint_records
from tests.oracle import rows_of_spark


def _land(spark, data_dir, folder, pieces):
    """Write the landed rows as ``pieces`` files in landing-time order."""
    rows = complaint_records(spark, data_dir).withColumn("_b", F.ntile(pieces).over(Window.orderBy("ingested_at")))
    for b in range(1, pieces + 1):
        rows.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{b:03d}")
    return folder


def _kept(spark, scratch, data_dir, pieces, complete=True):
    land = _land(spark, data_dir, os.path.join(scratch, "land"), pieces)
    stream = spark.readStream.schema(complaint_records(spark, data_dir).schema) \
        .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(land)
    return run_clean_ingest(stream, f"{scratch}/kept", f"{scratch}/q", f"{scratch}/ck", complete)


def test_clean_ingest_same_for_any_split(spark, sf_small, scratch, tmp_path):
    one = rows_of_spark(_kept(spark, scratch, sf_small, 1))
    many = rows_of_spark(_kept(spark, str(tmp_path), sf_small, 5))
    assert one == many
    ids = [r[0] for r in one]
    assert len(ids) == len(set(ids))


def test_restart_processes_nothing_twice(spark, sf_small, scratch):
    first = _kept(spark, scratch, sf_small, 4).count()
    land = os.path.join(scratch, "land")
    stream = spark.readStream.schema(complaint_records(spark, sf_small).schema) \
        .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(land)
    again = run_clean_ingest(stream, f"{scratch}/kept", f"{scratch}/q", f"{scratch}/ck")
    assert again.count() == first


def test_brand_counts_equal_batch(spark, sf_small, scratch):
    kept = _kept(spark, scratch, sf_small, 3)
    live = run_brand_counts(kept_stream(spark, f"{scratch}/kept", 2), f"{scratch}/st", f"{scratch}/brands",
                            f"{scratch}/ck2")
    assert rows_of_spark(live) == rows_of_spark(rollups.brand_profile(kept))


def test_daily_counts_cover_all_rows(spark, sf_small, scratch):
    _kept(spark, scratch, sf_small, 3)
    daily = run_daily_counts(kept_stream(spark, f"{scratch}/kept", 1), f"{scratch}/daily", f"{scratch}/ck3")
    late = spark.read.parquet(f"{scratch}/daily/late_rows").count()
    assert daily.agg(F.sum("late_cnt")).first()[0] == late
    closed = spark.read.parquet(f"{scratch}/daily/closed_days")
    assert closed.count() == closed.select("day").distinct().count()


def test_hourly_volume_equals_batch(spark, sf_small, scratch):
    land = _land(spark, sf_small, os.path.join(scratch, "land"), 4)
    stream = (spark.readStream.schema(complaint_records(spark, sf_small).schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(land))
    live = run_hourly_volume(stream, f"{scratch}/hourly", f"{scratch}/ck4")
    assert rows_of_spark(live) == rows_of_spark(hourly_volume(complaint_records(spark, sf_small)))


def test_case_changes_independent_of_arrival(spark, sf_small, scratch):
    import datetime as dt

    from faultline.operators import maintenance
    from faultline.sources.tables import case_records, read_table
    from faultline.streaming.case_changes import run_case_changes, tag_requests

    now = dt.datetime(2025, 1, 1)
    names = {"case_inserts": 2, "case_updates": 3, "case_deletes": 2}
    streams = {}
    for name, pieces in names.items():
        table = read_table(spark, sf_small, name)
        # Later requests land first: files are written in descending key order.
        key = "seq" if name == "case_updates" else ("request_id" if name == "case_inserts" else "id")
        ranked = table.withColumn("_b", F.ntile(pieces).over(Window.orderBy(F.col(key).desc())))
        for b in range(1, pieces + 1):
            ranked.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{scratch}/{name}/p{b}")
        streams[name] = (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1)
                         .option("recursiveFileLookup", "true").parquet(f"{scratch}/{name}"))
    requests = tag_requests(streams["case_inserts"], streams["case_updates"], streams["case_deletes"])
    cases = case_records(spark, sf_small)
    live = run_case_changes(cases, requests, f"{scratch}/cc", f"{scratch}/ck5", now)
    batch = maintenance.apply_case_changes(cases, read_table(spark, sf_small, "case_inserts"),
                                           read_table(spark, sf_small, "case_updates"),
                                           read_table(spark, sf_small, "case_deletes"), now)
    drop = ["id", "created_at", "updated_at"]
    assert rows_of_spark(live.drop(*drop)) == rows_of_spark(batch.drop(*drop))
    old = cases.agg(F.max("id")).first()[0]
    assert rows_of_spark(live.filter(F.col("id") <= old)) == rows_of_spark(batch.filter(F.col("id") <= old))


def test_quarantine_accounts_for_every_row(spark, sf_odd, scratch):
    kept = _kept(spark, scratch, sf_odd, 3)
    quarantined = spark.read.parquet(f"{scratch}/q/stage1").count() + spark.read.parquet(f"{scratch}/q/stage2").count()
    assert kept.count() + quarantined == complaint_records(spark, sf_odd).count()


def test_case_changes_restart_adds_nothing(spark, sf_small, scratch):
    import datetime as dt

    from faultline.sources.tables import case_records, read_table
    from faultline.streaming.case_changes import run_case_changes, tag_requests

    now = dt.datetime(2025, 1, 1)
    streams = {}
    for name in ("case_inserts", "case_updates", "case_deletes"):
        table = read_table(spark, sf_small, name)
        table.write.parquet(f"{scratch}/{name}")
        streams[name] = spark.readStream.schema(table.schema).parquet(f"{scratch}/{name}")

    def run():
        requests = tag_requests(streams["case_inserts"], streams["case_updates"], streams["case_deletes"])
        return rows_of_spark(run_case_changes(case_records(spark, sf_small), requests, f"{scratch}/cc",
                                              f"{scratch}/ck", now))

    first = run()
    assert run() == first


def _record(complaint_id, brand, minute, category="c", kind="t", day="2024-01-01"):
    import datetime as dt
    return (complaint_id, brand, "s", "m", "d", category, kind, day, dt.datetime(2024, 1, 2, 3, minute))


def _batches(spark, folder, batches):
    """A stream whose micro-batches are exactly ``batches``."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RECORD_STREAM_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return (spark.readStream.schema(RECORD_STREAM_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_tie_across_batches_and_restarts(spark, scratch):
    first = [_record("1", "b", 5), _record("2", "x", 4)]
    _batches(spark, f"{scratch}/land", [first])

    def drain():
        stream = (spark.readStream.schema(RECORD_STREAM_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/land"))
        return run_clean_ingest(stream, f"{scratch}/kept", f"{scratch}/q", f"{scratch}/ck")

    assert {(r.complaint_id, r.brand) for r in drain().collect()} == {("1", "b"), ("2", "x")}
    for i, rows in enumerate([[_record("1", "a", 5)], [_record("1", "A", 6), _record("3", "z", 6)]]):
        spark.createDataFrame(rows, RECORD_STREAM_SCHEMA).coalesce(1).write.parquet(f"{scratch}/land/next{i}")
        kept = sorted((r.complaint_id, r.brand) for r in drain().collect())
        assert kept == [("1", "a"), ("2", "x")] + [("3", "z")] * i


def test_batches_with_nothing_to_store(spark, scratch):
    rows = [[_record("1", "a", 1, kind=None, day="unknown")], [_record("2", "a", 2)], [_record(None, "b", 3)]]
    counts = run_brand_counts(_batches(spark, f"{scratch}/b", rows), f"{scratch}/st", f"{scratch}/brands", f"{scratch}/c1")
    assert sorted(map(tuple, counts.collect())) == [("a", 2, 1, 1), ("b", 1, 1, 1)]
    daily = run_daily_counts(_batches(spark, f"{scratch}/d", rows), f"{scratch}/daily", f"{scratch}/c2")
    assert [r.cnt for r in daily.collect()] == [2]
    no_ids = [[_record(None, "a", 1)], [_record("1", "a", 2), _record("1", None, 3)]]
    hourly = run_hourly_volume(_batches(spark, f"{scratch}/h", no_ids), f"{scratch}/hourly", f"{scratch}/c3")
    assert [tuple(r)[1:] for r in hourly.collect()] == [(3, 2, 1)]


def test_empty_landing_gives_no_rows(spark, scratch):
    def empty(name):
        return _batches(spark, f"{scratch}/{name}", [[]])

    assert run_clean_ingest(empty("a"), f"{scratch}/kept", f"{scratch}/q", f"{scratch}/ck", complete=True).count() == 0
    assert run_brand_counts(empty("b"), f"{scratch}/st", f"{scratch}/brands", f"{scratch}/c1").count() == 0
    assert run_daily_counts(empty("c"), f"{scratch}/daily", f"{scratch}/c2").count() == 0
    assert run_hourly_volume(empty("d"), f"{scratch}/hourly", f"{scratch}/c3").count() == 0


def test_closed_hours_are_emitted_once(spark, sf_small, scratch):
    land = _land(spark, sf_small, os.path.join(scratch, "land"), 4)
    stream = (spark.readStream.schema(RECORD_STREAM_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(land))
    live = run_hourly_volume(stream, f"{scratch}/hourly", f"{scratch}/ck")
    closed = spark.read.parquet(f"{scratch}/hourly/closed_hours").drop("batch_id")
    newest = live.agg(F.max("hour")).first()[0]
    assert rows_of_spark(closed) == rows_of_spark(live.filter(F.col("hour") < F.lit(newest)))


def test_case_edit_times_are_fixed_when_processed(spark, sf_small, scratch):
    from faultline.sources.tables import case_records, read_table
    from faultline.streaming.case_changes import run_case_changes, tag_requests

    streams = []
    for name in ("case_inserts", "case_updates", "case_deletes"):
        table = read_table(spark, sf_small, name)
        table.write.parquet(f"{scratch}/{name}")
        streams.append(spark.readStream.schema(table.schema).parquet(f"{scratch}/{name}"))
    live = run_case_changes(case_records(spark, sf_small), tag_requests(*streams), f"{scratch}/cc", f"{scratch}/ck", None)
    assert rows_of_spark(live) == rows_of_spark(live)
    assert live.filter("updated_at is null").count() == case_records(spark, sf_small).filter("updated_at is null").count()


def test_micro_batches_are_read_from_their_source_once(spark, scratch):
    rows = spark.createDataFrame([("1", "b", "s", "m", f"made-up text {i}", "c", "t", "2024-01-05", dt.datetime(2024, 1, 6 + i)) for i in range(3)], RECORD_STREAM_SCHEMA)
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    source = rows.coalesce(1).mapInArrow(counted, RECORD_STREAM_SCHEMA)
    ingest_handler(f"{scratch}/kept", f"{scratch}/q", f"{scratch}/ck")(source, 0)
    assert reads.value == 3
    assert [r["description"] for r in read_kept(spark, f"{scratch}/kept", f"{scratch}/ck").collect()] == ["made-up text 0"]
    assert spark.read.parquet(f"{scratch}/q/stage1").count() == 1


def _every_row(spark, *folders):
    found = Counter()
    for folder in folders:
        found.update(map(tuple, spark.read.schema(RECORD_STREAM_SCHEMA).parquet(folder).drop("batch_id").collect()))
    return found


def test_repeated_missing_and_invalid_ids_over_batches(spark, scratch):
    # Made up for the test: many copies of one id, NULL ids, an equal landing time, an invalid row.
    first = [_record("1", "b", 5)] * 3 + [_record("1", "a", 6), _record(None, "n", 4), _record(None, None, 3), _record(None, "m", 4),
                                          _record("2", "x", 7), _record("2", "w", 7), _record("", "e", 1), _record("3", "z", 2, kind=None)]
    second = [_record("1", "a", 9), _record("3", "z", 8), _record("3", "z", 8), _record("2", "v", 7), _record(None, "n", 8), _record("4", "q", 10)]
    kept = run_clean_ingest(_batches(spark, f"{scratch}/land", [first, second]), f"{scratch}/kept", f"{scratch}/q", f"{scratch}/ck")
    best = {"1": ("b", 5), None: ("m", 4), "2": ("v", 7), "": ("e", 1), "3": ("z", 2), "4": ("q", 10)}
    assert {r.complaint_id: (r.brand, r.ingested_at.minute) for r in kept.collect()} == best and kept.count() == 6
    quarantined = _every_row(spark, f"{scratch}/q/stage1", f"{scratch}/q/stage2")
    assert quarantined + Counter(map(tuple, kept.collect())) == Counter(first + second)


def test_the_cleaned_table_is_cut_to_the_waiting_ids(spark, scratch, capsys):
    run_clean_ingest(_batches(spark, f"{scratch}/land", [[_record("1", "a", 1), _record("2", "b", 2)]]), f"{scratch}/kept", f"{scratch}/q", f"{scratch}/ck")
    winners = clean_ingest.waiting_winners(spark, f"{scratch}/kept", f"{scratch}/ck")
    winners.explain()
    assert "LeftSemi" in capsys.readouterr().out and [r.brand for r in winners.collect()] == ["b"]


def test_only_late_rows_keep_their_texts_while_a_batch_is_counted(spark):
    rows = [_record("1", "a", 1), _record("2", "b", 1, day="2023-01-01"), _record("3", "c", 1, day="unknown")]
    held = daily_counts._late_whole(daily_counts._classified(spark.createDataFrame(rows, RECORD_STREAM_SCHEMA))).collect()
    assert [(r.complaint_id, r.brand, r.on_time) for r in held] == [(None, None, True), ("2", "b", False), (None, None, None)]
    assert [r.ingested_at for r in held] == [r[-1] for r in rows]
