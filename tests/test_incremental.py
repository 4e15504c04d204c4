"""Merging increments into the store equals cleaning everything at once."""

import glob

import pytest
from pyspark.sql import functions as F

from faultline.operators import cleaning, rollups
from faultline.plans.incremental import merge_landed, stored_brands, stored_complaints
from faultline.schemas import RAW_SCHEMA, RECORD_COLUMNS
from faultline.sources.tables import complaint_records
from tests.oracle import rows_of_spark


@pytest.mark.parametrize("cutoff", ["2023-06-01", "2024-06-15"])
def test_merge_equals_full_rebuild_and_is_idempotent(spark, sf_odd, scratch, cutoff):
    records = complaint_records(spark, sf_odd)
    early = F.col("ingested_at") < F.lit(cutoff).cast("timestamp")
    clean = cleaning.clean_complaints(records.select(*RECORD_COLUMNS))
    for part in (records.filter(early), records.filter(~early)):
        merge_landed(part.select(*RECORD_COLUMNS), scratch)
    assert rows_of_spark(stored_complaints(spark, scratch)) == rows_of_spark(clean)
    assert rows_of_spark(stored_brands(spark, scratch)) == rows_of_spark(rollups.brand_profile(clean))
    assert merge_landed(records.filter(~early).select(*RECORD_COLUMNS), scratch) == []


def test_values_disappear_and_other_buckets_keep_their_files(spark, scratch):
    row = lambda i, brand, category, kind: (str(i), brand, "s", "m", "d", category, kind, "2024-01-01")
    table = lambda *rows: spark.createDataFrame(rows, RAW_SCHEMA)
    merge_landed(table(row(1, "b", "x", "t"), row(2, "b", "y", None), row(3, "c", "x", "t"), *(row(i, "z", "x", "t") for i in range(10, 60))), scratch)
    before = set(stored_complaints(spark, scratch).inputFiles())
    assert len(merge_landed(table(row(2, "b", "x", "u"), row(3, "a", "x", None), row(4, "", "x", "t")), scratch)) in (1, 2)
    assert rows_of_spark(stored_brands(spark, scratch)) == rows_of_spark(spark.createDataFrame(
        [("a", 1, 1, 0), ("b", 2, 1, 2), ("z", 50, 1, 1)], "name string, cnt long, c long, t long"))
    after = set(stored_complaints(spark, scratch).inputFiles())
    assert 0 < len(after - before) <= 2 and len(before & after) >= len(before) - 2
    assert merge_landed(table(row(5, None, "x", "t")), scratch) == [] and glob.glob(f"{scratch}/runs/*")
