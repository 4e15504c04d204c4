"""Laws that hold for any input: repartitioning, sums across rollups,
repeatable batch runs and repeatable publishing."""

import hashlib
import os

from pyspark.sql import functions as F

from faultline.operators import cleaning, rollups
from faultline.sources.tables import raw_records
from tests.oracle import rows_of_spark


def test_repartitioning_changes_nothing(spark, sf_odd):
    raw = raw_records(spark, sf_odd)
    a = rows_of_spark(cleaning.clean_complaints(raw))
    b = rows_of_spark(cleaning.clean_complaints(raw.repartition(7, "brand")))
    c = rows_of_spark(cleaning.clean_complaints(raw.coalesce(1)))
    assert a == b == c


def test_cross_rollup_sums_to_brand_and_category(spark, sf_odd):
    clean = cleaning.clean_complaints(raw_records(spark, sf_odd))
    pairs = rollups.brand_category_counts(clean)
    by_brand = pairs.groupBy(F.col("brand").alias("name")).agg(F.sum("cnt").alias("cnt"))
    by_cat = pairs.groupBy(F.col("problem_category").alias("name")).agg(F.sum("cnt").alias("cnt"))
    assert rows_of_spark(by_brand) == rows_of_spark(rollups.brand_profile(clean).select("name", "cnt"))
    assert rows_of_spark(by_cat) == rows_of_spark(rollups.category_counts(clean))


def _digest(folder):
    out = {}
    for root, _, files in os.walk(folder):
        for name in files:
            if name.startswith("part-"):
                rel = os.path.relpath(root, folder)
                with open(os.path.join(root, name), "rb") as fh:
                    out.setdefault(rel, []).append(hashlib.sha1(fh.read()).hexdigest())
    return {k: sorted(v) for k, v in out.items()}
