"""Jobs whose output is not fixed exactly: forecasts, clusters, topics and
spelling variants, checked by their defining properties."""

import random
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from faultline.operators import mix, quality, rollups, trends
from faultline.plans.common import stored_cleaned

# Characters with the Unicode White_Space property.
_WS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
       + "\u2028\u2029\u202f\u205f\u3000")


def test_brand_variants_match_python(spark, sf_odd):
    clean = stored_cleaned(spark, sf_odd)
    groups = defaultdict(lambda: [set(), 0])
    for r in clean.groupBy("brand").count().collect():
        norm = unicodedata.normalize("NFKC", r["brand"]).strip(_WS).lower()
        groups[norm][0].add(r["brand"])
        groups[norm][1] += r["count"]
    want = sorted((k, sorted(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2)
    got = sorted((r["norm"], r["spellings"], r["cnt"]) for r in quality.brand_name_variants(clean).collect())
    assert got == want


def test_forecast_shape(spark, sf_small):
    clean = stored_cleaned(spark, sf_small)
    rows = trends.complaint_volume_forecast(clean, spark.sql("SELECT DATE'2024-06-30' AS hi"), brands=3, horizon_days=14).collect()
    brands = {r["brand"] for r in rows}
    assert len(brands) == 3 and len(rows) == 3 * 14
    assert all(r["forecast"] >= 0 for r in rows)
    last = trends.with_day(clean).agg(F.max("day")).first()[0]
    assert min(r["day"] for r in rows) > last


def test_clusters_deterministic(spark, sf_small):
    pairs = rollups.brand_category_counts(stored_cleaned(spark, sf_small))
    a = sorted(map(tuple, mix.brand_problem_clusters(pairs, k=3, min_rows=20).collect()))
    b = sorted(map(tuple, mix.brand_problem_clusters(pairs, k=3, min_rows=20).collect()))
    assert a == b and a
    sizes = {r[0]: r[2] for r in a}
    totals = {r["brand"]: r["cnt"] for r in pairs.groupBy("brand").agg(F.sum("cnt").alias("cnt")).collect()}
    assert all(totals[b_] == n and n >= 20 for b_, n in sizes.items())


def test_similarity_blocks_do_not_change_result(spark, sf_odd):
    from tests.oracle import rows_of_spark
    pairs = rollups.brand_category_counts(stored_cleaned(spark, sf_odd))
    one_block = rows_of_spark(mix.brand_similarity(pairs, 50, 5, block_size=100_000))
    many_blocks = rows_of_spark(mix.brand_similarity(pairs, 50, 5, block_size=7))
    assert one_block == many_blocks and one_block
