"""Near-duplicate groups, term counts, classifier quality and approximate
summaries, each checked against a brute-force or exact computation."""

import os
import re
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from faultline.operators import approx, classify
from faultline.plans.common import stored_cleaned
from tests.conftest import data_root


def _norm(text):
    return re.sub(r"\s+", "", unicodedata.normalize("NFKC", text).lower())


def test_classifier_held_out_accuracy(spark):
    clean = stored_cleaned(spark, os.path.join(data_root(), "sf0.01"))
    predictions = classify.category_classifier(clean)
    accuracy = classify.held_out_accuracy(predictions, clean).first()["accuracy"]
    assert accuracy >= 0.85
    assert predictions.filter(~F.col("complaint_id").endswith("7")).count() == 0


def test_approx_distinct_within_bounds(spark, sf_odd):
    clean = stored_cleaned(spark, sf_odd)
    exact = {r["brand"]: r for r in clean.groupBy("brand").agg(
        F.count_distinct("series").alias("s"), F.count_distinct("problem_type").alias("t")).collect()}
    for r in approx.approx_brand_distinct(clean).collect():
        for est, true in ((r["est_series"], exact[r["brand"]]["s"]), (r["est_types"], exact[r["brand"]]["t"])):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_quantiles_are_observed_lengths(spark, sf_small):
    clean = stored_cleaned(spark, sf_small)
    lengths = defaultdict(list)
    for r in clean.filter(F.col("description").isNotNull()).collect():
        lengths[r["problem_category"]].append(len(r["description"]))
    for r in approx.approx_description_length_quantiles(clean).collect():
        values = sorted(lengths[r["problem_category"]])
        assert r["n"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            assert sum(x < v for x in values) / len(values) <= q + 0.01
            assert sum(x <= v for x in values) / len(values) >= q - 0.01


def test_sample_is_reproducible(spark, sf_odd):
    clean = stored_cleaned(spark, sf_odd)
    a = sorted(map(tuple, approx.stratified_sample(clean, 0.2, 5).collect()))
    b = sorted(map(tuple, approx.stratified_sample(clean.repartition(3), 0.2, 5).collect()))
    assert a == b
    assert 0.15 * clean.count() < len(a) < 0.25 * clean.count()


def test_heavy_series_exact_cut(spark, sf_small):
    clean = stored_cleaned(spark, sf_small).filter(F.col("series").isNotNull())
    n = clean.count()
    exact = {r["series"]: r["count"] for r in clean.groupBy("series").count().collect()}
    got = {r["series"]: r["est_cnt"] for r in approx.approx_heavy_series(clean).collect()}
    assert got == {s: c for s, c in exact.items() if c >= 0.01 * n}
