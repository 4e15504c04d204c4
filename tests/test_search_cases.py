"""Case search, paging and counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline.functions.text import like_contains_pattern
from faultline.operators import cases as case_ops
from faultline.schemas import CASE_SCHEMA


def _cases(spark, n=8):
    now = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(1, n + 1):
        desc = "Oil Leak" if i == 2 else f"noise {i}"
        rows.append((i, None, "甲" if i % 2 else "Beta", f"S{i}", "M", desc, "body", "rattle", None,
                     "待处理" if i % 3 else "已处理", None, None, now, now))
    rows.append((100, None, "甲", None, None, "a\\b 100% worn", "body", None, None, None, None, None, now, now))
    return spark.createDataFrame(rows, CASE_SCHEMA)


@pytest.mark.parametrize("keyword,expected", [
    ("OIL", [2]), ("o_l", [2]), ("甲", []), ("a\\b", [100]), ("0\\%", [100]), ("%", list(range(1, 9)) + [100]),
])
def test_keyword(spark, keyword, expected):
    got = sorted(r["id"] for r in case_ops.search_cases(_cases(spark), keyword=keyword).collect())
    assert got == sorted(expected)


def test_pattern_escapes():
    assert like_contains_pattern("a\\b") == "%a\\\\b%"
    assert like_contains_pattern("5\\%") == "%5\\%%"


def test_brand_and_status_filters(spark):
    got = sorted(r["id"] for r in case_ops.search_cases(_cases(spark), brand="Beta", status="已处理").collect())
    assert got == [6]


def test_pages_cover_matches(spark):
    cases = _cases(spark).filter("id < 100")
    pages = [[r["id"] for r in case_ops.case_list_page(cases, p, 3).collect()] for p in (1, 2, 3, 4)]
    assert pages == [[8, 7, 6], [5, 4, 3], [2, 1], []]
    assert tuple(case_ops.search_count(cases, 3).first()) == (8, 3)
    with pytest.raises(ValueError):
        case_ops.case_list_page(cases, 0, 3)


def test_stats(spark):
    row = case_ops.case_stats(_cases(spark)).first()
    assert tuple(row) == (9, 6, 2, 2)


def test_collation_option(spark):
    cases = _cases(spark)
    cases = cases.withColumn("brand", F.when(F.col("id") == 1, F.lit("beta ")).otherwise(F.col("brand")))
    exact = sorted(r["id"] for r in case_ops.search_cases(cases, brand="Beta").collect())
    folded = sorted(r["id"] for r in case_ops.search_cases(cases, brand="Beta", collation="UNICODE_CI_AI_RTRIM").collect())
    assert exact == [2, 4, 6, 8] and folded == [1, 2, 4, 6, 8]
    assert case_ops.case_stats(cases, "UNICODE_CI_AI_RTRIM").first()["brands"] == 2
    assert case_ops.case_stats(cases).first()["brands"] == 3
    assert [r["brand"] for r in case_ops.case_brand_list(cases, "UNICODE_CI_AI_RTRIM").collect()] == ["Beta", "甲"]


def test_sql_view_matches_dataframe(spark, sf_small):
    from faultline.operators import rollups
    from faultline.plans.common import stored_cleaned
    from faultline.sources.views import BRAND_PROFILE_VIEW_SQL, sql_over
    from tests.oracle import rows_of_spark
    clean = stored_cleaned(spark, sf_small)
    assert rows_of_spark(sql_over(clean, BRAND_PROFILE_VIEW_SQL)) == rows_of_spark(rollups.brand_profile(clean))
