"""Case-table search, paging and workload statistics.

Search filters are plain predicates on columns, so equality filters on
brand and status reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from faultline.functions.dates import whole_days_between
from faultline.functions.text import like_contains_pattern
from faultline.schemas import STATUS_PENDING, STATUS_RESOLVED


def _cmp(c: str, collation: str | None) -> Column:
    return F.collate(F.col(c), collation) if collation else F.col(c)


def keyword_predicate(keyword: str) -> Column:
    """description, series or model contains ``keyword``, ignoring case,
    with ``%`` and ``_`` as wildcards. A NULL field never matches."""
    pattern = like_contains_pattern(keyword)
    hit = F.col("description").ilike(pattern) | F.col("series").ilike(pattern) | F.col("model").ilike(pattern)
    return F.coalesce(hit, F.lit(False))


def search_predicate(keyword: str = "", brand: str = "", status: str = "",
                     collation: str | None = None) -> Column:
    """Conjunction of the non-empty filters; all empty matches every row.

    brand and status compare exactly by default (binary, case and trailing
    spaces matter). ``collation`` (for example ``UNICODE_CI_AI_RTRIM``)
    makes them compare the way a case- and accent-insensitive database
    column would; equality on a bare column is what reaches the scan as a
    pushed filter, so the default keeps it.
    """
    cond = F.lit(True)
    if keyword:
        cond = cond & keyword_predicate(keyword)
    if brand:
        cond = cond & (_cmp("brand", collation) == F.lit(brand))
    if status:
        cond = cond & (_cmp("status", collation) == F.lit(status))
    return cond


def filter_keyword(cases: DataFrame, keyword: str) -> DataFrame:
    return cases.filter(keyword_predicate(keyword)) if keyword else cases


def filter_brand(cases: DataFrame, brand: str, collation: str | None = None) -> DataFrame:
    return cases.filter(_cmp("brand", collation) == F.lit(brand)) if brand else cases


def filter_status(cases: DataFrame, status: str, collation: str | None = None) -> DataFrame:
    return cases.filter(_cmp("status", collation) == F.lit(status)) if status else cases


def search_cases(cases: DataFrame, keyword: str = "", brand: str = "", status: str = "",
                 collation: str | None = None) -> DataFrame:
    return cases.filter(search_predicate(keyword, brand, status, collation))


def _check_paging(page: int, size: int) -> None:
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")


def case_list_page(cases: DataFrame, page: int = 1, size: int = 20, keyword: str = "",
                   brand: str = "", status: str = "") -> DataFrame:
    """One page of matching cases, newest id first.

    ``orderBy`` next to ``offset``/``limit`` plans as a per-task top-n of
    ``page * size`` rows; deep pages cost more, and bulk export should use
    ``search_cases`` with a sink instead.
    """
    _check_paging(page, size)
    return (search_cases(cases, keyword, brand, status)
            .orderBy(F.col("id").desc()).offset((page - 1) * size).limit(size))


def search_count(cases: DataFrame, size: int = 20, keyword: str = "", brand: str = "",
                 status: str = "") -> DataFrame:
    """Matches before paging and the page count rounded up."""
    _check_paging(1, size)
    total = search_cases(cases, keyword, brand, status).agg(F.count(F.lit(1)).alias("total"))
    return total.select("total", F.ceil(F.col("total") / F.lit(size)).cast("bigint").alias("total_pages"))


def search_page(cases: DataFrame, keyword: str = "", brand: str = "", status: str = "",
                page: int = 1, size: int = 20) -> DataFrame:
    """One page of matching cases, newest id first, with the number of matches
    (total) and of pages (total_pages) in every row.

    Both come from one pass over the table: while each task picks its newest
    matches for the page, it also counts what it sees. The page is therefore found
    when this is called, and its few rows are held by the result.
    """
    _check_paging(page, size)
    seen = Observation()
    matches = search_cases(cases, keyword, brand, status).observe(seen, F.count(F.lit(1)).alias("total"))
    rows = matches.orderBy(F.col("id").desc()).offset((page - 1) * size).limit(size).collect()
    total = seen.get["total"]
    return (cases.sparkSession.createDataFrame(rows, matches.schema)
            .withColumn("total", F.lit(total).cast("bigint")).withColumn("total_pages", F.lit(total_pages(total, size)).cast("bigint")))


def total_pages(total: int, size: int) -> int:
    return math.ceil(total / size)


def case_brand_list(cases: DataFrame, collation: str | None = None) -> DataFrame:
    """Distinct brand values, ascending by code point (or by ``collation``,
    which also merges values it considers equal)."""
    if collation:
        return (cases.groupBy(_cmp("brand", collation).alias("_b")).agg(F.min("brand").alias("brand"))
                .orderBy(F.col("_b").asc_nulls_last()).select("brand"))
    return cases.select("brand").distinct().orderBy(F.col("brand").asc_nulls_last())


def _status_counts(collation: str | None = None) -> list[Column]:
    status = _cmp("status", collation)
    return [F.count(F.lit(1)).alias("total"),
            F.count_if(status == F.lit(STATUS_PENDING)).cast("bigint").alias("pending"),
            F.count_if(status == F.lit(STATUS_RESOLVED)).cast("bigint").alias("resolved")]


def case_stats(cases: DataFrame, collation: str | None = None) -> DataFrame:
    """All cases, pending, resolved and distinct brands, in one scan."""
    return cases.agg(*_status_counts(collation), F.count_distinct(_cmp("brand", collation)).alias("brands"))


def case_status_by_brand(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("brand").agg(*_status_counts())
            .withColumn("other", F.col("total") - F.col("pending") - F.col("resolved")))


def case_backlog_aging(cases: DataFrame, now) -> DataFrame:
    """Pending cases per brand and age bucket, with the oldest creation time."""
    age = whole_days_between(F.col("created_at"), F.lit(now).cast("timestamp"))
    bucket = (F.when(F.col("created_at").isNull(), "unknown")
              .when(age < 0, "future")
              .when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90")
              .otherwise("91+"))
    return (cases.filter(F.col("status") == STATUS_PENDING)
            .groupBy("brand", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("cases"), F.min("created_at").alias("oldest")))


def case_resolution_lag(cases: DataFrame) -> DataFrame:
    """Resolved cases per brand with median and largest hours from creation
    to last change. The median is exact (mean of the two middle values) and
    is found without buffering a whole brand in one task."""
    from faultline.operators.stats import exact_median_by

    lag = (F.unix_micros("updated_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    lags = (cases.filter((F.col("status") == STATUS_RESOLVED) & F.col("created_at").isNotNull()
                         & F.col("updated_at").isNotNull())
            .select("brand", lag.alias("lag")))
    extremes = lags.groupBy("brand").agg(F.count(F.lit(1)).alias("resolved"), F.max("lag").alias("max_hours"))
    medians = exact_median_by(lags, "brand", "lag").select("brand", F.col("median").alias("median_hours"))
    return extremes.join(medians, "brand").select("brand", "resolved", "median_hours", "max_hours")


def cases_vs_complaints(clean: DataFrame, cases: DataFrame) -> DataFrame:
    """Per brand: cleaned complaints, cases, complaints never synced, and the
    difference. Synced status is a left-anti join on the complaint number."""
    synced_keys = cases.select(F.col("complaint_no").alias("complaint_id")).filter(F.col("complaint_id").isNotNull())
    unsynced = (clean.filter(F.col("complaint_id").isNotNull())
                .join(synced_keys, "complaint_id", "left_anti")
                .groupBy("brand").agg(F.count(F.lit(1)).alias("unsynced_cnt")))
    clean_cnt = clean.groupBy("brand").agg(F.count(F.lit(1)).alias("clean_cnt"))
    case_cnt = cases.groupBy("brand").agg(F.count(F.lit(1)).alias("case_cnt"))
    zero = F.lit(0).cast("bigint")
    return (clean_cnt.join(case_cnt, "brand", "full").join(unsynced, "brand", "left")
            .select("brand", F.coalesce("clean_cnt", zero).alias("clean_cnt"),
                    F.coalesce("case_cnt", zero).alias("case_cnt"),
                    F.coalesce("unsynced_cnt", zero).alias("unsynced_cnt"))
            .withColumn("diff", F.col("case_cnt") - F.col("clean_cnt")))


def case_sync_lag(cases: DataFrame) -> DataFrame:
    """Per brand, whole days from a synced case's complaint day to its
    creation: cases counted, mean, exact median and largest lag. Only cases
    with a complaint number, a complaint day and a creation time count."""
    from faultline.operators.stats import exact_median_by

    lag = F.floor((F.unix_micros("created_at") - F.unix_micros(F.to_timestamp("complaint_date")))
                  / F.lit(86_400_000_000)).cast("bigint")
    lags = (cases.filter(F.col("complaint_no").isNotNull() & F.col("complaint_date").isNotNull()
                         & F.col("created_at").isNotNull())
            .select("brand", lag.alias("lag_days")))
    summary = lags.groupBy("brand").agg(F.count(F.lit(1)).alias("cases"), F.avg("lag_days").alias("mean_days"),
                                        F.max("lag_days").alias("max_days"))
    medians = exact_median_by(lags, "brand", "lag_days").select("brand", F.col("median").alias("median_days"))
    return summary.join(medians, "brand").select("brand", "cases", "mean_days", "median_days", "max_days")
