"""Audit, trend, mix and approximate jobs over the complaint records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import approx, mix, quality, rollups, trends
from faultline.plans.analysis import CLEANED_CTE
from faultline.plans.dashboard import WHITE_SPACE_CLASS
from faultline.plans.common import stored_cleaned
from faultline.sources.tables import complaint_records

# Months shown by the category pivot: January 2023 to June 2024.
PIVOT_FIRST_MONTH, PIVOT_LAST_MONTH = "2023-01", "2024-06"

_PARSED_CTE = CLEANED_CTE + """
, dated AS (
  SELECT *, try_strptime(complaint_date, '%Y-%m-%d')::DATE AS day
  FROM clean
  WHERE regexp_full_match(complaint_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND NOT starts_with(complaint_date, '0000')
    AND try_strptime(complaint_date, '%Y-%m-%d') IS NOT NULL
)
"""

SERIES_BRAND_COLLISIONS_SQL = CLEANED_CTE + """
SELECT series, count(DISTINCT brand) AS brands, count(*) AS cnt FROM clean
WHERE series IS NOT NULL GROUP BY series HAVING count(DISTINCT brand) >= 2
"""
TYPE_CATEGORY_SPREAD_SQL = CLEANED_CTE + """
SELECT problem_type, count(DISTINCT problem_category) AS categories, count(*) AS cnt FROM clean
WHERE problem_type IS NOT NULL GROUP BY problem_type HAVING count(DISTINCT problem_category) >= 2
"""
BRAND_CATEGORY_CUBE_SQL = CLEANED_CTE + """
SELECT CASE grouping(brand, problem_category) WHEN 0 THEN 'brand_category' WHEN 1 THEN 'brand'
            WHEN 2 THEN 'category' ELSE 'all' END AS level, brand, problem_category, count(*) AS cnt
FROM clean GROUP BY CUBE (brand, problem_category)
"""
CATEGORY_LIFT_BY_BRAND_SQL = CLEANED_CTE + """
, p AS (SELECT brand, problem_category, count(*) AS cnt FROM clean GROUP BY ALL)
SELECT brand, problem_category, cnt,
       (cnt / sum(cnt) OVER (PARTITION BY brand)) / (sum(cnt) OVER (PARTITION BY problem_category) / sum(cnt) OVER ()) AS lift
FROM p
"""
TOP_SERIES_PER_BRAND_SQL = CLEANED_CTE + """
SELECT brand, rank, series, cnt FROM (
  SELECT brand, series, count(*) AS cnt,
         CAST(row_number() OVER (PARTITION BY brand ORDER BY count(*) DESC, series) AS INTEGER) AS rank
  FROM clean WHERE series IS NOT NULL GROUP BY brand, series) WHERE rank <= 3
"""
TOP_TYPES_PER_CATEGORY_SQL = CLEANED_CTE + """
SELECT problem_category, rank, problem_type, cnt FROM (
  SELECT problem_category, problem_type, count(*) AS cnt,
         CAST(row_number() OVER (PARTITION BY problem_category ORDER BY count(*) DESC, problem_type) AS INTEGER) AS rank
  FROM clean WHERE problem_type IS NOT NULL GROUP BY problem_category, problem_type) WHERE rank <= 3
"""
BRAND_WEEKLY_SURGE_ALERTS_SQL = _PARSED_CTE + """
, w AS (SELECT brand, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS cnt FROM dated GROUP BY ALL)
SELECT w.brand, w.week_start, w.cnt, coalesce(p.cnt, 0) AS prev_cnt
FROM w LEFT JOIN w p ON p.brand = w.brand AND p.week_start = w.week_start - INTERVAL 7 DAY
WHERE w.cnt >= 20 AND w.cnt >= 2 * coalesce(p.cnt, 0)
"""
MONTHLY_BRAND_REPORT_SQL = _PARSED_CTE + """
, c AS (SELECT brand, strftime(day, '%Y-%m') AS month, problem_category, count(*) AS n FROM dated GROUP BY ALL),
m AS (SELECT brand, month, sum(n) AS cnt, arg_min(problem_category, (-n, problem_category)) AS top_category
      FROM c GROUP BY brand, month)
SELECT m.brand, m.month, CAST(m.cnt AS BIGINT) AS cnt, CAST(m.cnt - coalesce(p.cnt, 0) AS BIGINT) AS change, m.top_category
FROM m LEFT JOIN m p ON p.brand = m.brand
  AND p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""
DAILY_TREND_FILLED_SQL = _PARSED_CTE + """
, c AS (SELECT day, count(*) AS cnt FROM dated GROUP BY day),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT cal.day, coalesce(c.cnt, 0) AS cnt,
       avg(coalesce(c.cnt, 0)) OVER (ORDER BY cal.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg7
FROM cal LEFT JOIN c ON c.day = cal.day
"""
BRAND_RANK_CHANGES_SQL = _PARSED_CTE + """
, g AS (SELECT strftime(day, '%Y-%m') AS month, brand, count(*) AS cnt FROM dated GROUP BY 1, 2),
r AS (SELECT month, brand, cnt,
             CAST(row_number() OVER (PARTITION BY month ORDER BY cnt DESC, brand) AS INTEGER) AS rank FROM g)
SELECT r.month, r.rank, r.brand, r.cnt, p.rank AS prev_rank
FROM r LEFT JOIN r p ON p.brand = r.brand
  AND p.month = strftime(CAST(r.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
WHERE r.rank <= 20
"""
DATE_FORMAT_AUDIT_SQL = """
SELECT format, count(*) AS rows FROM (
  SELECT CASE
    WHEN complaint_date IS NULL THEN 'null'
    WHEN complaint_date = '' THEN 'empty'
    WHEN regexp_full_match(complaint_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(complaint_date, '0000')
         AND try_strptime(complaint_date, '%Y-%m-%d') IS NOT NULL THEN 'iso'
    WHEN regexp_full_match(complaint_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(complaint_date, '0000')
         AND try_strptime(complaint_date, '%Y-%m-%d') IS NOT NULL THEN 'unpadded'
    WHEN regexp_full_match(complaint_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND NOT starts_with(complaint_date, '0000')
         AND try_strptime(complaint_date, '%Y/%m/%d') IS NOT NULL THEN 'slashed'
    WHEN regexp_full_match(complaint_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         AND NOT starts_with(complaint_date, '0000')
         AND try_strptime(complaint_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'with_time'
    WHEN regexp_full_match(complaint_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      OR regexp_full_match(complaint_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
      OR regexp_full_match(complaint_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'impossible'
    ELSE 'other' END AS format
  FROM complaint_records) GROUP BY format
"""
_RECORD_COLUMNS = ["complaint_id", "brand", "series", "model", "description", "problem_category",
                   "problem_type", "complaint_date"]
_WS = WHITE_SPACE_CLASS
DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS null_cnt,
       count(*) FILTER (WHERE {c} = '') AS empty_cnt,
       count(*) FILTER (WHERE regexp_full_match({c}, '{_WS}+')) AS blank_cnt,
       count(*) FILTER (WHERE NOT regexp_full_match({c}, '{_WS}+')
                          AND (regexp_matches({c}, '^{_WS}') OR regexp_matches({c}, '{_WS}$'))) AS padded_cnt,
       max(length({c})) AS max_chars,
       count(DISTINCT {c}) AS distinct_cnt
FROM complaint_records""" for c in _RECORD_COLUMNS)

LATE_ARRIVAL_REPORT_SQL = """
SELECT bucket, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT CASE WHEN day IS NULL THEN 'unparsed'
              WHEN lag < 0 THEN 'early' WHEN lag <= 1 THEN '0-1' WHEN lag <= 13 THEN '2-13'
              WHEN lag <= 29 THEN '14-29' ELSE '30+' END AS bucket
  FROM (SELECT day, floor((epoch_us(ingested_at) - epoch_us(CAST(day AS TIMESTAMP))) / 86400000000) AS lag
        FROM (SELECT ingested_at,
                     CASE WHEN regexp_full_match(complaint_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                           AND NOT starts_with(complaint_date, '0000')
                          THEN try_strptime(complaint_date, '%Y-%m-%d')::DATE END AS day
              FROM complaint_records))
) GROUP BY bucket
"""

_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) > 1 OR (count(DISTINCT {c}) >= 1 AND count(*) FILTER (WHERE {c} IS NULL) > 0)"
    f" THEN '{c}' END" for c in _RECORD_COLUMNS[1:])
DUPLICATE_CONFLICTS_SQL = f"""
WITH v AS (
  SELECT {", ".join(_RECORD_COLUMNS)}, count(*) AS copies,
         (brand <> '' AND problem_category <> '' AND complaint_date <> '') IS TRUE AS valid
  FROM complaint_records WHERE complaint_id IS NOT NULL
  GROUP BY ALL
)
SELECT complaint_id, CAST(sum(copies) AS BIGINT) AS raw_rows, count(*) AS versions,
       count(*) FILTER (WHERE valid) AS valid_versions,
       list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
FROM v GROUP BY complaint_id HAVING count(*) >= 2
"""

CATEGORY_MONTH_PIVOT_SQL = _PARSED_CTE + "SELECT problem_category, " + ", ".join(
    f"count(*) FILTER (WHERE strftime(day, '%Y-%m') = '{m}') AS m_{m.replace('-', '_')}"
    for m in trends.month_range(PIVOT_FIRST_MONTH, PIVOT_LAST_MONTH)) + " FROM dated GROUP BY problem_category"

ANOMALOUS_CATEGORY_DAYS_SQL = _PARSED_CTE + """
, c AS (SELECT problem_category, day, count(*) AS cnt FROM dated GROUP BY ALL),
span AS (SELECT problem_category, min(day) AS lo, max(day) AS hi FROM c GROUP BY ALL),
cal AS (SELECT problem_category, lo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
filled AS (SELECT cal.problem_category, cal.day, cal.lo, coalesce(c.cnt, 0) AS cnt
           FROM cal LEFT JOIN c ON c.problem_category = cal.problem_category AND c.day = cal.day),
scored AS (
  SELECT *, avg(cnt) OVER w AS mean28, stddev_pop(cnt) OVER w AS std28
  FROM filled
  WINDOW w AS (PARTITION BY problem_category ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT problem_category, day, cnt, mean28, std28 FROM scored
WHERE day - lo >= 28 AND cnt >= 5 AND cnt > mean28 + 3 * std28
"""

APPROX_HEAVY_SERIES_SQL = CLEANED_CTE + """
SELECT series, count(*) AS est_cnt FROM clean WHERE series IS NOT NULL GROUP BY series
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean WHERE series IS NOT NULL)
"""

BRAND_SIMILARITY_SQL = CLEANED_CTE + """
, p AS (SELECT brand, problem_category, count(*) AS cnt FROM clean GROUP BY ALL),
m AS (SELECT brand, sqrt(sum(cnt * cnt)) AS norm FROM p GROUP BY brand HAVING sum(cnt) >= 50),
s AS (
  SELECT a.brand, b.brand AS neighbor, sum(a.cnt * b.cnt) / (ma.norm * mb.norm) AS similarity
  FROM p a JOIN p b ON a.problem_category = b.problem_category AND a.brand <> b.brand
  JOIN m ma ON ma.brand = a.brand JOIN m mb ON mb.brand = b.brand
  GROUP BY a.brand, b.brand, ma.norm, mb.norm
)
SELECT brand, rank, neighbor, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY brand ORDER BY round(similarity, 12) DESC, neighbor) AS INTEGER) AS rank
  FROM s) WHERE rank <= 5
"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_cleaned(spark, data_dir)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.brand_category_counts(_clean(spark, data_dir))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: NULL, empty, blank and padded values, longest value, distinct values."""
    return quality.data_quality_profile(complaint_records(spark, data_dir))


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw complaint days by format class, to size the date clean-up."""
    return quality.date_format_audit(complaint_records(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint ids whose landed rows disagree, with versions and changed columns."""
    return quality.duplicate_conflicts(complaint_records(spark, data_dir))


def brand_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand spellings that differ only by case, width or surrounding space."""
    return quality.brand_name_variants(_clean(spark, data_dir))


def series_brand_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series names used by two or more brands."""
    return quality.series_brand_collisions(_clean(spark, data_dir))


def type_category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem types that occur under two or more categories."""
    return quality.type_category_spread(_clean(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows by lag between complaint day and landing, with shares."""
    return quality.late_arrival_report(complaint_records(spark, data_dir))


def brand_weekly_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand weeks with at least 20 complaints and at least double the week before."""
    return trends.brand_weekly_surge_alerts(_clean(spark, data_dir), 2.0, 20)


def monthly_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand and month: complaints, change from the month before, leading category."""
    return trends.monthly_brand_report(_clean(spark, data_dir))


def daily_trend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous daily complaints (missing days as zero) with a seven-day average."""
    return trends.daily_trend_filled(_clean(spark, data_dir))


def anomalous_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category days far above the category's previous 28 days."""
    return trends.anomalous_category_days(_clean(spark, data_dir))


def brand_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top-20 brands with each brand's rank in the month before."""
    return trends.brand_rank_changes(_clean(spark, data_dir), 20)


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per category and month, one column per month of 2023-01 to 2024-06."""
    return trends.category_month_pivot(_clean(spark, data_dir),
                                       trends.month_range(PIVOT_FIRST_MONTH, PIVOT_LAST_MONTH))


def complaint_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next four weeks of daily complaints for the five leading brands."""
    from pyspark.sql import functions as F

    from faultline.sources.tables import complaint_records
    landed = complaint_records(spark, data_dir).agg(F.to_date(F.max("ingested_at")).alias("hi"))
    return trends.complaint_volume_forecast(_clean(spark, data_dir), landed)


def brand_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint counts per brand and category with brand, category and grand subtotals."""
    return mix.brand_category_cube(_pairs(spark, data_dir))


def category_lift_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How over- or under-represented each category is for each brand."""
    return mix.category_lift_by_brand(_pairs(spark, data_dir))


def brand_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each brand with 50 or more complaints, the five brands with the closest category mix."""
    return mix.brand_similarity(_pairs(spark, data_dir), 50, 5)


def brand_problem_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of all brands by problem-category mix."""
    return mix.brand_problem_clusters(_pairs(spark, data_dir))


def top_series_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three series with most complaints within each brand."""
    from pyspark.sql import functions as F

    from faultline.operators.ranking import top_within
    counts = (_clean(spark, data_dir).filter(F.col("series").isNotNull())
              .groupBy("brand", "series").agg(F.count(F.lit(1)).alias("cnt")))
    return top_within(counts, "brand", "series", 3)


def top_types_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent problem types within each category."""
    from pyspark.sql import functions as F

    from faultline.operators.ranking import top_within
    counts = (_clean(spark, data_dir).filter(F.col("problem_type").isNotNull())
              .groupBy("problem_category", "problem_type").agg(F.count(F.lit(1)).alias("cnt")))
    return top_within(counts, "problem_category", "problem_type", 3)


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows, valid rows and distinct ids per landing hour, as a batch job."""
    return quality.hourly_volume(complaint_records(spark, data_dir))


def approx_brand_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: rows and HyperLogLog estimates of distinct series and types."""
    return approx.approx_brand_distinct(_clean(spark, data_dir))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series holding at least one percent of the complaints with a series."""
    return approx.approx_heavy_series(_clean(spark, data_dir))


def approx_description_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: approximate median, p90 and p99 of description length."""
    return approx.approx_description_length_quantiles(_clean(spark, data_dir))


def stratified_complaint_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of cleaned complaints, equal rate per brand."""
    return approx.stratified_sample(_clean(spark, data_dir), 0.01, 42)


def description_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the 20 two-letter terms found in most descriptions."""
    from faultline.operators.text_mining import description_term_counts as terms
    return terms(_clean(spark, data_dir), 20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of same-brand complaints whose descriptions are near copies."""
    from faultline.operators.text_mining import near_duplicate_groups as groups
    return groups(_clean(spark, data_dir), 0.8)


def complaint_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring description themes: top terms of ten LDA topics."""
    from faultline.operators.text_mining import complaint_topics
    return complaint_topics(_clean(spark, data_dir))


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category for held-out complaints (ids ending in 7) from a model trained on the rest."""
    from faultline.operators.classify import category_classifier as classify
    return classify(_clean(spark, data_dir))
