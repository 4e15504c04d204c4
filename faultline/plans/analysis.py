"""Batch analysis jobs: cleaning, the six rollups and what is built on them.

Each job takes ``(spark, data_dir)``. The ``*_SQL`` constants state the
same results in plain SQL over the landed tables (views named after the
tables); the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import cleaning, ranking, rollups
from faultline.plans.common import data_tag, store_cleaned, stored_cleaned, write_rollup
from faultline.session import job_dir
from faultline.sources.tables import complaint_records, raw_records

# The cleaned complaints: required fields present, first record per id.
CLEANED_CTE = """
WITH clean AS (
  SELECT complaint_id, brand, series, model, description, problem_category, problem_type, complaint_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY complaint_id
      ORDER BY brand NULLS LAST, series NULLS LAST, model NULLS LAST, description NULLS LAST,
               problem_category NULLS LAST, problem_type NULLS LAST, complaint_date NULLS LAST) AS rn
    FROM complaint_records
    WHERE brand IS NOT NULL AND brand <> ''
      AND problem_category IS NOT NULL AND problem_category <> ''
      AND complaint_date IS NOT NULL AND complaint_date <> ''
  ) t WHERE rn = 1
)
"""

CLEAN_COMPLAINTS_SQL = CLEANED_CTE + "SELECT * FROM clean"

CLEAN_AUDIT_SQL = CLEANED_CTE + """
SELECT (SELECT count(*) FROM complaint_records) AS raw_cnt,
       (SELECT count(*) FROM clean) AS clean_cnt,
       (SELECT count(*) FROM complaint_records) - (SELECT count(*) FROM clean) AS removed_cnt
"""

BRAND_PROFILE_SQL = CLEANED_CTE + """
SELECT brand AS name, count(*) AS cnt,
       count(DISTINCT problem_category) AS problem_category_count,
       count(DISTINCT problem_type) AS problem_type_count
FROM clean GROUP BY brand
"""

SERIES_COUNTS_SQL = CLEANED_CTE + "SELECT series AS name, count(*) AS cnt FROM clean GROUP BY series"
CATEGORY_COUNTS_SQL = CLEANED_CTE + "SELECT problem_category AS name, count(*) AS cnt FROM clean GROUP BY problem_category"
TYPE_COUNTS_SQL = CLEANED_CTE + "SELECT problem_type AS name, count(*) AS cnt FROM clean GROUP BY problem_type"
BRAND_CATEGORY_COUNTS_SQL = CLEANED_CTE + """
SELECT brand, problem_category, count(*) AS cnt FROM clean GROUP BY brand, problem_category
"""
DAILY_TREND_SQL = CLEANED_CTE + "SELECT complaint_date AS day, count(*) AS cnt FROM clean GROUP BY complaint_date"

DIMENSION_SUMMARY_SQL = CLEANED_CTE + """
SELECT (SELECT count(*) FROM (SELECT DISTINCT brand FROM clean)) AS brands,
       (SELECT count(*) FROM (SELECT DISTINCT series FROM clean)) AS series,
       (SELECT count(*) FROM (SELECT DISTINCT problem_category FROM clean)) AS categories,
       (SELECT count(*) FROM (SELECT DISTINCT problem_type FROM clean)) AS types,
       (SELECT count(*) FROM (SELECT DISTINCT brand, problem_category FROM clean)) AS pairs,
       (SELECT count(*) FROM (SELECT DISTINCT complaint_date FROM clean)) AS days
"""

FULL_ANALYSIS_RUN_SQL = CLEANED_CTE + """
SELECT (SELECT count(*) FROM complaint_records) AS raw_cnt,
       (SELECT count(*) FROM clean) AS clean_cnt,
       (SELECT count(*) FROM complaint_records) - (SELECT count(*) FROM clean) AS removed_cnt,
       (SELECT count(*) FROM (SELECT DISTINCT brand FROM clean)) AS brands,
       (SELECT count(*) FROM (SELECT DISTINCT series FROM clean)) AS series,
       (SELECT count(*) FROM (SELECT DISTINCT problem_category FROM clean)) AS categories,
       (SELECT count(*) FROM (SELECT DISTINCT problem_type FROM clean)) AS types,
       (SELECT count(*) FROM (SELECT DISTINCT brand, problem_category FROM clean)) AS pairs,
       (SELECT count(*) FROM (SELECT DISTINCT complaint_date FROM clean)) AS days
"""

ROLLUP_TOTALS_SQL = CLEANED_CTE + """
SELECT CAST(sum(cnt) AS BIGINT) AS total_complaints, count(*) AS total_brands
FROM (SELECT brand, count(*) AS cnt FROM clean GROUP BY brand)
"""

_TOP_NAMED = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, name ASC NULLS LAST) AS INTEGER) AS rank, name, cnt
FROM ({inner}) r
ORDER BY cnt DESC, name ASC NULLS LAST
"""

TOP_BRANDS_SQL = CLEANED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, name ASC NULLS LAST) AS INTEGER) AS rank,
       name, cnt, problem_category_count, problem_type_count
FROM (SELECT brand AS name, count(*) AS cnt,
             count(DISTINCT problem_category) AS problem_category_count,
             count(DISTINCT problem_type) AS problem_type_count
      FROM clean GROUP BY brand) r
ORDER BY rank LIMIT 20
"""
TOP_SERIES_SQL = CLEANED_CTE + _TOP_NAMED.format(
    inner="SELECT series AS name, count(*) AS cnt FROM clean GROUP BY series") + " LIMIT 15"
RANKED_CATEGORIES_SQL = CLEANED_CTE + _TOP_NAMED.format(
    inner="SELECT problem_category AS name, count(*) AS cnt FROM clean GROUP BY problem_category")
TOP_TYPES_SQL = CLEANED_CTE + _TOP_NAMED.format(
    inner="SELECT problem_type AS name, count(*) AS cnt FROM clean GROUP BY problem_type") + " LIMIT 20"
TOP_CELLS_SQL = CLEANED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, brand ASC, problem_category ASC) AS INTEGER) AS rank,
       brand, problem_category, cnt
FROM (SELECT brand, problem_category, count(*) AS cnt FROM clean GROUP BY brand, problem_category) r
ORDER BY rank LIMIT 200
"""
CATEGORY_SHARE_SQL = CLEANED_CTE + """
SELECT name, cnt,
       CAST(floor((cnt * 20000 + total) / (total * 2)) AS DOUBLE) / 100.0 AS pct
FROM (SELECT problem_category AS name, count(*) AS cnt, sum(count(*)) OVER () AS total
      FROM clean GROUP BY problem_category)
"""
TYPE_PARETO_SQL = CLEANED_CTE + """
SELECT rank, name, cnt, cum_cnt, 100.0 * cum_cnt / total AS cum_pct
FROM (SELECT CAST(row_number() OVER (ORDER BY cnt DESC, name ASC NULLS LAST) AS INTEGER) AS rank, name, cnt,
             CAST(sum(cnt) OVER (ORDER BY cnt DESC, name ASC NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_cnt,
             sum(cnt) OVER () AS total
      FROM (SELECT problem_type AS name, count(*) AS cnt FROM clean GROUP BY problem_type))
"""

REJECTED_COMPLAINTS_SQL = """
SELECT complaint_id, brand, series, model, description, problem_category, problem_type, complaint_date,
       CAST(ingested_at AS TIMESTAMP) AS ingested_at, coalesce(missing, 'duplicate') AS reason
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY complaint_id, missing IS NULL
      ORDER BY brand NULLS LAST, series NULLS LAST, model NULLS LAST, description NULLS LAST,
               problem_category NULLS LAST, problem_type NULLS LAST, complaint_date NULLS LAST, ingested_at) AS rn
  FROM (SELECT *, CASE WHEN brand IS NULL OR brand = '' THEN 'missing_brand'
                       WHEN problem_category IS NULL OR problem_category = '' THEN 'missing_category'
                       WHEN complaint_date IS NULL OR complaint_date = '' THEN 'missing_date' END AS missing
        FROM complaint_records)
) WHERE missing IS NOT NULL OR rn > 1
"""


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records and store them, replacing the earlier table;
    returns the stored cleaned table."""
    return store_cleaned(spark, data_dir)


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, cleaned and removed row counts."""
    return cleaning.clean_audit(raw_records(spark, data_dir), stored_cleaned(spark, data_dir))


def _rollup_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        ordered = rollups.ordered_rollup(name, stored_cleaned(spark, data_dir))
        write_rollup(spark, data_dir, name, ordered)
        return ordered
    job.__name__ = name
    job.__doc__ = (f"The {name.replace('_', ' ')} rollup from the stored cleaned table, "
                   "written as headerless CSV in its stated order and returned.")
    return job


brand_profile = _rollup_job("brand_profile")
series_counts = _rollup_job("series_counts")
category_counts = _rollup_job("category_counts")
type_counts = _rollup_job("type_counts")
brand_category_counts = _rollup_job("brand_category_counts")
daily_trend = _rollup_job("daily_trend")


SERIES_PROFILE_SQL = CLEANED_CTE + """
SELECT series AS name, count(*) AS cnt, count(DISTINCT brand) AS brand_count,
       count(DISTINCT problem_type) AS problem_type_count
FROM clean GROUP BY series
"""


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: complaints, distinct brands and distinct problem types,
    largest first."""
    return rollups.series_profile(stored_cleaned(spark, data_dir)).orderBy(
        F.col("cnt").desc(), F.col("name").asc_nulls_last())


def dimension_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of groups in each of the six rollups."""
    return rollups.dimension_summary(stored_cleaned(spark, data_dir))


def rollup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total complaints and number of brands, taken from the brand rollup."""
    return rollups.rollup_totals(rollups.brand_profile(stored_cleaned(spark, data_dir)))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 brands with most complaints, for the brand chart."""
    return ranking.top_brands(rollups.brand_profile(stored_cleaned(spark, data_dir)), 20)


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 series with most complaints (NULL series included), ranked, for the series chart."""
    return ranking.top_series(rollups.series_counts(stored_cleaned(spark, data_dir)), 15)


def ranked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem category ranked by complaints, for the category chart and report."""
    return ranking.ranked_categories(rollups.category_counts(stored_cleaned(spark, data_dir)))


def top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 problem types with most complaints, ranked, for the type chart."""
    return ranking.top_types(rollups.type_counts(stored_cleaned(spark, data_dir)), 20)


def top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 largest brand and category cells overall, which feed the matrix and heatmap."""
    return ranking.top_cells(rollups.brand_category_counts(stored_cleaned(spark, data_dir)), 200)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of all cleaned complaints in percent, for the pie chart."""
    return ranking.category_share(rollups.category_counts(stored_cleaned(spark, data_dir)))


def type_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem types ranked with running totals and cumulative percentages."""
    return ranking.type_pareto(rollups.type_counts(stored_cleaned(spark, data_dir)))


def rejected_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row removed by cleaning, with its reason, written next to
    the cleaned table as a quarantine table."""
    rejected = cleaning.rejected_records(complaint_records(spark, data_dir))
    path = f"{job_dir(spark, f'cleaned/{data_tag(data_dir)}', fresh=True)}/rejected"
    rejected.write.parquet(path)
    return spark.read.parquet(path)
