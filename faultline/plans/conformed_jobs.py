"""Jobs over complaints whose values were conformed or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import conform, consolidate, defects, evidence, history, mileage, question_figures, rollups
from faultline.plans.analysis import CLEANED_CTE
from faultline.plans.common import data_tag, stored_cleaned
from faultline.session import job_dir
from faultline.sources.files import write_headerless_csv
from faultline.sources.tables import case_records, complaint_records, read_table
from faultline.sources.versions import new_version, publish, replace_table

#: Over a table ``standardised_complaints``.
MODEL_YEAR_DEFECTS_SQL = """
WITH known AS (
  SELECT * FROM standardised_complaints
  WHERE brand IS NOT NULL AND series IS NOT NULL AND model_year IS NOT NULL
    AND problem_category IS NOT NULL AND problem_type IS NOT NULL),
found AS (
  SELECT brand, series, model_year, problem_category, problem_type, count(*) AS cnt,
         min(complaint_day) AS first_day, max(complaint_day) AS last_day FROM known GROUP BY ALL),
compared AS (
  SELECT f.*,
         (SELECT count(*) FROM known k WHERE k.brand = f.brand AND k.series = f.series AND k.model_year = f.model_year) AS year_rows,
         (SELECT count(*) FROM known k WHERE k.brand = f.brand AND k.series = f.series AND k.model_year <> f.model_year
            AND k.problem_category = f.problem_category AND k.problem_type = f.problem_type) AS other_cnt,
         (SELECT count(*) FROM known k WHERE k.brand = f.brand AND k.series = f.series AND k.model_year <> f.model_year) AS other_rows
  FROM found f)
SELECT brand, series, model_year, problem_category, problem_type, cnt, year_rows, other_cnt, other_rows,
       (cnt / year_rows) / nullif(other_cnt / other_rows, 0) AS ratio, first_day, last_day
FROM compared WHERE cnt >= 3 AND other_rows > 0 AND cnt * other_rows >= 2 * other_cnt * year_rows
"""

CORRECTED_COMPLAINTS_SQL = CLEANED_CTE + """
, edited AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY complaint_no ORDER BY updated_at DESC, id DESC) AS place
                 FROM case_records WHERE complaint_no IS NOT NULL AND updated_at > created_at) WHERE place = 1)
SELECT c.complaint_id,
       coalesce(nullif(e.brand, ''), c.brand) AS brand, coalesce(nullif(e.series, ''), c.series) AS series,
       coalesce(nullif(e.model, ''), c.model) AS model, coalesce(nullif(e.description, ''), c.description) AS description,
       coalesce(nullif(e.problem_category, ''), c.problem_category) AS problem_category,
       coalesce(nullif(e.problem_type, ''), c.problem_type) AS problem_type,
       coalesce(strftime(e.complaint_date, '%Y-%m-%d'), c.complaint_date) AS complaint_date, e.id AS case_id
FROM clean c LEFT JOIN edited e ON e.complaint_no = c.complaint_id
"""

CONSOLIDATED_COMPLAINTS_SQL = """
WITH newest AS (
  SELECT complaint_id,
         first(brand ORDER BY ingested_at DESC, brand) FILTER (brand <> '') AS brand,
         first(series ORDER BY ingested_at DESC, series) FILTER (series <> '') AS series,
         first(model ORDER BY ingested_at DESC, model) FILTER (model <> '') AS model,
         first(description ORDER BY ingested_at DESC, description) FILTER (description <> '') AS description,
         first(problem_category ORDER BY ingested_at DESC, problem_category) FILTER (problem_category <> '') AS problem_category,
         first(problem_type ORDER BY ingested_at DESC, problem_type) FILTER (problem_type <> '') AS problem_type,
         first(complaint_date ORDER BY ingested_at DESC, complaint_date) FILTER (complaint_date <> '') AS complaint_date
  FROM complaint_records WHERE complaint_id IS NOT NULL GROUP BY complaint_id),
brands AS (
  SELECT given, usual FROM (SELECT series AS given, brand AS usual, count(*) AS n, sum(count(*)) OVER (PARTITION BY series) AS every
                            FROM newest WHERE series IS NOT NULL AND brand IS NOT NULL GROUP BY series, brand) WHERE 10 * n >= 9 * every),
categories AS (
  SELECT given, usual FROM (SELECT problem_type AS given, problem_category AS usual, count(*) AS n, sum(count(*)) OVER (PARTITION BY problem_type) AS every
                            FROM newest WHERE problem_type IS NOT NULL AND problem_category IS NOT NULL GROUP BY problem_type, problem_category)
  WHERE 10 * n >= 9 * every),
guessed AS (
  SELECT n.*, b.usual AS some_brand, c.usual AS some_category,
         CASE WHEN regexp_matches(complaint_id, '^[0-9]{8}') AND complaint_id[1:4] <> '0000'
              THEN strftime(try_strptime(complaint_id[1:8], '%Y%m%d'), '%Y-%m-%d') END AS some_date
  FROM newest n LEFT JOIN brands b ON b.given = n.series LEFT JOIN categories c ON c.given = n.problem_type)
SELECT complaint_id, coalesce(brand, some_brand) AS brand, series, model, description,
       coalesce(problem_category, some_category) AS problem_category, problem_type, coalesce(complaint_date, some_date) AS complaint_date,
       list_filter([CASE WHEN brand IS NULL AND some_brand IS NOT NULL THEN 'brand' END,
                    CASE WHEN problem_category IS NULL AND some_category IS NOT NULL THEN 'problem_category' END,
                    CASE WHEN complaint_date IS NULL AND some_date IS NOT NULL THEN 'complaint_date' END], lambda x: x IS NOT NULL) AS inferred
FROM guessed
"""


def standardised_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints with one spelling per brand, series, category and type, real days
    and model years; replaces the stored table."""
    return replace_table(conform.standardise(stored_cleaned(spark, data_dir)), job_dir(spark, f"standardised/{data_tag(data_dir)}"))


def model_year_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptoms reported far more often for one model year of a series than for its others."""
    return defects.model_year_defects(conform.standardise(stored_cleaned(spark, data_dir)))


def failure_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """At what mileage each brand's symptoms appear, from the owners' descriptions."""
    return mileage.failure_mileage(conform.standardise(stored_cleaned(spark, data_dir)))


def question_brand_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each brand that a question names, the five complaints closest to its wording."""
    return evidence.question_evidence(read_table(spark, data_dir, "questions"), standardised_complaints(spark, data_dir))


def question_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question, complaint figures for just the brands, series, categories and
    symptoms that it names."""
    return question_figures.question_figures(read_table(spark, data_dir, "questions"), standardised_complaints(spark, data_dir))


def consolidated_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """One best record per complaint from all its landed rows, missing brands,
    categories and dates inferred. Replaces the stored table of such records; the
    cleaned table stays as it is."""
    root = job_dir(spark, f"consolidated/{data_tag(data_dir)}")
    newest = replace_table(consolidate.newest_values(complaint_records(spark, data_dir)), f"{root}/newest")
    return replace_table(consolidate.infer_missing(newest), f"{root}/complaints")


def corrected_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned complaints with the agents' corrections. The corrected table and the
    six rollups over it replace those of the last run."""
    root = job_dir(spark, f"corrected/{data_tag(data_dir)}")
    corrected = replace_table(history.correct_complaints(stored_cleaned(spark, data_dir), case_records(spark, data_dir)), f"{root}/complaints")
    path = new_version(f"{root}/rollups")
    for name in rollups.ROLLUP_BUILDERS:
        write_headerless_csv(rollups.ordered_rollup(name, corrected), f"{path}/{name}")
    publish(spark, f"{root}/rollups", path)
    return corrected
