"""Dashboard and report jobs: matrix, heatmap, chart feeds, report texts,
prompts and answers, each built on the stored cleaned table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import ranking, reports, reshape, rollups
from faultline.plans.analysis import CLEANED_CTE
from faultline.plans.common import stored_cleaned
from faultline.sources.tables import read_table

# Chat model named in request bodies unless another is given.
DEFAULT_MODEL = "default"

_TOP_CELLS_CTE = CLEANED_CTE + """
, cells AS (
  SELECT row_number() OVER (ORDER BY cnt DESC, brand, problem_category) AS rank, brand, problem_category, cnt
  FROM (SELECT brand, problem_category, count(*) AS cnt FROM clean GROUP BY brand, problem_category)
  ORDER BY rank LIMIT 200
), brand_axis AS (
  SELECT brand AS label, CAST(row_number() OVER (ORDER BY min(rank)) - 1 AS INTEGER) AS idx
  FROM cells GROUP BY brand
), category_axis AS (
  SELECT problem_category AS label, CAST(row_number() OVER (ORDER BY min(rank)) - 1 AS INTEGER) AS idx
  FROM cells GROUP BY problem_category
)
"""

CROSS_AXIS_ORDER_SQL = _TOP_CELLS_CTE + """
SELECT 'brand' AS axis, idx, label FROM brand_axis
UNION ALL
SELECT 'category' AS axis, idx, label FROM category_axis
"""

HEATMAP_CELLS_SQL = _TOP_CELLS_CTE + """
SELECT c.idx AS x, b.idx AS y, cells.cnt
FROM cells JOIN brand_axis b ON cells.brand = b.label
           JOIN category_axis c ON cells.problem_category = c.label
WHERE b.idx < 15 AND cells.cnt > 0
"""

_BRANDS_CTE = CLEANED_CTE + """
, profile AS (
  SELECT brand AS name, count(*) AS cnt, count(DISTINCT problem_category) AS problem_category_count,
         count(DISTINCT problem_type) AS problem_type_count
  FROM clean GROUP BY brand
), ranked_brands AS (
  SELECT row_number() OVER (ORDER BY cnt DESC, name ASC NULLS LAST) AS rank, * FROM profile
), ranked_series AS (
  SELECT row_number() OVER (ORDER BY cnt DESC, name ASC NULLS LAST) AS rank, *
  FROM (SELECT series AS name, count(*) AS cnt FROM clean GROUP BY series)
), ranked_categories AS (
  SELECT row_number() OVER (ORDER BY cnt DESC, name ASC NULLS LAST) AS rank, *
  FROM (SELECT problem_category AS name, count(*) AS cnt FROM clean GROUP BY problem_category)
), ranked_types AS (
  SELECT row_number() OVER (ORDER BY cnt DESC, name ASC NULLS LAST) AS rank, *
  FROM (SELECT problem_type AS name, count(*) AS cnt FROM clean GROUP BY problem_type)
)
"""

BRAND_CHART_SQL = _BRANDS_CTE + """
SELECT coalesce(list(name ORDER BY rank), []) AS brand, coalesce(list(cnt ORDER BY rank), []) AS cnt,
       coalesce(list(problem_category_count ORDER BY rank), []) AS problem_category_count,
       coalesce(list(problem_type_count ORDER BY rank), []) AS problem_type_count
FROM ranked_brands WHERE rank <= 20
"""
SERIES_CHART_SQL = _BRANDS_CTE + """
SELECT coalesce(list(name ORDER BY rank), []) AS series, coalesce(list(cnt ORDER BY rank), []) AS cnt
FROM ranked_series WHERE rank <= 15
"""
CATEGORY_CHART_SQL = _BRANDS_CTE + """
SELECT coalesce(list(name ORDER BY rank), []) AS category, coalesce(list(cnt ORDER BY rank), []) AS cnt
FROM ranked_categories
"""
TYPE_CHART_SQL = _BRANDS_CTE + """
SELECT coalesce(list(name ORDER BY rank), []) AS type, coalesce(list(cnt ORDER BY rank), []) AS cnt
FROM ranked_types WHERE rank <= 20
"""
TREND_CHART_SQL = CLEANED_CTE + """
SELECT coalesce(list(day ORDER BY day), []) AS day, coalesce(list(cnt ORDER BY day), []) AS cnt
FROM (SELECT complaint_date AS day, count(*) AS cnt FROM clean GROUP BY complaint_date)
"""
SUMMARY_STATS_SQL = _BRANDS_CTE + """
SELECT (SELECT coalesce(list({'name': name, 'cnt': cnt} ORDER BY rank), []) FROM ranked_brands WHERE rank <= 5) AS top_brands,
       (SELECT coalesce(list({'name': name, 'cnt': cnt} ORDER BY rank), []) FROM ranked_categories WHERE rank <= 5) AS top_problems,
       (SELECT coalesce(list({'name': name, 'cnt': cnt} ORDER BY rank), []) FROM ranked_types WHERE rank <= 5) AS top_types,
       (SELECT CAST(sum(cnt) AS BIGINT) FROM profile) AS total_complaints,
       (SELECT count(*) FROM profile) AS total_brands
"""
_ITEM = "coalesce(name, 'null') || '(' || CAST(cnt AS VARCHAR) || '条)'"
FORMAT_RANKING_SQL = _BRANDS_CTE + f"""
SELECT list, coalesce(string_agg({_ITEM} || ' ', '' ORDER BY rank), '') AS prompt_text,
       coalesce(string_agg({_ITEM}, '、' ORDER BY rank) FILTER (WHERE rank <= 3), '') AS report_text
FROM (SELECT 'brands' AS list, rank, name, cnt FROM ranked_brands WHERE rank <= 5
      UNION ALL SELECT 'problems', rank, name, cnt FROM ranked_categories WHERE rank <= 5
      UNION ALL SELECT 'types', rank, name, cnt FROM ranked_types WHERE rank <= 5)
GROUP BY list
"""
CROSS_MATRIX_SQL = _TOP_CELLS_CTE + """
, grid AS (
  SELECT b.idx AS y, b.label AS brand, c.idx AS x, coalesce(cells.cnt, 0) AS cnt
  FROM brand_axis b CROSS JOIN category_axis c
  LEFT JOIN cells ON cells.brand = b.label AND cells.problem_category = c.label
), rows AS (
  SELECT y, brand, list(cnt ORDER BY x) AS row FROM grid GROUP BY y, brand
)
SELECT (SELECT coalesce(list(label ORDER BY idx), []) FROM brand_axis) AS brands,
       (SELECT coalesce(list(label ORDER BY idx), []) FROM category_axis) AS categories,
       (SELECT coalesce(list(row ORDER BY y), []) FROM rows) AS data
"""
# Characters with the Unicode White_Space property, for SQL engines whose
# regular expressions lack that property class.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
QUESTION_BRAND_MENTIONS_SQL = CLEANED_CTE + f"""
, names AS (
  SELECT DISTINCT regexp_replace(brand, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS brand
  FROM clean
)
SELECT DISTINCT q.question_id, n.brand
FROM questions q JOIN names n ON contains(lower(q.query), lower(n.brand))
WHERE q.query IS NOT NULL AND length(n.brand) >= 2
"""



def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _filled_sql(template: str, **values: str) -> str:
    """``reports.filled`` as an SQL expression."""
    parts = re.split(r"\{(\w+)\}", template)
    return " || ".join(values[part] if i % 2 else _sql_text(part) for i, part in enumerate(parts))


_TOTAL = "(SELECT coalesce(CAST(sum(cnt) AS VARCHAR), 'null') FROM profile)"
_BRAND_COUNT = "(SELECT CAST(count(*) AS VARCHAR) FROM profile)"


def _report_sql() -> str:
    """The local report as an SQL expression."""
    brand = _filled_sql(reports.REPORT_BRAND, name="coalesce(name, 'null')", cnt="CAST(cnt AS VARCHAR)")
    listed = "string_agg(coalesce(name, 'null') || '(' || CAST(cnt AS VARCHAR) || '条)', '、' ORDER BY rank)"
    return " || ".join([
        _filled_sql(reports.REPORT_OVERVIEW, total=_TOTAL, brands=_BRAND_COUNT), _sql_text(reports.REPORT_BRANDS),
        f"coalesce((SELECT {brand} FROM ranked_brands WHERE rank = 1), '')", _sql_text(reports.REPORT_PROBLEMS),
        f"coalesce((SELECT {_filled_sql(reports.REPORT_PROBLEM, list=listed)} FROM ranked_categories WHERE rank <= 3), '')",
        _sql_text(reports.REPORT_NOTES)])


SUMMARY_REPORT_SQL = _BRANDS_CTE + f"SELECT {_report_sql()} AS report"

def _prompt_list_sql(table: str) -> str:
    return (f"(SELECT coalesce(string_agg(coalesce(name, 'null') || '(' || CAST(cnt AS VARCHAR) || '条) ', '' "
            f"ORDER BY rank), '') FROM {table} WHERE rank <= 5)")


_PROMPT = _filled_sql(
    reports.PROMPT, total=_TOTAL, brands=_BRAND_COUNT, top_brands=_prompt_list_sql("ranked_brands"),
    top_problems=_prompt_list_sql("ranked_categories"), top_types=_prompt_list_sql("ranked_types"), query="coalesce(q.query, '')")

QUESTION_PROMPTS_SQL = _BRANDS_CTE + f"""
, prompts AS (SELECT q.question_id, {_PROMPT} AS prompt FROM questions q)
SELECT question_id, prompt,
       to_json({{'model': '{DEFAULT_MODEL}',
                 'messages': [{{'role': 'system', 'content': {_sql_text(reports.SYSTEM_MESSAGE)}}},
                              {{'role': 'user', 'content': prompt}}]}}) AS request_json
FROM prompts
"""

RESOLVE_ANSWERS_SQL = _BRANDS_CTE + f"""
, report AS (SELECT {_report_sql()} AS report)
SELECT q.question_id,
       CASE WHEN r.ok IS NULL THEN 'local' WHEN NOT r.ok THEN 'local_fallback' ELSE 'ai' END AS type,
       CASE WHEN r.ok IS NULL THEN report.report
            WHEN NOT r.ok THEN report.report || chr(10) || chr(10) || {_sql_text(reports.FALLBACK_NOTICE)}
            WHEN json_valid(r.body)
                 AND json_type(r.body, '$.choices[0].message.content') = 'VARCHAR'
              THEN json_extract_string(r.body, '$.choices[0].message.content')
            ELSE r.body END AS analysis
FROM questions q LEFT JOIN responses r ON r.question_id = q.question_id CROSS JOIN report
"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_cleaned(spark, data_dir)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_cells(rollups.brand_category_counts(_clean(spark, data_dir)), 200)


def cross_axis_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and category axes of the top-200 cross matrix."""
    return reshape.cross_axes(_cells(spark, data_dir))


def cross_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense, zero-filled brand by category matrix of the top 200 cells."""
    return reshape.cross_matrix(_cells(spark, data_dir))


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive cells of the first 15 matrix brands as (x, y, cnt)."""
    return reshape.heatmap_cells(_cells(spark, data_dir), 15)


def brand_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned lists of the top 20 brands and their three measures, for the brand chart."""
    ranked = ranking.top_brands(rollups.brand_profile(_clean(spark, data_dir)), 20)
    return reshape.aligned_lists(ranked, "rank", {
        "brand": "name", "cnt": "cnt", "problem_category_count": "problem_category_count",
        "problem_type_count": "problem_type_count"})


def series_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned lists of the top 15 series and counts, for the series chart."""
    ranked = ranking.top_series(rollups.series_counts(_clean(spark, data_dir)), 15)
    return reshape.aligned_lists(ranked, "rank", {"series": "name", "cnt": "cnt"})


def category_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned lists of every category and its count, ranked."""
    ranked = ranking.ranked_categories(rollups.category_counts(_clean(spark, data_dir)))
    return reshape.aligned_lists(ranked, "rank", {"category": "name", "cnt": "cnt"})


def type_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned lists of the top 20 problem types and counts."""
    ranked = ranking.top_types(rollups.type_counts(_clean(spark, data_dir)), 20)
    return reshape.aligned_lists(ranked, "rank", {"type": "name", "cnt": "cnt"})


def trend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned lists of every complaint-day text and its count, ascending by text."""
    trend = rollups.daily_trend(_clean(spark, data_dir))
    return reshape.aligned_lists(trend, "day", {"day": "day", "cnt": "cnt"})


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return reports.summary_stats(rollups.brand_profile(clean), rollups.category_counts(clean),
                                 rollups.type_counts(clean), 5)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-five brands, categories and types plus totals, in one row."""
    return _stats(spark, data_dir)


def format_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-five brand, category and type lists rendered as prompt and report snippets."""
    return reports.format_ranking(_stats(spark, data_dir))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local Markdown analysis report."""
    return reports.summary_report(_stats(spark, data_dir))


def question_prompts(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Per analyst question, the analysis prompt and the chat request body that would be sent."""
    return reports.question_prompts(read_table(spark, data_dir, "questions"), _stats(spark, data_dir), model)


def resolve_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every question from stored responses, else the local report."""
    return reports.resolve_answers(read_table(spark, data_dir, "questions"),
                                   read_table(spark, data_dir, "responses"),
                                   reports.summary_report(_stats(spark, data_dir)))


def question_brand_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known brands each analyst question mentions, ignoring case."""
    names = rollups.brand_profile(_clean(spark, data_dir)).select("name")
    return reports.question_brand_mentions(read_table(spark, data_dir, "questions"), names)
