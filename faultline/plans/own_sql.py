"""An analyst's own SQL over the cleaned complaints and their six rollups."""

from __future__ import annotations

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from faultline.operators.rollups import ROLLUP_BUILDERS
from faultline.plans.analysis import CLEANED_CTE
from faultline.plans.common import data_tag, stored_cleaned
from faultline.schemas import ROLLUP_TABLES
from faultline.session import job_dir
from faultline.sources.files import write_raw_csv
from faultline.sources.versions import new_version, publish

#: Which symptoms does a brand have across several of its series?
SYMPTOMS_ACROSS_SERIES = """
SELECT c.brand, c.problem_type, count(*) AS cnt, count(DISTINCT c.series) AS series_cnt, max(b.cnt) AS brand_cnt
FROM complaints c JOIN brand_analysis b ON b.name = c.brand
WHERE c.problem_type IS NOT NULL
GROUP BY c.brand, c.problem_type HAVING count(DISTINCT c.series) >= 3
"""

#: The same answer from the raw records.
SYMPTOMS_ACROSS_SERIES_SQL = CLEANED_CTE + """
, seen AS (SELECT brand, problem_type, series, count(*) AS n FROM clean WHERE problem_type IS NOT NULL GROUP BY ALL)
SELECT brand, problem_type, CAST(sum(n) AS BIGINT) AS cnt, count(series) AS series_cnt,
       (SELECT count(*) FROM clean c WHERE c.brand = seen.brand) AS brand_cnt
FROM seen GROUP BY brand, problem_type HAVING count(series) >= 3
"""


def answer(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """The rows that ``query`` gives. It can read ``complaints``, the cleaned
    complaints, and the rollups by the names of their dashboard tables.

    ValueError if the text is not one reading query or names an unknown table or column.
    """
    clean, text = stored_cleaned(spark, data_dir), query.strip().removesuffix(";")
    clean.createOrReplaceTempView("complaints")
    for name, table in ROLLUP_TABLES:
        ROLLUP_BUILDERS[name](clean).createOrReplaceTempView(table)
    try:
        # Only a query can stand in brackets. Spark would run anything else at once.
        spark.sql(f"SELECT * FROM (\n{text}\n)")
        return spark.sql(text)
    except ParseException as wrong:
        raise ValueError(f"this is not one reading query: {query.strip()}") from wrong
    except AnalysisException as wrong:
        raise ValueError(str(wrong).split(" SQLSTATE", 1)[0]) from wrong


def save_answer(spark: SparkSession, data_dir: str, query: str, folder: str) -> DataFrame:
    """Answer ``query`` and save the rows as CSV with a header line in ``folder``, in
    place of what an earlier run saved there."""
    rows, path = answer(spark, data_dir, query), new_version(folder)
    write_raw_csv(rows, path)
    publish(spark, folder, path)
    return rows


def symptoms_across_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptoms that a brand has in at least three of its series, asked in SQL and
    saved as CSV."""
    return save_answer(spark, data_dir, SYMPTOMS_ACROSS_SERIES, job_dir(spark, f"answers/{data_tag(data_dir)}"))
