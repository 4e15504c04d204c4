"""SQL access to DataFrames: register a frame as a temporary view and run
SQL over it, so analysts can state a rollup in SQL against the cleaned
table named ``complaints``. Catalyst plans the SQL exactly as it plans the
DataFrame form."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over(df: DataFrame, sql: str, view: str = "complaints") -> DataFrame:
    """Run ``sql`` with ``df`` visible as the temporary view ``view``."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


# The brand rollup stated in SQL over the cleaned table.
BRAND_PROFILE_VIEW_SQL = """
SELECT brand AS name, count(*) AS cnt,
       count(DISTINCT problem_category) AS problem_category_count,
       count(DISTINCT problem_type) AS problem_type_count
FROM complaints GROUP BY brand
"""
