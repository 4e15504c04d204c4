"""Symptoms that one model year of a series shows far more often than its others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE = ["brand", "series"]
SYMPTOM = ["problem_category", "problem_type"]


def model_year_defects(complaints: DataFrame, least: int = 3, factor: int = 2) -> DataFrame:
    """Model years in which at least ``least`` complaints name a symptom, and its
    share is at least ``factor`` times that in the other years of the line.

    ``complaints`` are standardised; rows without line, year or symptom are left
    out. They are counted once. A year's siblings are its line's totals less its
    own, found by sums over these counts, which one shuffle by line brings
    together.
    """
    known = complaints.dropna(subset=[*LINE, "model_year", *SYMPTOM])
    counts = (known.groupBy(*LINE, "model_year", *SYMPTOM)
              .agg(F.count("*").alias("cnt"), F.min("complaint_day").alias("first_day"), F.max("complaint_day").alias("last_day"))
              .repartition(*LINE))
    total = lambda *more: F.sum("cnt").over(Window.partitionBy(*LINE, *more))
    compared = (counts.withColumn("year_rows", total("model_year"))
                .withColumn("other_cnt", total(*SYMPTOM) - F.col("cnt"))
                .withColumn("other_rows", total() - F.col("year_rows")))
    ratio = F.when(F.col("other_cnt") > 0, (F.col("cnt") / F.col("year_rows")) / (F.col("other_cnt") / F.col("other_rows")))
    return (compared.filter((F.col("cnt") >= least) & (F.col("other_rows") > 0)
                            & (F.col("cnt") * F.col("other_rows") >= factor * F.col("other_cnt") * F.col("year_rows")))
            .select(*LINE, "model_year", *SYMPTOM, "cnt", "year_rows", "other_cnt", "other_rows", ratio.alias("ratio"), "first_day", "last_day"))
