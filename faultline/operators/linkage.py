"""Hand-entered cases that probably repeat a complaint on file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.dates import parse_day
from faultline.operators.quality import brand_norm

SAME = ("brand", "series", "problem_type")


def match_cases(cases: DataFrame, clean: DataFrame, days: int = 3) -> DataFrame:
    """Pairs of a case without complaint number and a complaint that agree on brand,
    series and problem type, at most ``days`` days apart.

    Days are cut into spans of 2 * days + 1. A complaint lies in one span, and a
    case is looked up in the one or two spans that its days reach into: the join
    stays an equality and each pair is met once. Texts agree when equal but for
    case, width and outer white space; blank and NULL agree with nothing.
    other_case is the lowest case that carries the complaint's number.
    """
    width = 2 * days + 1
    span = lambda day: F.floor(day / width)
    keys = lambda df: [brand_norm(c).alias(f"{df}_{c}") for c in SAME]
    filled = lambda df: " and ".join(f"{df}_{c} <> ''" for c in SAME)
    by_hand = (cases.filter("complaint_no is null and complaint_date is not null")
               .select("id", F.unix_date("complaint_date").alias("case_day"), *keys("case")).filter(filled("case"))
               .withColumn("span", F.explode(F.array_distinct(F.array(span(F.col("case_day") - days), span(F.col("case_day") + days))))))
    filed = (clean.select("complaint_id", F.unix_date(parse_day("complaint_date")).alias("day"), *keys("filed"))
             .filter("complaint_id is not null and day is not null").filter(filled("filed")).withColumn("filed_span", span(F.col("day"))))
    same = F.col("span") == F.col("filed_span")
    for column in SAME:
        same = same & (F.col(f"case_{column}") == F.col(f"filed_{column}"))
    apart = F.abs(F.col("case_day") - F.col("day"))
    pairs = by_hand.join(filed, same & (apart <= days)).select("id", "complaint_id", apart.alias("days_apart"))
    synced = cases.filter("complaint_no is not null").groupBy("complaint_no").agg(F.min("id").alias("other_case"))
    return (pairs.join(synced, F.col("complaint_id") == F.col("complaint_no"), "left")
            .select("id", "complaint_id", F.col("days_apart").cast("int").alias("days_apart"), "other_case"))
