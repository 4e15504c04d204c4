"""At what mileage faults appear, as owners state it in their descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.text import nfkc
from faultline.operators.defects import SYMPTOM

#: Driven so many kilometres; 万 stands for ten thousand.
_DRIVEN = r"行驶([0-9]+(?:\.[0-9]+)?)(万?)公里"


def kilometres(c: str) -> Column:
    """The first mileage that a text states, NULL if there is none."""
    text = nfkc(c)
    number = F.nullif(F.regexp_extract(text, _DRIVEN, 1), F.lit(""))
    return F.concat(number, F.when(F.regexp_extract(text, _DRIVEN, 2) != "", "e4").otherwise("")).cast("double")


def failure_mileage(complaints: DataFrame) -> DataFrame:
    """Per brand and symptom: complaints, how many state a mileage, and the least,
    median and largest one; without any stated mileage there is no row.

    ``complaints`` are standardised; rows without brand or symptom are left out.
    Equal mileages are counted first, so the exact median is found among distinct
    values and a very common symptom is spread over many tasks until then.
    """
    keys = ["brand", *SYMPTOM]
    counts = complaints.dropna(subset=keys).select(*keys, kilometres("description").alias("km")).groupBy(*keys, "km").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    stated = F.when(F.col("km").isNotNull(), F.col("n")).otherwise(0)
    ranked = (counts.withColumn("stated", F.sum(stated).over(group))
              .withColumn("upto", F.sum(stated).over(group.orderBy(F.asc_nulls_first("km")))))
    # The value at a place, from 0, is the least one that more values do not exceed.
    at = lambda place: F.min(F.when(F.col("upto") > place, F.col("km")))
    return (ranked.filter("stated > 0").groupBy(*keys)
            .agg(F.sum("n").alias("complaints"), F.max("stated").alias("with_mileage"), F.min("km").alias("min_km"),
                 ((at(F.floor((F.col("stated") - 1) / 2)) + at(F.floor(F.col("stated") / 2))) / 2).alias("median_km"), F.max("km").alias("max_km")))
