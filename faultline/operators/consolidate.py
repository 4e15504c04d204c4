"""One best record per complaint, from everything that ever landed for it.

Cleaning keeps one landed row as it is and drops complaints whose rows all miss a
required value. Here each column takes its newest value from any row, and a brand,
category or date that no row has is inferred from the other complaints or the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.cleaning import present
from faultline.schemas import RECORD_COLUMNS

#: A value is inferred from another column where at least this share, in percent, of
#: the complaints with the same value there agree.
AGREE = 90
_INFERRED = ("brand", "problem_category", "complaint_date")


def newest_values(records: DataFrame) -> DataFrame:
    """One row per complaint id with the newest value of each column; of values that
    landed at the same time the lowest by code point. Rows without id are left out."""
    newest = lambda c: F.min(F.when(present(c), F.struct(-F.unix_micros("ingested_at"), F.col(c).alias("value"))))["value"].alias(c)
    return (records.filter("complaint_id is not null").groupBy("complaint_id")
            .agg(*(newest(c) for c in RECORD_COLUMNS if c != "complaint_id")))


def usual_values(complaints: DataFrame, given: str, wanted: str, agree: int = AGREE) -> DataFrame:
    """(given, usual): the value of ``wanted`` that at least ``agree`` percent, more
    than half, of the complaints with a value of ``given`` have."""
    pairs = complaints.filter(F.col(given).isNotNull() & F.col(wanted).isNotNull()).groupBy(given, wanted).agg(F.count("*").alias("n"))
    most = pairs.groupBy(F.col(given).alias("given")).agg(F.sum("n").alias("all"), F.max(F.struct("n", F.col(wanted).alias("value"))).alias("most"))
    return most.filter(F.col("most.n") * 100 >= F.col("all") * agree).select("given", F.col("most.value").alias("usual"))


def day_of_id(c: str) -> Column:
    """The day that the first eight characters of an id name, as ``yyyy-MM-dd``."""
    day = F.regexp_replace(F.regexp_extract(c, "^[0-9]{8}", 0), "^(....)(..)(..)$", "$1-$2-$3")
    return F.when(F.try_to_date(day, "yyyy-MM-dd").isNotNull() & ~day.startswith("0000"), day)


def infer_missing(complaints: DataFrame) -> DataFrame:
    """``complaints`` of unique ids with missing brands filled in from their series,
    categories from their type and dates from their id, and the names of the columns
    so filled in ``inferred``. Only complaints that lack a value are joined."""
    def filled(df: DataFrame, given: str, wanted: str) -> DataFrame:
        lacks = F.when(F.col(wanted).isNull(), F.col(given))
        # Most complaints lack nothing and match no row; their ids spread them over all tasks.
        spread = F.when(lacks.isNull(), F.xxhash64("complaint_id")).otherwise(F.lit(0).cast("long"))
        key = lambda value, part: F.struct(value.alias("value"), part.alias("part"))
        return df.join(usual_values(complaints, given, wanted).select(F.col("given").alias(f"_{given}"), F.col("usual").alias(f"_{wanted}")),
                       key(lacks, spread) == key(F.col(f"_{given}"), F.lit(0).cast("long")), "left")

    rows = filled(filled(complaints, "series", "brand"), "problem_type", "problem_category").withColumn("_complaint_date", day_of_id("complaint_id"))
    value = lambda c: F.coalesce(c, f"_{c}").alias(c) if c in _INFERRED else F.col(c)
    names = F.array_compact(F.array(*(F.when(F.col(c).isNull() & F.col(f"_{c}").isNotNull(), c) for c in _INFERRED)))
    return rows.select(*map(value, RECORD_COLUMNS), names.alias("inferred"))
