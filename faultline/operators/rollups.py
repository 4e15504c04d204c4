"""The six rollups over cleaned complaints, and summaries of them.

All counts are exact 64-bit integers. Keys compare exactly: case, white
space and Unicode form all matter. Each rollup is one grouped aggregate,
which Spark runs as a partial aggregate per task followed by a shuffle of
partial counts, so a hot brand costs one row per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.ordering import count_then_keys


def count_by(df: DataFrame, key: str, name: str = "name") -> DataFrame:
    """Rows per distinct value of ``key``; NULL forms its own group."""
    return df.groupBy(F.col(key).alias(name)).agg(F.count(F.lit(1)).alias("cnt"))


def brand_profile(clean: DataFrame) -> DataFrame:
    """Per brand: rows, distinct categories and distinct non-NULL types."""
    return (clean.groupBy(F.col("brand").alias("name"))
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.count_distinct("problem_category").alias("problem_category_count"),
                 F.count_distinct("problem_type").alias("problem_type_count")))


def series_profile(clean: DataFrame) -> DataFrame:
    """Per series (NULL series one group): rows, distinct brands and distinct
    non-NULL problem types; shows which series names span several brands."""
    return (clean.groupBy(F.col("series").alias("name"))
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.count_distinct("brand").alias("brand_count"),
                 F.count_distinct("problem_type").alias("problem_type_count")))


def series_counts(clean: DataFrame) -> DataFrame:
    """Rows per series; the same series name under two brands is one row."""
    return count_by(clean, "series")


def category_counts(clean: DataFrame) -> DataFrame:
    return count_by(clean, "problem_category")


def type_counts(clean: DataFrame) -> DataFrame:
    """Rows per problem type across all categories."""
    return count_by(clean, "problem_type")


def brand_category_counts(clean: DataFrame) -> DataFrame:
    """Rows per observed (brand, problem_category) pair; no zero rows."""
    return clean.groupBy("brand", "problem_category").agg(F.count(F.lit(1)).alias("cnt"))


def daily_trend(clean: DataFrame) -> DataFrame:
    """Rows per complaint_date text, never parsed."""
    return count_by(clean, "complaint_date", name="day")


# Stored order of each rollup: largest first, keys breaking ties; the daily
# trend is ascending by its day text.
ROLLUP_ORDER_KEYS = {
    "brand_profile": ("cnt", "name"),
    "series_counts": ("cnt", "name"),
    "category_counts": ("cnt", "name"),
    "type_counts": ("cnt", "name"),
    "brand_category_counts": ("cnt", "brand", "problem_category"),
    "daily_trend": (None, "day"),
}


def rollup_order(name: str):
    count_col, *keys = ROLLUP_ORDER_KEYS[name]
    if count_col is None:
        return [F.col(k).asc_nulls_last() for k in keys]
    return count_then_keys(count_col, *keys)


ROLLUP_BUILDERS = {
    "brand_profile": brand_profile,
    "series_counts": series_counts,
    "category_counts": category_counts,
    "type_counts": type_counts,
    "brand_category_counts": brand_category_counts,
    "daily_trend": daily_trend,
}


def ordered_rollup(name: str, clean: DataFrame) -> DataFrame:
    """Rollup ``name`` over ``clean`` in its stored order."""
    return ROLLUP_BUILDERS[name](clean).orderBy(*rollup_order(name))


def dimension_summary(clean: DataFrame) -> DataFrame:
    """Row count of each of the six rollups, NULL groups included.

    Every rollup's groups are counted from one scan of the cleaned rows:
    the six keys are stacked into (dimension, key) rows, grouped once, and
    counted per dimension.
    """
    keyed = clean.select(F.explode(F.array(
        F.struct(F.lit("brands").alias("dim"), F.col("brand").alias("k1"), F.lit(None).cast("string").alias("k2")),
        F.struct(F.lit("series").alias("dim"), F.col("series").alias("k1"), F.lit(None).cast("string").alias("k2")),
        F.struct(F.lit("categories").alias("dim"), F.col("problem_category").alias("k1"), F.lit(None).cast("string").alias("k2")),
        F.struct(F.lit("types").alias("dim"), F.col("problem_type").alias("k1"), F.lit(None).cast("string").alias("k2")),
        F.struct(F.lit("pairs").alias("dim"), F.col("brand").alias("k1"), F.col("problem_category").alias("k2")),
        F.struct(F.lit("days").alias("dim"), F.col("complaint_date").alias("k1"), F.lit(None).cast("string").alias("k2")),
    )).alias("g")).select("g.*")
    groups = keyed.groupBy("dim", "k1", "k2").agg(F.count(F.lit(1)).alias("n"))
    dims = ["brands", "series", "categories", "types", "pairs", "days"]
    return groups.agg(*[F.count_if(F.col("dim") == d).cast("bigint").alias(d) for d in dims])


def dimension_summary_from_rollups(rollups: dict[str, DataFrame]) -> DataFrame:
    """Row counts of already built (or stored) rollups, in one job."""
    names = [("brands", "brand_profile"), ("series", "series_counts"),
             ("categories", "category_counts"), ("types", "type_counts"),
             ("pairs", "brand_category_counts"), ("days", "daily_trend")]
    tagged = None
    for label, key in names:
        part = rollups[key].select(F.lit(label).alias("dim"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.count_if(F.col("dim") == label).cast("bigint").alias(label) for label, _ in names])


def rollup_totals(profile: DataFrame) -> DataFrame:
    """Sum of cnt (NULL when empty) and number of brands (0 when empty)."""
    return profile.agg(F.sum("cnt").cast("bigint").alias("total_complaints"),
                       F.count(F.lit(1)).alias("total_brands"))
