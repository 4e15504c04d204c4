"""Rankings, top-k cuts, shares and running totals over rollups.

Rankings order by count descending, then keys ascending with NULLs last.
A top-k is ``orderBy`` next to ``limit``, which Spark plans as a
per-task top-k followed by one small merge. Windows without a partition
run only on such cut or already aggregated frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.scalars import attach_scalars
from faultline.functions.ordering import count_then_keys


def rank_rows(df: DataFrame, order: list[Column], k: int | None = None,
              rank_col: str = "rank") -> DataFrame:
    """Rank rows 1..n by ``order`` and keep the first ``k`` (all if None)."""
    cut = df.orderBy(*order)
    if k is not None:
        cut = cut.limit(k)
    return cut.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_brands(profile: DataFrame, k: int = 20) -> DataFrame:
    return rank_rows(profile, count_then_keys("cnt", "name"), k).select(
        "rank", "name", "cnt", "problem_category_count", "problem_type_count")


def top_named(counts: DataFrame, k: int | None) -> DataFrame:
    """Top ``k`` of a (name, cnt) rollup, NULL names last among ties."""
    return rank_rows(counts, count_then_keys("cnt", "name"), k).select("rank", "name", "cnt")


def top_series(series: DataFrame, k: int = 15) -> DataFrame:
    return top_named(series, k)


def ranked_categories(categories: DataFrame) -> DataFrame:
    return top_named(categories, None)


def top_types(types: DataFrame, k: int = 20) -> DataFrame:
    return top_named(types, k)


def top_cells(pairs: DataFrame, k: int = 200) -> DataFrame:
    """The ``k`` largest brand and category cells overall."""
    return rank_rows(pairs, count_then_keys("cnt", "brand", "problem_category"), k).select(
        "rank", "brand", "problem_category", "cnt")


def category_share(categories: DataFrame) -> DataFrame:
    """Each category's percentage of all rows, rounded half up to two places.

    Rounding is done in exact integer arithmetic on hundredths of a percent
    so that values such as 12.345 round up regardless of binary floating
    point. The total comes from a one-row aggregate joined back, not from a
    window over the whole frame.
    """
    total = categories.agg(F.sum("cnt").alias("_total"))
    hundredths = F.floor((F.col("cnt") * 20000 + F.col("_total")) / (F.col("_total") * 2))
    return (attach_scalars(categories, total)
            .select("name", "cnt", (hundredths / F.lit(100.0)).cast("double").alias("pct")))


def type_pareto(types: DataFrame) -> DataFrame:
    """Rank, running total and cumulative percentage of problem types."""
    order = count_then_keys("cnt", "name")
    ranked = types.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = types.agg(F.sum("cnt").alias("_total"))
    return (attach_scalars(ranked.withColumn("cum_cnt", F.sum("cnt").over(running).cast("bigint")), total)
            .select("rank", "name", "cnt", "cum_cnt",
                    (F.lit(100.0) * F.col("cum_cnt") / F.col("_total")).alias("cum_pct")))


def top_within(df: DataFrame, group: str, item: str, k: int,
               count_col: str = "cnt") -> DataFrame:
    """Top ``k`` items per group by count, ties to the lower item.

    The window runs over (group, item) counts, so its input per group is
    bounded by the number of distinct items, not by the raw rows.
    """
    w = Window.partitionBy(group).orderBy(F.col(count_col).desc(), F.col(item).asc_nulls_last())
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select(group, "rank", item, count_col))
