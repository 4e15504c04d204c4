"""Approximate summaries that stay cheap on very large inputs, and
reproducible sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.scalars import attach_scalars
from faultline.schemas import RECORD_COLUMNS


def approx_brand_distinct(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per brand: exact rows and HyperLogLog++ estimates of distinct series
    and problem types (relative standard deviation ``rsd``)."""
    return (clean.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.approx_count_distinct("series", rsd).alias("est_series"),
                 F.approx_count_distinct("problem_type", rsd).alias("est_types")))


def approx_heavy_series(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Series holding at least ``share`` of the rows with a series.

    Counts come from one partially aggregated pass (each task emits one row
    per series it saw), so the estimates are exact and the one-percent cut is
    applied against the exact total.
    """
    counts = (clean.filter(F.col("series").isNotNull())
              .groupBy("series").agg(F.count(F.lit(1)).alias("est_cnt")))
    total = counts.agg(F.sum("est_cnt").alias("_n"))
    return (attach_scalars(counts, total).filter(F.col("est_cnt") >= F.lit(share) * F.col("_n"))
            .select("series", "est_cnt"))


def approx_description_length_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: rows with a description and approximate p50/p90/p99 of
    its length in code points (Greenwald-Khanna, error about 1/accuracy)."""
    lengths = clean.filter(F.col("description").isNotNull()).select(
        "problem_category", F.char_length("description").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("problem_category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("problem_category", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def stratified_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row independently with probability ``fraction``.

    The draw is a seeded 64-bit hash of the whole record, so it does not
    depend on partitioning or task retries: the same seed and input always
    give the same rows, and every brand is sampled at the same rate.
    """
    h = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c), F.lit("\u0000")) for c in RECORD_COLUMNS],
                   *[F.col(c).isNull() for c in RECORD_COLUMNS])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return clean.filter(u < F.lit(fraction)).select(*RECORD_COLUMNS)
