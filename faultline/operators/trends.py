"""Time-based views of cleaned complaints with a parseable day.

Self-joins on (key, previous period) replace lag windows where the key may
be hot, so no brand's history has to sit in one task. Calendars are
generated from one-row min/max aggregates and stay bounded by the number
of days in range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.scalars import attach_scalars
from faultline.functions.dates import parse_day


def with_day(clean: DataFrame) -> DataFrame:
    """Cleaned rows whose complaint_date names a real day, with ``day``."""
    return clean.withColumn("day", parse_day("complaint_date")).filter(F.col("day").isNotNull())


def brand_weekly_surge_alerts(clean: DataFrame, factor: float = 2.0, minimum: int = 20) -> DataFrame:
    """Brand weeks whose count is at least ``minimum`` and at least
    ``factor`` times the week before (0 when absent)."""
    weekly = (with_day(clean)
              .groupBy("brand", F.to_date(F.date_trunc("week", "day")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    prev = weekly.select("brand", F.date_add("week_start", 7).alias("week_start"), F.col("cnt").alias("prev_cnt"))
    return (weekly.join(prev, ["brand", "week_start"], "left")
            .select("brand", "week_start", "cnt", F.coalesce("prev_cnt", F.lit(0)).cast("bigint").alias("prev_cnt"))
            .filter((F.col("cnt") >= minimum) & (F.col("cnt") >= F.lit(factor) * F.col("prev_cnt"))))


def _month(c) -> F.Column:
    return F.date_format(c, "yyyy-MM")


def monthly_brand_report(clean: DataFrame) -> DataFrame:
    """Per brand and month: rows, change from the month before and the
    leading category (ties to the lowest name)."""
    cells = (with_day(clean).groupBy("brand", _month("day").alias("month"), "problem_category")
             .agg(F.count(F.lit(1)).alias("n")))
    monthly = (cells.groupBy("brand", "month")
               .agg(F.sum("n").cast("bigint").alias("cnt"),
                    F.min(F.struct((-F.col("n")).alias("neg"), F.col("problem_category").alias("c"))).alias("top")))
    prev = monthly.select("brand", _month(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1)).alias("month"),
                          F.col("cnt").alias("prev_cnt"))
    return (monthly.join(prev, ["brand", "month"], "left")
            .select("brand", "month", "cnt", (F.col("cnt") - F.coalesce("prev_cnt", F.lit(0))).cast("bigint").alias("change"),
                    F.col("top.c").alias("top_category")))


def daily_counts_filled(days: DataFrame) -> DataFrame:
    """Rows per day from the first to the last day, 0 where missing."""
    counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("cnt"))
    calendar = (counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
                .filter(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    return (calendar.join(counts, "day", "left")
            .select("day", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")))


def daily_trend_filled(clean: DataFrame) -> DataFrame:
    """Continuous daily counts and a seven-day trailing average (fewer days
    at the start of the range)."""
    filled = daily_counts_filled(with_day(clean))
    trailing = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("avg7", F.avg("cnt").over(trailing).cast("double"))


def anomalous_category_days(clean: DataFrame, min_count: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Category days far above the category's own previous 28 days.

    Each category gets a zero-filled calendar from its first to its last
    day; mean and population standard deviation over the 28 earlier days
    come from a frame over that calendar, whose size per category is the
    number of days, not the number of complaints.
    """
    counts = with_day(clean).groupBy("problem_category", "day").agg(F.count(F.lit(1)).alias("cnt"))
    calendar = (counts.groupBy("problem_category").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
                .select("problem_category", "lo", F.explode(F.sequence("lo", "hi")).alias("day")))
    filled = (calendar.join(counts, ["problem_category", "day"], "left")
              .withColumn("cnt", F.coalesce("cnt", F.lit(0)).cast("bigint")))
    prior = Window.partitionBy("problem_category").orderBy("day").rowsBetween(-28, -1)
    scored = (filled.withColumn("mean28", F.avg("cnt").over(prior))
              .withColumn("std28", F.stddev_pop("cnt").over(prior))
              .filter(F.datediff("day", "lo") >= 28))
    return (scored.filter((F.col("cnt") >= min_count)
                          & (F.col("cnt") > F.col("mean28") + F.lit(sigmas) * F.col("std28")))
            .select("problem_category", "day", "cnt", "mean28", "std28"))


def brand_rank_changes(clean: DataFrame, k: int = 20) -> DataFrame:
    """Monthly top-k brands with their rank in the previous month."""
    counts = with_day(clean).groupBy(_month("day").alias("month"), "brand").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("month").orderBy(F.col("cnt").desc(), F.col("brand").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    prev = ranked.select(_month(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1)).alias("month"),
                         "brand", F.col("rank").alias("prev_rank"))
    return (ranked.filter(F.col("rank") <= k).join(prev, ["month", "brand"], "left")
            .select("month", "rank", "brand", "cnt", "prev_rank"))


def month_range(first: str, last: str) -> list[str]:
    """Months ``yyyy-MM`` from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def category_month_pivot(clean: DataFrame, months: list[str]) -> DataFrame:
    """One row per category, one count column ``m_yyyy_mm`` per month.

    Each month column is a conditional count in a single aggregate, so the
    pivot needs no extra pass to discover its values.
    """
    dated = with_day(clean).withColumn("month", _month("day"))
    return (dated.groupBy("problem_category")
            .agg(*[F.count_if(F.col("month") == m).cast("bigint").alias("m_" + m.replace("-", "_")) for m in months]))


FORECAST_SCHEMA = "brand string, day date, forecast double"


def complaint_volume_forecast(clean: DataFrame, last_day: DataFrame, brands: int = 5,
                              horizon_days: int = 28) -> DataFrame:
    """Daily forecast for the leading brands over the next ``horizon_days``.

    Per brand, a least-squares fit of a linear trend plus day-of-week
    effects over its whole zero-filled daily series; forecasts are clipped at
    zero. ``last_day`` holds one date ``hi``, the day up to which complaints
    have landed: later complaint days are typing errors and are left out. A
    brand's series has one row per day whatever the raw volume.
    """
    dated = attach_scalars(with_day(clean), last_day).filter(F.col("day") <= F.col("hi")).drop("hi")
    leaders = (dated.groupBy("brand").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("brand").asc()).limit(brands).select("brand"))
    daily = dated.join(F.broadcast(leaders), "brand").groupBy("brand", "day").agg(F.count(F.lit(1)).alias("cnt"))
    begins = daily.groupBy("brand").agg(F.min("day").alias("lo"))
    grid = (attach_scalars(begins, last_day)
            .select("brand", F.explode(F.sequence("lo", "hi")).alias("day")))
    series = (grid.join(daily, ["brand", "day"], "left")
              .select("brand", "day", F.coalesce("cnt", F.lit(0)).cast("double").alias("cnt")))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        t = np.arange(len(pdf), dtype=float)
        dow = pd.to_datetime(pdf["day"]).dt.dayofweek.to_numpy()
        design = np.column_stack([np.ones_like(t), t] + [(dow == d).astype(float) for d in range(1, 7)])
        coef, *_ = np.linalg.lstsq(design, pdf["cnt"].to_numpy(), rcond=None)
        last = pd.to_datetime(pdf["day"].iloc[-1])
        days = pd.date_range(last + pd.Timedelta(days=1), periods=horizon_days, freq="D")
        tf = np.arange(len(pdf), len(pdf) + horizon_days, dtype=float)
        fdow = days.dayofweek.to_numpy()
        fdesign = np.column_stack([np.ones_like(tf), tf] + [(fdow == d).astype(float) for d in range(1, 7)])
        return pd.DataFrame({"brand": pdf["brand"].iloc[0], "day": days.date,
                             "forecast": np.clip(fdesign @ coef, 0, None)})

    return series.groupBy("brand").applyInPandas(fit, FORECAST_SCHEMA)
