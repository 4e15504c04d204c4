"""Cleaning of raw complaint records.

A record is kept when brand, problem_category and complaint_date are each
neither NULL nor empty (nothing is trimmed), and then one record survives
per complaint_id: the one that sorts first on the remaining columns, each
ascending with NULLs last. All NULL ids form one group. Filtering happens
before de-duplication, so an invalid twin never displaces a valid record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.scalars import attach_scalars
from faultline.functions.ordering import nulls_last_key
from faultline.schemas import RECORD_COLUMNS, REQUIRED_COLUMNS


def present(c: str) -> Column:
    """Neither NULL nor the empty string."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def required_present(cols: list[str] | None = None) -> Column:
    return reduce(lambda a, b: a & b, [present(c) for c in (cols or REQUIRED_COLUMNS)])


def filter_required(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep rows whose required columns are neither NULL nor empty."""
    return df.filter(required_present(cols))


def first_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that sorts first on ``order`` (NULLs last).

    Implemented as ``min`` over a (sort key, row) struct: a partial
    aggregate collapses each key inside every map task before the shuffle,
    so a key holding a large share of the rows never lands whole in one
    task, unlike a window sort over the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    if set(payload) <= set(order):
        # The sort key already carries every value; shuffle it only once.
        best = df.groupBy(*keys).agg(F.min(nulls_last_key(order)).alias("best"))
        return best.select(*keys, *[F.col("best").getField(f"v{order.index(c)}").alias(c)
                                    for c in payload]).select(*df.columns)
    best = (df.groupBy(*keys)
              .agg(F.min(F.struct(nulls_last_key(order).alias("k"),
                                  F.struct(*payload).alias("row"))).alias("best")))
    return best.select(*keys, *[F.col("best.row").getField(c).alias(c) for c in payload]).select(*df.columns)


def dedup_by_key(df: DataFrame, key: str = "complaint_id") -> DataFrame:
    """One record per ``key``: the first by the other record columns."""
    order = [c for c in RECORD_COLUMNS if c != key and c in df.columns]
    return first_per_key(df, key, order)


def repeat_rows(df: DataFrame, times: str, most: int = 10_000) -> DataFrame:
    """Every row of ``df`` as often as its column ``times`` says, without that
    column. Runs of at most ``most`` copies are dealt over all tasks, so a row
    with very many copies neither builds one huge array nor fills one task."""
    columns = [F.col(c) for c in df.columns if c != times]
    left = F.col(times) - F.col("_run") * most
    return (df.filter(F.col(times) > 0)
            .withColumn("_run", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(times) - 1) / most))))
            .select(*columns, F.least(left, F.lit(most)).cast("int").alias("_length"))
            .repartition(df.sparkSession.sparkContext.defaultParallelism)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_length")))).select(*columns))


def clean_complaints(raw: DataFrame) -> DataFrame:
    """Required-field filter, then one record per complaint id."""
    return dedup_by_key(filter_required(raw.select(*RECORD_COLUMNS)))


def clean_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: raw rows, cleaned rows and rows removed (invalid and
    duplicate together)."""
    raw_cnt = raw.agg(F.count(F.lit(1)).alias("raw_cnt"))
    clean_cnt = clean.agg(F.count(F.lit(1)).alias("clean_cnt"))
    return (attach_scalars(raw_cnt, clean_cnt)
            .select("raw_cnt", "clean_cnt", (F.col("raw_cnt") - F.col("clean_cnt")).alias("removed_cnt")))


def rejected_records(records: DataFrame) -> DataFrame:
    """Every landed row that cleaning removes, with the reason.

    ``missing_brand``, ``missing_category`` or ``missing_date`` names the
    first required field that is absent. A valid row that is not its id's
    survivor is a ``duplicate``; among exact copies of the survivor the one
    that landed first (earliest ``ingested_at``) is the survivor itself.
    Exact copies are counted rather than ranked, so a hot id is handled by
    partial aggregates and never sorted inside one task.
    """
    cols = RECORD_COLUMNS + ["ingested_at"]
    reason = (F.when(~present("brand"), "missing_brand")
              .when(~present("problem_category"), "missing_category")
              .when(~present("complaint_date"), "missing_date"))
    tagged = records.select(*cols).withColumn("reason", reason)
    invalid = tagged.filter(F.col("reason").isNotNull())

    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    copies = valid.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    order = [c for c in RECORD_COLUMNS if c != "complaint_id"] + ["ingested_at"]
    survivor = (copies.groupBy(F.col("complaint_id").alias("_sid"))
                .agg(F.min(nulls_last_key(order)).alias("best")))
    joined = copies.join(survivor, F.col("complaint_id").eqNullSafe(F.col("_sid")), "inner")
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col("best").getField(f"v{i}")) for i, c in enumerate(order)])
    repeat = F.when(same, F.col("copies") - 1).otherwise(F.col("copies"))
    dups = repeat_rows(joined.select(*cols, repeat.alias("n")), "n").withColumn("reason", F.lit("duplicate"))
    return invalid.unionByName(dups)
