"""Data-quality audits of the landed complaint records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.scalars import attach_scalars
from faultline.functions.dates import date_format_class, day_start, whole_days_between
from faultline.functions.text import is_blank, is_padded, nfkc, strip_white_space
from faultline.operators.cleaning import required_present
from faultline.schemas import RECORD_COLUMNS


def data_quality_profile(records: DataFrame) -> DataFrame:
    """Per record column: rows, NULL, empty, blank and padded values, longest
    value in code points and distinct non-NULL values.

    The eight columns are stacked into (column_name, value) rows and counted
    per distinct value first (a partial aggregate), so the white-space
    checks run once per distinct value, weighted by its count, and the
    distinct count is a plain count of the grouped values.
    """
    stacked = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in RECORD_COLUMNS
    ])).alias("s")).select("s.*")
    values = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v, n, zero = F.col("value"), F.col("n"), F.lit(0)

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(zero)).cast("bigint")

    counted = (values.groupBy("column_name")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 weighted(v.isNull()).alias("null_cnt"),
                 weighted(v == "").alias("empty_cnt"),
                 weighted(is_blank(v)).alias("blank_cnt"),
                 weighted(is_padded(v)).alias("padded_cnt"),
                 F.max(F.char_length(v)).cast("bigint").alias("max_chars"),
                 F.count(v).alias("distinct_cnt")))
    # An empty table still has its columns.
    every = records.sparkSession.createDataFrame([(c,) for c in RECORD_COLUMNS], "column_name string")
    zeros = [c for c in counted.columns if c not in ("column_name", "max_chars")]
    return every.join(counted, "column_name", "left").select(
        "column_name", *[F.coalesce(c, zero).cast("bigint").alias(c) if c in zeros else F.col(c) for c in counted.columns[1:]])


def date_format_audit(records: DataFrame) -> DataFrame:
    """Rows per complaint_date format class."""
    return (records.groupBy(date_format_class("complaint_date").alias("format"))
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Complaint ids whose landed rows disagree.

    Versions are distinct record tuples (NULL equal to NULL). Rows are first
    reduced to (version, copies), so a hot id shrinks inside every task
    before its group is formed. A column changed when its values differ
    within the id, NULL against a value included.
    """
    versions = (records.filter(F.col("complaint_id").isNotNull())
                .groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("_valid", required_present()))
    others = [c for c in RECORD_COLUMNS if c != "complaint_id"]
    aggs = [F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("versions"),
            F.count_if("_valid").cast("bigint").alias("valid_versions")]
    # A column changed when its non-NULL values differ (min differs from
    # max) or when NULL and a value both occur; no distinct count is needed.
    for c in others:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"),
                 F.count(c).alias(f"_v_{c}"), F.count_if(F.col(c).isNull()).alias(f"_n_{c}")]
    grouped = versions.groupBy("complaint_id").agg(*aggs).filter(F.col("versions") >= 2)
    changed = F.array_compact(F.array(*[
        F.when((F.col(f"_lo_{c}") != F.col(f"_hi_{c}")) | ((F.col(f"_v_{c}") > 0) & (F.col(f"_n_{c}") > 0)), F.lit(c))
        for c in others]))
    return grouped.select("complaint_id", "raw_rows", "versions", "valid_versions", changed.alias("changed"))


def brand_norm(c) -> F.Column:
    """NFKC, surrounding Unicode white space removed, lower-cased."""
    return F.lower(strip_white_space(nfkc(c)))


def brand_name_variants(clean: DataFrame) -> DataFrame:
    """Normal forms of brand that have two or more raw spellings.

    Rows are counted per raw spelling first, so the Unicode normalisation
    runs once per distinct spelling rather than once per complaint.
    """
    spellings = clean.groupBy("brand").agg(F.count(F.lit(1)).alias("cnt"))
    return (spellings.withColumn("norm", brand_norm(F.col("brand")))
            .groupBy("norm")
            .agg(F.sort_array(F.collect_list("brand")).alias("spellings"), F.sum("cnt").cast("bigint").alias("cnt"))
            .filter(F.size("spellings") >= 2))


def values_spread(clean: DataFrame, key: str, spread: str, label: str) -> DataFrame:
    """Values of ``key`` occurring with at least two distinct ``spread`` values."""
    return (clean.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.count_distinct(spread).alias(label), F.count(F.lit(1)).alias("cnt"))
            .filter(F.col(label) >= 2))


def series_brand_collisions(clean: DataFrame) -> DataFrame:
    return values_spread(clean, "series", "brand", "brands")


def type_category_spread(clean: DataFrame) -> DataFrame:
    return values_spread(clean, "problem_type", "problem_category", "categories")


def late_arrival_report(records: DataFrame) -> DataFrame:
    """Rows per landing-lag bucket and their share of all rows."""
    lag = whole_days_between(day_start("complaint_date"), F.col("ingested_at"))
    bucket = (F.when(day_start("complaint_date").isNull(), "unparsed")
              .when(lag < 0, "early").when(lag <= 1, "0-1").when(lag <= 13, "2-13")
              .when(lag <= 29, "14-29").otherwise("30+"))
    counts = records.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    total = records.agg(F.count(F.lit(1)).alias("_total"))
    return (attach_scalars(counts, total)
            .select("bucket", "rows", (F.col("rows") / F.col("_total")).alias("share")))


def hourly_volume(records: DataFrame) -> DataFrame:
    """Landed rows, valid rows and distinct ids per hour of landing."""
    return (records.groupBy(F.date_trunc("hour", "ingested_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(required_present()).cast("bigint").alias("valid_rows"),
                 F.count_distinct("complaint_id").alias("distinct_ids")))
