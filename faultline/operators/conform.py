"""One spelling for each value, real days and model years.

Values that differ only by case, width or outer white space are one value. It is
written as most complaints write it. All columns are counted in one pass over the
complaints; what is joined back is one row per distinct spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.text import strip_white_space
from faultline.operators.quality import brand_norm

#: Columns that get one spelling per value.
CONFORMED = ("brand", "series", "problem_category", "problem_type")

_DAY = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def spellings(clean: DataFrame, columns: tuple[str, ...] = CONFORMED) -> DataFrame:
    """(field, raw, spelling) for every value found in ``columns``.

    The spelling is the one, without outer white space, that most rows use among
    values of equal normal form; the lowest by code point where several do. Values
    whose normal form is empty are left out.
    """
    found = (clean.select(F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("raw")) for c in columns))).alias("v"))
             .select("v.*").filter("raw is not null").groupBy("field", "raw").agg(F.count("*").alias("n"))
             .withColumn("norm", brand_norm("raw")).filter("norm <> ''").withColumn("spelling", strip_white_space("raw")))
    best = (found.groupBy("field", "norm", "spelling").agg(F.sum("n").alias("n")).groupBy("field", "norm")
            .agg(F.min(F.struct(-F.col("n"), F.col("spelling").alias("spelling")))["spelling"].alias("spelling")))
    return found.select("field", "norm", "raw").join(best, ["field", "norm"]).select("field", "raw", "spelling")


def complaint_day(c: str) -> Column:
    """The day that a text of year, month and day names, joined by two hyphens or
    two slashes; a time of day after it is dropped, anything else gives NULL."""
    part = lambda i: F.regexp_extract(c, _DAY, i)
    return F.when(F.col(c).rlike(_DAY) & ~F.col(c).startswith("0000"),
                  F.try_to_date(F.concat_ws("-", part(1), part(3), part(4)), "yyyy-M-d"))


def model_year(c: str) -> Column:
    """The four digits right before the first ``款`` that has them, as in ``2023款``."""
    return F.nullif(F.regexp_extract(c, "([0-9]{4})款", 1), F.lit("")).cast("int")


def standardise(clean: DataFrame) -> DataFrame:
    """Cleaned complaints with one spelling per value, their model year and the day
    as a date. Blank values become NULL."""
    names, out = spellings(clean), clean
    for column in CONFORMED:
        of = names.filter(F.col("field") == column).select(F.col("raw").alias(f"_{column}"), F.col("spelling").alias(f"_{column}_as"))
        out = out.join(of, F.col(column) == F.col(f"_{column}"), "left")
    as_named = lambda column: F.col(f"_{column}_as").alias(column)
    return out.select("complaint_id", as_named("brand"), as_named("series"), "model", model_year("model").alias("model_year"), "description",
                      as_named("problem_category"), as_named("problem_type"), complaint_day("complaint_date").alias("complaint_day"))
