"""Complaint figures for just what an analyst's question names.

Complaints are counted once per combination of brand, series, category and type.
Questions that name the same things share one answer, and each set of named things
meets only the combinations that hold one of them, never the complaints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.conform import CONFORMED
from faultline.operators.quality import brand_norm

#: The list of named values for each column of the complaints.
NAMED = dict(zip(CONFORMED, ("brands", "series", "categories", "types")))
#: The list of most frequent values for each column that has one.
TOP = {"brand": "top_brands", "problem_category": "top_problems", "problem_type": "top_types"}
_NONE = "cast(array() as array<string>)"


def named_values(questions: DataFrame, cells: DataFrame) -> DataFrame:
    """(question_id, field, value) for every value that a question names.

    Values count from two characters on and apart from case, width and outer white
    space. One that is part of a longer named value of its column does not count.
    Each place of a query is looked up by the two characters there, so no question
    is compared with every value.
    """
    values = (cells.select(F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in CONFORMED))).alias("v"))
              .select("v.*").distinct().withColumn("norm", brand_norm("value")).filter(F.char_length("norm") >= 2)
              .withColumn("head", F.substring("norm", 1, 2)))
    asked = questions.select("question_id", brand_norm("query").alias("query"))
    pairs = F.array_distinct(F.regexp_extract_all("query", F.lit("(?s)(?=(..))."), F.lit(1)))
    hits = (asked.withColumn("head", F.explode(pairs)).join(values, "head").filter(F.contains("query", "norm"))
            .groupBy("question_id", "field").agg(F.collect_set(F.struct("value", "norm")).alias("found")))
    longer = lambda v: F.exists("found", lambda w: (w["norm"] != v["norm"]) & F.contains(w["norm"], v["norm"]))
    return hits.select("question_id", "field", F.array_sort(F.transform(F.filter("found", lambda v: ~longer(v)), lambda v: v["value"])).alias("values"))


def _holds(column: str) -> Column:
    return F.coalesce(F.array_contains(NAMED[column], F.col(f"cell.{column}")), F.lit(False))


def question_figures(questions: DataFrame, complaints: DataFrame, k: int = 5) -> DataFrame:
    """For each question what it names, how many complaints fit it and their ``k`` most
    frequent brands, categories and types.

    ``complaints`` are standardised. They fit if they hold a named brand, a named
    series, and a named category or type; a condition for which nothing is named is
    dropped, so a question that names nothing, or is NULL, gets all complaints.
    """
    cells = complaints.groupBy(*CONFORMED).agg(F.count("*").alias("n"))
    found = (named_values(questions, cells).groupBy("question_id")
             .agg(*(F.first(F.when(F.col("field") == c, F.col("values")), ignorenulls=True).alias(name) for c, name in NAMED.items())))
    lists = list(NAMED.values())
    asked = questions.select("question_id").join(found, "question_id", "left").select(
        "question_id", *(F.coalesce(name, F.expr(_NONE)).alias(name) for name in lists))
    wanted = asked.select(*lists).distinct()
    # A set of named things is looked up by its brands, or else its series, or else its categories and types.
    keys = lambda column: F.transform(NAMED[column], lambda v: F.struct(F.lit(column).alias("field"), v.alias("value")))
    by = (F.when(F.size("brands") > 0, keys("brand")).when(F.size("series") > 0, keys("series"))
          .otherwise(F.concat(keys("problem_category"), keys("problem_type"))))
    cell = F.struct(*CONFORMED, "n").alias("cell")
    held = cells.select(cell, F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in CONFORMED))).alias("key"))
    unless_named = lambda fits, *names: fits | reduce(lambda a, b: a & b, [F.size(name) == 0 for name in names])
    fits = (unless_named(_holds("series"), "series") & unless_named(_holds("problem_category") | _holds("problem_type"), "categories", "types")
            # A combination found by category and by type counts once.
            & ((F.col("key.field") != "problem_type") | ~_holds("problem_category")))
    some = wanted.withColumn("key", F.explode(by)).join(held, "key").filter(fits).select(*lists, "cell")
    every = cells.select(*(F.expr(_NONE).alias(name) for name in lists), cell)
    counted = (some.unionByName(every)
               .select(*lists, "cell.n", F.explode(F.array(
                   F.struct(F.lit("all").alias("field"), F.lit(None).cast("string").alias("name")),
                   *(F.struct(F.lit(c).alias("field"), F.col(f"cell.{c}").alias("name")) for c in TOP))).alias("of"))
               .groupBy(*lists, "of").agg(F.sum("n").alias("cnt")))
    order = Window.partitionBy(*lists, "of.field").orderBy(F.desc("cnt"), F.asc_nulls_last("of.name"))
    entry = F.struct("rank", F.struct(F.col("of.name").alias("name"), "cnt").alias("entry"))
    top = lambda c: F.transform(F.array_sort(F.collect_list(F.when(F.col("of.field") == c, entry))), lambda e: e["entry"]).alias(TOP[c])
    figures = (counted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).groupBy(*lists)
               .agg(F.sum(F.when(F.col("of.field") == "all", F.col("cnt"))).alias("total_complaints"), *map(top, TOP)))
    nothing = F.array().cast("array<struct<name:string,cnt:bigint>>")
    return asked.join(figures, lists, "left").select(
        "question_id", *lists, F.coalesce("total_complaints", F.lit(0)).cast("bigint").alias("total_complaints"),
        *(F.coalesce(name, nothing).alias(name) for name in TOP.values()))
