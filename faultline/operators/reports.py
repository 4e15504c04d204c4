"""Report texts, model prompts and answers built from the rollups.

The statistics row (three top-five lists and two totals) is one row, so it
is attached to each question by a broadcast join. Texts are assembled with
Spark string functions; JSON is written and read with Spark's JSON and
variant functions, never by hand.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.scalars import attach_scalars
from faultline.operators import ranking

# Chinese unit written after each count in ranked lists ("items").
COUNT_UNIT = "条"
# Separator between items in report sentences (the enumeration comma).
REPORT_SEPARATOR = "、"

STAT_LIST_TYPE = "array<struct<name:string,cnt:bigint>>"

# The system message of every analysis request.
SYSTEM_MESSAGE = "回答只用给出的数字；数字不够时，说明还缺什么。"

# The local report, piece by piece: {total} and {brands} are the two totals,
# {name} and {cnt} the leading brand, {list} the leading categories. Its reader
# has the numbers but not their limits, so the closing section names those.
REPORT_OVERVIEW = "# 投诉简报\n\n## 规模\n\n| 有效记录 | 出现的品牌 |\n| --- | --- |\n| {total} | {brands} |\n\n"
REPORT_BRANDS = "## 记录最多的品牌\n\n"
REPORT_BRAND = "{name}：{cnt} 条\n"
REPORT_PROBLEMS = "\n## 记录最多的类别\n\n"
REPORT_PROBLEM = "{list}\n"
REPORT_NOTES = """
## 读数须知

- 条数随在用车辆的多少而变，比较品牌前先除以保有量。
- 编号相同的记录只算一次；换了编号的转贴仍会重复计入。
- 缺品牌、类别或日期的记录不在其中，条数因此偏低。
"""

# What a question's prompt says: the data first, the question last.
PROMPT = ("清洗后的车辆投诉记录共 {total} 条，分属 {brands} 个品牌。\n品牌（条数）：{top_brands}\n类别（条数）：{top_problems}\n"
          "细分类型（条数）：{top_types}\n\n分析员的问题：\n{query}")

# Follows the local report when the model call failed.
FALLBACK_NOTICE = "> 模型没有返回答复，因此给出这份简报。"


def filled(template: str, **values: Column) -> Column:
    """``template`` with each {name} replaced by the text of a column."""
    parts = re.split(r"\{(\w+)\}", template)
    return F.concat(*[values[part] if i % 2 else F.lit(part) for i, part in enumerate(parts)])


def _ranked_pairs(k: int) -> Column:
    """Aggregate expression: the first ``k`` rows as ordered (name, cnt)."""
    entries = F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"), "name", "cnt")))
    return F.slice(F.transform(entries, lambda e: F.struct(e["name"].alias("name"), e["cnt"].alias("cnt"))), 1, k)


def summary_stats(profile: DataFrame, categories: DataFrame, types: DataFrame, k: int = 5) -> DataFrame:
    """One row: top-k brands, categories and types as (name, cnt) lists,
    total complaints (NULL when there are none) and number of brands."""
    brands = ranking.top_brands(profile, k).agg(_ranked_pairs(k).alias("top_brands"))
    problems = ranking.top_named(categories, k).agg(_ranked_pairs(k).alias("top_problems"))
    kinds = ranking.top_named(types, k).agg(_ranked_pairs(k).alias("top_types"))
    totals = profile.agg(F.sum("cnt").cast("bigint").alias("total_complaints"),
                         F.count(F.lit(1)).alias("total_brands"))
    return (attach_scalars(attach_scalars(attach_scalars(brands, problems), kinds), totals)
            .select(F.col("top_brands").cast(STAT_LIST_TYPE), F.col("top_problems").cast(STAT_LIST_TYPE),
                    F.col("top_types").cast(STAT_LIST_TYPE), "total_complaints", "total_brands"))


def _item_texts(items: Column) -> Column:
    return F.transform(items, lambda e: F.concat(F.coalesce(e["name"], F.lit("null")), F.lit("("),
                                                 e["cnt"].cast("string"), F.lit(COUNT_UNIT + ")")))


def prompt_text(items: Column) -> Column:
    """Every item as ``name(cnt条)`` followed by one space, the last included."""
    return F.array_join(F.transform(_item_texts(items), lambda t: F.concat(t, F.lit(" "))), "")


def report_text(items: Column) -> Column:
    """The first three items as ``name(cnt条)`` joined by the enumeration comma."""
    return F.array_join(F.slice(_item_texts(items), 1, 3), REPORT_SEPARATOR)


def format_ranking(stats: DataFrame) -> DataFrame:
    """The three lists rendered as prompt and report snippets, one row each."""
    lists = [("brands", "top_brands"), ("problems", "top_problems"), ("types", "top_types")]
    rows = F.array(*[F.struct(F.lit(label).alias("list"), F.col(col).alias("items")) for label, col in lists])
    return (stats.select(F.explode(rows).alias("l"))
            .select(F.col("l.list").alias("list"),
                    prompt_text(F.col("l.items")).alias("prompt_text"),
                    report_text(F.col("l.items")).alias("report_text")))


def _total_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def summary_report(stats: DataFrame) -> DataFrame:
    """The local Markdown report: totals, leading brand, leading categories, and
    what the numbers do not show.

    The brand and problem sentences are left out when their lists are empty.
    """
    top = F.try_element_at(F.col("top_brands"), F.lit(1))
    brand = F.when(F.size("top_brands") > 0,
                   filled(REPORT_BRAND, name=F.coalesce(top["name"], F.lit("null")), cnt=top["cnt"].cast("string")))
    problems = F.when(F.size("top_problems") > 0, filled(REPORT_PROBLEM, list=report_text(F.col("top_problems"))))
    report = F.concat(
        filled(REPORT_OVERVIEW, total=_total_text("total_complaints"), brands=_total_text("total_brands")),
        F.lit(REPORT_BRANDS), F.coalesce(brand, F.lit("")), F.lit(REPORT_PROBLEMS), F.coalesce(problems, F.lit("")),
        F.lit(REPORT_NOTES))
    return stats.select(report.alias("report"))


def question_prompts(questions: DataFrame, stats: DataFrame, model: str) -> DataFrame:
    """Per question: the analysis prompt and the chat request body.

    The prompt holds the question verbatim (NULL as empty), both totals and
    the three ranked lists; the request body is built with ``to_json`` so
    quotes, backslashes, line breaks and emoji round-trip exactly.
    """
    snippets = stats.select(
        prompt_text(F.col("top_brands")).alias("_brands"),
        prompt_text(F.col("top_problems")).alias("_problems"),
        prompt_text(F.col("top_types")).alias("_types"),
        _total_text("total_complaints").alias("_total"),
        _total_text("total_brands").alias("_nbrands"))
    prompt = filled(PROMPT, total=F.col("_total"), brands=F.col("_nbrands"), top_brands=F.col("_brands"),
                    top_problems=F.col("_problems"), top_types=F.col("_types"), query=F.coalesce(F.col("query"), F.lit("")))
    with_prompt = (attach_scalars(questions, snippets)
                   .select("question_id", prompt.alias("prompt")))
    body = F.struct(
        F.lit(model).alias("model"),
        F.array(F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_MESSAGE).alias("content")),
                F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content"))).alias("messages"))
    return with_prompt.select("question_id", "prompt", F.to_json(body).alias("request_json"))


def reply_content(body: Column) -> Column:
    """The reply text at ``choices[0].message.content`` when the body is JSON
    and that value is a string (escapes decoded); otherwise the raw body."""
    # The parser ignores what follows the first value. A body is JSON as a whole if it
    # still parses inside an array and inside an object.
    whole = (F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull())
    parsed = F.when(whole, F.try_parse_json(body))
    path = "$.choices[0].message.content"
    is_text = F.schema_of_variant(F.try_variant_get(parsed, path, "variant")) == "STRING"
    return F.when(is_text, F.try_variant_get(parsed, path, "string")).otherwise(body)


def resolve_answers(questions: DataFrame, responses: DataFrame, report: DataFrame) -> DataFrame:
    """Answer each question from its stored response or the local report.

    No response: ``local`` with the report. A failed call: ``local_fallback``
    with the report and a notice. A returned call: ``ai`` with the reply
    text. No network call is made.
    """
    local = F.col("report")
    answered = attach_scalars(
        questions.select("question_id").join(responses.select("question_id", "ok", "body"), "question_id", "left"),
        report.select("report"))
    kind = (F.when(F.col("ok").isNull(), "local")
            .when(~F.col("ok"), "local_fallback").otherwise("ai"))
    analysis = (F.when(F.col("ok").isNull(), local)
                .when(~F.col("ok"), F.concat(local, F.lit("\n\n" + FALLBACK_NOTICE)))
                .otherwise(reply_content(F.col("body"))))
    return answered.select("question_id", kind.alias("type"), analysis.alias("analysis"))


def question_brand_mentions(questions: DataFrame, brand_names: DataFrame) -> DataFrame:
    """Known brands each question mentions, ignoring case.

    Brand names are stripped of surrounding white space and kept from two
    characters on. Matching is an n-gram index join: every position of a
    lower-cased query is keyed by the two characters there and joined to
    brands by their first two characters, then the full name is checked at
    that position. No question is paired with every brand.
    """
    from faultline.functions.text import strip_white_space

    brands = (brand_names.select(strip_white_space("name").alias("brand"))
              .filter(F.char_length("brand") >= 2).distinct()
              .withColumn("needle", F.lower("brand"))
              .withColumn("head", F.substring("needle", 1, 2)))
    positions = (questions.filter(F.col("query").isNotNull())
                 .select("question_id", F.lower("query").alias("hay"))
                 .select("question_id", "hay",
                         F.explode(F.sequence(F.lit(1), F.greatest(F.char_length("hay"), F.lit(1)))).alias("pos"))
                 .withColumn("head", F.substring("hay", F.col("pos"), 2)))
    hits = positions.join(brands, "head").filter(
        F.substring(F.col("hay"), F.col("pos"), F.char_length("needle")) == F.col("needle"))
    return hits.select("question_id", "brand").distinct()
