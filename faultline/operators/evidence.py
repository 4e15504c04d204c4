"""The complaints that come closest to what an analyst asks about a brand.

Questions and complaints of a brand are dealt into blocks, and each block of
questions meets each block of complaints in a task of its own, which indexes the
complaints by term and returns its best few for every question. The best of these
are the best overall. So neither a brand with very many complaints nor one that is
asked about very often fills one task, and no pair of question and complaint ever
becomes a row unless it may be part of the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.text import nfkc
from faultline.operators.reports import question_brand_mentions
from faultline.operators.text_mining import LETTER_PAIRS

BLOCK = 20_000


def terms(*columns: str) -> Column:
    """The distinct pairs of adjacent letters in any of ``columns``, strung together:
    a list of short texts takes several times the room of one text. No pair reaches
    from one column into the next, and NULL has none."""
    of = [F.coalesce(F.regexp_extract_all(F.lower(nfkc(c)), F.lit(LETTER_PAIRS), 1), F.array().cast("array<string>")) for c in columns]
    return F.array_join(F.array_distinct(F.concat(*of)), "")


def pairs(texts: list[str]) -> np.ndarray:
    """The pairs of letters strung together in ``texts``, each pair as one number."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u8")


def best_matches(questions: pa.Table, complaints: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(question, complaint, score) of the ``k`` best complaints for each question,
    by number and both tables' rows. ``complaints`` are in order of preference
    among equal scores."""
    asked, held = questions["terms"].to_pylist(), complaints["terms"].to_pylist()
    known, found = np.unique(pairs(asked)), pairs(held)
    owner = np.repeat(np.arange(len(held)), np.fromiter(map(len, held), np.int64, len(held)) // 2)
    hit = np.isin(found, known)
    owner, term = owner[hit], np.searchsorted(known, found[hit])
    owner = owner[np.argsort(term, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(known)))])
    best = {}
    for text in set(asked):
        holders = [owner[starts[t]:starts[t + 1]] for t in np.searchsorted(known, pairs([text]))]
        score = np.bincount(np.concatenate(holders), minlength=len(held)) if holders else np.zeros(len(held), np.int64)
        # One number orders by score and then by place in the table.
        rank = score * len(held) + np.arange(len(held) - 1, -1, -1)
        top = np.argpartition(-rank, min(k, len(rank)) - 1)[:k]
        best[text] = top, score[top]
    picked, scores = zip(*map(best.__getitem__, asked))
    return np.repeat(np.arange(len(asked)), min(k, len(held))), np.concatenate(picked), np.concatenate(scores)


def question_evidence(questions: DataFrame, complaints: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """For each question and brand that it names, the ``k`` complaints of the brand
    that share most terms with it; of equal ones the highest complaint_id.

    ``complaints`` are standardised; those without id are left out. A term is two
    adjacent letters. Complaints that share none may fill up the list. Questions
    that are NULL or name no brand have no rows.
    """
    filed = complaints.filter("complaint_id is not null and brand is not null")
    named = question_brand_mentions(questions, filed.select(F.col("brand").alias("name")).distinct())
    asked = named.join(questions.select("question_id", terms("query").alias("terms")), "question_id")
    sizes = (filed.groupBy("brand").agg(F.count("*").alias("filed"))
             .join(named.groupBy("brand").agg(F.count("*").alias("asked")), "brand"))
    blocks = sizes.select("brand", F.ceil(F.col("filed") / block).alias("filed_blocks"), F.ceil(F.col("asked") / block).alias("asked_blocks"))
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    left = (asked.join(blocks, "brand").withColumn("q", F.pmod(F.xxhash64("question_id"), "asked_blocks")).withColumn("c", upto("filed_blocks"))
            .select("brand", "q", "c", "question_id", "terms"))
    right = (filed.select("brand", "complaint_id", terms("problem_category", "problem_type", "description").alias("terms")).join(blocks, "brand")
             .withColumn("c", F.pmod(F.xxhash64("complaint_id"), "filed_blocks")).withColumn("q", upto("asked_blocks"))
             .select("brand", "q", "c", "complaint_id", "terms"))

    def meet(some: pa.Table, others: pa.Table) -> pa.Table:
        if not len(some) or not len(others):
            return some.select(["question_id", "brand"]).slice(0, 0).append_column("complaint_id", pa.array([], pa.string())).append_column("score", pa.array([], pa.int64()))
        # Arrow orders text by its bytes, which is the order of code points.
        others = others.sort_by([("complaint_id", "descending")])
        row, complaint, score = best_matches(some, others, k)
        return pa.table({"question_id": some["question_id"].take(row), "brand": some["brand"].take(row),
                         "complaint_id": others["complaint_id"].take(complaint), "score": pa.array(score, pa.int64())})

    best = (left.groupBy("brand", "q", "c").cogroup(right.groupBy("brand", "q", "c"))
            .applyInArrow(meet, "question_id bigint, brand string, complaint_id string, score bigint"))
    order = Window.partitionBy("question_id", "brand").orderBy(F.desc("score"), F.desc("complaint_id"))
    top = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return (top.join(filed.select("complaint_id", "description"), "complaint_id")
            .select("question_id", "brand", "rank", "complaint_id", "score", "description"))
