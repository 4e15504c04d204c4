"""Resolved cases that resemble a pending one, with what was done about them.

Pending and resolved cases of a symptom are dealt into blocks, and each block of
pending cases meets each block of resolved ones in a task of its own, which returns
the best few for every pending case. So a very common symptom fills no single task,
and no pair of cases becomes a row unless it may be part of the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.text import WHITE_SPACE, nfkc
from faultline.operators.quality import brand_norm
from faultline.schemas import STATUS_PENDING, STATUS_RESOLVED

BLOCK = 10_000
_SYMPTOM = ("problem_category", "problem_type")
_FOUND = "id bigint, resolved_id bigint, similarity double"


def letter_triples(c: str) -> Column:
    """The distinct runs of three characters in a text, apart from case, width and
    white space; none for NULL."""
    text = F.regexp_replace(F.lower(nfkc(c)), f"{WHITE_SPACE}+", "")
    return F.coalesce(F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), F.lit(1))), F.array().cast("array<string>"))


def closest(pending: pa.Table, resolved: pa.Table, k: int) -> pa.Table:
    """The ``k`` resolved cases most like each pending one by the share of their
    triples that both have; of equal ones the highest id."""
    resolved = resolved.sort_by([("id", "descending")])
    lists = resolved["triples"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    owner, found = np.repeat(np.arange(len(lists)), sizes), lists.flatten().dictionary_encode()
    order = np.argsort(found.indices.to_numpy(), kind="stable")
    starts = np.searchsorted(found.indices.to_numpy()[order], np.arange(len(found.dictionary) + 1))
    holders = {triple: owner[order[starts[i]:starts[i + 1]]] for i, triple in enumerate(found.dictionary.to_pylist())}
    rows, picked, scores = [], [], []
    for i, triples in enumerate(pending["triples"].to_pylist()):
        shared = [holders[t] for t in triples if t in holders]
        both = np.bincount(np.concatenate(shared), minlength=len(lists)) if shared else np.zeros(len(lists), np.int64)
        alike = both / np.maximum(len(triples) + sizes - both, 1)
        # Equal scores stay in the order of the table, so the last place goes to the highest id.
        least = np.partition(alike, -k)[-k] if len(alike) > k else -1.0
        sure, ties = np.flatnonzero(alike > least), np.flatnonzero(alike == least)
        top = np.concatenate([sure, ties[:k - len(sure)]]) if len(alike) > k else sure
        rows.append(np.full(len(top), i))
        picked.append(top)
        scores.append(alike[top])
    rows, picked = np.concatenate(rows), np.concatenate(picked)
    return pa.table({"id": pending["id"].take(rows), "resolved_id": resolved["id"].take(picked), "similarity": np.concatenate(scores)})


def resolved_precedents(cases: DataFrame, k: int = 3, block: int = BLOCK) -> DataFrame:
    """For each pending case the ``k`` most similar resolved cases that have a remark
    and the same problem category and type, apart from case, width and outer white
    space. Cases without category or type, or without such a match, have no rows.
    """
    keyed = (cases.select("id", "status", "remark", "description", *(brand_norm(c).alias(c) for c in _SYMPTOM))
             .filter(" and ".join(f"{c} <> ''" for c in _SYMPTOM)))
    is_pending = F.col("status") == STATUS_PENDING
    is_resolved = (F.col("status") == STATUS_RESOLVED) & F.col("remark").rlike(rf"[^{WHITE_SPACE}]")
    pending, resolved = keyed.filter(is_pending), keyed.filter(is_resolved)
    blocks = (keyed.groupBy(*_SYMPTOM).agg(F.ceil(F.count_if(is_pending) / block).alias("pending_blocks"),
                                           F.ceil(F.count_if(is_resolved) / block).alias("resolved_blocks"))
              .filter("pending_blocks > 0 and resolved_blocks > 0"))
    key = [*_SYMPTOM, "p", "r"]

    def dealt(df: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        # Both sides come from one table; new names for their columns keep them apart.
        return (df.join(blocks, list(_SYMPTOM)).withColumn(own, F.pmod(F.xxhash64("id"), own_blocks))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_blocks) - 1)))
                .select(*(F.col(c).alias(c) for c in (*key, "id")), letter_triples("description").alias("triples")))

    def meet(some: pa.Table, others: pa.Table) -> pa.Table:
        if len(some) and len(others):
            return closest(some, others, k)
        return pa.table({"id": pa.array([], pa.int64()), "resolved_id": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})

    best = (dealt(pending, "p", "pending_blocks", "r", "resolved_blocks").groupBy(*key)
            .cogroup(dealt(resolved, "r", "resolved_blocks", "p", "pending_blocks").groupBy(*key)).applyInArrow(meet, _FOUND))
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), F.desc("resolved_id"))
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(resolved.select(F.col("id").alias("resolved_id"), "remark"), "resolved_id")
            .select("id", "rank", "resolved_id", "similarity", "remark"))
