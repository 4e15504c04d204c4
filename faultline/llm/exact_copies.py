"""Find texts that are equal but for white space, and keep one of each.

A text copied a million times would send a million rows to one task. So a
Misra-Gries summary first finds the digests that hold a fair share of all
rows; each one's surviving row is determined by a pre-aggregated pass, and the
few survivors are broadcast: their copies are marked where they are read. Only
the remaining rows are shuffled by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.store import documents, stored

#: A digest with over 2 / COUNTERS of all rows is always found to be frequent;
#: fewer than COUNTERS digests can be, which bounds the broadcast.
COUNTERS = 4096

#: What ``document_copies`` returns, stated over the whole table.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER w = 1 AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""


def summarise(counts: dict[bytes, int], more: dict[bytes, int], counters: int) -> dict[bytes, int]:
    """Merge two Misra-Gries summaries and shrink the sum to ``counters``
    entries; every count stays a lower bound of the true one."""
    for digest, n in more.items():
        counts[digest] = counts.get(digest, 0) + n
    if len(counts) <= counters:
        return counts
    excess = sorted(counts.values(), reverse=True)[counters]
    return {digest: n - excess for digest, n in counts.items() if n > excess}


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The values of the one binary column ``digest`` that may hold over
    2 / counters of all rows, never more than ``counters`` of them."""
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            seen = batch["digest"].value_counts()
            counts = summarise(counts, dict(zip(seen.field(0).to_pylist(), seen.field(1).to_pylist())), counters)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         names=["digest", "n"])

    least = digests.count() / counters
    return (digests.mapInArrow(summary, "digest binary, n long")
            .groupBy("digest").agg(F.sum("n").alias("n")).filter(F.col("n") > least).select("digest"))


def mark_copies(docs: DataFrame, carry: list[str] | None = None, counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (a struct of the columns named in
    ``carry``, all by default), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are equal when identical without white space; null counts as empty.
    The row with the most code points stays, then the smallest doc_id (null
    first); of rows that repeat both, any one. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*(carry or docs.columns)).alias("doc"), F.col("doc_id").alias("id"),
                       F.length(text).alias("chars"),
                       F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256)).alias("digest"))
    keys = stored(rows.select("id", "chars", "digest"), "text-digests")
    best = F.struct((-F.col("chars")).alias("rank"), "id")
    winners = (keys.join(F.broadcast(frequent_digests(keys.select("digest"), counters)), "digest")
               .groupBy("digest").agg(F.min(best)["id"].alias("winner"), F.count("*").alias("copies")))
    rows = (rows if carry is None or set(carry) - {"doc_id"} else keys.withColumn("doc", F.struct(F.col("id").alias("doc_id"))))
    rows = rows.join(F.broadcast(winners), "digest", "left")
    loses = F.col("copies").isNotNull() & ~F.col("id").eqNullSafe(F.col("winner"))
    group = Window.partitionBy("digest")
    ranked = group.orderBy(F.desc("chars"), F.asc_nulls_first("id"))
    rest = (rows.filter(~loses)
            .withColumn("place", F.row_number().over(ranked)).withColumn("first_id", F.first("id").over(ranked))
            .withColumn("size", F.count("*").over(group)))
    shown = [F.col("doc"), F.lower(F.hex("digest")).alias("text_sha256")]
    return (rows.filter(loses).select(*shown, F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
                                      F.lit(False).alias("kept"))
            .unionByName(rest.select(*shown, F.col("first_id").alias("keep_id"),
                                     F.coalesce("copies", "size").alias("group_size"), (F.col("place") == 1).alias("kept"))))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return mark_copies(docs).filter("kept").select("doc.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays, how many copies there
    are, and the digest of the text without white space."""
    return mark_copies(documents(spark, data_dir), carry=["doc_id"]).select(
        "doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")
