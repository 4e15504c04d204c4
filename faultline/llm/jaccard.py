"""Join documents whose sets of word sequences are alike.

The Jaccard distance 1 - |x & y| / |x | y| is a metric, so a document's
distances to a pivot bound its distance to every other document near that
pivot. Regions are cut in two steps. Two alike documents share one of the
rarest sequences of each, so documents first meet in the regions of their rare
sequences; a document lies in as many as exactness asks for. Each region's
least document is its pivot. Documents close to the pivot are linked through
it, however many they are; of the others, only pairs whose distances to the
pivot differ by no more than the radius can be links, and only pairs that are
not linked already are worth measuring. They join again region by region with
new pivots, until no region holds two groups that might touch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.blocks import block_docs, count_over_corpus, in_blocks, totals_of
from faultline.llm.store import documents, stored
from faultline.llm.words import mix, split_words, window_names
from faultline.operators.graph import connected_components

SHINGLE = 5
#: Two documents link when their similarity is at least this many hundredths.
PERCENT = 80
#: Regions are cut by pivots so many times; what is left is joined directly.
PIVOT_ROUNDS = 2


def shingles(texts: pa.ChunkedArray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word sequences of each text as (text, name), sorted. A text
    of fewer than ``size`` words has one: all of it; without words it has none."""
    words = split_words(texts, lower=True)
    names, text = words.names(), words.text
    starts = np.flatnonzero(text[:max(0, len(text) - size + 1)] == text[size - 1:])
    found, owner = window_names(names, size)[starts], text[starts]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        whole = mix(window_names(names, n)[words.first[short]] + np.uint64(n)) if len(short) else found[:0]
        found, owner = np.append(found, whole), np.append(owner, short)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    fresh = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[:len(found)]
    return owner[fresh], found[fresh]


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, own, least, digest (of the set), shingles (the set, as sorted
    64-bit names) and regions (the rare sequences through which an alike
    document would be met). The last two are null where every such sequence
    occurs in no other document, which rules out links. least is the lowest number
    of documents that hold a sequence of the set, and own how many it is true of."""
    blocks, n = in_blocks(docs.select("doc_id", "text"))

    def keys(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(shingles(docs["text"])[1], return_counts=True)

    def describe(rows: pa.Table, totals: pa.Table) -> pa.Table:
        docs = block_docs(rows)
        owner, names = shingles(docs["text"])
        found = np.unique(names)
        spread = totals_of(totals, n)[0][np.searchsorted(found, names)] if len(found) else np.zeros(0, np.uint64)
        first = np.searchsorted(owner, np.arange(len(docs) + 1))
        out = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            mine = names[a:b]
            # An alike document has all but these many of the sequences, so one of the rarest.
            rare = np.lexsort((mine, spread[a:b]))[:b - a - -(-PERCENT * (b - a) // 100) + 1]
            rare = rare[spread[a:b][rare] > 1]
            least = int(spread[a:b].min()) if b > a else 0
            out.append((b - a, int((spread[a:b] == least).sum()), least, hashlib.blake2b(mine.tobytes(), digest_size=16).digest(),
                        mine.tobytes() if len(rare) else None, mine[rare].view(np.int64) if len(rare) else None))
        sizes, own, least, digests, sets, regions = zip(*out)
        return pa.table({"doc_id": docs["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "own": pa.array(own, pa.int64()),
                         "least": pa.array(least, pa.int64()), "digest": pa.array(digests, pa.binary()),
                         "shingles": pa.array(sets, pa.binary()), "regions": pa.array(regions, pa.list_(pa.int64()))})

    totals = count_over_corpus(blocks, n, keys)
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        describe, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, own long, least long, digest binary, shingles binary, regions array<long>")


def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with shared (sequences in both) and total (in either)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, total = [], []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared.append(len(np.intersect1d(x, y, assume_unique=True)))
                total.append(len(x) + len(y) - shared[-1])
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(shared, pa.int64()), pa.array(total, pa.int64())],
                                             names=["a", "b", "shared", "total"])

    kind = dict(pairs.dtypes)["a"]
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y")
            .mapInArrow(measure, f"a {kind}, b {kind}, shared long, total long"))


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the connected group of each id, itself where unlinked."""
    groups = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return (members.drop("group").join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
            .withColumn("group", F.coalesce("component", "id")).drop("component"))


def links_between(sets: DataFrame) -> DataFrame:
    """Links (a, b) among distinct sets (id, n, own, shingles, regions) that connect
    all ids which any links connect."""
    close = 100 * F.col("shared") >= PERCENT * F.col("total")
    members = stored(sets.select("id", "n", "own", F.explode("regions").alias("region"), F.col("id").alias("group")), "jaccard-regions")
    links = None
    for _ in range(PIVOT_ROUNDS):
        pivots = stored(members.groupBy("region").agg(F.min(F.struct("own", "id"))["id"].alias("pivot"), F.min("group").alias("low"), F.max("group").alias("high"))
                        .filter("low < high").select("region", "pivot"), "jaccard-pivots")
        met = members.join(pivots, "region")
        measured = stored(distances(met.filter("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), sets),
                          "jaccard-distances")
        found = measured.filter(close).select("a", "b")
        links = found if links is None else links.unionByName(found)
        away = measured.select(F.col("a").alias("id"), F.col("b").alias("pivot"), "shared",
                               (1 - F.col("shared") / F.col("total")).alias("away"))
        # The pivot has met everyone in its region and leaves it.
        members = stored(_grouped(met.filter("id != pivot").select("id", "n", "own", "region", "pivot")
                                  .join(away, ["id", "pivot"]).select("id", "n", "own", "region", "shared", "away"), links), "jaccard-regions")
    radius = 1 - PERCENT / 100 + 1e-9
    members = members.join(sets.select("id", "regions"), "id")
    other = members.select(*(F.col(c).alias(f"other_{c}") for c in members.columns))
    # Two sets share at most what both share with the pivot, and of the rest no
    # sequence that is one document's own.
    rest_of = lambda side: F.col(f"{side}n") - F.col(f"{side}shared") - F.col(f"{side}own")
    common = F.least("shared", "other_shared") + F.least(rest_of(""), rest_of("other_"))
    apart = ((F.col("region") == F.col("other_region")) & (F.col("id") < F.col("other_id")) & (F.col("group") != F.col("other_group"))
             & (F.abs(F.col("away") - F.col("other_away")) <= radius)
             & (100 * common >= PERCENT * (F.col("n") + F.col("other_n") - common))
             # A pair that shares several regions is joined in the first of them alone.
             & (F.col("region") == F.array_min(F.array_intersect("regions", "other_regions"))))
    rest = members.join(other, apart).select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()
    return links.unionByName(distances(stored(rest, "jaccard-pairs"), sets).filter(close).select("a", "b"))


def group_similar(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Texts are compared in lower case (A-Z) by their sets of five-word sequences.
    component_id is the smallest doc_id that a chain of links reaches. Equal sets
    are one node, so copies cost nothing. A text without words, or null, has an
    empty set and no links, and a row without doc_id no component; no rows give
    no rows.
    """
    sets = stored(shingle_sets(docs), "shingle-sets")
    # Sequences that only the copies of a set hold are its own.
    own = F.when(F.count("*") == F.first("least"), F.first("own")).otherwise(0)
    nodes = stored(sets.filter("regions is not null and doc_id is not null").groupBy("digest")
                   .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), own.alias("own"),
                        F.first("shingles").alias("shingles"),
                        F.first("regions").alias("regions")), "distinct-shingle-sets")
    links = stored(links_between(nodes.select("id", "n", "own", "shingles", "regions")), "jaccard-links")
    groups = stored(_grouped(nodes.select("digest", "id"), links).select("digest", "group"), "jaccard-groups")
    return (sets.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id")))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the
    smallest doc_id. Rows without doc_id stay."""
    first = group_similar(docs).filter("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.filter("doc_id is null").unionByName(docs.join(first, docs["doc_id"] == first["kept_id"], "left_semi"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return group_similar(documents(spark, data_dir))
