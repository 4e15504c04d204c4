"""Group near copies by MinHash signatures joined within a Hamming distance.

A signature holds 48 minima of a document's word sequences, 16 bits each. Two
documents at the least similarity that counts differ in 7 of them on average, and
in over 23 with odds below one in ten million. So pairs within a distance of 23
are wanted, all of them. The signature is split into 12 chunks of 4 minima: 23
differences leave some chunk with at most one. Every document is therefore filed
under each chunk with each of its minima left out, which enumerates all that one
error can do, and any two documents within the distance share a file.

A file may hold a third of the corpus. Its members are first compared with one
of them, the pivot, which settles groups of copies at a cost that grows with
their size. What is still apart then meets: in small files as pairs within the
distance, each in the first file it shares alone; in crowded ones as blocks of
members, compared by matrix products, so that no pair becomes a row. Files of one
pivot hold much the same documents and are compared as one. A link counts only
once the full sets of word sequences confirm it.

A document has many files, and Spark takes a table of files to be no larger than
the documents it came from. Joins of tables that grow with the corpus are
therefore told to sort, so that none of them is gathered in the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.batches import portions
from faultline.llm.components import components
from faultline.llm.jaccard import shingles
from faultline.llm.store import documents, stored
from faultline.llm.words import mix

SHINGLE = 3
#: Documents link when their similarity is at least this many hundredths.
PERCENT = 85
CHUNKS = 12
#: Minima in a chunk; with 16 bits each, a chunk is one 64-bit number.
LANES = 4
#: The largest distance at which some chunk surely has one error at most.
DISTANCE = 2 * CHUNKS - 1
#: Pivots with more members than this have them compared in blocks of about BLOCK.
CROWD = 64
BLOCK = 1024


def signatures(owner: np.ndarray, names: np.ndarray, texts: int) -> np.ndarray:
    """The signature of each text as ``CHUNKS`` 64-bit numbers, zero for a text
    without sequences. ``owner`` is sorted and names the text of each sequence."""
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    chunks = np.zeros((texts, CHUNKS), np.uint64)
    if len(first):
        keys = mix(np.arange(1, 2 * CHUNKS * LANES + 1, dtype=np.uint64))
        for i in range(CHUNKS * LANES):
            least = np.minimum.reduceat((names ^ keys[2 * i]) * (keys[2 * i + 1] | np.uint64(1)), first)
            chunks[owner[first], i // LANES] |= (mix(least) & np.uint64(0xFFFF)) << np.uint64(16 * (i % LANES))
    return chunks


def _sets(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[int]]:
    owner, names = shingles(part["text"], SHINGLE)
    return owner, names, np.searchsorted(owner, np.arange(len(part) + 1)).tolist()


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, digest (of the set, null where it is empty) and chunks
    (the signature) of each row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            owner, names, ends = _sets(part)
            digests = [hashlib.blake2b(names[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(ends, ends[1:])]
            chunks = signatures(owner, names, len(part)).view(np.int64).reshape(-1)
            starts = pa.array(np.arange(0, len(chunks) + 1, CHUNKS), pa.int32())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(ends), pa.int64()), pa.array(digests, pa.binary()),
                                              pa.ListArray.from_arrays(starts, pa.array(chunks))],
                                             names=["doc_id", "n_shingles", "digest", "chunks"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, digest binary, chunks array<long>")


def filed(nodes: DataFrame) -> DataFrame:
    """(id, chunk, lane, file): each node under each chunk of its signature with
    each of the minima left out."""
    def left_out(chunk: int, lane: int) -> Column:
        # The minima but one, as the signed number that Spark holds.
        others = int(np.uint64(2**64 - 1 - (0xFFFF << 16 * lane)).view(np.int64))
        rest = F.col("chunks")[chunk].bitwiseAND(F.lit(others))
        return F.struct(F.lit(chunk).alias("chunk"), F.lit(lane).alias("lane"), F.xxhash64(F.lit(chunk), F.lit(lane), rest).alias("file"))

    every = F.array(*(left_out(chunk, lane) for chunk in range(CHUNKS) for lane in range(LANES)))
    return nodes.select("id", F.explode(every).alias("at")).select("id", "at.*")


def errors(left: Column, right: Column) -> Column:
    """In how many of their minima two chunks differ."""
    bits = left.bitwiseXOR(right)
    for shift in (8, 4, 2, 1):
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
    return F.bit_count(bits.bitwiseAND(F.lit(0x0001000100010001)))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True)) if 100 * min(len(x), len(y)) >= PERCENT * max(len(x), len(y)) else 0
                alike.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    found = (pairs.join(sets.select(F.col("id").alias("a"), F.col("names").alias("x")).hint("merge"), "a")
             .join(sets.select(F.col("id").alias("b"), F.col("names").alias("y")).hint("merge"), "b"))
    return stored(found.select("a", "b", "x", "y").mapInArrow(compare, pairs.select("a", "b").schema), "minhash-links")


def with_roots(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the group of each id, itself where it has no links."""
    roots = components(links).select(F.col("node").alias("id"), "root")
    return rows.join(roots.hint("merge"), "id", "left").withColumn("root", F.coalesce("root", "id"))


def shared_files(nodes: DataFrame) -> DataFrame:
    """The files (id, chunk, lane, file, pivot) of each node that others have too,
    with the least id in each file as its pivot."""
    files = filed(nodes)
    shared = files.groupBy("file").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).filter("pivot < last")
    return files.join(shared.select("file", "pivot").hint("merge"), "file")


def pairs_within(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups that share a file, lie within the distance
    and have sets of sizes that allow a link. Each comes once: from the first
    chunk with at most one error and, without any error, its first file."""
    rows = members.join(nodes.select("id", "n", "chunks").hint("merge"), "id")
    x, y = rows.alias("x"), rows.alias("y")
    apart = F.zip_with("x.chunks", "y.chunks", errors)
    earlier = F.exists(F.slice(apart, 1, F.col("x.chunk")), lambda e: e <= 1)
    return (x.join(y.hint("merge"), (F.col("x.file") == F.col("y.file")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.root") != F.col("y.root"))
                   & (100 * F.least("x.n", "y.n") >= PERCENT * F.greatest("x.n", "y.n"))
                   & (F.aggregate(apart, F.lit(0), lambda total, e: total + e) <= DISTANCE)
                   & ~earlier & ((F.get(apart, F.col("x.chunk")) > 0) | (F.col("x.lane") == 0)))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many names each two of the ``sets`` share."""
    names, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # A name of one set alone is shared by none.
    place = np.cumsum(times > 1) - 1
    row, column = row[times[column] > 1], place[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(names) else 0, columns):
        part = slice(*np.searchsorted(column, [start, start + columns]))
        holds = np.zeros((len(sets), columns), np.float32)
        holds[row[part], column[part] - start] = 1
        shared += holds @ holds.T
    return shared.astype(np.int64)


def groups_within(linked: np.ndarray) -> list[tuple[int, int]]:
    """(member, first member) of each group that a symmetric matrix of links forms."""
    left, found = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        reached = np.zeros(len(linked), bool)
        edge = np.array([start]) if left[start] else np.zeros(0, np.int64)
        while len(edge):
            reached[edge], left[edge] = True, False
            edge = np.flatnonzero(linked[edge].any(0) & left)
        found += [(int(member), start) for member in np.flatnonzero(reached) if member != start]
    return found


def crowd_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect what the similar members of each pivot connect,
    where that joins different groups. ``members`` has id, root, pivot and total,
    the number of members; each two blocks of a pivot meet in a task of their own."""
    kind = dict(members.dtypes)["id"]

    def compare(block: pa.Table) -> pa.Table:
        ids, roots = block["id"].to_pylist(), block["root"].to_pylist()
        names = [np.frombuffer(s.as_buffer(), np.uint64) for s in block["names"]]
        size = np.array([len(s) for s in names])
        shared = overlaps(names)
        groups = [(i, j) for i, j in groups_within(100 * shared >= PERCENT * (size[:, None] + size - shared)) if roots[i] != roots[j]]
        return pa.table({"a": pa.array([ids[i] for i, _ in groups], block["id"].type), "b": pa.array([ids[j] for _, j in groups], block["id"].type)})

    parts = F.ceil(F.col("total") / BLOCK)
    mine = F.pmod(F.xxhash64("id"), parts)
    blocks = (members.select("id", "root", "pivot", mine.alias("mine"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
              .select("id", "root", "pivot", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")))
    return blocks.join(sets.hint("merge"), "id").groupBy("pivot", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def links_between(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Confirmed links (a, b) among ``nodes`` (id, n, chunks) that connect all ids
    which any links connect. ``docs`` holds the text of each id."""
    members = stored(shared_files(nodes), "minhash-files")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            _, names, ends = _sets(part)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array([names[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], names=["id", "names"])

    met = members.select("id").distinct().withColumnRenamed("id", "met_id")
    sets = stored(docs.select(F.col("doc_id").alias("id"), "text").join(met.hint("merge"), F.col("id") == F.col("met_id"), "left_semi")
                  .mapInArrow(name, f"id {dict(nodes.dtypes)['id']}, names binary"), "minhash-sets")
    near = members.filter("id <> pivot").groupBy("id").agg(F.min("pivot").alias("pivot"))
    links = confirmed(near.select(F.col("id").alias("a"), F.col("pivot").alias("b")), sets)
    # Whoever is not in the group of another pivot of theirs is compared with it too.
    members = stored(with_roots(members, links), "minhash-files")
    pivots = members.select(F.col("id").alias("pivot"), F.col("root").alias("pivot_root")).distinct()
    others = members.filter("id <> pivot").select("id", "pivot", "root").distinct().join(pivots.hint("merge"), "pivot").filter("root <> pivot_root")
    links = links.unionByName(confirmed(others.select(F.col("id").alias("a"), F.col("pivot").alias("b")), sets))
    members = stored(with_roots(members.drop("root"), links), "minhash-files")
    mixed = members.groupBy("file").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("file")
    members = stored(members.join(mixed.hint("merge"), "file"), "minhash-files")
    around = members.select("id", "root", "pivot").distinct()
    crowded = stored(around.groupBy("pivot").agg(F.count("*").alias("total")).filter(F.col("total") > CROWD), "minhash-pivots")
    pairs = stored(pairs_within(members.join(crowded, "pivot", "left_anti"), nodes), "minhash-pairs")
    crowds = stored(crowd_links(around.join(crowded, "pivot"), sets), "minhash-crowds")
    return links.unionByName(confirmed(pairs, sets)).unionByName(crowds)


def group_near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs``.

    Texts are compared in lower case (A-Z) by their sets of three-word sequences.
    component_id is the smallest doc_id that a chain of links reaches, and that
    document is kept. Equal sets are one node, so copies cost nothing. A text
    without words, or null, has an empty set and no links. A row without doc_id
    has no component and is kept. Rows that repeat a doc_id are judged by their
    own texts, and share the links of a group that is named after it. No rows give
    no rows.
    """
    rows = stored(signed(docs), "minhash-signatures")
    nodes = stored(rows.filter("digest is not null and doc_id is not null").groupBy("digest", F.col("n_shingles").alias("n"), "chunks")
                   .agg(F.min("doc_id").alias("id")), "minhash-nodes")
    groups = with_roots(nodes.select("digest", "id"), links_between(nodes, docs))
    found = F.coalesce("root", "doc_id")
    return (rows.select("doc_id", "n_shingles", "digest").join(groups.select("digest", "root").hint("merge"), "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), found).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of one another, and which of each group stays."""
    return group_near_copies(documents(spark, data_dir))
