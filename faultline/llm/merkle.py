"""A Merkle manifest of a dataset: one hash that vouches for every document.

Each source has a tree whose leaves are its documents in order of doc_id; sixteen
consecutive nodes hash to their parent. The sources' roots form a last tree in
order of source. A parent's hash runs over its children from left to right, so
the state of the hash just before each child is kept. To see what a changed
document does to the root, the state before it is resumed with the new digest and
the siblings to its right alone; what lies to the left is never read again.

Three levels of a tree, 4096 leaves at most, are one group of rows. Groups hand
their top node up until each tree has one node, and then every group receives
the siblings on its way to the root. No source and no level lies in one task.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from faultline.llm.store import stored

FANOUT = 16
#: Levels of a tree that one group of rows holds.
LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: The siblings to the left and to the right at each level, as joined hex digests.
WAY = "array<struct<left:string,right:string>>"


def leaf_digest(**changed: Column) -> Column:
    """Hex SHA-256 of a document's fields, each as its UTF-8 length, a colon and
    its value, or ``-`` where null. ``changed`` replaces fields by name."""
    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def placed(nodes: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``nodes`` with ``at``, their place in their tree from 0, and ``size``, its
    number of nodes. Ranges of rows are written sorted; places follow from the
    number of rows that each range holds of each tree."""
    columns = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    ranges = (nodes.repartitionByRange(*columns).sortWithinPartitions(*columns)
              .withColumn("row", F.monotonically_increasing_id()).withColumn("range", F.shiftright("row", 33)))
    ranges = stored(ranges, "manifest-ranges")
    whole = Window.partitionBy(tree)
    counts = (ranges.groupBy("range", tree).agg(F.min("row").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(whole.orderBy("range")) - F.col("n")).withColumn("size", F.sum("n").over(whole)))
    counts = counts.withColumnsRenamed({tree: "of", "range": "in"})
    return (ranges.join(counts, (F.col("range") == F.col("in")) & F.col(tree).eqNullSafe(F.col("of")))
            .withColumn("at", F.col("row") - F.col("first") + F.col("before")).drop("row", "range", "in", "of", "first", "n", "before"))


class Subtree:
    """The lowest levels over some consecutive nodes, with the hash states that
    each parent had before each of its children."""

    def __init__(self, digests: list[str], levels: int):
        self.levels = []
        for _ in range(levels):
            parents, states = [], []
            for start in range(0, len(digests), FANOUT):
                state = sha256()
                for digest in digests[start:start + FANOUT]:
                    states.append(state.copy())
                    state.update(digest.encode())
                parents.append(state.hexdigest())
            self.levels.append((digests, states))
            digests = parents
        self.top = digests[0]

    def way(self, at: int) -> list[dict[str, str]]:
        """The siblings of node ``at`` and of each node above it."""
        found = []
        for digests, _ in self.levels:
            start = at - at % FANOUT
            found.append({"left": "".join(digests[start:at]), "right": "".join(digests[at + 1:start + FANOUT])})
            at //= FANOUT
        return found

    def fold(self, at: int, digest: str) -> str:
        """The top node if node ``at`` were ``digest``."""
        for digests, states in self.levels:
            state = states[at].copy()
            state.update("".join([digest, *digests[at + 1:at - at % FANOUT + FANOUT]]).encode())
            digest, at = state.hexdigest(), at // FANOUT
        return digest


def _height(size: int) -> int:
    """How many levels lie above ``size`` nodes."""
    return next(height for height in count() if size <= FANOUT ** height)


def _subtree(rows: pa.Table, levels: int) -> tuple[pa.Table, Subtree]:
    rows = rows.sort_by("at")
    return rows, Subtree(rows["digest"].to_pylist(), min(levels, _height(rows["size"][0].as_py())))


def _grouped(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("group", F.floor(F.col("at") / FANOUT ** levels))


def tops(nodes: DataFrame, tree: str, levels: int) -> DataFrame:
    """The top node of each group of ``nodes`` (tree, at, size, digest), as the
    nodes of a smaller tree."""
    def top(rows: pa.Table) -> pa.Table:
        rows, subtree = _subtree(rows, levels)
        size = -(-rows["size"][0].as_py() // FANOUT ** levels)
        return pa.table({tree: rows[tree][:1], "at": rows["group"][:1], "size": pa.array([size], pa.int64()), "digest": [subtree.top]})

    kind = dict(nodes.dtypes)[tree]
    return _grouped(nodes.select(tree, "at", "size", "digest"), levels).groupBy(tree, "group").applyInArrow(
        top, f"{tree} {kind}, at long, size long, digest string")


def climb(nodes: DataFrame, tree: str, levels: int) -> list[DataFrame]:
    """``nodes`` and the smaller trees above them, up to one node for each tree."""
    trees = [nodes]
    while True:
        trees.append(stored(tops(trees[-1], tree, levels), "manifest-nodes"))
        if (trees[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return trees


def descend(trees: list[DataFrame], tree: str, way: DataFrame, levels: int) -> DataFrame:
    """(tree, at, way) of the lowest of ``trees``, given those of the highest."""
    def lower(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, subtree = _subtree(rows, levels)
        rest = above["way"][0].as_py()
        return pa.table({tree: rows[tree], "at": rows["at"],
                         "way": pa.array([subtree.way(i) + rest for i in range(len(rows))], above["way"].type)})

    for nodes in reversed(trees[:-1]):
        way = _with_way(nodes.select(tree, "at", "size", "digest"), tree, way, levels).applyInArrow(
            lower, f"{tree} {dict(nodes.dtypes)[tree]}, at long, way {WAY}")
    return way


def _with_way(nodes: DataFrame, tree: str, way: DataFrame, levels: int) -> PandasCogroupedOps:
    return _grouped(nodes, levels).groupBy(tree, "group").cogroup(way.withColumnRenamed("at", "group").groupBy(tree, "group"))


def manifest(docs: DataFrame, changed: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """doc_id, leaf, subroot (of the source), root, proof_sha256, folded_root and
    verified of every row of ``docs``.

    ``changed`` is the leaf digest that a document has now, null where nothing
    changed. folded_root is the root that follows from it and the siblings as
    they were recorded, and verified whether that is the recorded root. The proof
    hashes the siblings on the way up, level by level from left to right.

    Sources are in order of their UTF-8 bytes, documents in order of doc_id; a null
    comes first, and rows that repeat a doc_id are in order of their leaf. A null
    field counts as null, not as empty. No rows give no rows.
    """
    leaves = docs.select("source", "doc_id", leaf_digest().alias("digest"),
                         (F.lit(None) if changed is None else changed).cast("string").alias("changed"))
    trees = climb(stored(placed(leaves, "source", ["doc_id", "digest", "changed"]), "manifest-leaves"), "source", levels)
    sources = stored(placed(trees[-1].select(F.lit(0).alias("all"), "source", "digest"), "all", ["source"]), "manifest-sources")
    over = climb(sources, "all", levels)
    way = descend(over, "all", over[-1].select("all", "at", F.array().cast(WAY).alias("way")), levels)
    way = sources.select("source", F.col("at").alias("place")).join(way, F.col("place") == F.col("at")).select("source", F.lit(0).cast("long").alias("at"), "way")
    way = descend(trees[1:], "source", stored(way, "manifest-ways"), levels)

    def verify(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, subtree = _subtree(rows, levels)
        way = [(sha256(step["left"].encode()), step["right"].encode()) for step in above["way"][0].as_py()]
        siblings = "".join(step["left"] + step["right"] for step in above["way"][0].as_py())
        inner = _height(rows["size"][0].as_py()) - len(subtree.levels)

        def up(digest: str, steps: list) -> str:
            for state, right in steps:
                state = state.copy()
                state.update(digest.encode() + right)
                digest = state.hexdigest()
            return digest

        subroot = up(subtree.top, way[:inner])
        root = up(subroot, way[inner:])
        folded = [up(subtree.fold(i, new or old), way) for i, (old, new) in enumerate(zip(rows["digest"].to_pylist(), rows["changed"].to_pylist()))]
        proofs = ["".join(step["left"] + step["right"] for step in subtree.way(i)) + siblings for i in range(len(rows))]
        return pa.table({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": [subroot] * len(rows), "root": [root] * len(rows),
                         "proof_sha256": [sha256(proof.encode()).hexdigest() for proof in proofs],
                         "folded_root": folded, "verified": [found == root for found in folded]})

    return _with_way(trees[0], "source", way, levels).applyInArrow(
        verify, f"doc_id {dict(docs.dtypes)['doc_id']}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
