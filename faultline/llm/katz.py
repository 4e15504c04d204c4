"""Score texts with a Katz backoff model of word sequences.

A word that followed the words before it in the training texts has its
Good-Turing discounted share of what followed there. The share that discounting
frees goes to all other words in proportion to their probability after one word
less, and so on down to single words, with a weight that makes the successors
of each history sum to one exactly.

No task holds the model. Blocks of documents ask for the counts of the sequences
they hold, dealt by the whole sequence. From these each block works out its part
of every history's sums, and a second round adds the parts up. However frequent
a history is, it is thus one entry per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.blocks import ASKED, ask, block_docs, bucket_of, in_blocks, pack, unpack
from faultline.llm.store import documents, stored
from faultline.llm.words import distinct, join_names, split_words

#: Words in the longest sequences that are counted.
ORDER = 3
#: Sequences seen more often than this keep their full share.
DISCOUNTED = 5
#: Sightings set aside for new successors of a history seen more often than that,
#: since all its successors may be frequent.
SET_ASIDE = 0.5
FOLDS, HELD_OUT = 7, 2
#: The larger a block, the fewer blocks ask for the same sequence.
BLOCK_CHARS = 10_000_000
#: A block's parts of a history's sums are rounded to multiples of these: freed
#: sightings, then probability. The low bytes of such numbers are zeros, which take no room.
UNITS = (2.0 ** -28, 2.0 ** -40)
#: The token that ends every document, and so precedes the first word of one.
END = np.uint64(0x9D5C0E2F7A3B1C64)
#: Names the start of a document as a history; it sorts last.
START = np.uint64(0xFFFFFFFFFFFFFFFF)
_COUNTED = "block long, bucket long, totals binary, seen array<long>"
_PARTS = "block long, bucket long, keys binary, needed binary, freed binary, shorter binary"
_SUMS = "block long, bucket long, totals binary"


def _schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


@dataclass
class Sequences:
    """The word sequences that end at each token of a block's documents, in lists
    by length. ``keys`` are the distinct ones, sorted, ``learned`` their counts in
    the block's training texts, and ``token`` each token's place among them.
    ``before`` is the place of the token's history among the sequences one
    shorter, or their number at the start of a document."""

    doc: np.ndarray
    keys: list[np.ndarray]
    learned: list[np.ndarray]
    token: list[np.ndarray]
    before: list[np.ndarray]

    @classmethod
    def of(cls, docs: pa.Table, order: int) -> Sequences:
        words = split_words(docs["text"], lower=True)
        ends = words.first[1:]
        word = np.insert(words.names(), ends, END)
        doc = np.insert(words.text, ends, np.arange(len(docs)))
        starts = np.flatnonzero(np.diff(doc, prepend=-1))
        learned = docs["learned"].to_numpy(zero_copy_only=False)[doc].astype(float)
        out, name = cls(doc, [], [], [], []), word
        for n in range(order):
            before = np.zeros(0, np.int64)
            if n:
                history, before = np.append(END, name[:-1]), np.append(0, out.token[-1][:-1])
                history[starts], before[starts] = END, len(out.keys[-1])
                name = join_names(history, word)
            keys, token = distinct(name)
            out.keys.append(keys)
            out.token.append(token)
            out.before.append(before)
            out.learned.append(np.bincount(token, weights=learned, minlength=len(keys)))
        return out


def _count(asked: pa.Table) -> pa.Table:
    """Adds up the counts of one range of sequences. An answer is twice the total,
    plus one if several blocks hold the sequence. ``seen`` of the first answer has
    all sightings, the sequences seen, and those seen once, twice and so on."""
    parts = [np.cumsum(unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in asked["keys"]]
    keys, place = distinct(np.concatenate(parts))
    counts = np.concatenate([unpack(c.as_py(), np.uint32) for c in asked["counts"]])
    totals = np.bincount(place, weights=counts, minlength=len(keys)).astype(np.uint64)
    seen = [int(totals.sum()), *(int((totals == r).sum()) for r in range(DISCOUNTED + 2))]
    seen[1] = len(keys) - seen[1]
    replies = (totals * np.uint64(2) + (np.bincount(place) > 1).astype(np.uint64))[place]
    cuts = np.cumsum([len(part) for part in parts])[:-1]
    return pa.table([asked["block"], asked["bucket"], pa.array([pack(r) for r in np.split(replies, cuts)], pa.binary()),
                     pa.array([seen] + [None] * (len(asked) - 1), pa.list_(pa.int64()))], _schema(_COUNTED))


def _add_parts(asked: pa.Table) -> pa.Table:
    """Adds up the parts of one range of histories, for the blocks that need them."""
    asked = asked.sort_by("block")
    parts = [np.cumsum(unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in asked["keys"]]
    place = distinct(np.concatenate(parts))[1]
    sums = np.stack([np.bincount(place, weights=np.concatenate([unpack(v.as_py(), np.float64) for v in asked[name]]))
                     for name in ("freed", "shorter")])
    needed = np.concatenate([unpack(n.as_py(), np.uint8) for n in asked["needed"]])
    cuts = np.cumsum([len(part) for part in parts])[:-1]
    replies = [pack(np.ascontiguousarray(r.T).reshape(-1)) for r in np.split(sums[:, place] * needed, cuts, 1)]
    return pa.table([asked["block"], asked["bucket"], pa.array(replies, pa.binary())], _schema(_SUMS))


def discounts(seen: list[int]) -> np.ndarray:
    """The factors for sequences seen 0, 1, 2 and so on times, from how many were
    seen once, twice and so on; the last one is for all more frequent."""
    # Good-Turing: r sightings count as (r + 1) n[r + 1] / n[r], scaled so that the
    # freed share is that of sequences never seen. Where counts are too few for that
    # to lie between 0 and 1, half a sighting is taken off.
    factors = [0.0]
    rest = (DISCOUNTED + 1) * seen[DISCOUNTED] / seen[0] if seen[0] else 1.0
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * seen[r] / (r * seen[r - 1]) if seen[r - 1] else 0.0
        factor = (ratio - rest) / (1 - rest) if rest != 1 else 0.0
        factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return np.array([*factors, 1.0])


@dataclass(frozen=True)
class Model:
    """What all histories share: training tokens, distinct words, the probability
    of an unknown word, and the discounts by length of sequence."""

    tokens: int
    words: int
    unknown: float
    factors: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, seen: list[list[int]]) -> Model:
        tokens, words, once = seen[0][:3]
        return cls(tokens, words, min(0.5, max(once, 1) / (tokens + 1)), tuple(discounts(s[2:]) for s in seen))


class Extract:
    """The model's counts for one block's sequences, and the block's part of the
    sums of each history: the sightings that discounting frees, and the
    probability that its successors have after one word less."""

    def __init__(self, model: Model, block: Sequences, answers: list[bytes]):
        answer = np.concatenate([unpack(a, np.uint64) for a in answers])
        split = np.split(answer, np.cumsum([len(k) for k in block.keys])[:-1])
        self.total = [(a >> np.uint64(1)).astype(np.int64) for a in split]
        documents_seen = self.total[0][np.searchsorted(block.keys[0], END)]
        self.share = [(1 - model.unknown) * self.total[0] / max(1, model.tokens)]
        self.history, self.shared, self.freed, self.shorter = [None], [None], [None], [None]
        for n in range(1, len(block.keys)):
            total, size = self.total[n], len(block.keys[n - 1]) + 1
            some = np.empty(len(total), np.int64)
            some[block.token[n]] = np.arange(len(block.doc))
            before, factor = block.before[n][some], model.factors[n][np.minimum(total, DISCOUNTED + 1)]
            seen = np.append(self.total[n - 1], documents_seen)
            self.history.append(seen + SET_ASIDE * (seen > DISCOUNTED))
            self.shared.append(np.append(split[n - 1] & np.uint64(1), np.uint64(1)).astype(bool) & (seen > 0))
            self.share.append(factor * total / np.maximum(self.history[n][before], 1))
            own = block.learned[n]
            self.freed.append(np.bincount(before, weights=own * (1 - factor), minlength=size))
            # A sequence counts once over all blocks, so each gives its part of the sightings.
            self.shorter.append(np.bincount(before, weights=own / np.maximum(total, 1) * self.share[n - 1][block.token[n - 1][some]], minlength=size))


def score_documents(docs: DataFrame, learned: Column, order: int = ORDER) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row
    of ``docs``; the model learns sequences of up to ``order`` words from the rows
    where ``learned`` holds.

    Tokens are the words in lower case (A-Z) and one end. base_score adds one to
    every word's count and ignores the words before. A null text has only its end;
    without training rows every word is unknown; no rows give no rows.
    """
    blocks, buckets = in_blocks(docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned")), BLOCK_CHARS)
    by_block = blocks.groupBy("block")

    def ask_counts(rows: pa.Table) -> pa.Table:
        found, out = Sequences.of(block_docs(rows), order), []
        for n, (keys, counts) in enumerate(zip(found.keys, found.learned)):
            asked = ask(rows["block"][0].as_py(), keys, counts, buckets)
            out.append(asked.set_column(1, "bucket", pa.array(asked["bucket"].to_numpy() + n * buckets)))
        return pa.concat_tables(out)

    counted = stored(by_block.applyInArrow(ask_counts, ASKED).groupBy("bucket").applyInArrow(_count, _COUNTED), "sequence-counts")
    sums = [F.sum(F.col("seen")[i]) for i in range(DISCOUNTED + 3)]
    seen = {row[0]: list(row[1:]) for row in counted.filter("seen is not null").groupBy(F.floor(F.col("bucket") / buckets)).agg(*sums).collect()}
    model = Model.of([seen.get(n, [0] * (DISCOUNTED + 3)) for n in range(order)])

    def ask_sums(rows: pa.Table, counts: pa.Table) -> pa.Table:
        block = Sequences.of(block_docs(rows), order)
        known, out = Extract(model, block, counts.sort_by("bucket")["totals"].to_pylist()), []
        for n in range(1, order):
            needed = np.zeros(len(known.history[n]), np.uint8)
            needed[block.before[n][known.total[n][block.token[n]] == 0]] = 1
            some = known.shared[n]
            parts = [np.rint(part[some] / unit) * unit for part, unit in zip((known.freed[n], known.shorter[n]), UNITS)]
            keys, columns = np.append(block.keys[n - 1], START)[some], [needed[some], *parts]
            owner = bucket_of(keys, buckets)
            cuts = [*np.flatnonzero(np.diff(owner, prepend=-1)).tolist(), len(owner)]
            out += [(rows["block"][0].as_py(), int(owner[a]) + (order + n) * buckets, pack(np.diff(keys[a:b], prepend=np.uint64(0))),
                     *(pack(column[a:b]) for column in columns)) for a, b in zip(cuts, cuts[1:])]
        return pa.Table.from_pylist([dict(zip(_schema(_PARTS).names, row)) for row in out], _schema(_PARTS))

    counts = counted.drop("seen")
    summed = by_block.cogroup(counts.groupBy("block")).applyInArrow(ask_sums, _PARTS).groupBy("bucket").applyInArrow(_add_parts, _SUMS)

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        docs = block_docs(rows)
        block = Sequences.of(docs, order)
        answers = sorted(zip(found["bucket"].to_pylist(), found["totals"].to_pylist()))
        known = Extract(model, block, [a for bucket, a in answers if bucket < order * buckets])
        count = known.total[0][block.token[0]]
        each = np.where(count > 0, known.share[0][block.token[0]], model.unknown)
        for n in range(1, order):
            history, freed, shorter = known.history[n], known.freed[n], known.shorter[n]
            sums = [unpack(a, np.float64).reshape(-1, 2) for bucket, a in answers if bucket // buckets == order + n]
            if sums:
                freed[known.shared[n]], shorter[known.shared[n]] = np.concatenate(sums).T
            left = (freed + SET_ASIDE * (history > DISCOUNTED)) / np.maximum(history, 1) / (1 - shorter)
            weight = np.where(history > 0, left, 1.0)
            each = np.where(known.total[n][block.token[n]] > 0, known.share[n][block.token[n]], weight[block.before[n]] * each)
        base = np.log10((count + 1) / (model.tokens + model.words + 1))
        add = lambda weights: np.bincount(block.doc, weights=weights, minlength=len(docs))
        return pa.table({"doc_id": docs["doc_id"], "n_tokens": np.bincount(block.doc, minlength=len(docs)),
                         "n_known": add(count > 0).astype(np.int64), "train_tokens": np.full(len(docs), model.tokens),
                         "base_score": add(base), "score": add(np.log10(each))})

    kind = dict(docs.dtypes)["doc_id"]
    return by_block.cogroup(counts.union(summed).groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's text is under a model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))
    return score_documents(documents(spark, data_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
