"""Pack documents into training sequences of bounded length, in order.

The documents of a task form one stream of tokens. It may be cut at document
ends, at sentence ends for a small penalty, and between words for a larger one
where a sentence is very long. Dynamic programming picks the cuts with the
least padding plus penalties: the best start of a sequence that ends at a cut
is the minimum over a sliding window, which a monotone queue yields in constant
time. Nothing is shuffled, and only the last sequence of a stream can be short.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.store import documents
from faultline.llm.tokens import encoder, tokenizer_path

VOCABULARY = "byte_bpe_50k.json"
END = 1
SEQUENCE = 2048
#: What a cut costs, in tokens of padding.
SENTENCE_CUT, WORD_CUT = 8.0, 64.0
#: Sentences of more tokens than this may be cut between words.
LONG_SENTENCE = SEQUENCE // 4
#: A task packs a stream each time it has gathered so many tokens.
STREAM_TOKENS = 1 << 21
#: A sentence ends with a mark, or with a quote or bracket that closes after one.
_SENTENCE_END = tuple((mark + close).encode() for mark in ".!?。！？" for close in ("", *"\"')]”’»」』）"))
#: Few pieces end with the last byte of a sentence end; only those are compared in full.
_MAY_END = np.isin(np.arange(256), [end[-1] for end in _SENTENCE_END])
_LAST_BYTE = itemgetter(-1)
_PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def document_cuts(pieces: list[bytes], ids: list[bytes], longest: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Where a document may be cut, and at what penalty. The end of the
    document, after its end token, is always the last cut and free."""
    if not ids:
        return np.ones(1, np.int64), np.zeros(1)
    ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
    total = int(ends[-1]) + 1
    may_end = np.flatnonzero(_MAY_END[np.frombuffer(bytes(map(_LAST_BYTE, pieces)), np.uint8)[:-1]])
    at = ends[[i for i in may_end.tolist() if pieces[i].endswith(_SENTENCE_END)]]
    if np.diff(at, prepend=0, append=total).max() <= LONG_SENTENCE:
        return np.append(at, total), np.append(np.full(len(at), SENTENCE_CUT), 0.0)
    bounds = np.concatenate([[0], at, [total]])
    more = []
    for i in np.flatnonzero(np.diff(bounds) > LONG_SENTENCE):
        words = ends[np.searchsorted(ends, bounds[i], "right"):np.searchsorted(ends, bounds[i + 1])]
        more.append(words)
        edges = np.concatenate([bounds[i:i + 1], words, bounds[i + 1:i + 2]])
        for j in np.flatnonzero(np.diff(edges) > longest // 2):  # one word of thousands of tokens
            more.append(np.arange(edges[j] + 1, edges[j + 1]))
    words = np.setdiff1d(np.concatenate(more), at) if more else np.zeros(0, np.int64)
    cuts = np.concatenate([at, words, [total]]).astype(np.int64)
    price = np.concatenate([np.full(len(at), SENTENCE_CUT), np.full(len(words), WORD_CUT), [0.0]])
    order = np.argsort(cuts, kind="stable")
    return cuts[order], price[order]


def best_cuts(cuts: np.ndarray, price: np.ndarray, length: int = SEQUENCE) -> list[int]:
    """The cuts, from 0 to the last, that end sequences of at most ``length``
    tokens with the least padding plus penalties. A sequence whose size is a
    power of two needs no padding. Neighbouring cuts are at most ``length`` apart.
    """
    at = np.concatenate([[0], cuts])
    ends, starts, size = [], [], 1
    while size < length:
        start = np.searchsorted(at, at - size)
        ends.append(np.flatnonzero((at[start] == at - size) & (at >= size)))
        starts.append(start[ends[-1]])
        size *= 2
    order = np.argsort(np.concatenate(ends), kind="stable")
    exact = np.concatenate(starts)[order].tolist()  # by end; those of cut i lie between first[i] and first[i + 1]
    first = np.searchsorted(np.concatenate(ends)[order], np.arange(len(at) + 1)).tolist()
    where, prices = at.tolist(), [0.0, *price.tolist()]
    cost, came_from = [0.0] * len(where), [0] * len(where)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # cost + position, rising from the front
    for i in range(1, len(where)):
        end = where[i]
        while end - where[queue[0][1]] > length:
            queue.popleft()
        least, start = queue[0]
        best = least + length - end
        for j in exact[first[i]:first[i + 1]]:
            if cost[j] < best:
                best, start = cost[j], j
        cost[i], came_from[i] = best + prices[i], start
        key = cost[i] + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    chosen, i = [where[-1]], len(where) - 1
    while i:
        i = came_from[i]
        chosen.append(where[i])
    return chosen[::-1]


def pack_documents(docs: DataFrame, tokenizer: str, end: int = END, length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence: doc_id, start (tokens of
    the document before the piece), length, ids_crc32, doc_tokens, sequence_id
    and offset (in the sequence); with ``with_ids`` also the token ids.

    Every document ends with the id ``end``, so an empty or null text is one
    token. Repeated rows are packed each. An empty table gives no rows.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, sequence = encoder(tokenizer), TaskContext.get().partitionId() << 40
        stream: list[tuple[pa.Scalar, np.ndarray, np.ndarray, np.ndarray]] = []
        gathered = 0
        for batch in batches:
            for doc, (pieces, ids) in zip(batch["doc_id"], coder.pieces(t.as_py() for t in batch["text"])):
                cuts, price = document_cuts(pieces, ids, length)
                stream.append((doc, np.append(np.frombuffer(b"".join(ids), "<u4"), np.uint32(end)), cuts, price))
                gathered += cuts[-1]
                if gathered >= STREAM_TOKENS:
                    out, sequence = _sequences(stream, sequence, length, with_ids)
                    yield out
                    stream, gathered = [], 0
        if stream:
            yield _sequences(stream, sequence, length, with_ids)[0]

    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, {_PIECES}" + ", ids array<int>" * with_ids)


def _sequences(stream: list, sequence: int, length: int, with_ids: bool) -> tuple[pa.RecordBatch, int]:
    sizes = np.array([len(ids) for _, ids, _, _ in stream])
    first = np.concatenate([[0], np.cumsum(sizes)])
    chosen = np.array(best_cuts(np.concatenate([cuts + at for (_, _, cuts, _), at in zip(stream, first)]),
                                np.concatenate([price for *_, price in stream]), length))
    begins = np.union1d(first[:-1], chosen[:-1])
    sizes_of = np.diff(np.append(begins, first[-1]))
    doc, window = np.searchsorted(first, begins, "right") - 1, np.searchsorted(chosen, begins, "right") - 1
    ids = np.concatenate([ids for _, ids, _, _ in stream])
    sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(begins.tolist(), sizes_of.tolist())]
    columns = {"doc_id": pa.array([stream[d][0].as_py() for d in doc], stream[0][0].type), "start": begins - first[doc],
               "length": sizes_of, "ids_crc32": np.array(sums, np.int64), "doc_tokens": sizes[doc],
               "sequence_id": sequence + window, "offset": begins - chosen[window]}
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(begins, first[-1]).astype(np.int32)), pa.array(ids.astype(np.int32)))
    return pa.RecordBatch.from_pydict({k: pa.array(v) if isinstance(v, np.ndarray) else v for k, v in columns.items()}), sequence + len(chosen) - 1


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_path(VOCABULARY))
