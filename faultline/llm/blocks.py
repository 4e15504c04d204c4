"""Count keys over a whole corpus and bring the counts back to the texts.

Documents are dealt into blocks of bounded size. Each block sends its distinct
64-bit keys, sorted, to the buckets that own their ranges; a bucket adds up the
counts of all blocks and answers each block in the order it asked. A key that a
third of all documents share is thus one entry per block, not one row per
document, and nothing is ever broadcast. The texts are shuffled once: asking
and answering read the same exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 8_000_000
LEAST_BLOCKS = 16
#: Texts are shuffled more than once, so they are worth some effort to compress.
TEXT_LEVEL = 6

ASKED = "block long, bucket long, keys binary, counts binary"
ANSWERED = "block long, totals binary, bucket long"


def in_blocks(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> tuple[DataFrame, int]:
    """``docs`` dealt into blocks, as rows of (block, docs) where ``docs`` holds
    some documents of the block in compressed form, and the number of blocks,
    which follows the corpus size so that a block stays small."""
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(LEAST_BLOCKS, -(-chars // block_chars))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by("block")
            block = table["block"].to_numpy()
            cuts = [*np.flatnonzero(np.diff(block, prepend=-1)).tolist(), len(block)]
            parts = [_compress(table.slice(a, b - a).drop_columns("block")) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(block[cuts[:-1]], pa.int64()), pa.array(parts, pa.binary())], names=["block", "docs"])

    keyed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n)))
    return keyed.mapInArrow(deal, "block long, docs binary"), n


def _compress(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", TEXT_LEVEL))) as writer:
        writer.write_table(table.combine_chunks())
    return out.getvalue().to_pybytes()


def block_docs(rows: pa.Table) -> pa.Table:
    """The documents of one block, in an order that never varies."""
    parts = [pa.ipc.open_stream(part.as_buffer()).read_all() for part in rows["docs"]]
    return pa.concat_tables(parts).sort_by([("doc_id", "ascending"), ("text", "ascending")])


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers, compressed: their bytes are grouped by significance, so
    that the high bytes of small values are runs of zeros."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).reshape(-1)


def ask(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int, note: bytes | None = None) -> pa.Table:
    """Requests of one block; ``keys`` are distinct and sorted. A ``note`` comes
    back to the block as it is."""
    owner = bucket_of(keys, buckets)
    cuts = np.flatnonzero(np.diff(owner, prepend=-1)) if len(keys) else np.zeros(0, np.int64)
    rows = [(int(owner[a]), pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b].astype(np.uint32)))
            for a, b in zip(cuts, [*cuts[1:], len(keys)])]
    if note is not None:
        rows.append((buckets + block, None, note))
    return pa.table({"block": pa.array([block] * len(rows), pa.int64()),
                     "bucket": pa.array([r[0] for r in rows], pa.int64()),
                     "keys": pa.array([r[1] for r in rows], pa.binary()),
                     "counts": pa.array([r[2] for r in rows], pa.binary())})


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of the key space, so that sorted keys fall into runs."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _add_up(asked: pa.Table) -> pa.Table:
    if asked["keys"].null_count:
        return pa.table({"block": asked["block"], "totals": asked["counts"], "bucket": asked["bucket"]})
    parts = [np.cumsum(unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in asked["keys"]]
    keys, place = np.unique(np.concatenate(parts), return_inverse=True)
    counts = np.concatenate([unpack(c.as_py(), np.uint32) for c in asked["counts"]])
    totals = np.bincount(place, weights=counts, minlength=len(keys)).astype(np.uint64)
    answers, at = [], 0
    for part in parts:
        answers.append(pack(totals[place[at:at + len(part)]]))
        at += len(part)
    return pa.table({"block": asked["block"], "totals": pa.array(answers, pa.binary()), "bucket": asked["bucket"]})


def answers(asked: DataFrame) -> DataFrame:
    """Total count of every requested key over all blocks, in request order."""
    return asked.groupBy("bucket").applyInArrow(_add_up, ANSWERED)


def totals_of(answered: pa.Table, buckets: int) -> tuple[np.ndarray, bytes | None]:
    """The totals of one block's keys, aligned with the keys it asked for, and
    its note."""
    rows = sorted(zip(answered["bucket"].to_pylist(), answered["totals"].to_pylist()))
    note = rows.pop()[1] if rows and rows[-1][0] >= buckets else None
    return np.concatenate([unpack(t, np.uint64) for _, t in rows]) if rows else np.zeros(0, np.uint64), note


def count_over_corpus(blocks: DataFrame, buckets: int,
                      keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(block, totals, bucket): corpus-wide counts of the distinct sorted keys
    that ``keys_of`` finds in each block, with that block's own counts."""
    def requests(table: pa.Table) -> pa.Table:
        keys, counts = keys_of(block_docs(table))
        return ask(table["block"][0].as_py(), keys, counts, buckets)

    return answers(blocks.groupBy("block").applyInArrow(requests, ASKED))
