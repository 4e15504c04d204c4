"""Write a corpus as flat token files, and read them by memory map.

A part holds the documents of one doc_id range in three files: ``.ids`` (all
token ids, as unsigned integers of the smallest width that fits the vocabulary),
``.offsets`` (unsigned 64-bit: where each document starts in the part, and the
part's end) and ``.docs`` (signed 64-bit document ids). ``parts.parquet`` lists
the parts in order with the number of tokens before each, a prefix sum. Tasks
write under names of their own and the list names only those that succeeded,
so a repeated task leaves no trace in what is read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.store import documents
from faultline.llm.tokens import encoder, tokenizer_path
from faultline.session import job_dir

VOCABULARY = "word_bpe_49k.json"
END = 2
#: Stands for a null doc_id in a ``.docs`` file.
NO_ID = np.iinfo(np.int64).min
_PARTS = "part long, name string, docs long, tokens long, width int"
_READ = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int) -> DataFrame:
    """Encode ``docs`` in ascending doc_id order (null first) to ``folder``,
    each document followed by the id ``end``; returns the list of parts. A null
    text is an empty one; rows that repeat a doc_id are ordered by text. An empty
    table gives a folder with an empty list."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        coder = encoder(tokenizer)
        width = 2 if max(coder.vocabulary, end + 1) <= 1 << 16 else 4
        store, root = fs.FileSystem.from_uri(folder)
        part, at, written = TaskContext.get().partitionId(), 0, 0
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        with (store.open_output_stream(f"{root}/{name}.ids") as ids_file, store.open_output_stream(f"{root}/{name}.docs") as docs_file,
              store.open_output_stream(f"{root}/{name}.offsets") as offsets_file):
            while batch is not None:
                for (_, ids), doc in zip(coder.pieces(t.as_py() for t in batch["text"]), batch["doc_id"]):
                    ids = np.append(np.frombuffer(b"".join(ids), "<u4"), np.uint32(end))
                    ids_file.write(ids.astype(f"<u{width}").tobytes())
                    offsets_file.write(np.uint64(at).tobytes())
                    docs_file.write(np.int64(NO_ID if doc.as_py() is None else doc.as_py()).tobytes())
                    at, written = at + len(ids), written + 1
                batch = next(batches, None)
            offsets_file.write(np.uint64(at).tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "docs": written, "tokens": at, "width": width}],
                                         pa.schema([("part", pa.int64()), ("name", pa.string()), ("docs", pa.int64()),
                                                    ("tokens", pa.int64()), ("width", pa.int32())]))

    spark = docs.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One row per part comes back, however many documents there are.
    parts = (docs.select("doc_id", "text").repartitionByRange(n, F.asc_nulls_first("doc_id"), F.xxhash64("text"))
             .sortWithinPartitions(F.asc_nulls_first("doc_id"), F.xxhash64("text")).mapInArrow(write, _PARTS).collect())
    parts.sort(key=lambda p: p["part"])
    bases = accumulate((p["tokens"] for p in parts), initial=0)
    listed = spark.createDataFrame([(*p, base) for p, base in zip(parts, bases)], f"{_PARTS}, base long")
    listed.coalesce(1).write.parquet(f"{folder}/parts.parquet")
    return listed


def open_array(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where the file is local."""
    if isinstance(store, fs.LocalFileSystem):
        with store.open_input_file(path) as file:
            return np.memmap(path, kind, "r") if file.size() else np.zeros(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (tokens before the document), n_tokens and ids_crc32 (of
    the ids as little-endian 32-bit integers) of every document in ``folder``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            path = f"{root}/{part['name']}"
            ids = open_array(store, f"{path}.ids", f"<u{part['width']}")
            offsets, doc_ids = open_array(store, f"{path}.offsets", "<u8").astype(np.int64), open_array(store, f"{path}.docs", "<i8")
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(offsets[:-1] + part["base"]), pa.array(np.diff(offsets)),
                 pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = spark.read.parquet(f"{folder}/parts.parquet")
    return parts.repartition(max(1, parts.count()), "name").mapInArrow(read, _READ)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return where each one lies in
    them, read from the files."""
    folder = job_dir(spark, "token-files", fresh=True)
    write_token_files(documents(spark, data_dir), folder, tokenizer_path(VOCABULARY), END)
    return read_token_files(spark, folder)
