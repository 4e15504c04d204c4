"""Tell a text's language by how well each language's dictionary compresses it.

A dictionary is plain text of one language, drawn from labelled documents. The
compressor copies phrases from it, so a text shrinks most with the dictionary
of its own language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.store import documents

#: Each language's dictionary holds at most so many documents and bytes.
SAMPLE_DOCS = 200
DICTIONARY_BYTES = 110_000
#: Short matches tell languages apart, so the compressor looks for three bytes.
SETTINGS = {"compression_level": 3, "window_log": 20, "hash_log": 17, "chain_log": 17, "search_log": 4,
            "min_match": 3, "strategy": zstandard.STRATEGY_GREEDY}
#: A language is trusted if the runner-up needs so much more space.
LEAST_MARGIN = 0.02
UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2
_LETTER = regex.compile(r"\p{L}")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The words of a text in lower case, without digits and marks."""
    return _NOT_LETTERS.sub(" ", text).lower().encode()


def dictionaries(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary per language of ``labelled`` (doc_id, text, lang), passing
    over rows without text or language. Whole documents come first, in hash
    order. Documents that would fill more than an eighth of a dictionary fill
    what room is left, with equal excerpts from their middles."""
    def middle(length: Column | int) -> Column:
        length = F.lit(length).cast("int")
        return F.substr("text", F.greatest(F.lit(0), F.floor((F.length("text") - length) / 2).cast("int")) + 1, length)

    kind = Window.partitionBy("lang", "long")
    share = F.ceil(F.lit(size) / F.count(F.lit(1)).over(kind))
    sample = (labelled.filter(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
              .select("doc_id", "lang", (F.octet_length("text") > size // 8).alias("long"), middle(size).alias("text"))
              .withColumn("place", F.row_number().over(kind.orderBy(F.xxhash64("doc_id"), "doc_id", "text")))
              .filter(F.col("place") <= sample_docs)
              .withColumn("share", share).withColumn("text", F.when(F.col("long"), middle(F.col("share"))).otherwise(F.col("text")))
              .orderBy("lang", "long", "place").collect())
    parts: dict[str, bytes] = {}
    for row in sample:
        parts[row["lang"]] = (parts.get(row["lang"], b"") + letters(row["text"]))[:size]
    return parts


@cache
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=zstandard.ZstdCompressionParameters(**SETTINGS))


def classify(text: str | None, languages: dict[str, bytes]) -> tuple[str, float]:
    """The language of a text, and the share by which the runner-up's output is
    larger, 0 to 1. ``und`` if the text is null or has no letter, or if no
    language is known. Equal sizes go to the first language in order."""
    if not languages or text is None or not _LETTER.search(text):
        return UNKNOWN, 0.0
    data = letters(text)
    sizes = sorted((len(_compressor(content).compress(data)), lang) for lang, content in languages.items())
    return sizes[0][1], (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0


def predict_languages(docs: DataFrame, languages: dict[str, bytes]) -> DataFrame:
    """doc_id, lang_pred, score (the margin) and confident (a margin that is
    not narrow) of every row of ``docs``."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classify(text.as_py(), languages) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([margin for _, margin in found], pa.float64()),
                 pa.array([margin >= LEAST_MARGIN for _, margin in found], pa.bool_())],
                names=["doc_id", "lang_pred", "score", "confident"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double, confident boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))
    return predict_languages(docs, dictionaries(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident")
