"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir). Its result is written as
Parquet and read again as the next stage's ``docs``, so a failed run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.llm.exact_copies import drop_copies
from faultline.llm.jaccard import one_per_group
from faultline.llm.mixing import mixed_documents
from faultline.llm.packing import VOCABULARY, pack_documents
from faultline.llm.quality import good_documents
from faultline.llm.store import documents, stored
from faultline.llm.tokens import tokenizer_path
from faultline.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all texts that differ in white space only."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take words from each source up to its target weight."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into sequences of at most 2048 tokens, with their ids."""
    return pack_documents(docs, tokenizer_path(VOCABULARY), with_ids=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences from all documents under ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
