"""Reject documents whose rule statistics are unusual.

Fixed rules reject very short and very repetitive texts. An isolation forest
judges the rest: random splits of the statistics separate an unusual document
from the others after few steps. The forest is grown on a bounded sample of
labelled documents, and the path length below which a document goes is set
where it rejects most bad ones while keeping nearly all good ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.store import documents
from faultline.llm.words import SPACES
from faultline.sources.tables import read_table

#: At most so many labelled documents train the forest and set its threshold.
SAMPLE_ROWS = 20_000
TREES = 200
TREE_ROWS = 256
DEPTH = 8
#: Rejecting a share of the good labelled documents is so many times worse than
#: keeping the same share of the bad ones.
GOOD_WEIGHT = 20
LEAST_WORDS = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATES = ("symbols", "marks", "upper_case", "words_without_letter")
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found twice or more."""
    triples = list(zip(words, words[1:], words[2:]))
    if len(set(triples)) == len(triples):
        return 0
    times, total, covered = Counter(triples), 0, 0
    for i, triple in enumerate(triples):
        if times[triple] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and rates of one text; a null text is an empty one."""
    data = (text or "").encode()
    words = data.split()
    bare = data.translate(None, SPACES)
    chars = len((text or "")) - (len(data) - len(bare))
    without = lambda some: len(bare) - len(bare.translate(None, some))
    lines = [line for line in data.split(b"\n") if line.translate(None, SPACES)]
    symbols, duplicates, repeats = without(_SYMBOLS), len(lines) - len(set(lines)), repeated_words(words)
    n, odd = max(1, len(words)), sum(not (word[:1].isalpha() or word[0] > 127) for word in words)
    rates = [symbols / n, without(_MARKS) / n, without(_UPPER) / max(1, chars), odd / n]
    # In steps of a tenth, so that one address or quoted phrase in a short text is no anomaly.
    return [len(words), chars, symbols, duplicates, repeats], [round(rate, 1) for rate in rates]


def expected_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among n rows."""
    n = np.maximum(n, 2).astype(float)
    return np.where(n > 2, 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n, 1.0)


@dataclass
class Forest:
    """Trees as complete binary heaps. Node i splits on ``feature[:, i]`` at
    ``cut[:, i]``; ``length`` is the path length of each lowest node."""

    feature: np.ndarray
    cut: np.ndarray
    length: np.ndarray

    @classmethod
    def grow(cls, rows: np.ndarray, trees: int = TREES, seed: int = 0) -> Forest:
        random, inner = np.random.default_rng(seed), (1 << DEPTH) - 1
        feature, cut = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
        length = np.zeros((trees, inner + 1))
        for tree in range(trees):
            sample = rows[random.choice(len(rows), min(TREE_ROWS, len(rows)), replace=False)]
            todo = [(0, 0, sample, None)]
            while todo:
                node, depth, part, ended = todo.pop()
                if depth == DEPTH:
                    length[tree, node - inner] = ended if ended is not None else depth + (expected_path(len(part)) if len(part) > 1 else 0)
                    continue
                low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(rows.shape[1]),) * 2
                wide = np.flatnonzero(high > low)
                if ended is None and not len(wide):
                    ended = depth + (expected_path(len(part)) if len(part) > 1 else 0)
                if ended is None:
                    f = random.choice(wide)
                    feature[tree, node], cut[tree, node] = f, random.uniform(low[f], high[f])
                right = part[:, feature[tree, node]] > cut[tree, node]
                todo += [(2 * node + 1, depth + 1, part[~right], ended), (2 * node + 2, depth + 1, part[right], ended)]
        return cls(feature, cut, length)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; higher for rows that few splits set apart."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, length in zip(self.feature, self.cut, self.length):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            total += length[node - len(feature)]
        return 2 ** (-total / len(self.feature) / expected_path(np.array(TREE_ROWS)))


def best_threshold(good: np.ndarray, bad: np.ndarray, good_weight: float = GOOD_WEIGHT) -> float:
    """The anomaly above which documents go, midway between the last value kept
    and the first bad one caught. If no cut is worth its good documents, or one
    kind is missing, nothing goes."""
    if not len(good) or not len(bad):
        return np.inf
    good, bad, cuts = np.sort(good), np.sort(bad), np.unique(np.append(good, bad))
    above = lambda kind: 1 - np.searchsorted(kind, cuts, "right") / len(kind)
    gain = above(bad) - good_weight * above(good)
    best = int(gain.argmax())
    return float((cuts[best] + bad[bad > cuts[best]].min()) / 2) if gain[best] > 0 else np.inf


@dataclass
class Rules:
    """The fixed rules, and the forest's where there is one."""

    forest: Forest | None
    threshold: float

    @classmethod
    def learn(cls, docs: DataFrame, labels: DataFrame) -> Rules:
        """From a bounded sample of labelled documents that pass the fixed rules."""
        known = (labels.filter("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
                 .join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
        known = known.select(F.col("doc_id").alias("known_id"), "quality")

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, rates, failed = statistics_of(batch["text"])
                yield pa.RecordBatch.from_arrays([batch["quality"].filter(pa.array(~failed)), pa.array(rates[~failed].tolist(), pa.list_(pa.float64()))],
                                                 names=["quality", "rates"])

        sample = (docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("known_id"))
                  .select(F.col("quality").cast("int"), "text").mapInArrow(measure, "quality int, rates array<double>")
                  .orderBy("quality", "rates").toArrow())
        rates = np.array(sample["rates"].to_pylist(), float).reshape(-1, len(RATES))
        good = np.array(sample["quality"].to_pylist(), int) == 1
        if not len(rates):
            return cls(None, np.inf)
        forest = Forest.grow(rates)
        return cls(forest, best_threshold(forest.anomaly(rates[good]), forest.anomaly(rates[~good])))

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Counts, whether the fixed rules fail, anomaly, and whether it stays."""
        counts, rates, failed = statistics_of(texts)
        anomaly = self.forest.anomaly(rates) if self.forest else np.zeros(len(rates))
        return counts, failed, anomaly, ~failed & (anomaly <= self.threshold)


def statistics_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts and rates of each text, and whether the fixed rules reject it."""
    found = [statistics(text.as_py()) for text in texts]
    counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
    failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > 50 * counts[:, 0])
    return counts, np.array([r for _, r in found], float).reshape(-1, len(RATES)), failed


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the counts, ``base_failed``, ``anomaly`` and ``kept`` of every row.

    A null or empty text has no words and fails the fixed rules. ``labels`` has
    doc_id and quality (1 good, 0 bad, null unknown); without both kinds only
    the fixed rules apply. Repeated rows are judged alike; no rows give no rows.
    """
    rules = Rules.learn(docs, labels)

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, anomaly, kept = rules.apply(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (*counts.T, failed, anomaly, kept))],
                                             names=["doc_id", *COUNTS, "base_failed", "anomaly", "kept"])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(
        verdicts, f"doc_id {dict(docs.dtypes)['doc_id']}, {counts}, base_failed boolean, anomaly double, kept boolean")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    rules = Rules.learn(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(rules.apply(batch["text"])[3]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is fit for training."""
    return judge(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
