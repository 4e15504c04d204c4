"""Remove passages that occur more than once in the corpus.

Recompression shortens a text: a run of one word becomes a symbol; then, in
rounds, every pair whose left symbol falls in one half of the alphabet and whose
right symbol in the other becomes a symbol. Names are fingerprints of what they
stand for and a pair is judged by its own two symbols alone, so equal passages
get equal symbols everywhere but near their edges. For each window of words,
the symbols that its surroundings cannot have changed are known; the least
pair of them by name is the window's anchor. Anchors are few, and a window can
only repeat if its anchor does. So the corpus is asked twice: which anchors
repeat, then which of the windows with a repeated anchor do.

Names have 64 bits: among n windows, a false match has odds of n^2 / 2^65.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from faultline.llm.blocks import ASKED, answers, ask, block_docs, count_over_corpus, in_blocks, totals_of
from faultline.llm.store import documents
from faultline.llm.words import Words, join_names, mix, split_words, window_names

WINDOW = 35
#: After so many rounds a symbol covers three words on average, which leaves most
#: windows of 35 words several symbols that nothing outside can change.
ROUNDS = 4


def anchors(names: np.ndarray, text: np.ndarray, window: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window of ``window`` words, given each word's name and
    text, and the names of all pairs of symbols. An anchor depends on nothing but
    the window's own words."""
    n = len(names) - window + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    left, right = np.arange(n), np.arange(n) + window  # symbols [left, right) are safe for window i
    # A run of one word may go on outside the window, so its first and last run are not safe.
    begins = np.append(True, (names[1:] != names[:-1]) | (text[1:] != text[:-1]))
    run = np.cumsum(begins) - 1
    length = np.diff(np.append(np.flatnonzero(begins), len(names)))
    left, right = run[left] + 1, run[right - 1]
    symbols, text = names[begins], text[begins]
    symbols = np.where(length > 1, join_names(symbols, length.astype(np.uint64)), symbols)
    for turn in range(rounds):
        opens = mix(symbols + np.uint64(turn + 1)) & np.uint64(1) == 0
        joined = np.zeros(len(symbols), bool)
        joined[1:] = opens[:-1] & ~opens[1:] & (text[1:] == text[:-1])
        # Outside its window, the first safe symbol may close a pair and the last may open one.
        shorter = right > left
        left = left + (shorter & ~opens[np.minimum(left, len(opens) - 1)])
        right = right - ((right > left) & opens[right - 1])
        place = np.cumsum(~joined) - 1
        left, right = np.append(place, place[-1] + 1)[left], np.append(place, place[-1] + 1)[right]
        head = np.flatnonzero(~joined)
        paired = np.append(joined[1:], False)[head]
        symbols, text = np.where(paired, join_names(symbols[head], symbols[np.minimum(head + 1, len(symbols) - 1)]), symbols[head]), text[head]
    pairs = join_names(symbols[:-1], symbols[1:])
    return least_pair(pairs, left, right, window_names(names, window)), pairs


def least_pair(pairs: np.ndarray, left: np.ndarray, right: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    """For each i, the least name of two neighbours among symbols left to
    right - 1; where fewer than two are safe, the window's own name stands in."""
    count = right - left - 1
    anchor, some = otherwise.copy(), np.flatnonzero(count > 0)
    width, least = 1, pairs
    while len(some):
        now = some[(count[some] >= width) & (count[some] < 2 * width)]
        anchor[now] = np.minimum(least[left[now]], least[right[now] - 1 - width])
        some = some[count[some] >= 2 * width]
        if len(some):
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return anchor


@dataclass
class Windows:
    """All windows that lie in one text: where each starts among the words, its
    name and its anchor."""

    words: Words
    start: np.ndarray
    name: np.ndarray
    anchor: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, length: int) -> Windows:
        words = split_words(texts)
        names, text = words.names(), words.text
        start = np.flatnonzero(text[:max(0, len(text) - length + 1)] == text[length - 1:])
        anchor, pairs = anchors(names, text, length)
        return cls(words, start, window_names(names, length)[start], anchor[start], pairs)

    def anchor_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct anchors and how many places each one has."""
        keys = np.unique(self.anchor)
        places = np.concatenate([self.pairs, self.name[self.anchor == self.name]])
        at = np.minimum(np.searchsorted(keys, places), max(0, len(keys) - 1))
        return keys, np.bincount(at[keys[at] == places], minlength=len(keys)) if len(keys) else np.zeros(0, np.int64)


def kept_words(docs: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and, with ``with_text``, kept_text
    of every row of ``docs``.

    A word goes if it lies in ``window`` consecutive words of its text that also
    start anywhere else, in the same text too; repeated rows thus remove each
    other. Judgement rests on the texts as given. The words that stay are joined
    by single spaces. A null text has no words; no rows give no rows.
    """
    blocks, n = in_blocks(docs.select("doc_id", "text"))

    def ask_windows(rows: pa.Table, totals: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return ask(0, np.zeros(0, np.uint64), np.zeros(0), n)
        found = Windows.of(block_docs(rows)["text"], window)
        repeated = totals_of(totals, n)[0] > 1
        maybe = repeated[np.searchsorted(found.anchor_counts()[0], found.anchor)]
        return ask(rows["block"][0].as_py(), *np.unique(found.name[maybe], return_counts=True), n, np.packbits(maybe).tobytes())

    def remove(rows: pa.Table, totals: pa.Table) -> pa.Table:
        docs = block_docs(rows)
        found = Windows.of(docs["text"], window)
        counts, note = totals_of(totals, n)
        maybe = np.unpackbits(np.frombuffer(note, np.uint8), count=len(found.name)).astype(bool)
        start, name = found.start[maybe], found.name[maybe]
        start = start[counts[np.searchsorted(np.unique(name), name)] > 1] if len(name) else start
        change = np.bincount(start, minlength=len(found.words.start) + 1) - np.bincount(start + window, minlength=len(found.words.start) + 1)
        return _kept(docs, found.words, np.cumsum(change)[:-1] == 0, with_text)

    by_block = blocks.groupBy("block")
    anchor_totals = count_over_corpus(blocks, n, lambda docs: Windows.of(docs["text"], window).anchor_counts())
    window_totals = answers(by_block.cogroup(anchor_totals.groupBy("block")).applyInArrow(ask_windows, ASKED))
    columns = f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return by_block.cogroup(window_totals.groupBy("block")).applyInArrow(remove, columns)


def _kept(docs: pa.Table, words: Words, stays: np.ndarray, with_text: bool) -> pa.Table:
    data = words.data.tobytes()
    texts = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        chosen = np.flatnonzero(stays[a:b]) + a
        texts.append(b" ".join([data[i:j] for i, j in zip(words.start[chosen].tolist(), words.end[chosen].tolist())]))
    removed = np.bincount(words.text[~stays], minlength=len(docs))
    out = {"doc_id": docs["doc_id"], "n_words": words.counts, "n_removed": removed,
           "kept_sha256": [hashlib.sha256(text).hexdigest() for text in texts]}
    if with_text:
        out["kept_text"] = pa.array([text.decode() for text in texts], pa.string())
    return pa.table(out)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of 35 words or more that
    occur elsewhere, and the digest of what is left."""
    return kept_words(documents(spark, data_dir), with_text=False).select("doc_id", "n_words", "n_removed", "kept_sha256")
