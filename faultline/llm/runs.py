"""Find stretches of a text that repeat one phrase at least four times over.

A phrase of q words repeated is a run with period q. For each scale s, a power of
two, the names of all stretches of s words are known, and every s / 2 neighbouring
stretches elect the one with the least name. Inside a run whose period is at most
s and above s / 2, the same stretches are elected again one period later, and no
equal stretch lies between. So neighbours among the elected ones of equal name
are seeds: they lie a period apart, and comparing words outwards from them finds
the whole run. Periods of a few words are too short for that; there, each word is
compared directly with the one so many words before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.batches import portions
from faultline.llm.words import Words, join_names, split_words

#: A run holds its phrase at least so often, and at least so many words.
TIMES = 4
LEAST_WORDS = 6
#: Periods up to this many words are found by direct comparison.
DIRECT = 8


def word_numbers(words: Words) -> np.ndarray:
    """Equal words get equal numbers, different words different ones."""
    length = words.end - words.start
    ends = np.cumsum(length)
    # The bytes of all words without the gaps between them.
    inside = np.repeat(words.start - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.append(0, ends).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(words.data[inside])])
    return column.dictionary_encode().indices.to_numpy()


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of at least ``least`` true values."""
    edge = np.flatnonzero(np.diff(same.astype(np.int8), prepend=0, append=0))
    start, end = edge[::2], edge[1::2]
    long = end - start >= least
    return start[long], end[long]


def _length(period: int) -> int:
    return max(LEAST_WORDS, TIMES * period)


def _is_least(numbers: np.ndarray, start: int, period: int) -> bool:
    """Whether the run from ``start`` has no smaller period. One would divide this
    one, since the run holds its phrase more than twice."""
    phrase = numbers[start:start + period]
    return not any(period % part == 0 and np.array_equal(phrase, np.roll(phrase, part)) for part in range(1, period // 2 + 1))


def _seeds(names: np.ndarray, text: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of elected stretches of ``scale`` words, and how far on the next one of
    equal name is, where that is a period of this scale. ``names`` are theirs."""
    span = scale // 2
    if len(names) < span + 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    best, width = np.arange(len(names)), 1
    while width < span:  # the first least name among twice as many neighbours
        left, right = best[:-width], best[width:]
        best = np.where(names[right] < names[left], right, left)
        width *= 2
    elected = np.unique(best)
    order = elected[np.argsort(names[elected], kind="stable")]
    here, there = order[:-1], order[1:]
    apart = there - here
    good = (names[here] == names[there]) & (apart > span) & (apart <= scale) & (text[here] == text[there])
    return here[good], apart[good]


def find_runs(numbers: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a row of words, given their numbers
    and the text that each belongs to, by start and then period. A run never
    leaves its text."""
    runs = []
    for period in range(1, DIRECT + 1):
        same = (numbers[:-period] == numbers[period:]) & (text[:-period] == text[period:])
        for start, end in zip(*_stretches(same, _length(period) - period)):
            if _is_least(numbers, start, period):
                runs.append((int(start), int(end - start + period), period))
    longest = int(np.bincount(text).max()) if len(text) else 0
    names, scale = _scrambled(numbers), 1
    while DIRECT < longest // TIMES and scale // 2 < longest // TIMES:
        if scale > DIRECT:
            runs += _runs_of_scale(numbers, text, names, scale)
        names = join_names(names[:-scale], names[scale:])
        scale *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _scrambled(numbers: np.ndarray) -> np.ndarray:
    return join_names(numbers.astype(np.uint64), np.uint64(1))


def _runs_of_scale(numbers: np.ndarray, text: np.ndarray, names: np.ndarray, scale: int) -> list[tuple[int, int, int]]:
    places, periods = _seeds(names, text, scale)
    order = np.lexsort((places, periods))
    runs, done, last = [], 0, 0
    for place, period in zip(places[order].tolist(), periods[order].tolist()):
        if period == last and place < done:
            continue  # within the stretch that an earlier seed grew into
        start, end = _grow(numbers, text, place, period)
        done, last = end, period
        if end - start + period >= _length(period) and _is_least(numbers, start, period):
            runs.append((start, end - start + period, period))
    return runs


def _grow(numbers: np.ndarray, text: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """The largest [start, end) around ``place`` whose words return a period later."""
    end, step = place, 64
    while True:
        stop = min(end + step, len(numbers) - period)
        same = (numbers[end:stop] == numbers[end + period:stop + period]) & (text[end:stop] == text[end + period:stop + period])
        end += len(same) if same.all() else int(same.argmin())
        if end < stop or stop == len(numbers) - period:
            break
        step *= 2
    start, step = place, 64
    while start:
        low = max(0, start - step)
        same = (numbers[low:start] == numbers[low + period:start + period]) & (text[low:start] == text[low + period:start + period])
        start -= len(same) if same.all() else int(same[::-1].argmin())
        if start > low:
            break
        step *= 2
    return start, end


@dataclass
class Collapsed:
    """Texts whose runs are cut to one phrase each."""

    #: (start, length, period) of each text's runs, words counted from 0.
    runs: list[list[tuple[int, int, int]]]
    #: The words that stay, joined by one space.
    texts: pa.Array


def collapse(texts: pa.Array) -> Collapsed:
    words = split_words(texts)
    owner = words.text
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    change = np.zeros(len(owner) + 1, np.int64)
    for start, length, period in find_runs(word_numbers(words), owner):
        text = int(owner[start])
        runs[text].append((start - int(words.first[text]), length, period))
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    of = owner[kept]
    # Every word brings a space along but the last of its text.
    spaced = np.diff(of, append=-1) == 0
    length = words.end[kept] - words.start[kept] + spaced
    ends = np.cumsum(length)
    data = words.data[np.repeat(words.start[kept] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
    data[ends[spaced] - 1] = ord(" ")
    offsets = np.append(0, ends)[np.searchsorted(of, np.arange(len(texts) + 1))].astype(np.int64)
    return Collapsed(runs, pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and text of every row of ``docs``.

    runs lists each stretch of six words or more in which a phrase stands at least
    four times in a row, as start (from 0), length and period in words, by start
    and then period. A stretch is as long as the repetition goes on, part of a
    phrase at its end included, and its period is the smallest there is. text holds
    the words that stay, joined by one space: of every run the first phrase. A null
    text is an empty one. Rows are judged each on its own, so repeated rows and ids
    do no harm; no rows give no rows.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for part in portions(batches):
            found = collapse(part["text"])
            rows = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found.runs]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rows, kind), found.texts.cast(pa.string())], names=["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {dict(docs.dtypes)['doc_id']}, runs array<struct<start:long,length:long,period:long>>, text string")


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """One line per document of ``collapse_runs``: the number of runs, the longest
    one (then the first, then that of the smallest period) and how often it holds
    its phrase in thousandths, and digests of all runs and of the text that stays."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), F.concat_ws("\n", lines, F.array(F.lit(""))).alias("lines"), "text")
            .select("doc_id", "n_runs", (-F.col("top.s")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.p")).alias("period"),
                    F.floor(1000 * F.col("top.length") / -F.col("top.p")).cast("long").alias("exponent_milli"),
                    F.sha2("lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
