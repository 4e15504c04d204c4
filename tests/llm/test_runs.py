"""Runs found by seeds against trying every period at every word."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from faultline.llm import runs


def all_runs(words):
    """Every run, from its definition."""
    n, found = len(words), set()
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                stretch = words[start:start + length]
                if not any(all(a == b for a, b in zip(stretch, stretch[q:])) for q in range(1, period)):
                    found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def texts_with_runs():
    """Made-up texts: random words of few kinds, phrases of many lengths repeated
    whole and in part, runs side by side, nested and one word apart."""
    random = np.random.default_rng(4)
    words = lambda n, kinds: [f"w{i}" for i in random.integers(0, kinds, n)]
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "a b a b a b a", "a b a b a b a b", "x " * 300]
    for kinds in (1, 2, 3):
        texts += [" ".join(words(n, kinds)) for n in (20, 90, 200)]
    for period in (2, 3, 7, 8, 9, 12, 15, 16, 17, 24, 31, 32, 33, 50, 64, 65, 100):
        for kinds in (2, 900):
            phrase = words(period, kinds)
            for length in (4 * period - 1, 4 * period, 5 * period + period // 2):
                texts.append(" ".join(words(int(random.integers(0, 9)), 900) + (phrase * 6)[:length] + words(int(random.integers(0, 9)), 900)))
    inner = words(5, 900)
    texts.append(" ".join((inner * 5 + words(7, 900)) * 5))
    texts.append(" ".join(words(40, 900) * 4 + words(40, 900) * 5))
    return texts


def test_runs_of_many_texts_at_once():
    texts = texts_with_runs()
    got = runs.collapse(pa.array(texts))
    for text, found, kept in zip(texts, got.runs, got.texts.to_pylist()):
        words = (text or "").split()
        assert found == all_runs(words), text
        assert kept == without_repeats(words, found)


def test_long_text():
    words = [f"v{i}" for i in range(30_000)]
    words[5000:5000 + 9000] = (words[:2000] * 5)[:9000]
    words[20_000:20_400] = ["z", "y"] * 200
    assert runs.collapse(pa.array([" ".join(words)])).runs == [[(5000, 9000, 2000), (20_000, 400, 2)]]


def test_summary(spark):
    texts = texts_with_runs()
    docs = spark.createDataFrame([(i, text, "en", [1], "d") for i, text in enumerate(texts)] + [(None, "a " * 8, "en", [1], "d")],
                                 "doc_id long, text string, lang string, runs array<int>, start string")
    got = {r["doc_id"]: r for r in runs.summarise_runs(runs.collapse_runs(docs)).collect()}
    assert len(got) == len(texts) + 1 and got[None]["length"] == 8
    for i, text in enumerate(texts):
        words, row = (text or "").split(), got[i]
        found = all_runs(words)
        top = min(found, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(found), *top)
        assert row["exponent_milli"] == (1000 * top[1] // top[2] if found else None)
        assert row["runs_sha256"] == sha256("".join(f"{s},{n},{p}\n" for s, n, p in found).encode()).hexdigest()
        assert row["collapsed_sha256"] == sha256(without_repeats(words, found).encode()).hexdigest()
    assert runs.collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_random_phrases(seed):
    random = np.random.default_rng(seed)
    texts = []
    for _ in range(60):
        phrase = [f"p{i}" for i in random.integers(0, random.integers(2, 50), random.integers(1, 90))]
        texts.append(" ".join((phrase * 9)[:random.integers(1, 8 * len(phrase))] + [f"q{i}" for i in range(random.integers(0, 5))]))
    assert runs.collapse(pa.array(texts)).runs == [all_runs(text.split()) for text in texts]
