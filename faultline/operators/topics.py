"""Latent topics of many short texts by expectation maximisation.

A pass reads every text once: its terms are shared out among the topics, and
the sums over all texts are the topics of the next pass. Only these sums, one
row per term, leave the tasks, so a pass grows with the texts and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How often a text's topics and the topics of its terms are adjusted to each other in a pass.
ROUNDS = 3
#: Terms that each topic has beforehand: in a text, over all topics, and of each kind.
TEXT_PRIOR, TERM_PRIOR = 50.0, 0.1


def share_out(terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """How much of each entry belongs to each topic. An entry is a term of a text
    and its count; text i has the next ``sizes[i]`` entries, at least one.
    ``likely`` holds each term's probability in each topic."""
    starts, k = np.cumsum(sizes) - sizes, likely.shape[1]
    by_term, mix = likely[terms], np.ones((len(sizes), k), likely.dtype)
    for _ in range(ROUNDS):
        shares = np.repeat(mix, sizes, axis=0)
        shares *= by_term
        shares *= (counts / shares.sum(axis=1))[:, None]
        mix = np.add.reduceat(shares, starts) + likely.dtype.type(TEXT_PRIOR / k)
    return shares


def fit_topics(texts: DataFrame, k: int, features: int, passes: int, seed: int) -> np.ndarray:
    """Each term's probability in each topic (``features`` rows, ``k`` columns).

    ``texts`` has a sparse vector ``features`` of term counts per text, none of
    them empty. The start depends on ``seed`` alone, not on how rows are spread.
    """
    likely = np.random.default_rng(seed).random((features, k)) + TERM_PRIOR
    for _ in range(passes):
        current = (likely / likely.sum(axis=0)).astype(np.float32)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((k, features))
            for batch in batches:
                terms, counts = (batch["features"].field(name) for name in ("indices", "values"))
                sizes, terms = terms.value_lengths().to_numpy(), terms.flatten().to_numpy()
                shares = share_out(terms, counts.flatten().to_numpy().astype(np.float32), sizes, current)
                for topic in range(k):
                    sums[topic] += np.bincount(terms, shares[:, topic], features)
            found = np.flatnonzero(sums.any(axis=0))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * k), pa.array(sums.T[found].reshape(-1)))
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), lists], names=["term", "shares"])

        parts = texts.select("features").mapInArrow(add_up, "term int, shares array<double>")
        likely = np.full((features, k), TERM_PRIOR)
        for term, *shares in parts.groupBy("term").agg(*[F.sum(F.col("shares")[i]) for i in range(k)]).collect():
            likely[term] += shares
    likely -= TERM_PRIOR
    return likely / likely.sum(axis=0)
