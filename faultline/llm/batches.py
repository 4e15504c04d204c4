"""Working through Arrow batches of texts in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 8_000_000


def portions(batches: Iterator[pa.RecordBatch], most: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices whose texts hold about ``most`` bytes at
    the most; a longer text has a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right"))
            stop = max(stop, start + 1)
            yield batch.slice(start, stop - start)
            start = stop
