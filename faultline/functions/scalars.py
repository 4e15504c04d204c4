"""Attaching one-row results (totals, bounds, parameters) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Append the columns of the one-row frame ``scalars`` to every row of
    ``df``.

    ``scalars`` is always a global aggregate (``agg`` with no grouping) or a
    single-row frame, so it is broadcast: ``df`` is not shuffled and each
    input row yields exactly one output row. This is how totals, date bounds
    and report texts reach the rows that need them without an unpartitioned
    window.
    """
    return df.crossJoin(F.broadcast(scalars))
