"""Orderings shared by ranking and de-duplication.

Strings compare by code point (Spark's binary UTF-8 order). Rankings sort
by count descending, then by their keys ascending with NULLs last, so ties
never depend on storage order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_then_keys(count_col: str, *keys: str) -> list[Column]:
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def nulls_last_key(cols: list[str]) -> Column:
    """A struct that sorts rows by ``cols`` ascending with NULLs last.

    Each value is preceded by a flag that is true for NULL, so in struct
    comparison a value beats NULL. Used with ``min`` to pick a first row per
    group through a partial (map-side) aggregate instead of a window sort,
    which keeps a hot key from landing whole in one task.
    """
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)
