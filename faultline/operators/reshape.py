"""Reshaping ranked rows into dashboard shapes: axes, a dense matrix,
heatmap triples and aligned chart lists.

All inputs here are already cut to a fixed size (top 200 cells, top-k
lists) or aggregated, so collecting them into one row stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.scalars import attach_scalars


def axis_order(cells: DataFrame, col: str, axis: str | None = None) -> DataFrame:
    """Index labels of ``col`` 0, 1, 2, ... by the rank of their first cell.

    A brand therefore ranks by its largest cell, not by its total.
    """
    first = cells.groupBy(F.col(col).alias("label")).agg(F.min("rank").alias("_first"))
    out = first.withColumn("idx", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int"))
    if axis is not None:
        out = out.withColumn("axis", F.lit(axis))
    return out.drop("_first")


def cross_axes(cells: DataFrame) -> DataFrame:
    """Both matrix axes as (axis, idx, label) rows."""
    brands = axis_order(cells, "brand", "brand")
    cats = axis_order(cells, "problem_category", "category")
    return brands.unionByName(cats).select("axis", "idx", "label")


def _indexed_cells(cells: DataFrame) -> DataFrame:
    brands = axis_order(cells, "brand").select(F.col("label").alias("brand"), F.col("idx").alias("y"))
    cats = axis_order(cells, "problem_category").select(F.col("label").alias("problem_category"),
                                                          F.col("idx").alias("x"))
    return cells.join(brands, "brand").join(cats, "problem_category")


def cross_matrix(cells: DataFrame) -> DataFrame:
    """One row: brand labels, category labels and the zero-filled matrix.

    ``data[i][j]`` is the count of cell (brands[i], categories[j]) when that
    cell is among the given cells, else 0. Each matrix row is built from the
    cells of that brand scattered into a zero list of the category count.
    """
    indexed = _indexed_cells(cells)
    n_cats = F.size(F.col("categories"))
    per_brand = (indexed.groupBy("y", "brand")
                 .agg(F.map_from_entries(F.collect_list(F.struct("x", "cnt"))).alias("row_map")))
    cats = (axis_order(cells, "problem_category")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("idx", "label"))),
                             lambda e: e["label"]).alias("categories")))
    rows = (attach_scalars(per_brand, cats)
            .select("y", "brand", "categories",
                    F.transform(F.sequence(F.lit(0), n_cats - 1),
                                lambda j: F.coalesce(F.col("row_map")[j], F.lit(0).cast("bigint"))).alias("row")))
    return (rows.groupBy()
            .agg(F.array_sort(F.collect_list(F.struct("y", "brand", "row"))).alias("_rows"),
                 F.first("categories", ignorenulls=True).alias("categories"))
            .select(F.transform("_rows", lambda r: r["brand"]).alias("brands"),
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                    F.transform("_rows", lambda r: r["row"]).alias("data")))


def heatmap_cells(cells: DataFrame, rows: int = 15) -> DataFrame:
    """Positive cells of the first ``rows`` matrix rows as (x, y, cnt)."""
    return (_indexed_cells(cells)
            .filter((F.col("y") < rows) & (F.col("cnt") > 0))
            .select("x", "y", "cnt"))


def aligned_lists(ranked: DataFrame, order_col: str, columns: dict[str, str]) -> DataFrame:
    """One row of parallel lists, in ``order_col`` order.

    Rows are collected as structs so a NULL label keeps its place instead of
    being dropped, which would misalign the lists. ``columns`` maps output
    list names to source columns.
    """
    src = list(dict.fromkeys(columns.values()))
    packed = ranked.select(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in src]).alias("_r"))
    collected = packed.agg(F.array_sort(F.collect_list("_r")).alias("_rows"))
    return collected.select(*[F.transform("_rows", _field(c)).alias(name)
                              for name, c in columns.items()])


def _field(name: str):
    return lambda r: r.getField(name)
