"""Problem-category mix per brand: cube, lift, similarity and clusters.

Everything here starts from (brand, category) counts, which are already
aggregated and bounded by brands times categories.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.scalars import attach_scalars


def brand_category_cube(pairs: DataFrame) -> DataFrame:
    """Counts per pair, per brand, per category and overall.

    The cube runs over pair counts, not raw rows, so its fourfold expansion
    touches only the aggregated cells.
    """
    gid = F.col("_g")
    level = (F.when(gid == 0, "brand_category").when(gid == 1, "brand")
             .when(gid == 2, "category").otherwise("all"))
    return (pairs.cube("brand", "problem_category")
            .agg(F.sum("cnt").cast("bigint").alias("cnt"), F.grouping_id("brand", "problem_category").alias("_g"))
            .select(level.alias("level"), "brand", "problem_category", "cnt"))


def category_lift_by_brand(pairs: DataFrame) -> DataFrame:
    """(cnt / brand total) / (category total / all rows) per observed pair."""
    brand_tot = pairs.groupBy("brand").agg(F.sum("cnt").alias("brand_total"))
    cat_tot = pairs.groupBy("problem_category").agg(F.sum("cnt").alias("cat_total"))
    total = pairs.agg(F.sum("cnt").alias("total"))
    return (attach_scalars(pairs.join(brand_tot, "brand").join(cat_tot, "problem_category"), total)
            .select("brand", "problem_category", "cnt",
                    ((F.col("cnt") / F.col("brand_total")) / (F.col("cat_total") / F.col("total"))).alias("lift")))


NEIGHBOUR_SCHEMA = "brand string, neighbor string, similarity double"


def brand_similarity(pairs: DataFrame, min_rows: int = 50, k: int = 5, block_size: int = 512) -> DataFrame:
    """For each brand with at least ``min_rows`` rows, the ``k`` brands with
    the most similar category mix by cosine similarity.

    Exact top-k over cosine needs every sizeable brand compared with every
    other, but no pair rows are materialised: brands become dense count
    vectors over the (bounded) category list, are hashed into blocks of
    about ``block_size`` brands, and each pair of blocks is multiplied with
    NumPy in one task, which emits only each brand's ``k`` best neighbours
    from that block. A final ranking over at most ``blocks * k`` rows per
    brand picks the top ``k``. Similarities are rounded to 1e-12 for ranking, so floating-point
    noise counts as a tie and ties go to the lower name.
    """
    vectors = category_count_vectors(pairs, min_rows)
    blocks = max(1, -(-vectors.count() // block_size))
    block = F.pmod(F.xxhash64("brand"), F.lit(blocks)).cast("int")
    left = vectors.select("brand", "vec", block.alias("bi"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("bj"))
    right = vectors.select(F.col("brand").alias("other"), F.col("vec").alias("other_vec"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("bi"), block.alias("bj"))

    def empty() -> pd.DataFrame:
        return pd.DataFrame({"brand": pd.Series([], dtype=object), "neighbor": pd.Series([], dtype=object),
                             "similarity": pd.Series([], dtype=float)})

    def best(left_pdf: pd.DataFrame, right_pdf: pd.DataFrame) -> pd.DataFrame:
        if left_pdf.empty or right_pdf.empty:
            return empty()
        a = np.vstack(left_pdf["vec"].to_numpy()).astype(float)
        b = np.vstack(right_pdf["other_vec"].to_numpy()).astype(float)
        sims = (a @ b.T) / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        names_a, names_b = left_pdf["brand"].to_numpy(), right_pdf["other"].to_numpy()
        out = []
        for i, name in enumerate(names_a):
            row = [(round(float(sims[i, j]), 12), names_b[j], float(sims[i, j]))
                   for j in range(len(names_b)) if names_b[j] != name]
            row.sort(key=lambda t: (-t[0], t[1]))
            out += [(name, nb, sim) for _, nb, sim in row[:k]]
        if not out:
            return empty()
        return pd.DataFrame(out, columns=["brand", "neighbor", "similarity"])

    candidates = left.groupBy("bi", "bj").cogroup(right.groupBy("bi", "bj")).applyInPandas(best, NEIGHBOUR_SCHEMA)
    w = Window.partitionBy("brand").orderBy(F.round("similarity", 12).desc(), F.col("neighbor").asc())
    return (candidates.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("brand", "rank", "neighbor", "similarity"))


def category_count_vectors(pairs: DataFrame, min_rows: int) -> DataFrame:
    """Brands with at least ``min_rows`` rows and their counts per category
    as a dense array over the sorted category list."""
    cats = pairs.select("problem_category").distinct().agg(F.sort_array(F.collect_list("problem_category")).alias("cats"))
    totals = pairs.groupBy("brand").agg(F.sum("cnt").alias("rows"),
                                        F.map_from_entries(F.collect_list(F.struct("problem_category", "cnt"))).alias("m"))
    return (attach_scalars(totals.filter(F.col("rows") >= min_rows), cats)
            .select("brand", F.transform("cats", lambda c: F.coalesce(F.col("m")[c], F.lit(0)).cast("double")).alias("vec")))


def category_mix_vectors(pairs: DataFrame, min_rows: int = 50) -> DataFrame:
    """Brands with at least ``min_rows`` rows and their category shares as a
    dense array over the sorted list of categories."""
    cats = pairs.select("problem_category").distinct().agg(F.sort_array(F.collect_list("problem_category")).alias("cats"))
    totals = pairs.groupBy("brand").agg(F.sum("cnt").alias("rows"),
                                        F.map_from_entries(F.collect_list(F.struct("problem_category", "cnt"))).alias("m"))
    return (attach_scalars(totals.filter(F.col("rows") >= min_rows), cats)
            .select("brand", "rows", F.transform("cats", lambda c: F.coalesce(F.col("m")[c], F.lit(0)) / F.col("rows"))
                    .alias("mix")))


def brand_problem_clusters(pairs: DataFrame, k: int = 6, min_rows: int = 1, seed: int = 7) -> DataFrame:
    """Cluster all brands by category mix with k-means (Spark ML).

    Output: brand, cluster, rows, and the cluster's leading category (the
    category with the largest share in the cluster centre).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = category_mix_vectors(pairs, min_rows).withColumn("features", array_to_vector("mix"))
    if vectors.isEmpty():
        return vectors.select("brand", F.lit(0).alias("cluster"), "rows", F.lit("").alias("leading_category"))
    model = KMeans(k=k, seed=seed, maxIter=10, featuresCol="features", predictionCol="cluster").fit(vectors)
    assigned = model.transform(vectors).select("brand", "rows", F.col("cluster").cast("int").alias("cluster"))
    cats = pairs.select("problem_category").distinct().agg(F.sort_array(F.collect_list("problem_category")).alias("cats"))
    spark = pairs.sparkSession
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    lead = (attach_scalars(centres, cats)
            .select("cluster", F.element_at("cats", F.array_position("centre", F.array_max("centre")).cast("int"))
                    .alias("leading_category")))
    return assigned.join(F.broadcast(lead), "cluster").select("brand", "cluster", "rows", "leading_category")
