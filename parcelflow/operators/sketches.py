"""Cheap summaries with stated error: distinct counts, quantiles, heavy hitters,
ranked lists and reproducible samples.

* Distinct parcels use HyperLogLog++ (``approx_count_distinct``), whose registers merge
  map-side: the shuffle carries one small sketch per group and partition.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``); accuracy
  ``a`` bounds the rank error by ``n / a``.
* Heavy hitters are counted exactly with a partially aggregated ``groupBy``, which meets
  any error bound; the threshold is a scalar subquery, not a collect.
* Samples are Bernoulli draws decided by a seeded hash of the sale key, so the same
  seed gives the same sample however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_parcels_by_zip(trans_property: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (trans_property.where(F.col("PropertyZip").isNotNull())
            .groupBy(F.col("PropertyZip").alias("region"))
            .agg(F.approx_count_distinct("ImportParcelID", rsd).alias("parcels_estimate")))


def approx_price_quantiles_by_zip(sale_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    s = sale_df.where(F.col("price").isNotNull() & F.col("region").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = s.groupBy("region").agg(F.count(F.lit(1)).alias("sales"), q.alias("q"))
    return out.select("region", "sales", *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                                           for i, n in enumerate(["p25", "p50", "p75"])])


def heavy_hitter_parcels(trans_property: DataFrame, support: float = 0.0005) -> DataFrame:
    named = trans_property.where(F.col("ImportParcelID").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("ImportParcelID").agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.where(F.col("estimated_rows") >= F.lit(support) * total)


def top_parcels_by_deeds(trans_property: DataFrame, top: int = 100) -> DataFrame:
    counts = (trans_property.where(F.col("ImportParcelID").isNotNull())
              .groupBy("ImportParcelID").agg(F.count_distinct("TransId").alias("deeds")))
    best = counts.orderBy(F.desc("deeds"), F.asc("ImportParcelID")).limit(top)
    # At most ``top`` rows reach this window, so a single ordered partition is fine.
    rank = F.row_number().over(Window.orderBy(F.desc("deeds"), F.asc("ImportParcelID")))
    return best.select(rank.cast("int").alias("rank"), "ImportParcelID", "deeds")


def _uniform(seed: int, *cols) -> F.Column:
    """A seeded pseudo-random number in [0, 1) that depends only on ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sale_sample(sale_df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each priced sale with a ZIP kept with probability ``fraction``; a ZIP left empty
    keeps one of its sales, each equally likely (the one with the smallest draw).

    Draws depend on the sale alone, so the same seed gives the same sample however the table
    is split, and a ZIP's sample size varies as that of independent draws does.
    """
    pop = (sale_df.where(F.col("price").isNotNull() & F.col("region").isNotNull())
           .withColumn("_u", _uniform(seed, "TransId", "ImportParcelID")))
    cols = ["ImportParcelID", "TransId", "region", F.col("price").cast("decimal(18,2)").alias("price")]
    per_zip = pop.groupBy("region").agg(
        F.count_if(F.col("_u") < fraction).alias("_k"),
        F.min_by(F.struct("ImportParcelID", "TransId", "price"), "_u").alias("_f"))
    kept = pop.where(F.col("_u") < fraction).select(*cols)
    fallback = per_zip.where(F.col("_k") == 0).select(
        "_f.ImportParcelID", "_f.TransId", "region", F.col("_f.price").cast("decimal(18,2)").alias("price"))
    return kept.unionByName(fallback)
