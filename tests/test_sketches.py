"""Approximate summaries stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from parcelflow.plans import market


def test_distinct_parcels_within_bounds(spark, sf01):
    est = market.approx_distinct_parcels_by_zip(spark, sf01)
    tp = spark.read.parquet(f"{sf01}/trans_property.parquet").where(F.col("PropertyZip").isNotNull())
    exact = tp.groupBy(F.col("PropertyZip").alias("region")).agg(F.count_distinct("ImportParcelID").alias("n"))
    rows = est.join(exact, "region").collect()
    assert len(rows) == exact.count() == est.count()
    errs = [(r.parcels_estimate - r.n) / r.n if r.n else r.parcels_estimate for r in rows]
    assert max(abs(e) for e in errs) <= 0.10
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.03


def test_price_quantiles_within_rank_error(spark, sf01):
    est = {r.region: r for r in market.approx_price_quantiles_by_zip(spark, sf01).collect()}
    s = market._sales(spark, sf01).where(F.col("price").isNotNull() & F.col("region").isNotNull())
    prices = {}
    for r in s.select("region", "price").collect():
        prices.setdefault(r.region, []).append(r.price)
    assert set(est) == set(prices)
    for region, values in prices.items():
        values.sort()
        n = len(values)
        assert est[region].sales == n
        for q, got in ((0.25, est[region].p25), (0.5, est[region].p50), (0.75, est[region].p75)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_stratified_sample_bounds_and_reproducible(spark, sf01):
    a = market.stratified_sale_sample(spark, sf01)
    b = market.stratified_sale_sample(spark, sf01)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    s = market._sales(spark, sf01).where(F.col("price").isNotNull() & F.col("region").isNotNull())
    n = dict(s.groupBy("region").count().collect())
    kept = dict(a.groupBy("region").count().collect())
    assert set(kept) == set(n)
    for region, k in kept.items():
        assert k >= 1 and abs(k - 0.01 * n[region]) <= 6 + 6 * math.sqrt(0.01 * n[region])
    assert a.join(s.select("ImportParcelID", "TransId"), ["ImportParcelID", "TransId"], "left_anti").count() == 0
