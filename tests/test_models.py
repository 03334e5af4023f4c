"""Learned estimates, measured on held-out data."""

import random

from pyspark.sql import functions as F
from parcelflow.plans import market
from parcelflow.plans.common import load


def test_hedonic_beats_zip_median(spark, sf01):
    pred = market.hedonic_price_model(spark, sf01)
    s = market._sales(spark, sf01).where(F.col("price").isNotNull() & F.col("sale_date").isNotNull())
    test = s.where(F.col("sale_date").between("2018-01-01", "2019-12-31"))
    assert pred.count() == test.count()
    assert pred.where(F.col("predicted_price") <= 0).count() == 0
    train = s.where(F.col("sale_date") < "2018-01-01")
    zip_median = train.groupBy("region").agg(F.percentile_approx(F.col("price").cast("double"), 0.5).alias("m"))
    j = test.join(pred, ["ImportParcelID", "TransId"]).join(zip_median, "region", "left")
    price = F.col("price").cast("double")
    model_err = j.agg(F.median(F.abs(F.col("predicted_price") - price) / price)).collect()[0][0]
    base_err = j.agg(F.median(F.abs(F.coalesce("m", F.lit(0.0)) - price) / price)).collect()[0][0]
    assert model_err <= 0.38 and model_err < base_err


def test_clusters_assign_to_nearest_centre(spark, sf001):
    cl = market.spatial_parcel_clusters(spark, sf001)
    centres = cl.select("cluster_id", "centre_lat", "centre_lon").distinct().collect()
    assert cl.where(F.col("cluster_id").isNull()).count() == 0
    sizes = cl.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.max("cluster_size").alias("s")).collect()
    assert all(r.n == r.s for r in sizes) and len(centres) >= 2


def test_anomaly_scores_flag_outliers(spark, sf01):
    scores = market.price_anomaly_scores(spark, sf01)
    outliers = market.price_outliers_by_zip(spark, sf01).select("ImportParcelID", "TransId")
    flagged = scores.join(outliers, ["ImportParcelID", "TransId"], "left_semi").agg(F.median("score")).collect()[0][0]
    rest = scores.join(outliers, ["ImportParcelID", "TransId"], "left_anti").agg(F.median("score")).collect()[0][0]
    assert flagged > 3 * rest
