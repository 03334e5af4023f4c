"""Yearly repeat-sales price indexes per county and per ZIP code.

For pairs of sales of the same parcel in years t1 < t2 with log price ratio r, the index
values b minimise the sum of (r - b[t2] + b[t1])^2 with b = 0 in the place's base year, its
earliest year with enough pairs.  The normal equations only need, per place and year pair,
the pair count and the sum of r: one partially aggregated ``groupBy`` reduces any number of
pairs to at most years^2 rows per place, and each place's small system is then solved with
numpy in ``applyInPandas``.  Years not linked to the base year by a chain of pairs are
not reported.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTPUT = "year int, pairs long, index double"


def solve_place(pdf: pd.DataFrame, place: str, least_pairs: int) -> pd.DataFrame:
    """Index per year from one place's ``(t1, t2, n, sum_r)`` rows."""
    pairs = pdf.groupby("t1")["n"].sum().add(pdf.groupby("t2")["n"].sum(), fill_value=0)
    enough = pairs.index[pairs >= least_pairs]
    if len(enough) == 0:
        return pd.DataFrame()
    linked, size = {enough.min()}, 0
    while len(linked) > size:
        size, touching = len(linked), pdf[pdf["t1"].isin(linked) | pdf["t2"].isin(linked)]
        linked |= {*touching["t1"], *touching["t2"]}
    years = sorted(linked)
    rows = pdf[pdf["t1"].isin(linked)]
    first, second = np.searchsorted(years, rows["t1"]), np.searchsorted(years, rows["t2"])
    weights, sums = np.zeros((len(years), len(years))), np.zeros(len(years))
    for one, other, sign in ((first, second, -1), (second, first, 1)):
        np.add.at(weights, (one, one), rows["n"])
        np.add.at(weights, (one, other), -rows["n"])
        np.add.at(sums, one, sign * rows["sum_r"])
    free = np.array(years) != enough.min()
    values = np.zeros(len(years))
    values[free] = np.linalg.solve(weights[np.ix_(free, free)], sums[free])
    told = [i for i, year in enumerate(years) if pairs[year] >= least_pairs]
    return pd.DataFrame({place: pdf[place].iloc[0], "year": [years[i] for i in told],
                         "pairs": [int(pairs[years[i]]) for i in told], "index": 100 * np.exp(values[told])})


def place_index(pairs: DataFrame, place: str, least_pairs: int = 1) -> DataFrame:
    """Index per ``place`` column and year with at least ``least_pairs`` pairs."""
    sums = (pairs.withColumn("t1", F.year(F.to_date("first_date"))).withColumn("t2", F.year(F.to_date("second_date")))
            .where(F.col("t1") < F.col("t2")).groupBy(place, "t1", "t2")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("log_price_ratio").alias("sum_r")))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        return solve_place(pdf, place, least_pairs)
    return sums.groupBy(place).applyInPandas(solve, f"{place} string, {OUTPUT}")


def repeat_sales_index(pairs: DataFrame, current_deeds: DataFrame) -> DataFrame:
    """``pairs`` as from ``market.repeat_sale_pairs``; ``current_deeds`` gives each deed's FIPS."""
    return place_index(pairs.join(current_deeds.select(F.col("TransId").alias("second_trans_id"), "FIPS"), "second_trans_id"), "FIPS")


def zip_repeat_sales_index(pairs: DataFrame, sale_df: DataFrame, least_pairs: int = 10) -> DataFrame:
    """Index per ZIP code, that of a pair's second sale; thin years are fitted but not reported."""
    second = (sale_df.where("region IS NOT NULL")
              .select("ImportParcelID", F.col("TransId").alias("second_trans_id"), "region"))
    return place_index(pairs.join(second, ["ImportParcelID", "second_trans_id"]), "region", least_pairs)


def indexed_values(single_sales: DataFrame, index: DataFrame, year: int) -> DataFrame:
    """Each parcel's last sale price carried to ``year`` with its county's ``index``."""
    last = (single_sales.groupBy("ImportParcelID")
            .agg(F.max_by(F.struct("TransId", "FIPS", F.year("sale_date").alias("sale_year"), "price"),
                          F.struct("sale_date", "TransId")).alias("s")).select("ImportParcelID", "s.*"))
    then = index.select("FIPS", F.col("year").alias("sale_year"), F.col("index").alias("then"))
    now = index.where(F.col("year") == year).select("FIPS", F.col("index").alias("now"))
    price = F.col("price").cast("double")
    value = F.when(F.col("sale_year") == year, price).when(F.col("FIPS").isNotNull(), price * F.col("now") / F.col("then"))
    return (last.join(then, ["FIPS", "sale_year"], "left").join(now, "FIPS", "left")
            .select("ImportParcelID", "TransId", "FIPS", "sale_year", F.col("price").cast("decimal(18,2)").alias("price"),
                    value.alias(f"value_{year}")))
