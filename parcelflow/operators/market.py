"""Market analytics over sales: volumes, price statistics, outliers, repeat sales and
tax rates.

Exact medians use ``sequence.exact_quantile``: prices are counted per (ZIP, price) and
ranked split across tasks, so a hot ZIP code holding a tenth of all sales is never
gathered into one task, neither as rows nor as its distinct prices.  Per-parcel orderings use windows
partitioned by parcel; a parcel's history is small even for condominium masters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions import iso_date, month_index, price, to_decimal
from parcelflow.operators.deeds import current_deeds, priced_dated
from parcelflow.operators.sequence import exact_quantile, join_on_keys, neighbours


def sales_per_county_month(trans_main: DataFrame) -> DataFrame:
    deeds = current_deeds(trans_main, ["FIPS", "RecordingDate", "SalesPriceAmount", "LoadID"])
    dated = deeds.withColumn("d", iso_date("RecordingDate")).where(F.col("d").isNotNull())
    p = price("SalesPriceAmount")
    return (dated.groupBy("FIPS", F.date_format("d", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("deeds"),
                 F.count(p).alias("priced_deeds"),
                 F.sum(p).cast("decimal(18,2)").alias("total_price")))


def nondisclosure_share(trans_main: DataFrame) -> DataFrame:
    deeds = current_deeds(trans_main, ["FIPS", "RecordingDate", "SalesPriceAmount", "LoadID"])
    dated = deeds.withColumn("d", iso_date("RecordingDate")).where(F.col("d").isNotNull())
    amount = to_decimal("SalesPriceAmount")
    out = (dated.groupBy("FIPS", F.year("d").alias("year"))
           .agg(F.count(F.lit(1)).alias("deeds"),
                F.count_if(F.col("SalesPriceAmount").isNull()).alias("undisclosed"),
                F.count_if(amount == 0).alias("nominal")))
    return out.withColumn("share_undisclosed", F.col("undisclosed") / F.col("deeds"))


def zip_year_price_stats(sale_df: DataFrame) -> DataFrame:
    s = priced_dated(sale_df).withColumn("year", F.year("sale_date"))
    stats = (s.groupBy("region", "year")
             .agg(F.count(F.lit(1)).alias("sales"),
                  F.avg(F.col("price").cast("double")).alias("mean_price"),
                  F.min("price").alias("min_price"),
                  F.max("price").alias("max_price")))
    medians = exact_quantile(s, ["region", "year"], "price", 0.5, "median_price")
    out = join_on_keys(stats, medians, ["region", "year"])
    return out.select("region", "year", "sales", F.col("median_price").cast("decimal(18,2)").alias("median_price"),
                      "mean_price", "min_price", "max_price")


def top_zip_sales_volume(sale_df: DataFrame, top: int = 10) -> DataFrame:
    counts = (sale_df.where(F.col("sale_date").isNotNull() & F.col("region").isNotNull())
              .groupBy(F.year("sale_date").alias("year"), "region").agg(F.count(F.lit(1)).alias("sales")))
    w = Window.partitionBy("year").orderBy(F.desc("sales"), F.asc("region"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("year", F.col("rank").cast("int"), "region", "sales")


def price_outliers_by_zip(sale_df: DataFrame, factor: int = 10) -> DataFrame:
    s = sale_df.where(F.col("price").isNotNull() & F.col("region").isNotNull())
    # The hot ZIP code's prices are ranked split across tasks, not held in one.
    medians = exact_quantile(s, ["region"], "price", 0.5, "zip_median").withColumn(
        "zip_median", F.col("zip_median").cast("decimal(18,2)"))
    flagged = (s.join(medians, "region")
               .where((F.col("price") > F.col("zip_median") * factor)
                      | (F.col("price") * factor < F.col("zip_median"))))
    return flagged.select("ImportParcelID", "TransId", "region", F.col("price").cast("decimal(18,2)"),
                          "zip_median",
                          (F.col("price").cast("double") / F.col("zip_median").cast("double")).alias("ratio"))


def effective_tax_rate_by_zip(sale_df: DataFrame, asmt_main: DataFrame) -> DataFrame:
    recent = sale_df.where(F.col("price").isNotNull() & F.year("sale_date").isin(2018, 2019))
    bills = (asmt_main.withColumn("tax", to_decimal("TaxAmount"))
             .where((F.col("tax") > 0) & F.col("PropertyZip").isNotNull() & F.col("ImportParcelID").isNotNull())
             .select("ImportParcelID", F.col("PropertyZip").alias("zip"), "tax"))
    pairs = recent.select("ImportParcelID", "price").join(bills, "ImportParcelID")
    rate = F.col("tax").cast("double") / F.col("price").cast("double")
    rates = pairs.select(F.col("zip").alias("region"), rate.alias("rate"))
    counts = rates.groupBy("region").agg(F.count(F.lit(1)).alias("pairs"))
    return counts.join(exact_quantile(rates, ["region"], "rate", 0.5, "median_rate"), "region")


def single_parcel_sales(sale_df: DataFrame) -> DataFrame:
    """Priced, dated sales of deeds that convey one parcel; a joint price fits no parcel."""
    alone = sale_df.groupBy("TransId").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("TransId")
    return priced_dated(sale_df).join(alone, "TransId")


def sales_ratio_study(sale_df: DataFrame, asmt_main: DataFrame, asmt_value: DataFrame) -> DataFrame:
    """Level and uniformity of assessed values against sale prices, per ZIP code and year."""
    parcels = asmt_main.where("ImportParcelID IS NOT NULL").select("RowID", "ImportParcelID").distinct()
    assessed = (asmt_value.select("RowID", F.col("AssessmentYear").alias("year"), price("TotalAssessedValue").alias("value"), "_ord")
                .where("value IS NOT NULL").join(parcels, "RowID")
                .groupBy("ImportParcelID", "year").agg(F.max_by("value", "_ord").alias("value")))
    rated = (single_parcel_sales(sale_df).withColumn("year", F.year("sale_date")).join(assessed, ["ImportParcelID", "year"])
             .select("region", "year", F.col("price").cast("double").alias("paid"), F.col("value").cast("double").alias("value"))
             .withColumn("ratio", F.col("value") / F.col("paid")))
    keys = ["region", "year"]
    compared = join_on_keys(rated, exact_quantile(rated, keys, "ratio", 0.5, "median_ratio"), keys)
    return compared.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"), F.min("median_ratio").alias("median_ratio"),
        (100 * F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.min("median_ratio")).alias("cod"),
        (F.avg("ratio") / (F.sum("value") / F.sum("paid"))).alias("prd"))


def latest_sale_per_parcel(sale_df: DataFrame) -> DataFrame:
    dated_first = F.when(F.col("sale_date").isNotNull(), F.struct("sale_date", "TransId"))
    latest = F.max_by(F.struct("TransId", "RecordingDate", "SalesPriceAmount"), dated_first)
    out = (sale_df.groupBy("ImportParcelID")
           .agg(latest.alias("s"), F.count(F.lit(1)).alias("sale_count"), F.count("sale_date").alias("dated")))
    return out.where(F.col("dated") > 0).select("ImportParcelID", "s.TransId", "s.RecordingDate",
                                                "s.SalesPriceAmount", "sale_count")


def consecutive_sales(sale_df: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Each priced, dated sale with the parcel's next one (by date, then TransId).

    ``busy`` names parcels with too many sales for one task (``ImportParcelID``).
    """
    s = priced_dated(sale_df).select("ImportParcelID", "TransId", "RecordingDate", "sale_date", "price")
    return neighbours(s, ["ImportParcelID"], [F.col("sale_date"), F.col("TransId")],
                      ["TransId", "RecordingDate", "sale_date", "price"], 1, "n", busy).where(F.col("n").isNotNull())


def repeat_sale_pairs(sale_df: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    p = consecutive_sales(sale_df, busy)
    return p.select("ImportParcelID", F.col("TransId").alias("first_trans_id"),
                    F.col("n.TransId").alias("second_trans_id"),
                    F.col("RecordingDate").alias("first_date"), F.col("n.RecordingDate").alias("second_date"),
                    F.datediff("n.sale_date", "sale_date").alias("days_between"),
                    F.ln(F.col("n.price").cast("double") / F.col("price").cast("double")).alias("log_price_ratio"))


def quick_resales(sale_df: DataFrame, max_days: int = 365, busy: DataFrame | None = None) -> DataFrame:
    p = consecutive_sales(sale_df, busy).withColumn("days_between", F.datediff("n.sale_date", "sale_date"))
    p = p.where(F.col("days_between").between(0, max_days))
    return p.select("ImportParcelID", F.col("TransId").alias("first_trans_id"),
                    F.col("n.TransId").alias("second_trans_id"), "days_between",
                    F.col("price").cast("decimal(18,2)").alias("first_price"),
                    F.col("n.price").cast("decimal(18,2)").alias("second_price"),
                    (F.col("n.price") - F.col("price")).cast("decimal(18,2)").alias("price_change"))


def days_since_previous_sale(sale_df: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    s = sale_df.where(F.col("sale_date").isNotNull())
    return (neighbours(s, ["ImportParcelID"], [F.col("sale_date"), F.col("TransId")], ["TransId", "sale_date"], -1, "p", busy)
            .select("ImportParcelID", "TransId", F.col("RecordingDate").alias("recording_date"),
                    F.col("p.TransId").alias("previous_trans_id"),
                    F.datediff("sale_date", "p.sale_date").alias("days_since_previous")))


def multi_parcel_deeds(trans_main: DataFrame, trans_property: DataFrame) -> DataFrame:
    deeds = current_deeds(trans_main, ["SalesPriceAmount", "LoadID"]).select("TransId", "SalesPriceAmount")
    per_deed = (trans_property.groupBy("TransId")
                .agg(F.count_distinct("ImportParcelID").alias("parcels"),
                     F.count_distinct("PropertyZip").alias("zips")))
    return (per_deed.where(F.col("parcels") >= 2).join(deeds, "TransId")
            .select("TransId", "parcels", "zips", "SalesPriceAmount"))


def price_per_sqft_by_zip(sale_df: DataFrame, asmt_main: DataFrame, asmt_building: DataFrame) -> DataFrame:
    owners = (asmt_main.where(F.col("ImportParcelID").isNotNull())
              .select("ImportParcelID", "RowID").distinct())
    buildings = asmt_building.drop("_ord").distinct().select(
        "RowID", F.col("BuildingAreaSqFt").try_cast("bigint").alias("area"))
    areas = (owners.join(buildings, "RowID").groupBy("ImportParcelID")
             .agg(F.sum("area").alias("area")).where(F.col("area") > 0))
    s = sale_df.where(F.col("price").isNotNull()).join(areas, "ImportParcelID")
    x = s.withColumn("ppsf", F.col("price").cast("double") / F.col("area"))
    counts = x.groupBy("region").agg(F.count(F.lit(1)).alias("sales"))
    return join_on_keys(counts, exact_quantile(x, ["region"], "ppsf", 0.5, "median_ppsf"), ["region"])


def assessor_deed_sale_agreement(asmt_sale: DataFrame, asmt_main: DataFrame, sale_df: DataFrame) -> DataFrame:
    owners = (asmt_main.where(F.col("ImportParcelID").isNotNull())
              .select("RowID", "ImportParcelID", F.col("PropertyZip").alias("region")))
    pairs = (asmt_sale.select("RowID", "RecordingDate", to_decimal("SalesPriceAmount").alias("amount"))
             .join(owners, "RowID"))
    dates = sale_df.select("ImportParcelID", "RecordingDate", F.lit(True).alias("dm")).distinct()
    amounts = (sale_df.select("ImportParcelID", "RecordingDate", to_decimal("SalesPriceAmount").alias("amount"),
                              F.lit(True).alias("pm"))
               .where(F.col("amount").isNotNull()).distinct())
    flagged = (pairs.join(dates, ["ImportParcelID", "RecordingDate"], "left")
               .join(amounts, ["ImportParcelID", "RecordingDate", "amount"], "left"))
    return (flagged.groupBy("region")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count("dm").alias("date_matched"),
                 F.count("pm").alias("price_matched")))


def load_lag_histogram(trans_main: DataFrame) -> DataFrame:
    d = iso_date("RecordingDate")
    load_month = month_index(F.floor(F.col("LoadID") / 100), F.col("LoadID") % 100)
    lag = (load_month - month_index(F.year(d), F.month(d))).cast("int")
    return (trans_main.where(d.isNotNull()).groupBy("LoadID", lag.alias("lag_months"))
            .agg(F.count(F.lit(1)).alias("rows")))
