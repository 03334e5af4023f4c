"""Market analytics jobs over the staged deed and roll tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import deeds as D
from parcelflow.operators import graph, indexes, linkage, models, ownership, sketches, spatial
from parcelflow.operators import market as M
from parcelflow.operators.sequence import long_groups
from parcelflow.plans.common import load


def _sales(spark, data_dir, deed_columns=None):
    t = load(spark, data_dir, "trans_main", "trans_property")
    return D.sales(t["trans_main"], t["trans_property"], deed_columns)


def _busy(spark, data_dir):
    """Parcels on so many deeds that their sales are spread over tasks."""
    return long_groups(load(spark, data_dir, "trans_property")["trans_property"], "ImportParcelID")


def _tm(spark, data_dir):
    return load(spark, data_dir, "trans_main")["trans_main"]


def sales_per_county_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deeds and disclosed value per county and recording month."""
    return M.sales_per_county_month(_tm(spark, data_dir))


def nondisclosure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current deeds per county and year that hide their price, and nominal ones."""
    return M.nondisclosure_share(_tm(spark, data_dir))


def zip_year_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, median, mean, min and max sale price per ZIP code and year."""
    return M.zip_year_price_stats(_sales(spark, data_dir))


def top_zip_sales_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ZIP codes with most sales in each year."""
    return M.top_zip_sales_volume(_sales(spark, data_dir))


def price_outliers_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales priced over ten times, or under a tenth of, their ZIP code's median."""
    return M.price_outliers_by_zip(_sales(spark, data_dir))


def effective_tax_rate_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median tax bill to recent sale price per ZIP code."""
    main = load(spark, data_dir, "asmt_main")["asmt_main"]
    return M.effective_tax_rate_by_zip(_sales(spark, data_dir), main)


def latest_sale_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's latest dated sale and its number of sales."""
    return M.latest_sale_per_parcel(_sales(spark, data_dir))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive priced sales of each parcel with their log price ratio."""
    return M.repeat_sale_pairs(_sales(spark, data_dir), _busy(spark, data_dir))


def quick_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels resold within a year, with the price change."""
    return M.quick_resales(_sales(spark, data_dir), busy=_busy(spark, data_dir))


def days_since_previous_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each dated sale and the parcel's previous one."""
    return M.days_since_previous_sale(_sales(spark, data_dir), _busy(spark, data_dir))


def multi_parcel_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deeds conveying two or more parcels for one price."""
    t = load(spark, data_dir, "trans_main", "trans_property")
    return M.multi_parcel_deeds(t["trans_main"], t["trans_property"])


def price_per_sqft_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per square foot of building area per ZIP code."""
    t = load(spark, data_dir, "asmt_main", "asmt_building")
    return M.price_per_sqft_by_zip(_sales(spark, data_dir), t["asmt_main"], t["asmt_building"])


def assessor_deed_sale_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many assessor sale records a deed confirms, by date and by price, per ZIP code."""
    t = load(spark, data_dir, "asmt_sale", "asmt_main")
    return M.assessor_deed_sale_agreement(t["asmt_sale"], t["asmt_main"], _sales(spark, data_dir))


def load_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delivery batch by months between recording and delivery."""
    return M.load_lag_histogram(_tm(spark, data_dir))


def approx_distinct_parcels_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct parcels sold per ZIP code (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct_parcels_by_zip(load(spark, data_dir, "trans_property")["trans_property"])


def approx_price_quantiles_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of sale prices per ZIP code."""
    return sketches.approx_price_quantiles_by_zip(_sales(spark, data_dir))


def heavy_hitter_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels named on at least 0.05% of deed property rows."""
    return sketches.heavy_hitter_parcels(load(spark, data_dir, "trans_property")["trans_property"])


def top_parcels_by_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred parcels named on the most deeds."""
    return sketches.top_parcels_by_deeds(load(spark, data_dir, "trans_property")["trans_property"])


def stratified_sale_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of priced sales in every ZIP code (seed 42)."""
    return sketches.stratified_sale_sample(_sales(spark, data_dir))


def address_match_unlinked_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel IDs recovered for deed properties by exact normalized address within the ZIP."""
    t = load(spark, data_dir, "trans_property", "asmt_main")
    return linkage.address_match(t["trans_property"], t["asmt_main"])


def fuzzy_parcel_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best assessor parcel for deed properties whose parcel ID is missing or unknown."""
    t = load(spark, data_dir, "trans_property", "asmt_main")
    return linkage.fuzzy_parcel_linkage(t["trans_property"], t["asmt_main"])


def parcel_groups_via_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of parcels conveyed together on multi-parcel deeds."""
    return graph.connected_parcels(load(spark, data_dir, "trans_property")["trans_property"])


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly repeat-sales price index per county."""
    t = load(spark, data_dir, "trans_main", "trans_property")
    pairs = M.repeat_sale_pairs(D.sales(t["trans_main"], t["trans_property"]), _busy(spark, data_dir))
    return indexes.repeat_sales_index(pairs, D.current_deeds(t["trans_main"], ["FIPS", "LoadID"]))


def zip_repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly repeat-sales price index per ZIP code, for years with at least ten pairs."""
    sales = _sales(spark, data_dir)
    return indexes.zip_repeat_sales_index(M.repeat_sale_pairs(sales, _busy(spark, data_dir)), sales)


def indexed_parcel_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's last sale price carried forward to 2019 with its county's index."""
    return indexes.indexed_values(M.single_parcel_sales(_sales(spark, data_dir)), repeat_sales_index(spark, data_dir), 2019)


def sales_ratio_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median assessed value to sale price, its spread and its bias, per ZIP code and year."""
    t = load(spark, data_dir, "asmt_main", "asmt_value")
    return M.sales_ratio_study(_sales(spark, data_dir), t["asmt_main"], t["asmt_value"])


def chain_of_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's deeds in order, marked where the seller is not the previous buyer."""
    return ownership.chain_of_title(_sales(spark, data_dir), load(spark, data_dir, "trans_name")["trans_name"])


def arms_length_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale, with the reason if it is not at arm's length."""
    return ownership.arms_length_sales(_sales(spark, data_dir), load(spark, data_dir, "trans_name")["trans_name"])


def ownership_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of owners per county that keep a parcel longer than each number of days."""
    return ownership.ownership_survival(_sales(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest earlier sales within a year in the same ZIP code, for 2019 sales."""
    t = load(spark, data_dir, "trans_main", "trans_property", "asmt_main")
    s = D.sales(t["trans_main"], t["trans_property"])
    s = s.where(F.col("price").isNotNull() & F.col("sale_date").isNotNull() & F.col("region").isNotNull())
    cands = s.join(spatial.parcel_points(t["asmt_main"]), "ImportParcelID").select(
        "TransId", "ImportParcelID", "region", "sale_date", "lat", "lon")
    return spatial.comparable_sales(cands)


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted prices of 2018-2019 sales from a model fitted on earlier sales."""
    t = load(spark, data_dir, "asmt_main", "asmt_building")
    return models.hedonic_price_model(_sales(spark, data_dir), t["asmt_main"], t["asmt_building"])


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust score of how unusual each priced sale is given its property and ZIP code."""
    t = load(spark, data_dir, "asmt_main", "asmt_building")
    return models.price_anomaly_scores(_sales(spark, data_dir), t["asmt_main"], t["asmt_building"])


def year_built_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated construction year for buildings delivered without one."""
    t = load(spark, data_dir, "asmt_main", "asmt_building")
    return models.year_built_imputation(t["asmt_building"], t["asmt_main"])


def spatial_parcel_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood clusters of parcels by location."""
    return models.spatial_parcel_clusters(load(spark, data_dir, "asmt_main")["asmt_main"])
