"""Who sold to whom and for how long they owned: chains of title, arm's-length sales and
ownership lengths.

A parcel's sales are numbered with ``sequence_number`` and joined to their neighbours by
position, so a master parcel named on very many deeds is split across tasks.  Names are
matched by joins and partial aggregates; a deed's names are never gathered into a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators.sequence import sequence_number


def comparable_name(name: Column) -> Column:
    """Upper case with single blanks; null if nothing else is left."""
    return F.nullif(F.upper(F.btrim(F.regexp_replace(name, r"\s+", " "))), F.lit(""))


def deed_names(trans_name: DataFrame, individual: Column) -> DataFrame:
    """``TransId, name, buys, sells``: each name on a deed once, with the sides it is on.

    An organisation's name counts before ``individual``, the name of a person.
    """
    name = F.coalesce(comparable_name(F.col("NonIndividualName")), comparable_name(individual))
    return (trans_name.select("TransId", "PartyType", name.alias("name")).where("name IS NOT NULL")
            .groupBy("TransId", "name").agg(F.bool_or(F.col("PartyType").eqNullSafe("BUYER")).alias("buys"),
                                            F.bool_or(F.col("PartyType").eqNullSafe("SELLER")).alias("sells")))


def ordered_sales(sale_df: DataFrame) -> DataFrame:
    """Dated sales with ``position``, from 1 in each parcel by date, then TransId."""
    dated = sale_df.where(F.col("sale_date").isNotNull()).select("ImportParcelID", "TransId", "FIPS", "sale_date")
    return sequence_number(dated, ["ImportParcelID"], [F.col("sale_date"), F.col("TransId")], "position")


def chain_of_title(sale_df: DataFrame, trans_name: DataFrame) -> DataFrame:
    """Each dated sale with the parcel's previous deed and whether its buyer sells here."""
    placed = ordered_sales(sale_df).select("ImportParcelID", "TransId", "position")
    earlier = placed.select("ImportParcelID", F.col("TransId").alias("previous_trans_id"),
                            (F.col("position") + 1).alias("position"))
    steps = placed.join(earlier, ["ImportParcelID", "position"], "left")
    names = deed_names(trans_name, F.concat_ws(" ", "FirstMiddleName", "LastName"))
    sellers = names.where("sells").select("TransId", "name")
    buyers = names.where("buys").select(F.col("TransId").alias("previous_trans_id"), "name")
    passed_on = (steps.where("previous_trans_id IS NOT NULL").select("TransId", "previous_trans_id").distinct()
                 .join(sellers, "TransId").join(buyers, ["previous_trans_id", "name"])
                 .select("TransId", "previous_trans_id").distinct().withColumn("linked", F.lit(True)))
    link = (F.when(F.col("position") == 1, "first").when(F.col("linked"), "linked")
            .when(F.col("sold").isNull() | F.col("bought").isNull(), "unknown").otherwise("broken"))
    return (steps.join(passed_on, ["TransId", "previous_trans_id"], "left")
            .join(sellers.select("TransId").distinct().withColumn("sold", F.lit(True)), "TransId", "left")
            .join(buyers.select("previous_trans_id").distinct().withColumn("bought", F.lit(True)), "previous_trans_id", "left")
            .select("ImportParcelID", "TransId", F.col("position").cast("int"), "previous_trans_id", link.alias("link")))


def arms_length_sales(sale_df: DataFrame, trans_name: DataFrame) -> DataFrame:
    """Every sale with the first reason, if any, not to take its price for a market price."""
    parties = (deed_names(trans_name, F.col("LastName")).groupBy("TransId")
               .agg(F.bool_or("buys").alias("bought"), F.bool_or("sells").alias("sold"),
                    F.bool_or(F.col("buys") & F.col("sells")).alias("related")))
    parcels = sale_df.groupBy("TransId").agg(F.count(F.lit(1)).alias("parcels"))
    known = F.coalesce(F.col("bought") & F.col("sold"), F.lit(False))
    reason = (F.when(F.col("price").isNull(), "no_price").when(F.col("parcels") > 1, "several_parcels")
              .when(~known, "unknown_parties").when(F.col("related"), "related_parties"))
    return (sale_df.join(parcels, "TransId").join(parties, "TransId", "left")
            .select("ImportParcelID", "TransId", reason.isNull().alias("arms_length"), reason.alias("reason")))


def ownership_survival(sale_df: DataFrame) -> DataFrame:
    """Share of owners per county that keep a parcel longer than each number of days.

    This is the Kaplan-Meier estimate: parcels not sold again count as kept up to the
    latest sale in the data.
    """
    placed = ordered_sales(sale_df)
    later = placed.select("ImportParcelID", F.col("sale_date").alias("sold"), (F.col("position") - 1).alias("position"))
    latest = placed.agg(F.max("sale_date")).scalar()
    owned = placed.join(later, ["ImportParcelID", "position"], "left").withColumn("latest", latest)
    lengths = (owned.groupBy("FIPS", F.datediff(F.coalesce("sold", "latest"), "sale_date").alias("days"))
               .agg(F.count("sold").alias("ended"), F.count(F.lit(1)).alias("n")))
    by_days = Window.partitionBy("FIPS").orderBy("days")
    at_least = Window.partitionBy("FIPS").orderBy(F.desc("days"))
    return (lengths.withColumn("at_risk", F.sum("n").over(at_least)).where("ended > 0")
            .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_days))
            .select("FIPS", "days", "at_risk", "ended", "survival"))
