"""Connected components of an edge table, and groups of parcels conveyed together.

Components come from alternating star steps: a large-star step links every larger
neighbour of a node to the smallest node it knows, a small-star step does the same for its
smaller neighbours.  Both keep the components and end with every node linked to its
component's smallest node, after few rounds even for long chains.  A node with very many
neighbours is no hot spot: the smallest neighbour is a partially aggregated minimum, and
adaptive execution splits the join that hands it out.  Each round's edges are written as a
table below the shared checkpoint folder, so lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from parcelflow.session import fresh_dir, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``src, dst`` of one orderable type).

    ``component`` is the smallest node reachable.  A row with ``src = dst`` names a node
    without links; rows holding a null are ignored; repeated rows change nothing.
    """
    work = fresh_dir(edges.sparkSession, "components")
    given = stored(edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL"), f"{work}/given")
    links, before, step = given.where("src != dst"), None, 0
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("m"))
        large = (both.where("dst > src").join(least, "src")
                 .select(F.col("dst").alias("src"), F.least("src", "m").alias("dst")).distinct())
        least = large.groupBy("src").agg(F.min("dst").alias("m"))
        small = (large.join(least, "src")
                 .select(F.explode(F.array(F.struct("src", F.col("m").alias("dst")),
                                           F.struct(F.col("dst").alias("src"), F.col("m").alias("dst")))).alias("e"))
                 .select("e.*").where("src != dst").distinct())
        seen = Observation()
        links = stored(small.observe(seen, F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(src, dst))").alias("sum")),
                       f"{work}/links-{step}")
        now = (seen.get["n"], seen.get["sum"])
        if now == before or now[0] == 0:
            break
        before, step = now, step + 1
    nodes = given.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return nodes.join(links.select(F.col("src").alias("node"), "dst"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component"))


def connected_parcels(trans_property: DataFrame) -> DataFrame:
    """``ImportParcelID, group_id, group_size``: group_id is the component's smallest parcel.

    Each deed links its parcels to the deed's smallest parcel (a star, never all pairs).
    """
    named = (trans_property.where(F.col("ImportParcelID").isNotNull())
             .select("TransId", F.col("ImportParcelID").alias("src")).distinct())
    roots = named.groupBy("TransId").agg(F.min("src").alias("dst"))
    groups = connected_components(named.join(roots, "TransId"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("ImportParcelID"),
                                                  F.col("component").alias("group_id"), "group_size")
