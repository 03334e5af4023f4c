"""Prefix trie of conversations: how much text they share from the start.

A node is a distinct sequence of first turns; its members are the conversations that begin
with it.  The smallest member and the depth name a node.  Nodes come from hashes of prefixes,
so no task ever holds a conversation, and a first turn that most conversations share is a
partially aggregated count.

Sums over subtrees come from a centroid decomposition.  Each round finds the centroid of every
component, the deepest node that carries over half of its weight; sums up the component below
it; adds that sum to the nodes between the centroid and the component's top; and takes the
centroid out.  What is left falls into components of at most half the weight, so even a
conversation of a million turns takes twenty rounds, not a million.  A node's weight is the
number of turns that its members still hold, a plain count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators.sequence import sequence_number
from parcelflow.session import fresh_dir, stored

ID_CHUNK = 1000  # conversation ids are joined to text by ranges of so many
NODE = ["depth", "a", "b"]


def _prefixes(turns: DataFrame, work: str) -> DataFrame:
    """``conv_id, depth, turns, chars`` for every turn, with the prefix that it ends (``a, b``) and
    the one before it (``before_a, before_b``), each a 128-bit hash."""
    text = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    numbered = sequence_number(text, ["conv_id"], [F.asc_nulls_first("turn"), F.col("role"), F.col("text")], "depth")
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each turn's hash includes its place, so the exclusive or of a prefix depends on their order.
    placed = stored(numbered.select("conv_id", "depth", F.length("text").cast("long").alias("chars"),
                                    *[F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b"))])
                    .repartitionByRange(parts, "conv_id", "depth").withColumn("part", F.spark_partition_id()), f"{work}/turns")
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("part", "conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("depth").alias("turns"))
              .select("part", "conv_id", F.max("turns").over(whole).alias("turns"),
                      *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"start_{c}") for c in "ab"]))
    run = Window.partitionBy("part", "conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = placed.join(starts, ["part", "conv_id"])
    for c in "ab":
        ended = ended.withColumn(f"to_{c}", F.bit_xor(c).over(run).bitwiseXOR(F.col(f"start_{c}")))
    return stored(ended.select("conv_id", "depth", "turns", "chars", *[F.col(f"to_{c}").alias(c) for c in "ab"],
                               *[F.col(f"to_{c}").bitwiseXOR(F.col(c)).alias(f"before_{c}") for c in "ab"]), f"{work}/prefixes")


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over each node's comma-joined ids, from rows ``depth, a, b, chunk`` in their order."""
    key, state = None, hashlib.sha256()
    schema = pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for *node, chunk in zip(*(column.to_pylist() for column in batch.columns)):
            if node != key:
                if key:
                    done.append([*key, state.hexdigest()])
                key, state = node, hashlib.sha256()
            else:
                state.update(b",")
            state.update(chunk.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    if key:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, [*key, state.hexdigest()]))], schema)


def _ends(prefixes: DataFrame, turnless: DataFrame) -> DataFrame:
    """``depth, a, b, ends_sha256`` of the nodes with which some conversation ends."""
    zero = F.lit(0).cast("long")
    last = prefixes.where("depth = turns").select(*NODE, "conv_id").unionByName(
        turnless.select(zero.alias("depth"), zero.alias("a"), zero.alias("b"), "conv_id"))
    chunks = last.groupBy(*NODE, (F.col("conv_id") - F.pmod("conv_id", F.lit(ID_CHUNK))).alias("first")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("chunk"))
    return (chunks.repartition(*NODE).sortWithinPartitions(*NODE, "first").select(*NODE, "chunk")
            .mapInArrow(_id_digests, "depth long, a long, b long, ends_sha256 string"))


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str], work: str) -> DataFrame:
    """``conv_id, depth`` and the sums of ``values`` over each node's subtree, by centroids.

    ``nodes`` has ``conv_id, depth, weight`` and the values of one tree; ``weight`` must be over
    zero and that of a node over the sum of its children's.  ``paths`` tells for each ``conv_id`` that names a
    node, and each ``depth``, the node there (``node``) and the node above it (``parent``).
    """
    sums = [F.sum(v).alias(f"sum_{v}") for v in values]
    active = nodes.select("conv_id", "depth", "weight", *values, *[F.lit(0).cast("long").alias(f"more_{v}") for v in values],
                          F.struct(F.lit(0).cast("long").alias("node"), F.lit(0).cast("long").alias("depth")).alias("part"))
    steps = paths.select(F.col("conv_id").alias("on"), F.col("depth").alias("at"), "node", "parent")
    finished, step = [], 0
    while not active.isEmpty():
        whole = active.groupBy("part").agg(F.max("weight").alias("whole"))
        centroids = (active.join(whole, "part").where("2 * weight > whole").groupBy("part")
                     .agg(F.max(F.struct("depth", "conv_id", "weight")).alias("c"), F.first("whole").alias("whole")))
        # The centroid's child above a node, or the node itself where it is not deeper.
        split = active.join(centroids, "part")
        split = stored(split.join(steps, (F.col("conv_id") == F.col("on")) & (F.least(F.col("depth"), F.col("c.depth") + 1) == F.col("at")))
                       .withColumn("below", (F.col("depth") > F.col("c.depth")) & (F.col("parent") == F.col("c.conv_id")))
                       .withColumn("centroid", (F.col("depth") == F.col("c.depth")) & (F.col("conv_id") == F.col("c.conv_id")))
                       .withColumn("above", (2 * F.col("weight") > F.col("whole")) & ~F.col("centroid")), f"{work}/split-{step}")
        totals = split.where("below OR centroid").groupBy("part").agg(*sums)
        moved = F.when(F.col("below"), F.struct("node", F.col("at").alias("depth"))).otherwise(F.col("part"))
        level = stored(split.join(totals, "part").select(
            "conv_id", "depth", "centroid", *values, moved.alias("part"),
            F.when(F.col("above"), F.col("weight") - F.col("c.weight")).otherwise(F.col("weight")).alias("weight"),
            *[(F.col(f"more_{v}") + F.when(F.col("above") | F.col("centroid"), F.col(f"sum_{v}")).otherwise(0)).alias(f"more_{v}") for v in values]),
            f"{work}/level-{step}")
        finished.append(level.where("centroid").select("conv_id", "depth", *[F.col(f"more_{v}").alias(v) for v in values]))
        active, step = level.where("NOT centroid").drop("centroid"), step + 1
    whole = finished[0] if finished else nodes.select("conv_id", "depth", *values)
    for part in finished[1:]:
        whole = whole.unionByName(part)
    return whole


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of the conversations in
    ``turns`` (``conv_id, turn, role, text``), from the root of no turns.

    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes of the subtree), ``saved_tokens``
    (characters that storing every node of the subtree once saves over storing each member's
    turn) and ``ends_sha256`` (SHA-256 of the ids, ascending and comma-joined, of members that
    end here).

    Turns stand in the order of ``turn``, equal ones in that of role and text, nulls first.  A
    null role or text is empty, repeated rows stay, rows with a null conv_id and other columns
    are ignored.  ``ids`` may name conversations (``conv_id``) without turns.  Without any
    conversation the result is empty.
    """
    work = fresh_dir(turns.sparkSession, "trie")
    prefixes = _prefixes(turns, work)
    known = prefixes.where("depth = 1").select("conv_id")
    turnless = (known.where("false") if ids is None else
                ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct().join(known, "conv_id", "left_anti"))
    zero = F.lit(0).cast("long")
    members = prefixes.select(*NODE, "before_a", "before_b", "conv_id", "chars", (F.col("turns") - F.col("depth") + 1).alias("left"))
    starts = prefixes.where("depth = 1").select("conv_id", (F.col("turns") + 1).alias("left")).unionByName(
        turnless.select("conv_id", F.lit(1).cast("long").alias("left")))
    members = members.unionByName(starts.select(*[zero.alias(c) for c in (*NODE, "before_a", "before_b", "chars")], "conv_id", "left"))
    nodes = stored(members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("left").alias("weight"),
        *[F.first(c).alias(c) for c in ("before_a", "before_b", "chars")]), f"{work}/nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("before_a"), F.col("b").alias("before_b"), F.col("conv_id").alias("parent_conv_id"))
    tree = stored(nodes.join(above, ["depth", "before_a", "before_b"], "left").drop("before_a", "before_b"), f"{work}/tree")
    children = tree.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    # A node with one member heads a bare chain: one leaf, nothing saved.  Only the others form the tree to sum up.
    shared = tree.where("n_convs > 1")
    known = stored(shared.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "weight", F.coalesce("n_children", zero).alias("n_children"),
        F.coalesce("single", F.lit(1).cast("long")).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), f"{work}/shared")
    names = shared.select("conv_id").distinct()
    paths = prefixes.select("conv_id", *NODE).unionByName(names.select("conv_id", *[zero.alias(c) for c in NODE])).join(names, "conv_id", "left_semi")
    paths = stored(paths.join(shared.select(*NODE, F.col("conv_id").alias("node"), F.col("parent_conv_id").alias("parent")), NODE)
                   .select("conv_id", "depth", "node", "parent"), f"{work}/paths")
    sums = subtree_sums(known, paths, ["n_leaves", "saved_tokens"], work)
    sums = sums.join(known.select("conv_id", "depth", "n_children"), ["conv_id", "depth"])
    return (tree.join(sums, ["conv_id", "depth"], "left").join(_ends(prefixes, turnless), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", (F.col("weight") > 1).cast("long")).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"), F.coalesce("saved_tokens", zero).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
