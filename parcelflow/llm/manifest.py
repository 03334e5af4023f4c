"""Merkle manifest of a document table: one root that vouches for every document.

Each document is a leaf.  The leaves of a source, in the order of their ids, form a tree of
runs of up to three nodes; the roots of the sources form one more tree of the same kind, whose
root stands for the whole table.  A document's proof is the list of its siblings on the way
up: with it, a document that arrives later can be checked against the root alone.

Proofs come from pointer jumping.  At first every node holds the segment to its parent.  Each
round joins the nodes with the node at the end of their segment and appends its segment, so
segments double and a tree of a billion leaves takes five rounds.  A segment of 2^r levels is
only ever needed by nodes whose level is a multiple of 2^r, so the side that is looked up
shrinks from round to round and only the leaves travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.sequence import sequence_number
from parcelflow.session import fresh_dir, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3  # nodes that share a parent
PATH = "array<struct<left:binary,right:binary>>"


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def leaf_digest(fields=FIELDS) -> Column:
    """SHA-256 over the fields, each as its UTF-8 length, a colon and its value, or ``-``."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return _digest(F.concat(*map(field, fields)))


def fold(leaf: Column, path: Column) -> Column:
    """The root, as hex text, that a leaf digest and the siblings on its way lead to."""
    return F.aggregate(path, _text(leaf), lambda node, step: F.sha2(
        F.concat(_text(step["left"]), node, _text(step["right"])), 256))


def _proofs(nodes: DataFrame, order: list[Column], work: str) -> tuple[DataFrame, DataFrame]:
    """``tree, id, digest, path`` for each of the ``nodes`` (``tree, id, digest``), whose places in
    their tree follow ``order``; and ``tree, top``, the digest at the top of each tree."""
    placed = sequence_number(nodes, ["tree"], order, "place")
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    level = stored(placed.join(sizes, "tree").select("tree", "size", (F.col("place") - 1).alias("at"), "id", "digest"),
                   f"{work}/level-0")
    lone = level.where("size = 1")
    tops, segments, height = [lone.select("tree", F.col("digest").alias("top"))], [], 0
    most = level.agg(F.max("size")).first()[0] or 0
    while most > 1:
        runs = stored(level.where("size > 1").groupBy("tree", F.expr(f"at div {RUN}").alias("at"))
                      .agg(F.sort_array(F.collect_list(F.struct("at", "id", "digest"))).alias("run"), F.first("size").alias("size")),
                      f"{work}/runs-{height}")
        digests = F.transform("run", lambda node: node["digest"])

        segments.append(runs.select("tree", F.lit(height).alias("level"), F.posexplode("run").alias("i", "node"), digests.alias("d"))
                        .select("tree", "level", "node.*", F.array(F.struct(
                            F.expr("aggregate(slice(d, 1, i), X'', (a, b) -> concat(a, b))").alias("left"),
                            F.expr("aggregate(slice(d, i + 2, size(d)), X'', (a, b) -> concat(a, b))").alias("right"))).alias("path")))
        most, height = -(-most // RUN), height + 1
        level = runs.select("tree", F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"), "at", F.lit(None).cast(nodes.schema["id"].dataType).alias("id"),
                            _digest(F.array_join(F.transform(digests, _text), "")).alias("digest"))
        tops.append(level.where("size = 1").select("tree", F.col("digest").alias("top")))
    paths = lone.select("tree", "id", "digest", F.array().cast(PATH).alias("path"))
    if segments:
        held, step = _union(segments), 1
        while step < height:
            far = held.where(F.col("level") % (2 * step) == step).select(
                "tree", (F.col("level") - step).alias("level"), F.col("at").alias("above"), F.col("path").alias("more"))
            held = stored(held.where(F.col("level") % (2 * step) == 0).withColumn("above", F.expr(f"at div {RUN ** step}L"))
                          .join(far, ["tree", "level", "above"], "left")
                          .select("tree", "level", "at", "id", "digest", F.concat("path", F.coalesce("more", F.array().cast(PATH))).alias("path")),
                          f"{work}/segments-{step}")
            step *= 2
        paths = paths.unionByName(held.select("tree", "id", "digest", "path"))
    return paths, stored(_union(tops), f"{work}/tops")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def build_manifest(docs: DataFrame, fields=FIELDS) -> DataFrame:
    """``doc_id, leaf, subroot, root, path`` for every row of ``docs``.

    ``subroot`` is the root of the document's source and ``path`` holds the siblings from the
    leaf to ``root``, as digests left and right of the way.  A null is a value of its own in
    every field, and the documents without a source are a source that comes first.  Rows of one
    id are ordered by their digests; repeated rows are leaves of their own.  Columns other than
    ``fields`` are ignored.  An empty table has an empty manifest.
    """
    work = fresh_dir(docs.sparkSession, "manifest")
    # A null source sorts before all others, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("id"), leaf_digest(fields).alias("digest")),
                    f"{work}/leaves")
    paths, subroots = _proofs(leaves, [F.asc_nulls_first("id"), F.col("digest")], f"{work}/sources")
    above, root = _proofs(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("top").alias("digest")),
                          [F.col("id")], f"{work}/table")
    above = above.join(root, "tree").select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"),
                                            F.col("path").alias("rest"))
    return paths.join(above, "tree").select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
                                            F.concat("path", "rest").alias("path"))


def verify_documents(manifest: DataFrame, received: DataFrame, fields=FIELDS) -> DataFrame:
    """The rows of ``manifest`` with ``folded_root``, which the received document of that id and
    the listed siblings lead to, and ``verified``, whether it is the manifest's root.

    A document that did not arrive has a null ``folded_root`` and is not verified.  Where rows of
    one id arrive with different contents, one of them stands for all, so at most one listed
    row of that id is verified.
    """
    arrived = received.select(F.col("doc_id").cast("long").alias("id"), leaf_digest(fields).alias("arrived"))
    arrived = arrived.groupBy("id").agg(F.min("arrived").alias("arrived"))
    folded = fold(F.col("arrived"), F.col("path"))
    return (manifest.join(arrived, F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .withColumn("folded_root", F.when(F.col("arrived").isNotNull(), folded))
            .withColumn("verified", F.coalesce(F.col("folded_root") == _text(F.col("root")), F.lit(False)))
            .drop("id", "arrived"))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(_text(step["left"]), _text(step["right"]))), ""), 256)
