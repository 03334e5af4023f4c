"""Lines that nearly repeat each other, by MinHash over character shingles.

A line's shingles are hashed and sorted.  Evenly spaced cuts in the range of hash values each
pick the two smallest hashes that follow: two lines agree on such a pair with about the
square of their similarity, so twelve cuts miss one in 100,000 pairs at a similarity of 0.8.
Lines that agree somewhere are compared exactly: first with the first and the last line of
their group, which joins most near copies, then with every line of the group that is still in
another component.  In a long group, where many lines share a passage, only lines that share
one of their rarest shingles can be similar enough, so only those are compared.  Linked lines
form components, of which one line is kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.graph import connected_components
from parcelflow.session import fresh_dir, stored

SHINGLE = 8  # characters
CUTS = [int(-(2**63) + (i + 0.5) * 2**64 / 12) for i in range(12)]
WHITE_SPACE = " \t\n\v\f\r"
LONG_GROUP = 30  # lines; in longer groups the rarest shingles decide which lines to compare
BROADCAST_ROWS = 500_000  # at most 8 bytes each: 4 MB
PASSES = 6  # over the keys of all lines, so that only a part of them is on disk at a time


def shingles(line: Column) -> Column:
    """The line's distinct shingles, hashed; a shorter line is one shingle.

    Slices of bytes at two to a character cost the same anywhere in a line."""
    def hashed(units: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.octet_length(units) - 2 * SHINGLE + 2, F.lit(1)), F.lit(2))
        return F.transform(starts, lambda i: F.xxhash64(F.substring(units, i, F.lit(2 * SHINGLE))))
    return F.array_distinct(F.get(F.transform(F.array(F.encode(line, "UTF-16BE")), hashed), F.lit(0)))


def computed(**columns: Column) -> Column:
    """These columns, each computed once however often later steps refer to it."""
    return F.inline(F.array(F.struct(*(column.alias(name) for name, column in columns.items()))))


def band_keys(row: Column, at: Column) -> Column:
    """One key for each cut that a shingle follows before the next cut; ``row`` holds the
    hashes and the cuts in ascending order, ``at`` the positions of the cuts."""
    def key(here: Column, i: Column) -> Column:
        following = F.coalesce(F.get(at, i + 1), F.size(row) + 1)
        return F.when(following > here + 1, F.xxhash64(i, F.get(row, here), F.get(row, here + 1)))
    return F.array_compact(F.transform(at, key))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, line_no, kept_doc_id, kept_line_no`` for every line that can go.

    Lines are linked when the Jaccard similarity of their character shingles is at least
    ``percent``/100; of each component the line of the smallest doc_id and line number (from
    0) is kept.  White space around a line does not count and blank lines are left alone, as
    are null and empty texts.  Rows with a null doc_id are left out; other columns are ignored.
    """
    work = fresh_dir(docs.sparkSession, "repeated_lines")
    lines = (docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where("line != ''")
             .withColumn("id", F.xxhash64("line")))
    row = F.sort_array(F.concat(shingles(F.col("line")), F.array(*map(F.lit, CUTS))))
    signed = stored(lines.select("doc_id", "line_no", "id", computed(row=row))
                    .select("*", computed(at=F.array(*(F.array_position("row", cut).cast("int") for cut in CUTS))))
                    .select("doc_id", "line_no", "id", (F.size("row") - len(CUTS)).alias("n"),
                            band_keys(F.col("row"), F.col("at")).alias("keys")),
                    f"{work}/signed")

    def shared(share: int) -> DataFrame:
        """A share of the keys that different lines have, each with these lines and the first and last of them.

        Most keys belong to one line only and are never written."""
        bands = signed.select("id", "n", F.explode("keys").alias("key")).where(F.pmod("key", F.lit(PASSES)) == share)
        groups = bands.groupBy("key").agg(F.min("id").alias("lo"), F.min_by("n", "id").alias("lo_n"),
                                          F.max("id").alias("hi"), F.max_by("n", "id").alias("hi_n")).where("lo != hi")
        return stored(bands.join(groups, "key").distinct(), f"{work}/shared-{share}")

    bands = reduce(DataFrame.unionByName, map(shared, range(PASSES)))
    ends = F.inline(F.array(*(F.struct(F.col(end).alias("other"), F.col(f"{end}_n").alias("other_n")) for end in ("lo", "hi"))))
    alike = 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")

    def texts(ids: DataFrame, name: str) -> DataFrame:
        """``id, line`` for these lines."""
        wanted = stored(ids.select("id").distinct(), f"{work}/wanted-{name}")
        if wanted.count() <= BROADCAST_ROWS:
            wanted = F.broadcast(wanted)
        return stored(lines.join(wanted, "id").groupBy("id").agg(F.min("line").alias("line")), f"{work}/texts-{name}")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs ``a, b`` that are similar enough, as ``src, dst``."""
        pairs = stored(pairs.distinct(), f"{work}/pairs-{name}")
        own = texts(pairs.select(F.explode(F.array("a", "b")).alias("id")), name)
        both = (pairs.join(own.select(F.col("id").alias("a"), F.col("line").alias("x")), "a")
                .join(own.select(F.col("id").alias("b"), F.col("line").alias("y")), "b")
                .select("a", "b", computed(x=shingles(F.col("x")), y=shingles(F.col("y")))))
        near = both.where((100 + percent) * F.size(F.array_intersect("x", "y")) >= percent * (F.size("x") + F.size("y")))
        return stored(near.select(F.col("a").alias("src"), F.col("b").alias("dst")), f"{work}/links-{name}")

    def across(entries: DataFrame) -> DataFrame:
        """Pairs ``a, b`` of one key, but of different components, whose sizes allow a link."""
        other = entries.select("key", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "component")))
        return (entries.join(other, "key").where((F.col("id") < F.col("other_id")) & (F.col("component") != F.col("other_component")) & alike)
                .select(F.col("id").alias("a"), F.col("other_id").alias("b")))

    def mixed(entries: DataFrame) -> DataFrame:
        """Keys in which components meet, and their numbers of lines."""
        return (entries.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count(F.lit(1)).alias("lines"))
                .where("lo != hi").select("key", "lines"))

    first = links(bands.select("id", "n", ends).where((F.col("id") != F.col("other")) & alike)
                  .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")), "first")
    components = connected_components(first).withColumnRenamed("node", "id")
    inner = stored(bands.where("id != lo AND id != hi").select("key", "id", "n")
                   .join(components, "id", "left").withColumn("component", F.coalesce("component", "id")), f"{work}/inner")
    inner = stored(inner.join(mixed(inner), "key"), f"{work}/mixed")
    crowd = stored(inner.where(F.col("lines") > LONG_GROUP).select("id", "n", "component").distinct(), f"{work}/crowd")
    held = stored(texts(crowd, "crowd").select("id", F.explode(shingles(F.col("line"))).alias("key")), f"{work}/held")

    def common(share: int) -> DataFrame:
        """A share of the shingles that several lines have, for each line, with their numbers of lines."""
        some = held.where(F.pmod("key", F.lit(PASSES)) == share)
        lines_of = some.groupBy("key").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
        return stored(some.join(lines_of, "key"), f"{work}/common-{share}")

    # Lines that are similar enough share one of so many of their rarest shingles, whatever the
    # order of equally rare ones.  Those of one line only come first and lead to no other line.
    rarest = (reduce(DataFrame.unionByName, map(common, range(PASSES)))
              .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("lines", "key"))).alias("row")).join(crowd.select("id", "n").distinct(), "id"))
    heads = F.slice("row", F.lit(1), F.greatest(F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1 - (F.col("n") - F.size("row")), F.lit(0)))
    rare = stored(rarest.select("id", F.explode(heads["key"]).alias("key")).join(crowd, "id"), f"{work}/rare")
    rest = links(across(inner.where(F.col("lines") <= LONG_GROUP)).unionByName(across(rare.join(mixed(rare), "key"))), "rest")
    linked = connected_components(first.unionByName(rest))
    at = F.struct("doc_id", "line_no")
    placed = (signed.select("id", at.alias("at")).join(linked.withColumnRenamed("node", "id"), "id", "left")
              .select("at", F.coalesce("component", "id").alias("component")))
    kept = placed.groupBy("component").agg(F.min("at").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return placed.join(kept, "component").where("at != kept").select(
        "at.*", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"))


def drop_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeated`` names."""
    gone = repeated.groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    return (docs.join(gone, "doc_id", "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left))
            .select(*docs.columns))
