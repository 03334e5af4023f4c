"""Exact similarity join of texts on their word 5-grams (Jaccard), by skipping set relations.

Every set is kept in one global order, the order of its shingles' hashes.  Two sets of the
wanted similarity share a shingle among the first fifth of both, so an index list per such
shingle finds every link.  Two relations keep the work small:

* Position.  A list is sorted by the shingle's position in each set.  What stands before a
  shared shingle in either set can be told from the lists it is missing in, so once the
  positions of two entries add up to more than the sets may differ by, the rest of the list
  is skipped.  Entries that remain are compared by a 512-bit parity sketch, whose distance
  never exceeds the true difference: it drops pairs, never links.
* Answers of a similar set.  A first pass reads only the lists of each set's first shingles
  and compares a set with the nearest and the smallest one it finds there.  Sets found to be
  linked have one answer between them, so the full index holds only lists in which several
  groups meet, and all pairs inside a group are skipped.  A second pass merges groups in the
  same way; the last one compares every pair that is left.

Sets are compared exactly before a pair counts as a link.  Identical sets share one entry.
A list that holds very many sets is dealt out in blocks, a pair of blocks to a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.shingles import SHINGLE_WORDS, mix, shingle_sets
from parcelflow.operators.graph import connected_components
from parcelflow.session import fresh_dir, stored

SKETCH_BITS = 512
WIDE_BITS, WIDE_FROM = 2048, 500  # sets of so many shingles also have a wider sketch
LONG_FROM = 2000  # and sets of so many one with a bit or more a shingle, compared pair by pair
FIRST_SHINGLES = 3  # of each set, whose lists the first pass reads
TEXT_BLOCK = 500  # texts compared with one other text in one task
BROADCAST_ROWS = 500_000  # at most 36 bytes each: 18 MB
LIST_BLOCK = 10_000  # sets of one index list compared in one task; longer lists take more tasks


def _binary(rows: np.ndarray) -> pa.Array:
    """A two-dimensional byte array as one binary value a row."""
    flat = np.ascontiguousarray(rows, np.uint8)
    ends = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer(ends), pa.py_buffer(flat)])


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _parities(shingles: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` classes of shingles whether their number is odd, packed."""
    return np.packbits(np.bincount(shingles.view(np.int64) & (bits - 1), minlength=bits).astype(np.uint8) & 1)


def _identify(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and id of each text's set."""
    for batch in batches:
        found = [(len(shingles), _set_id(shingles)) for shingles in shingle_sets(batch.column(1), words)]
        sizes, ids = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                                         ["doc_id", "n_shingles", "set_id"])


def _describe(batches: Iterator[pa.RecordBatch], percent: int, words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, heads, sketches, wide, long = [], [], [], [], [], []
        for shingles in shingle_sets(batch.column(1), words):
            n = len(shingles)
            sizes.append(n)
            ids.append(_set_id(shingles))
            heads.append(shingles[: n + (-percent * n // 100) + 1].view(np.int64) if n else shingles.view(np.int64))
            sketches.append(_parities(shingles, SKETCH_BITS))
            wide.append(_parities(shingles, WIDE_BITS).tobytes() if n >= WIDE_FROM else None)
            long.append(_parities(shingles, 1 << n.bit_length()).tobytes() if n >= LONG_FROM else None)
        ends = np.concatenate([[0], np.cumsum([len(h) for h in heads])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *heads]))),
             _binary(np.array(sketches, np.uint8).reshape(-1, SKETCH_BITS // 8)), pa.array(wide, pa.binary()), pa.array(long, pa.binary())],
            ["doc_id", "digest", "n_shingles", "set_id", "head", "sketch", "wide", "long"])


def _most_apart(both, percent: int):
    """How many shingles may be in one set only, if linked sets hold ``both`` together."""
    return both - 2 * -(-percent * both // (100 + percent))


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows sorted by their first column so that no list is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(0)[-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _candidates(batches: Iterator[pa.RecordBatch], percent: int, nearest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs ``a, b`` of each list that may be linked, and by how many shingles they differ at
    least; with ``nearest`` only each set's nearest and its smallest partner."""
    for table in _whole_lists(batches):
        key, own, block, size, at, label = (table.column(i).to_numpy() for i in (0, 1, 2, 3, 4, 5))
        sketch = np.frombuffer(b"".join(table.column(6).to_pylist()), np.uint64).reshape(len(key), -1)
        across = table.column(7).to_numpy(zero_copy_only=False)
        has_wide = table.column(8).is_valid().to_numpy()
        row_of_wide = np.cumsum(has_wide) - 1
        wide = np.frombuffer(b"".join(table.column(8).drop_null().to_pylist()), np.uint64).reshape(-1, WIDE_BITS // 64)
        best = np.full(len(key), WIDE_BITS + 1)
        near = np.full(len(key), -1)
        least = own.copy()
        left, step, found = np.arange(len(key)), 0, []
        while True:
            step += 1
            left = left[left + step < len(key)]
            other = left + step
            # Entries are sorted by position: past this one, all later entries fail as well.
            on = (key[left] == key[other]) & (at[left] + at[other] <= size[left] * (100 - percent) // percent + 1)
            left, other = left[on], other[on]
            if len(left) == 0:
                break
            both = size[left] + size[other]
            most = _most_apart(both, percent)
            ok = (100 * np.minimum(size[left], size[other]) >= percent * np.maximum(size[left], size[other])) & (at[left] + at[other] <= most) & (own[left] != own[other]) & (label[left] != label[other])
            ok &= ~across[left] | (block[left] != block[other])
            a, b, most = left[ok], other[ok], most[ok]
            apart = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1)
            ok = apart <= most
            big = np.flatnonzero(ok & has_wide[a] & has_wide[b])
            apart[big] = np.bitwise_count(wide[row_of_wide[a[big]]] ^ wide[row_of_wide[b[big]]]).sum(axis=1)
            ok = apart <= most
            a, b, apart = a[ok], b[ok], apart[ok]
            if not nearest:
                found.append(np.stack([np.minimum(own[a], own[b]), np.maximum(own[a], own[b]), apart.astype(np.int64)]))
                continue
            for x, y in ((a, b), (b, a)):
                closer = apart < best[x]
                best[x[closer]], near[x[closer]] = apart[closer], y[closer]
                least[x] = np.minimum(least[x], own[y])
        if nearest:
            some, lower = np.flatnonzero(near >= 0), np.flatnonzero(least < own)
            found = [np.stack([own[some], own[near[some]], best[some]]),
                     np.stack([own[lower], least[lower], np.full(len(lower), WIDE_BITS + 1)])]
        if found:
            pairs = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(row) for row in pairs], ["a", "b", "apart"])


def _near(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs ``a, b`` that the sketches of long sets, columns 2 and 3, leave open."""
    for batch in batches:
        keep = []
        for x, y, both in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
            if x and y:
                x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
                y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)  # as narrow as the other
                keep.append(int(np.bitwise_count(x ^ y).sum()) <= _most_apart(both, percent))
            else:
                keep.append(True)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _compare(batches: Iterator[pa.RecordBatch], percent: int, words: int) -> Iterator[pa.RecordBatch]:
    """The pairs ``a, set_id`` whose texts' shingle sets are similar enough.

    Rows are sorted so that the text of ``a`` itself comes before those it is compared with.
    """
    home = np.zeros(0, np.uint64)
    for batch in batches:
        links = []
        for a, own, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2), words)):
            if a == own:
                home = shingles
                links.append(False)
                continue
            both = np.sort(np.concatenate([home, shingles]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            links.append(100 * shared >= percent * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["src", "dst"]).filter(pa.array(links, pa.bool_()))


def similar_groups(docs: DataFrame, percent: int = 80, words: int = SHINGLE_WORDS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent``/100; ``component_id`` is the smallest id reachable over links.  A text with
    fewer than ``words`` words is one shingle; a null, empty or blank text has none, links
    with nothing and is its own component.  Rows with a null id are left out, every
    row of a repeated id is answered by its own text, and other columns are ignored.
    """
    work = fresh_dir(docs.sparkSession, "similar_groups")
    texts = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
             .where("doc_id IS NOT NULL").withColumn("digest", F.xxhash64("text")))
    documents = stored(texts.select("doc_id", "text").mapInArrow(partial(_identify, words=words), "doc_id long, n_shingles long, set_id long"),
                       f"{work}/documents")
    # One document stands for all that have the same set.  Only its shingles are stored: texts
    # are read twice, as storing the shingles of all documents takes much more room.
    described = texts.mapInArrow(partial(_describe, percent=percent, words=words),
                                 "doc_id long, digest long, n_shingles long, set_id long, head array<long>, sketch binary, wide binary, long binary")
    sets = stored(described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "digest")).alias("first"), F.first("n_shingles").alias("size"),
        *[F.first(c).alias(c) for c in ("head", "sketch", "wide", "long")])
        .select("set_id", "first.*", "size", "head", "sketch", "wide", "long"),
        f"{work}/sets")
    sketches = sets.select("set_id", "size", "sketch", "wide")

    def index(head: Column, labels: DataFrame | None, name: str) -> DataFrame:
        """``shingle, set_id, at, blocks`` of the lists in which sets of different groups meet."""
        known = sets.withColumn("label", F.col("set_id")) if labels is None else (
            sets.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id")))
        lists = stored(known.select("label", F.explode(head).alias("shingle")).groupBy("shingle")
                       .agg(F.min("label").alias("lo"), F.max("label").alias("hi"), F.count(F.lit(1)).alias("n"))
                       .where("lo != hi").select("shingle", F.ceil(F.col("n") / LIST_BLOCK).cast("int").alias("blocks")),
                       f"{work}/lists-{name}")
        return stored(sets.select("set_id", F.posexplode(head).alias("at", "shingle")).join(lists, "shingle"), f"{work}/index-{name}")

    def pairs(entries: DataFrame, labels: DataFrame | None, nearest: bool, name: str) -> DataFrame:
        """Sets ``a, b`` of different groups that may be linked."""
        known = sketches.withColumn("label", F.col("set_id")) if labels is None else (
            sketches.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id")))
        dealt = (entries.join(known, "set_id").withColumn("block", F.expr("pmod(set_id, blocks)").cast("int"))
                 .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .select(F.when(F.col("blocks") == 1, F.col("shingle")).otherwise(
                             F.xxhash64("shingle", F.least("block", "with"), F.greatest("block", "with"))).alias("list"),
                         "set_id", "block", "size", F.col("at").cast("long").alias("at"), "label", "sketch",
                         (F.col("with") != F.col("block")).alias("across"), "wide"))
        found = (dealt.repartition("list").sortWithinPartitions("list", "at", "set_id")
                 .mapInArrow(partial(_candidates, percent=percent, nearest=nearest), "a long, b long, apart long"))
        if nearest:  # of all lists
            found = (found.groupBy("a").agg(F.array(F.min_by("b", F.struct("apart", "b")), F.min("b")).alias("b"))
                     .select("a", F.explode("b").alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        found = stored(found.select("a", "b").distinct(), f"{work}/found-{name}")
        long = sets.select("set_id", "long", "size")
        return stored(found.join(long.toDF("a", "x", "n"), "a").join(long.toDF("b", "y", "m"), "b")
                      .select("a", "b", "x", "y", (F.col("n") + F.col("m")).alias("both"))
                      .mapInArrow(partial(_near, percent=percent), "a long, b long"), f"{work}/pairs-{name}")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose texts are similar enough."""
        tasks = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / TEXT_BLOCK).cast("int").alias("tasks"))
        guests = pairs.join(tasks, "a").select("a", F.expr("pmod(b, tasks)").cast("int").alias("task"), F.col("b").alias("set_id"))
        hosts = tasks.select("a", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), F.col("a").alias("set_id"))
        wanted = stored(guests.unionByName(hosts).join(sets.select("set_id", "doc_id", "digest"), "set_id"), f"{work}/wanted-{name}")
        if wanted.count() <= BROADCAST_ROWS:
            wanted = F.broadcast(wanted)
        return stored(texts.join(wanted, ["doc_id", "digest"]).repartition("a", "task")
                      .sortWithinPartitions("a", "task", F.col("a") != F.col("set_id"), "set_id").select("a", "set_id", "text")
                      .mapInArrow(partial(_compare, percent=percent, words=words), "src long, dst long"), f"{work}/links-{name}")

    def groups(links: DataFrame) -> DataFrame:
        return connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("label"))

    linked = links(pairs(index(F.slice("head", 1, FIRST_SHINGLES), None, "first"), None, True, "first"), "first")
    labels = groups(linked)
    entries = index(F.col("head"), labels, "full")
    more = links(pairs(entries, labels, True, "near"), "near")
    if not more.isEmpty():
        linked = linked.unionByName(more)
        labels = groups(linked)
    rest = links(pairs(entries, labels, False, "rest"), "rest")
    if not rest.isEmpty():
        labels = groups(linked.unionByName(rest))
    members = sets.select("set_id", "doc_id").join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    least = members.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (documents
            .join(members.join(least, "label").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` that stand for their group: those of its smallest doc_id.

    Documents without words, and rows with a null doc_id, are in no group and stay.
    """
    groups = similar_groups(docs, percent, words)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
