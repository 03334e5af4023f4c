"""Near duplicates by MinHash: banded candidates, odd sketches, exact confirmation.

A text is the set of its 2-word shingles.  Each set has 256 MinHash samples.  The first 128 are
cut into 32 bands of four; two sets that are 80% alike share no band in one of twenty million
cases.  All samples are folded into an odd sketch, a bitmap that holds for each of 1,024 classes
of samples whether their number is odd.  The bits in which two sketches differ tell how many
samples differ, most precisely where few do, and decide which candidates are worth a full
comparison.  Only that comparison, of the whole shingle sets, makes a link.

Large groups of copies are not compared pair by pair.  Texts with equal sets are one entry.  The
sets that share a band are first compared with the smallest of them; this joins most of a group.
After that only bands in which different groups still meet are read, in blocks of bounded size,
and two groups are one as soon as any of their sets are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.shingles import mix, shingle_sets
from parcelflow.operators.graph import connected_components
from parcelflow.session import fresh_dir, stored

WORDS, PERCENT = 2, 80
BANDS, ROWS, SAMPLES, BITS = 32, 4, 256, 1024
BLOCK = 500_000  # shingles of one band's sets compared with as many others in one task
_FACTORS = np.random.default_rng(77).integers(0, 2**31, SAMPLES, np.uint32) * 2 + 1


def _samples(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each set under each of the hash functions, a row per function."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(values * factor, starts) for factor in _FACTORS]).astype(np.uint64)


def _bands(samples: np.ndarray) -> np.ndarray:
    keys = np.zeros((BANDS, samples.shape[1]), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + samples[row:BANDS * ROWS:ROWS] + np.uint64(row + 1))
    return keys.T.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """One row of packed bits for each set: the parity of its samples' classes."""
    own = np.arange(SAMPLES, dtype=np.uint64)[:, None] << np.uint64(32)  # equal values of two functions differ
    n = samples.shape[1]
    classes = (mix(samples + own) % np.uint64(BITS)).astype(np.int64) + np.arange(n) * BITS
    return np.packbits(np.bincount(classes.ravel(), minlength=n * BITS).reshape(n, BITS).astype(np.uint8) & 1, axis=1)


def most_bits(percent: int) -> int:
    """How many bits of two sketches differ at most if their sets are ``percent`` alike, with five
    standard deviations of the samples to spare."""
    alike = percent / 100
    samples = SAMPLES * (1 - alike) + 5 * (SAMPLES * alike * (1 - alike)) ** 0.5
    return int(BITS / 2 * (1 - np.exp(-4 * samples / BITS)))  # each differing sample flips two bits


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(ids: list, digests: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [s for s in sets if len(s)]
        samples = _samples(full) if full else np.zeros((SAMPLES, 0), np.uint64)
        bands, sketches = iter(_bands(samples).tolist()), iter(odd_sketches(samples))
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array(digests, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
            pa.array([next(sketches).tobytes() if len(s) else None for s in sets], pa.binary())],
            ["doc_id", "digest", "n_shingles", "content", "bands", "sketch"])

    for batch in batches:
        ids, digests = (batch.column(i).to_pylist() for i in (0, 1))
        held, size, first = [], 0, 0
        for shingles in shingle_sets(batch.column(2), WORDS):
            held.append(shingles)
            size += len(shingles)
            if size > 1_000_000:
                yield rows(ids[first:first + len(held)], digests[first:first + len(held)], held)
                held, size, first = [], 0, first + len(held)
        yield rows(ids[first:], digests[first:], held)


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links ``src, dst`` between the sets of each task's two sides that join different groups.

    Columns: task, side (0, 1, or 2 for both), band (-1 for pairs met once), set_id, part, bands, sketch, text.
    """
    most = most_bits(percent)

    def members():
        for batch in batches:
            yield from zip(*(batch.column(i).to_pylist() for i in range(7)), shingle_sets(batch.column(7), WORDS))

    def found():
        for _, rows in groupby(members(), itemgetter(0)):
            _, side, band, ids, part, bands, sketch, sets = zip(*rows)
            side, part, bands, sizes = np.array(side), np.array(part), np.array(bands), np.array([len(s) for s in sets])
            sketch = np.frombuffer(b"".join(sketch), np.uint64).reshape(len(ids), -1)
            for a in np.flatnonzero(side != 1):
                # Pairs within one block are met twice; the later set is then the guest.
                guests = np.flatnonzero((part != part[a]) & (side != 0) & ((side != 2) | (np.arange(len(ids)) > a)))
                small, large = np.minimum(sizes[guests], sizes[a]), np.maximum(sizes[guests], sizes[a])
                guests = guests[100 * small >= percent * large]
                apart = np.bitwise_count(sketch[guests] ^ sketch[a]).sum(axis=1)
                guests = guests[apart <= most][np.argsort(apart[apart <= most], kind="stable")]
                if band[a] >= 0:  # sets that share several bands are compared in the first
                    guests = guests[(bands[guests] == bands[a]).argmax(axis=1) == band[a]]
                for b in guests:
                    if part[a] == part[b]:
                        continue
                    both = np.sort(np.concatenate([sets[a], sets[b]]))
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    if 100 * shared >= percent * (len(both) - shared):
                        part[part == part[b]] = part[a]
                        yield ids[a], ids[b]

    links = list(found())
    yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["src", "dst"])


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document of ``docs`` (``doc_id, text``).

    Documents are linked when their sets of 2-word shingles have a Jaccard similarity of at least
    ``percent``/100, which must be 80 or more for the stated recall; ``component_id`` is the smallest
    doc_id reachable over links.  A text of one word is one shingle; a null, empty or blank text has
    none, links with nothing and is its own component.  Rows with a null doc_id are left out,
    rows of one doc_id are one document of several texts, and other columns are ignored.
    """
    work = fresh_dir(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    digest = F.xxhash64("text").alias("digest")
    described = stored(texts.select("doc_id", digest, "text").mapInArrow(
        _describe, "doc_id long, digest long, n_shingles long, content binary, bands array<long>, sketch binary"), f"{work}/described")
    # The smallest document of equal sets names them.
    sets = stored(described.where("n_shingles > 0").groupBy("content").agg(
        F.min(F.struct("doc_id", "digest")).alias("named"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")])
        .select("content", F.col("named.doc_id").alias("set_id"), F.col("named.digest").alias("digest"), "n_shingles", "bands", "sketch"), f"{work}/sets")
    entries = sets.select("set_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    lists = stored(entries.groupBy("band", "key").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"))
                   .where("least < most").drop("most"), f"{work}/lists")
    entries = stored(entries.join(lists, ["band", "key"]), f"{work}/entries")
    wanted = sets.join(entries.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "digest", "bands", "sketch")
    held = stored(texts.select(F.col("doc_id").alias("set_id"), digest, "text").join(wanted, ["set_id", "digest"])
                  .dropDuplicates(["set_id", "digest"]).drop("digest"), f"{work}/texts")

    def links(tasks: DataFrame, name: str) -> DataFrame:
        """Links found by ``tasks`` (``task, side, band, set_id, part``)."""
        rows = tasks.join(held, "set_id").select("task", "side", "band", "set_id", "part", "bands", "sketch", "text")
        return stored(rows.repartition("task").sortWithinPartitions("task", "set_id")
                      .mapInArrow(partial(_links, percent=percent), "src long, dst long"), f"{work}/{name}")

    def task(*of: str | Column) -> Column:
        return F.xxhash64(*of).alias("task")

    # Each set with the smallest one of each of its bands; a popular one has many tasks.
    pairs = entries.where("set_id != least").select("least", "set_id", "n_shingles").distinct()
    shares = pairs.groupBy("least").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("n"))
    hosts = shares.select("least", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("share"), F.col("least").alias("set_id"), F.lit(0).alias("side"))
    guests = pairs.join(shares, "least").select("least", F.expr("pmod(xxhash64(set_id), n)").cast("int").alias("share"), "set_id", F.lit(1).alias("side"))
    near = links(hosts.unionByName(guests).select(task("least", "share"), "side", F.lit(-1).alias("band"), "set_id", F.col("set_id").alias("part")), "near")
    parts = connected_components(near).select(F.col("node").alias("set_id"), F.col("component").alias("part"))

    # Then all sets of the bands in which groups still meet, a pair of blocks to a task.
    grouped = stored(entries.join(parts, "set_id", "left").withColumn("part", F.coalesce("part", "set_id")), f"{work}/grouped")
    open_lists = (grouped.groupBy("band", "key").agg(F.min("part").alias("lo"), F.max("part").alias("hi"), F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("n"))
                  .where("lo < hi").select("band", "key", "n"))
    blocks = (grouped.join(open_lists, ["band", "key"]).withColumn("own", F.expr("pmod(xxhash64(set_id), n)").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
              .select(task("band", "key", F.least("own", "other"), F.greatest("own", "other")),
                      F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"), "band", "set_id", "part"))
    far = links(blocks, "far")
    groups = connected_components(near.unionByName(far)).select(F.col("node").alias("set_id"), F.col("component").alias("component_id"))
    answers = sets.select("content", "set_id").join(groups, "set_id", "left").select("content", F.coalesce("component_id", "set_id").alias("component_id"))
    return described.select("doc_id", "n_shingles", "content").join(answers, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
