"""Find benchmark passages in documents, edits included, by q-grams and banded alignment.

A passage with at most k edits still shares all but k*q of its character q-grams with the
original, and all of these lie on diagonals (position in the document minus position in the
passage) at most k apart.  Documents' q-grams are looked up in an index of the benchmark's,
hits are counted in overlapping bands of diagonals, and only bands with enough hits for the
edit budget are verified by an alignment confined to the band.

Long benchmark texts are cut into overlapping passages, of two lengths.  The long ones leave
room for edits that stand close together; the short ones are set so densely that any quote of
``QUOTE`` bytes holds a whole one.  Texts under ``SHORTEST`` bytes leave no room for edits:
they are found word for word, as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.shingles import text_slices

Q = 8
PASSAGE, STEP, SHORTEST = 200, 100, 50  # bytes
QUOTE, PART = 150, 100  # bytes: the shortest quote that is always found, and the passage it holds
EDITS = 0.08  # of a passage's length
INDEX_BYTES = 8_000_000  # benchmark text looked up in one pass; a larger benchmark takes more passes
TEXT_BYTES = 250_000  # document text searched at once, or one document
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """The q-gram of 8 bytes that starts at every position, as one integer each."""
    data = np.ascontiguousarray(data)
    return np.ndarray(max(len(data) - Q + 1, 0), "<u8", data.tobytes() + bytes(Q), strides=(1,)).copy()


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)


def passages(items: list[tuple[int, str]]) -> list[tuple[int, np.ndarray]]:
    """The passages to look for, as lower-case bytes."""
    out = []
    for item, text in items:
        data = _LOWER[np.frombuffer((text or "").strip().encode(), np.uint8)]
        if 0 < len(data) <= PART:
            out.append((item, data))
        elif len(data):
            for size, step in ((PASSAGE, STEP), (PART, QUOTE - PART + 1)):
                out += [(item, data[s : s + size]) for s in range(0, max(len(data) - size, 0) + 1, step)]
                if len(data) > size and (len(data) - size) % step:
                    out.append((item, data[-size:]))
    return out


def _most_edits(length):
    """Edits that a passage of ``length`` bytes may have."""
    return (length * EDITS * (length >= SHORTEST)).astype(np.int64)


def _quotes(text: np.ndarray, words: np.ndarray) -> bool:
    """Whether ``text`` holds ``words`` as they are, and not as parts of longer words."""
    letter = rb"[a-z0-9\x80-\xff]"
    return re.search(rb"(?<!%b)%b(?!%b)" % (letter, re.escape(words.tobytes()), letter), text.tobytes()) is not None


def _tiny_matches(data: np.ndarray, offsets: np.ndarray, index: Index) -> Iterator[tuple[int, int]]:
    """Text and item of each match of an item that is shorter than a q-gram."""
    whole = data.tobytes() if any(len(p) < Q for _, p in index.passages) else b""
    for item, words in index.passages:
        at = whole.find(words.tobytes()) if len(words) < Q else -1
        while at >= 0:
            doc = int(np.searchsorted(offsets, at, "right")) - 1
            if _quotes(data[offsets[doc] : offsets[doc + 1]], words):
                yield doc, item
            at = whole.find(words.tobytes(), int(offsets[doc + 1]))


class Index:
    """The q-grams of all passages, sorted, with a bitmap that turns most look-ups away."""

    def __init__(self, found: list[tuple[int, np.ndarray]]):
        self.passages = found
        grams = [_grams(p) for _, p in found]
        gram = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.passage = np.repeat(np.arange(len(found)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.bits = np.zeros(2**24, bool)
        self.bits[_bucket(self.gram)] = True

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position among ``grams``, passage, and position in the passage of every match."""
        maybe = np.flatnonzero(self.bits[_bucket(grams)])
        first = np.searchsorted(self.gram, grams[maybe], "left")
        count = np.searchsorted(self.gram, grams[maybe], "right") - first
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(maybe, count), self.passage[entry], self.at[entry]


def banded_edits(passage: np.ndarray, text: np.ndarray, first, width: int, most: int | None = None, ends=None) -> np.ndarray:
    """Least edits that turn ``passage`` into a piece of ``text`` on diagonals ``first`` to
    ``first + width - 1``; any number above ``most`` stands for more.

    Passages of one length, a row each, are aligned side by side, each from its own ``first``
    and within its own ``ends``, the begin and end of its part of ``text``."""
    letters, first = np.atleast_2d(passage).T, np.atleast_1d(first)
    begin, end = ends or (0, len(text))
    far = len(letters) + 1
    at = first + np.arange(len(letters) + width)[:, None]
    padded = np.where((at >= begin) & (at < end), text[np.clip(at, 0, len(text) - 1)], np.int16(256))
    costs = np.where((at[:width] >= begin) & (at[:width] <= end), 0, far).astype(np.int16)
    steps = np.arange(width, dtype=np.int16)[:, None]
    least, left = np.full(len(first), far), np.arange(len(first))
    for i in range(len(letters)):
        now = costs + (padded[i : i + width] != letters[i])
        now[:-1] = np.minimum(now[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(now - steps, axis=0) + steps
        if most is not None and i % 16 == 15:
            on = costs.min(axis=0) <= most
            if not on.all():
                left, costs, padded, letters = left[on], costs[:, on], padded[:, on], letters[:, on]
            if len(left) == 0:
                break
    least[left] = costs.min(axis=0)
    return least


def _verified(index: Index, data: np.ndarray, offsets: np.ndarray, doc: np.ndarray, passage: np.ndarray,
              diagonal: np.ndarray, width: int) -> dict[tuple[int, int], int]:
    """Edits by text and item, for those of these passages that are within their edits."""
    lengths = np.array([len(index.passages[p][1]) for p in passage], np.int64)
    most, edits = _most_edits(lengths), np.full(len(doc), PASSAGE)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        begin, end = offsets[doc[own]], offsets[doc[own] + 1]
        letters = [index.passages[p][1] for p in passage[own]]
        if length < SHORTEST:
            edits[own] = [0 if _quotes(data[a:b], words) else PASSAGE for a, b, words in zip(begin, end, letters)]
        else:
            edits[own] = banded_edits(np.stack(letters), data, begin + diagonal[own], width, int(most[own[0]]), (begin, end))
    found: dict[tuple[int, int], int] = {}
    for i in np.flatnonzero(edits <= most):
        found.setdefault((int(doc[i]), index.passages[passage[i]][0]), int(edits[i]))
    return found


def _search(texts: pa.Array, index: Index) -> list[tuple[int, int, int]]:
    """Row of the text, item and edits of every match."""
    rows = []
    if index.passages:
        for first, data, offsets in text_slices(texts, TEXT_BYTES):
            data = _LOWER[data]
            rows += [(first + doc, item, 0) for doc, item in _tiny_matches(data, offsets, index)]
            position, passage, at = index.hits(_grams(data))
            doc = np.searchsorted(offsets, position, "right") - 1
            position = position - offsets[doc]
            lengths = np.array([len(p) for _, p in index.passages])
            needs = lengths - Q + 1 - _most_edits(lengths) * Q
            _, own, hits = np.unique(doc * len(lengths) + passage, return_inverse=True, return_counts=True)
            enough = hits[own] >= needs[passage]
            doc, passage, at, position = doc[enough], passage[enough], at[enough], position[enough]
            width = 2 * int(PASSAGE * EDITS) + 1
            need = needs[passage]
            band = (position - at + PASSAGE) // width
            # Every band of two widths holds all diagonals of some match; each hit is in two.
            key = np.stack([np.tile(doc, 2), np.tile(passage, 2), np.concatenate([band, band - 1])])
            order = np.lexsort(key[::-1])
            key, need = key[:, order], np.tile(need, 2)[order]
            starts = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)])[: key.shape[1]])
            counts = np.diff(np.append(starts, key.shape[1]))
            doc, passage, band = key[:, starts[counts >= need[starts]]]
            found = _verified(index, data, offsets, doc, passage, band * width - PASSAGE - width // 2, 3 * width)
            rows += [(first + d, item, edits) for (d, item), edits in found.items()]
    return rows


def _report(batch: pa.RecordBatch, index: Index) -> pa.RecordBatch:
    ids, found = batch.column(0).to_pylist(), _search(batch.column(1), index)
    columns = list(zip(*((ids[row], item, edits) for row, item, edits in found))) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits"])


def _without_matches(batch: pa.RecordBatch, index: Index) -> pa.RecordBatch:
    keep = np.ones(batch.num_rows, bool)
    keep[[row for row, _, _ in _search(batch.column(batch.schema.get_field_index("text")), index)]] = False
    return batch.filter(pa.array(keep))


def _passes(benchmark: DataFrame, act: Callable) -> Iterator[Callable]:
    """Functions for ``mapInArrow``, each with a bounded part of the benchmark; the index is
    built once a task."""
    spark = benchmark.sparkSession
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
             .where("item_id IS NOT NULL AND text IS NOT NULL"))
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct()
        found = spark.sparkContext.broadcast(passages([tuple(r) for r in own.toLocalIterator()]))

        def run(batches: Iterator[pa.RecordBatch], found=found) -> Iterator[pa.RecordBatch]:
            index = Index(found.value)
            for batch in batches:
                yield act(batch, index)
        yield run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits`` for every document that holds a passage of a benchmark item.

    Every word-for-word quote of ``QUOTE`` bytes is found, and shorter items as a whole.
    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``.  Case and kinds of
    white space do not count.  Null and empty texts match nothing; repeated rows give one
    match; other columns are ignored.
    """
    schema = "doc_id long, item_id long, edits long"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    found = docs.sparkSession.createDataFrame([], schema)
    for run in _passes(benchmark, _report):
        found = found.unionByName(texts.mapInArrow(run, schema))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    for run in _passes(benchmark, _without_matches):
        docs = docs.mapInArrow(run, docs.schema)
    return docs
