"""Quality of documents from a linear-chain conditional random field over their lines.

Every line is good or bad.  Its own features and those of the lines before and after it
speak for one or the other, and neighbouring lines tend to agree.  The forward-backward
algorithm gives each line's probability of being good; a document's score is their mean,
weighted by the lines' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.samples import labelled_sample
from parcelflow.llm.shingles import text_slices, word_hashes

SAMPLE_ROWS = 5_000  # labelled documents that the weights are fitted on
STEPS, RATE, PENALTY = 150, 0.1, 1e-3
_KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"!?-()", "#$%&*+/<=>@[\\]^_`{|}~", " "]
_KIND = np.zeros((len(_KINDS), 256), np.float32)
for _row, _letters in enumerate(_KINDS):
    _KIND[_row, [ord(c) for c in _letters]] = 1


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[offsets])


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and weight of every line, and each text's first line; an empty text is one line."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks[~np.isin(breaks, offsets)]]))
    ends = np.append(starts, len(data))
    first = np.searchsorted(starts, offsets[:-1], "left") + _place_of_empty(offsets)
    length = np.diff(ends).astype(float)
    hashes, before = word_hashes(data, ends)
    words = np.diff(before)
    line = np.repeat(np.arange(len(starts)), words)
    order = np.lexsort((hashes, line))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (line[order][1:] != line[order][:-1])
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    size, n = np.maximum(length, 1), np.maximum(words, 1)
    own = np.stack([np.log1p(length), np.log1p(length / n), _sums(new, before) / n, _sums(again, before) / n,
                    *[_sums(kind[data], ends) / size for kind in _KIND]], axis=1)
    lines = np.diff(np.append(first, len(starts)))
    doc = np.repeat(np.arange(len(lines)), lines)
    around = np.zeros((len(own) + 2, own.shape[1]))
    around[1:-1] = own
    previous, following = around[:-2].copy(), around[2:].copy()
    previous[first], following[first + lines - 1] = 0, 0
    text = np.log1p(np.stack([np.diff(offsets), lines], axis=1))[doc]
    return np.concatenate([own, previous, following, text, np.ones((len(own), 1))], axis=1), length + 1, first


def _place_of_empty(offsets: np.ndarray) -> np.ndarray:
    """How many empty texts stand right before each text, at the same offset."""
    n = len(offsets) - 1
    same = np.searchsorted(offsets[:-1], offsets[:-1], "left")
    return np.arange(n) - same


def _agree(odds: np.ndarray, stay: float) -> np.ndarray:
    """What a line's log odds say about its neighbour."""
    return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)


def forward_backward(energy: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """For every line the log odds of being good given the lines up to it, and given those after it."""
    lines = np.diff(np.append(first, len(energy)))
    order = np.argsort(-lines, kind="stable")
    start, lines = first[order], lines[order]
    forward, backward = energy.copy(), np.zeros(len(energy))
    for at in range(1, int(lines.max(initial=0))):
        on = int(np.searchsorted(-lines, -at, "left"))
        here = start[:on] + at
        forward[here] += _agree(forward[here - 1], stay)
        there = here + lines[:on] - 2 * at - 1  # the same distance from the end
        backward[there] = _agree(energy[there + 1] + backward[there + 1], stay)
    return forward, backward


def _share(odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(odds / 2))


class QualityModel:
    def __init__(self, centre: np.ndarray, spread: np.ndarray, weights: np.ndarray, stay: float):
        self.centre, self.spread, self.weights, self.stay = centre, spread, weights, stay

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for _, data, offsets in text_slices(texts):
            features, length, first = line_features(data, offsets)
            forward, backward = forward_backward((features - self.centre) / self.spread @ self.weights, first, self.stay)
            out.append(np.add.reduceat(_share(forward + backward) * length, first) / np.add.reduceat(length, first))
        return np.clip(np.concatenate(out), 0, 1)

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(self.scores(batch.column(1)))], ["doc_id", "score"])

    def keep(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(self.scores(batch.column(batch.schema.get_field_index("text"))) >= 0.5))


def fit(features: np.ndarray, first: np.ndarray, good: np.ndarray) -> QualityModel:
    """Weights of greatest likelihood, each document counting alike, by gradient steps (Adam)."""
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    centre[-1], spread[-1] = 0, 1
    x = (features - centre) / spread
    lines = np.diff(np.append(first, len(x)))
    label, share = np.repeat(good, lines), np.repeat(1 / lines / len(lines), lines)
    inner = np.ones(len(x), bool)  # lines that another one of the same document follows
    inner[first[1:] - 1], inner[-1] = False, False
    at = np.flatnonzero(inner)
    weights, pace, size = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):
        stay = weights[-1]
        energy = x @ weights[:-1]
        forward, backward = forward_backward(energy, first, stay)
        slope = np.empty_like(weights)
        slope[:-1] = x.T @ (share * (label - _share(forward + backward)))
        a, b = forward[at], energy[at + 1] + backward[at + 1]
        differ = _share(np.logaddexp(a, b) - np.logaddexp(a + b, 0) - stay)
        slope[-1] = (share[at] * differ).sum()
        slope -= PENALTY * weights
        pace, size = 0.9 * pace + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights += RATE * (pace / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return QualityModel(centre, spread, weights[:-1], float(weights[-1]))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model fitted on the texts of about ``sample_rows`` rows of ``labels`` (``doc_id, quality``
    1 or 0; nulls are left out).  Without any, every text scores one half."""
    known = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IS NOT NULL")
    sample = (docs.select("doc_id", "text").join(labelled_sample(known, sample_rows), "doc_id")
              .select("text", "quality").mapInArrow(_features, "features binary, lines int, quality int").toArrow())
    n = len(_KINDS) + 4
    if sample.num_rows == 0:
        width = 3 * n + 3
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, 3 * n + 3).astype(float)
    lines = sample["lines"].to_numpy()
    return fit(features, np.cumsum(lines) - lines, sample["quality"].to_numpy().astype(float))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, lines = [], []
        for _, data, offsets in text_slices(batch.column(0)):
            features, _, first = line_features(data, offsets)
            ends = np.append(first[1:], len(features))
            rows += [features[a:b].astype(np.float32).tobytes() for a, b in zip(first, ends)]
            lines += (ends - first).tolist()
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(lines, pa.int32()),
                                          batch.column(1).cast(pa.int32())], ["features", "lines", "quality"])


def score_quality(docs: DataFrame, labels: DataFrame, training: Column | None = None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``); 1 is good, 0 is bad.

    The model learns from the rows of ``labels`` where ``training`` holds, and scores see the
    text alone.  A null text counts as empty; an empty one is a single empty line.  Other
    columns are ignored.
    """
    model = learn_quality(docs, labels if training is None else labels.where(training))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(model.score, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least one half, with all their columns."""
    return docs.mapInArrow(learn_quality(docs, labels).keep, docs.schema)
