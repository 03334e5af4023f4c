"""Personal data in texts: strict patterns, and boosted trees that judge looser candidates.

Strict patterns with checks (parts, digits, checksum) find e-mail and IP addresses, card and
phone numbers; these spans always count.  Looser patterns propose more spans, which may
overlap, and boosted trees score each from its format and the text around it.  The trees
learn from a sample of the corpus: strict spans, also rewritten the way people disguise or
shorten them, against other candidates and damaged spans.  The sample is drawn for each kind
from the documents that hold a candidate of it, so a rare kind is not lost in a large corpus;
kinds with few strict spans share trees that learn from all kinds.  The lowest score that was
right often enough on spans kept out of the fit is the threshold.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.session import fresh_dir, stored

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS = 20_000  # documents that the trees learn from
PRECISION = 0.98  # wanted of added spans, on spans kept out of the fit
FEWEST = 30  # strict spans of a kind needed for trees of its own
Span = tuple[int, int, int]  # start, number of the kind, end

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE = (
    re.compile(r"[\w.%+-]{1,64} ?(?:@|[(\[{] ?at ?[)\]}]) ?[\w-]{1,64}(?: ?(?:\.|[(\[{] ?dot ?[)\]}]) ?[\w-]{1,64}){1,6}", re.I),
    re.compile(r"[0-9]{1,3}(?:(?: ?\. ?|\[\.\]|\(\.\))[0-9]{1,3}){3}"),
    re.compile(r"[0-9]{4}(?:[ ._/-]{0,2}[0-9]{2,6}){2,4}"),
    re.compile(r"(?:\+|00)?[ (]{0,2}[0-9](?:[ ()./-]{0,3}[0-9]){8,14}"),
)
_CUES = re.compile(r"mail|phone|tel|call|fax|mobile|card|visa|ip\b|address|contact|host", re.I)


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, leftmost first and without overlap within a kind."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def loose_spans(text: str) -> list[Span]:
    """Candidates of every kind; they may overlap each other and the strict spans."""
    found = []
    for sign in re.finditer(r"@|[(\[{] ?at ?[)\]}]", text, re.I):
        low = max(0, sign.start() - 66)
        found += [(low + m.start(), 0, low + m.end()) for m in _LOOSE[0].finditer(text[low : sign.end() + 400])
                  if low + m.start() < sign.start() < low + m.end()]
    for kind in (1, 2, 3):
        found += [(m.start(), kind, m.end()) for m in _LOOSE[kind].finditer(text)]
    return sorted(set(found))


def features(text: str, span: Span) -> list[float]:
    start, kind, end = span
    own, digits = text[start:end], _digits(text[start:end])
    before, after = text[max(0, start - 30) : start], text[end : end + 1]
    groups = re.findall(r"[0-9]+", own)
    return [len(own), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            sum(c.isalpha() for c in own), own.count("."), own.count(" "), own.count("-"), own.count("(") + own.count("["),
            own.startswith(("+", "00")), "@" in own, kind == 2 and luhn(digits or "1"),
            kind == 1 and all(map(_small, groups)), before[-1:].isalnum(), after.isalnum(), before[-1:] in "+.-/#$",
            bool(_CUES.search(before)), len(set(digits)), len(own.rpartition(".")[2]) if kind == 0 else 0]


def disguise(span: str, kind: int, rng: random.Random) -> str:
    """Another way to write the same address or number."""
    if kind == 0:
        name, _, host = span.partition("@")
        at, dot = rng.choice([(" (at) ", "."), ("[at]", "[dot]"), (" @ ", "."), ("{at}", " (dot) ")])
        return name + at + host.replace(".", dot)
    if kind == 1:
        return span.replace(".", rng.choice(["[.]", " . ", "(.)"]))
    digits = _digits(span)
    if kind == 2:
        return rng.choice(["-", " ", "."]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    gap = rng.choice(["-", ".", " "])
    return rng.choice(["", "00"]) + gap.join([digits[:-7], digits[-7:-4], digits[-4:]]) if rng.random() < 0.5 else span[1:]


def damage(span: str, kind: int, rng: random.Random) -> str:
    """Something of similar form that is none: other digits, too many or too few of them."""
    digits = "".join(rng.choices("0123456789", k=rng.randrange(9, 20)))
    if kind == 0:
        return span.replace("@", rng.choice([" ", ".", "@ "]), 1)
    if kind == 1:
        return ".".join(str(rng.randrange(256, 999)) for _ in range(4))
    return digits if rng.random() < 0.5 else "/".join([digits[:2], digits[2:4], digits[4:]])


class Trees:
    """Gradient-boosted trees of depth two for a yes or no."""

    def __init__(self, rounds: int = 40, rate: float = 0.3, bins: int = 12):
        self.rounds, self.rate, self.bins = rounds, rate, bins
        self.start, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> Trees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[:-1], method="lower")) for column in x.T]
        tests = [(f, c) for f, own in enumerate(cuts) for c in own]
        above = np.stack([x[:, f] > c for f, c in tests]).astype(float)
        self.start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        odds = np.full(len(y), self.start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve = y - chance, chance * (1 - chance)

            def split(rows: np.ndarray):
                g, h = slope * rows, curve * rows
                gr, hr = above @ g, above @ h
                gl, hl = g.sum() - gr, h.sum() - hr
                best = int(np.argmax(gr**2 / (hr + 1) + gl**2 / (hl + 1)))
                return best, gl[best] / (hl[best] + 1), gr[best] / (hr[best] + 1)

            root, _, _ = split(np.ones(len(y)))
            low, high = split(1 - above[root]), split(above[root])
            self.trees.append((tests[root], *((tests[t], a * self.rate, b * self.rate) for t, a, b in (low, high))))
            odds += self._add(x, self.trees[-1])
        return self

    @staticmethod
    def _add(x: np.ndarray, tree) -> np.ndarray:
        (f, c), low, high = tree
        sides = [np.where(x[:, g] > d, b, a) for (g, d), a, b in (low, high)]
        return np.where(x[:, f] > c, sides[1], sides[0])

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.start - sum(self._add(x, t) for t in self.trees)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled candidates of a sample: kind, whether personal, and features."""
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            strict = strict_spans(text)
            rng = random.Random(len(text))
            for start, kind, end in strict:
                rows.append((kind, 1, features(text, (start, kind, end))))
                for write, label in ((disguise, 1), (damage, 0)):
                    other = write(text[start:end], kind, rng)
                    whole = text[max(0, start - 40) : start] + other + text[end : end + 40]
                    at = min(start, 40)
                    rows.append((kind, label, features(whole, (at, kind, at + len(other)))))
            rows += [(s[1], 0, features(text, s)) for s in loose_spans(text)
                     if not any(a < s[2] and s[0] < b for a, _, b in strict)]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()),
                                          pa.array([list(map(float, f)) for f in columns[2]], pa.list_(pa.float64()))],
                                         ["kind", "label", "features"])


def _kinds_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, kind`` for each kind that a text holds a span or a candidate of."""
    for batch in batches:
        rows = [(i, kind) for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for kind in sorted({s[1] for s in strict_spans(text) + loose_spans(text)})]
        ids, kinds = list(zip(*rows)) or [(), ()]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(kinds, pa.int32())], ["doc_id", "kind"])


def _sample(docs: DataFrame, most: int) -> DataFrame:
    """About ``most`` texts, as many for each kind, chosen by a hash of their id among those
    that hold a candidate of the kind."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    held = stored(docs.mapInArrow(_kinds_held, "doc_id long, kind int"), f"{fresh_dir(docs.sparkSession, 'private')}/held")
    share = held.groupBy("kind").agg((F.lit(most / len(KINDS)) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000_000)) < F.col("share") * 1e9
    return docs.join(F.broadcast(held.join(F.broadcast(share), "kind").where(drawn).select("doc_id").distinct()), "doc_id", "left_semi")


def learn_private(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[int, tuple[Trees, float]]:
    """For each kind its trees and threshold; none only if no sampled text has a strict span."""
    rows = _sample(docs, sample_rows).select("text").mapInArrow(_examples, "kind int, label int, features array<double>").toPandas()
    rows = rows.assign(key=rows["features"].map(tuple)).sort_values(["kind", "label", "key"])
    many = [kind for kind in range(len(KINDS)) if rows["label"][rows["kind"] == kind].sum() >= 2 * FEWEST]
    few = [kind for kind in range(len(KINDS)) if kind not in many]
    models = {}
    for kinds, own in [([kind], rows[rows["kind"] == kind]) for kind in many] + [(few, rows)] * bool(few):
        if not own["label"].any():
            continue
        x, y = np.stack(own["features"]), own["label"].to_numpy(float)
        held = np.arange(len(y)) % 3 == 0
        trees = Trees().fit(x[~held], y[~held])
        scores = trees.predict(x[held])
        order = np.argsort(-scores)
        right = np.cumsum(y[held][order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= PRECISION)
        if len(good):
            models |= dict.fromkeys(kinds, (trees, max(0.5, float(scores[order][good[-1]]))))
    return models


def added_spans(text: str, strict: list[Span], models: dict[int, tuple[Trees, float]]) -> list[Span]:
    """Candidates above their threshold, best first, that overlap no strict or better one."""
    open_ = [s for s in loose_spans(text) if s[1] in models and not any(a < s[2] and s[0] < b for a, _, b in strict)]
    scored = []
    for kind in {s[1] for s in open_}:
        trees, least = models[kind]
        own = [s for s in open_ if s[1] == kind]
        scores = trees.predict(np.array([features(text, s) for s in own], float))
        scored += [(-score, s) for score, s in zip(scores, own) if score >= least]
    kept: list[Span] = []
    for _, s in sorted(scored):
        if not any(a < s[2] and s[0] < b for a, _, b in kept):
            kept.append(s)
    return kept


def _finder(models: dict[int, tuple[Trees, float]]) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                strict = strict_spans(text) if text else []
                more = added_spans(text, strict, models) if text else []
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "strict": s}
                             for a, k, b, s in sorted([(*x, True) for x in strict] + [(*x, False) for x in more])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(kind))], ["doc_id", "spans"])
    return find


def private_spans(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id, text``).

    A span has its ``kind``, ``start`` and ``end`` (characters, end exclusive) and whether a
    ``strict`` pattern found it; spans stand by start, then kind.  Null and empty texts have
    none; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _finder(learn_private(docs, sample_rows)),
        "doc_id long, spans array<struct<kind:string,start:int,end:int,strict:boolean>>")


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each span (start, end, kind) replaced by its kind in brackets."""
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
