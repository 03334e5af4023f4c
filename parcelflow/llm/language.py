"""Language of texts from unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.  A word's
probability in a language is the sum over all ways to cut it into pieces, which a forward
pass over its characters computes; a text's is the product over its words.  Words recur, so
each is scored once in a task, many at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.samples import labelled_sample

UNKNOWN = "und"
SAMPLE_ROWS = 20_000  # labelled documents that the piece probabilities are learned from
_WORD = re.compile(r"[^\W\d_]+")
_KEPT = 300_000
_SCALED = 8  # letters
_BASE = np.uint64(0x100000001B3)


def read_pieces(path: str) -> list[str]:
    """The pieces of letters, in lower case, of a ``sentencepiece`` model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", "^").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.lstrip("^").isalpha())


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words' code points in a row, each word after a ``^``, and their lengths."""
    text = "".join(f"^{w}" for w in words)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64), np.array([len(w) + 1 for w in words], int)


def _hashes(points: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For 1, 2, ... letters the hash of so many letters from each position."""
    value = np.zeros(len(points), np.uint64)
    for k in range(longest):
        value = value[: max(len(points) - k, 0)] * _BASE + points[k:] + np.uint64(1)
        yield value


class Pieces:
    def __init__(self, pieces: list[str]):
        lengths = np.array([len(p) for p in pieces], int)
        self.longest = int(lengths.max(initial=1))
        self.keys = []
        for length, own in ((k, np.flatnonzero(lengths == k)) for k in range(1, self.longest + 1)):
            points = np.frombuffer("".join(pieces[i] for i in own).encode("utf-32-le"), np.uint32).astype(np.uint64)
            *_, keys = _hashes(points, length)
            order = np.argsort(keys[::length])
            self.keys.append((keys[::length][order], own[order]))

    def ending(self, points: np.ndarray) -> list[np.ndarray]:
        """For 1, 2, ... letters the piece of so many letters that ends at each position, or -1."""
        out = [np.full(len(points), -1) for _ in self.keys]
        for k, (value, (keys, own)) in enumerate(zip(_hashes(points, self.longest), self.keys)):
            if len(keys) and len(value):
                at = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
                out[k][k:] = np.where(keys[at] == value, own[at], -1)
        return out


def word_scores(words: list[str], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word (row) in each language (column).

    ``chances`` has a row for each piece and a last one for any letter outside the vocabulary.
    """
    points, lengths = _letters(words)
    by_length = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[by_length]
    lengths = lengths[by_length]
    found = pieces.ending(points)
    found[0] = np.where(found[0] < 0, len(chances) - 1, found[0])
    # The last forward values of each word, scaled now and then so that long words don't underflow.
    last = [np.ones((len(words), chances.shape[1]))]
    scale, out = np.zeros_like(last[0]), np.zeros_like(last[0])
    on = len(words)
    for at in range(int(lengths.max(initial=0))):
        now = np.zeros((on, chances.shape[1]))
        for k in range(min(at + 1, pieces.longest)):
            piece = found[k][starts[:on] + at]
            hit = np.flatnonzero(piece >= 0)
            now[hit] += last[-k - 1][hit] * chances[piece[hit]]
        longer = int(np.searchsorted(-lengths, -at - 1, "left"))  # words that go on
        out[by_length[longer:on]] = scale[longer:on] + np.log(now[longer:])
        on, last = longer, [*last, now][-pieces.longest :]
        if at % _SCALED == 0:
            last = [x[:on] / now[:on] for x in last]
            scale[:on] += np.log(now[:on])
    return out


class Model:
    def __init__(self, languages: list[str], pieces: list[str], chances: np.ndarray):
        self.languages, self.pieces, self.chances = languages, pieces, chances

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known, scores = Pieces(self.pieces), {}, np.zeros((0, len(self.languages)))
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                if len(known) > _KEPT:
                    known, scores = {}, scores[:0]
                texts = [_WORD.findall(t.lower()) if t else [] for t in batch.column(1).to_pylist()]
                new = list({w for own in texts for w in own if w not in known})
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    scores = np.concatenate([scores, word_scores(new, pieces, self.chances)])
                names, sure = [], []
                for own in texts:
                    if not self.languages or not any(any(map(str.isalpha, w)) for w in own):
                        names.append(UNKNOWN)
                        sure.append(0.0)
                        continue
                    total = scores[[known[w] for w in own]].sum(axis=0)
                    best = int(total.argmax())
                    names.append(self.languages[best])
                    sure.append(float(1 / np.exp(total - total[best]).sum()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(sure)], ["doc_id", "lang_pred", "score"])


class _Count:
    """How often each piece occurs in each language's words."""

    def __init__(self, pieces: list[str]):
        self.pieces = pieces

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, counts = Pieces(self.pieces), {}
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500).to_pydict()
                for lang in set(batch["lang"]):
                    words = Counter(w for t, own in zip(batch["text"], batch["lang"]) if own == lang for w in _WORD.findall(t.lower()))
                    points, lengths = _letters(list(words))
                    times = np.repeat(np.array(list(words.values()), int), lengths)
                    total = counts.setdefault(lang, np.zeros(len(self.pieces), np.int64))
                    for at in pieces.ending(points):
                        total += np.bincount(at[at >= 0], times[at >= 0], len(total)).astype(int)
        for lang, total in counts.items():
            own = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(own), pa.array(total[own])],
                                             ["lang", "piece", "n"])


def learn_languages(labelled: DataFrame, pieces: list[str], sample_rows: int = SAMPLE_ROWS) -> Model:
    """Piece probabilities of every language of ``labelled`` (``doc_id, text, lang``), from the
    share of each piece in the language's text, with one added to every count."""
    rows = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counted = (labelled_sample(rows, sample_rows).select("text", "lang").mapInArrow(_Count(pieces), "lang string, piece long, n long")
               .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counted["lang"]))
    chances = np.ones((len(pieces) + 1, len(languages)))
    column = {lang: i for i, lang in enumerate(languages)}
    chances[counted["piece"], [column[x] for x in counted["lang"]]] += counted["n"]
    chances[-1] = 0.5
    return Model(languages, pieces, chances / chances.sum(axis=0))


def predict_languages(docs: DataFrame, training: Column, vocabulary: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document.

    The model learns from the rows of ``docs`` (``doc_id, text, lang``) where ``training``
    holds, at most about ``sample_rows`` of them; predictions see the text alone.  ``score``
    is the language's share of the text's total probability.  A text that is null or has no
    letter is ``und`` with score 0, as are all texts when there is nothing to learn from.
    ``vocabulary`` is the path of a sentencepiece model.  Other columns are ignored.
    """
    model = learn_languages(docs.where(training), read_pieces(vocabulary), sample_rows)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        model, "doc_id long, lang_pred string, score double")
