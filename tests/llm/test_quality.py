import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.llm.quality import fit, forward_backward, good_documents, line_features, score_quality


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    energy, first, stay = rng.normal(size=10), np.array([0, 4, 5]), 0.7
    forward, backward = forward_backward(energy, first, stay)
    for a, b in zip(first, [4, 5, 10]):
        total, good = 0.0, np.zeros(b - a)
        for states in itertools.product([0, 1], repeat=b - a):
            y = np.array(states)
            weight = np.exp(energy[a:b] @ y + stay * (y[1:] == y[:-1]).sum())
            total, good = total + weight, good + weight * y
        assert 1 / (1 + np.exp(-(forward + backward)[a:b])) == pytest.approx(good / total)


def test_lines_of_odd_texts():
    texts = [b"", b"a b\nc", b"", b"", b"\n", b"x\n\ny\n", b""]
    offsets = np.cumsum([0, *map(len, texts)])
    features, weight, first = line_features(np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert np.diff(np.append(first, len(features))).tolist() == [1, 2, 1, 1, 1, 3, 1]
    assert weight.tolist() == [1, 5, 2, 1, 1, 2, 3, 2, 3, 1]


def test_fit_finds_the_telling_feature():
    rng = np.random.default_rng(2)
    good = rng.integers(0, 2, 300).astype(float)
    x = np.stack([rng.normal(size=900), np.repeat(good, 3) * 2 + rng.normal(size=900), np.ones(900)], axis=1)
    model = fit(x, np.arange(0, 900, 3), good)
    assert model.weights[1] > 5 * abs(model.weights[0]) and model.stay > 0


def test_held_out_accuracy(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    got = score_quality(docs, labels, ~held_out).join(labels.where(held_out), "doc_id").toPandas()
    assert ((got.score >= 0.5) == (got.quality == 1)).mean() > 0.95


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (2, "", 1), (3, "word " * 100_000, 1), (4, "\n\n", None), (None, "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 0, 1), (3, 1, 1), (4, None, 1), (None, 1, 1)], "doc_id long, quality int, text int")
    assert sorted(r.doc_id or 0 for r in score_quality(docs, labels).collect()) == [0, 1, 2, 2, 3, 4]
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and 3 in {r.doc_id for r in kept.collect()}
    assert score_quality(docs.limit(0), labels).collect() == []
