import math
import random

from pyspark.sql import functions as F

from parcelflow.llm import topk


def brute_force(rows, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i)
                        for i in whole if i != q and len(whole[i]) == len(whole[q]))[:k]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    return out


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]  # ties
    rows += [(2000, None), (2005, [1.0, None] * 4), (2010, [float("nan")] * 8), (2015, [float("inf")] * 8),
             (2020, [0.0] * 8), (2025, [1.0, 2.0]), (2026, [-1.0, 2.0]), (2030, []), (2035, [1e6] * 8)]
    frame = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<double>, score int")

    def search():
        return {tuple(r) for r in topk.nearest_vectors(frame, F.col("vec_id") % 5 == 0, 7).collect()}

    assert search() == brute_force(rows, 7)
    monkeypatch.setattr(topk, "BLOCK", 60)
    assert search() == brute_force(rows, 7)


def test_stops_early():
    import numpy as np

    vectors = np.zeros((5000, 2))
    vectors[:, 0] = np.arange(5000)
    order = np.argsort(vectors, axis=0, kind="stable")
    counted = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            counted.append(len(self))
            return np.asarray(self) @ other

    found, _ = topk._best(vectors.view(Counted), np.arange(5000), order, np.array([1.0, 0.0]), -1, 3)
    assert list(found) == [4999, 4998, 4997] and max(counted) < 100


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.nearest_vectors(frame, F.col("vec_id") % 5 == 0).collect() == []
