import random
import re

import pytest

from parcelflow.llm.mixing import mix_plan, mixed_documents, source_budgets

SCHEMA = "doc_id long, text string, source string, size string, target int"


def fair_targets(sizes, weights=(1, 2, 3)):
    order = sorted([s for s in sizes if s is not None]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_targets_by_repeated_sharing(spark):
    for sizes in ({"a": 1000, "b": 10, "c": 5, "d": 100, None: 7}, {"b": 3, "a": 3}, {"x": 10}, {"a": 0, "b": 9}, {"a": 0}):
        got = source_budgets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
        got = {r.source: r.target for r in got.collect()}
        assert got == pytest.approx(fair_targets(sizes)), sizes


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    docs = [(i, "w x " * rng.choice([0, 1, 5, 40, 300]), rng.choice(["hot"] * 12 + ["a", "b", "c", None]), "s", 0)
            for i in range(3000)] + [(5000, None, "a", None, None), (5001, "", "empty", "s", 1), (7, "one two", "a", "s", 1)]
    frame = spark.createDataFrame(docs, SCHEMA)
    rows = mix_plan(frame.repartition(5)).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == sorted(
        (d[0], len(re.findall(r"[^\x20\x09-\x0D]+", d[1] or ""))) for d in docs)
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 300 for s in taken)
    assert sorted(map(repr, rows)) == sorted(map(repr, mix_plan(frame).collect()))
    mixed = mixed_documents(frame)
    assert mixed.columns == frame.columns
    assert mixed.count() == sum(r.copies for r in rows)


def test_empty_table(spark):
    assert mix_plan(spark.createDataFrame([], SCHEMA)).count() == 0
