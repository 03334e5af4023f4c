import random

import pytest

from parcelflow.llm import line_dedup
from parcelflow.llm.line_dedup import drop_lines, repeated_lines


def shingles(line):
    return {line[i : i + 8] for i in range(len(line) - 7)} or {line}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz    é漢"
    bases = ["".join(rng.choices(letters, k=rng.choice([3, 20, 80, 300]))).strip() for _ in range(40)]
    docs = []
    for i in range(60):
        lines = []
        for _ in range(rng.randrange(6)):
            line = list(rng.choice(bases))
            for _ in range(rng.choice([0, 0, 1, 2])):
                line[rng.randrange(len(line))] = rng.choice("xyz")
            lines.append(rng.choice(["", " "]) + "".join(line) + rng.choice(["", "\r"]))
            lines += [""] * rng.randrange(2)
        docs.append((i, "\n".join(lines), i))
    docs += [(100, None, 1), (101, "", 1), (102, "\n \n", 1), (103, "one\none\none", 1), (None, "one", 1)]
    where = [(i, n, line.strip()) for i, t, _ in docs if t and i is not None for n, line in enumerate(t.split("\n")) if line.strip()]
    kept = {}
    group = {line: line for _, _, line in where}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    sets = {x: shingles(x) for x in group}
    for a in group:
        for b in group:
            if a < b and len(sets[a] & sets[b]) * 100 >= 80 * len(sets[a] | sets[b]):
                group[root(b)] = root(a)
    for i, n, line in sorted(where):
        kept.setdefault(root(line), (i, n))
    expected = {(i, n, *kept[root(line)]) for i, n, line in where if kept[root(line)] != (i, n)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, line int")
    found = repeated_lines(frame.repartition(3))
    assert {tuple(r) for r in found.collect()} == expected
    clean = drop_lines(frame, found)
    assert clean.columns == frame.columns and repeated_lines(clean).collect() == []
    assert {r.text for r in clean.where("doc_id = 103").collect()} == {"one"}


@pytest.mark.parametrize("long_group", [4, 1000])
def test_links_pairs_inside_a_template(spark, monkeypatch, long_group):
    """Lines that share a passage, but are unlike except in pairs, meet in groups whose first
    and last line are like neither."""
    monkeypatch.setattr(line_dedup, "LONG_GROUP", long_group)
    rng = random.Random(9)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    passage, rows = letters(107), []
    for i in range(150):
        own = letters(6)
        rows += [(2 * i, passage + own + letters(10)), (2 * i + 1, passage + own + letters(10))]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(2 * i + 1, 0, 2 * i, 0) for i in range(150)]


def test_empty_table(spark):
    assert repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
