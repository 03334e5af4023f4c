import random
import re

import numpy as np

from parcelflow.llm import odd_sketches


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 2]) for i in range(max(len(words) - 1, 1))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


def texts():
    """Made-up word salad: families of edited copies around the limit, shared passages, odd rows."""
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([4, 12, 40, 150, 600]))
        for _ in range(rng.choice([1, 2, 9, 40])):
            copy = list(base)
            for _ in range(int(len(base) * rng.choice([0, 0.01, 0.03, 0.06, 0.1]))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                copy[3:3] = passage
            rows.append(" ".join(copy))
    rows += ["", None, " \t\n", "one", "One", "one two", "ONE two", "É é x", "é é x", "a b c d e f", "a b c d e f g", " ".join(vocabulary * 4)]
    rng.shuffle(rows)
    return [(3 * i - 7, t) for i, t in enumerate(rows)]


def test_equals_brute_force(spark, monkeypatch):
    rows = texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, component_id long, bands string")
    expected = brute_force(rows)
    assert 20 < len({c for _, _, c in expected}) < len(rows) - 50
    assert {tuple(r) for r in odd_sketches.near_duplicates(docs.repartition(3)).collect()} == expected
    monkeypatch.setattr(odd_sketches, "BLOCK", 700)
    assert {tuple(r) for r in odd_sketches.near_duplicates(docs).collect()} == expected


def test_sketches_tell_similar_sets_apart():
    """Pairs of random sets of known similarity."""
    rng = np.random.default_rng(2)
    def differ(shared, own):
        values = rng.integers(0, 2**64, shared + 2 * own, np.uint64)
        a, b = odd_sketches.odd_sketches(odd_sketches._samples([np.sort(values[:shared + own]), np.sort(np.delete(values, np.s_[shared:shared + own]))]))
        return int(np.bitwise_count(a ^ b).sum())
    most = odd_sketches.most_bits(80)
    assert all(differ(800, 100) <= most for _ in range(300))
    assert all(differ(400, 300) > most for _ in range(300))


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "x y z"), (3, "a b c"), (None, "a b c"), (4, None)], "doc_id long, text string")
    assert sorted(tuple(r) for r in odd_sketches.near_duplicates(docs).collect()) == [(1, 2, 1), (1, 2, 1), (2, 2, 2), (3, 2, 1), (4, 0, 4)]


def test_empty_table(spark):
    assert odd_sketches.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
