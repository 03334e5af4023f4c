import random
import re

from parcelflow.llm import ngram_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {(i, len(sets[i]), root(i)) for i in sets}


def texts():
    """Made-up word salad: families of edited copies, shared passages, odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=55)
    rows = []
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 12, 40, 150, 600]))
        for _ in range(rng.choice([1, 2, 9, 25])):
            copy = list(base)
            for _ in range(int(len(base) * rng.choice([0, 0.005, 0.01, 0.02, 0.04, 0.1]))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                copy[3:3] = passage
            rows.append(" ".join(copy))
    rows += ["", None, " \t\n", "one", "One", "a b c", "a b c", "a b c d e", "a b c d e", "É é x y z", "é é x y z",
             "a b c d e f g h i", "a b c d e f g h i j", " ".join(vocabulary * 4)]
    rng.shuffle(rows)
    return [(3 * i + 1, t) for i, t in enumerate(rows)]


def test_equals_brute_force(spark, monkeypatch):
    rows = texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, component_id long, a string")
    expected = brute_force(rows)
    assert len({c for _, _, c in expected}) < len(rows)
    assert {tuple(r) for r in ngram_join.similar_groups(docs.repartition(3)).collect()} == expected
    monkeypatch.setattr(ngram_join, "LIST_BLOCK", 4)
    assert {tuple(r) for r in ngram_join.similar_groups(docs).collect()} == expected


def test_repeated_ids_and_rows(spark):
    a, b = "a b c d e f", "u v w x y z"
    docs = spark.createDataFrame([(1, a), (1, b), (1, b), (2, b), (3, a), (None, a)], "doc_id long, text string")
    got = sorted(tuple(r) for r in ngram_join.similar_groups(docs).collect())
    assert got == [(1, 2, 1), (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1)]


def test_shingles_are_stored_once_for_all_copies(spark, monkeypatch):
    tables, stored = [], ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", lambda df, path: tables.append(stored(df, path)) or tables[-1])
    rows = [(i, f"a made up text of some words, number {i % 3}") for i in range(60)]
    groups = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in groups.collect()} == {(i, i % 3) for i in range(60)}
    assert [t.count() for t in tables if "head" in t.columns] == [3]


def test_empty_table(spark):
    assert ngram_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
