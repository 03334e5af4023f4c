import hashlib
import random

import pytest

from parcelflow.llm import jobs, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, path int, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The top of a tree and each node's siblings on the way, by plain recursion."""
    if len(nodes) < 2:
        return nodes[0], [[] for _ in nodes]
    runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
    top, above = climb([sha(*run) for run in runs])
    return top, [[(run[:i], run[i + 1:]), *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def expected(rows, received):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], leaf(r))) for s in sources}
    tops = {s: climb([leaf(r) for r in trees[s]]) for s in sources}
    root, above = climb([tops[s][0] for s in sources])
    arrived = {r[0]: leaf(r) for r in received}
    out = []
    for s, rest in zip(sources, above):
        for r, own in zip(trees[s], tops[s][1]):
            folded = arrived[r[0]]
            for left, right in own + rest:
                folded = sha(*left, folded, *right)
            proof = sha(*(d for left, right in own + rest for d in left + right))
            out.append((r[0], leaf(r), tops[s][0], root, proof, folded, folded == root))
    return sorted(out)


def rows_of(sizes):
    """Made-up documents, with nulls, empty and long texts, dealt to sources of given sizes."""
    rng = random.Random(3)
    rows = [[source, rng.choice(["en", None, ""]), rng.choice([3, None]), rng.choice(["", None, "a\nb", "é" * 9, "x" * 50_000])]
            for source, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    return [(7 * i - 50, *row, 1, "t") for i, row in enumerate(rows)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"b": 4}, {"": 1, None: 2, "a": 30, "b": 3, "é": 10, "z": 1, "=": 82}])
def test_equals_plain_recursion(spark, sizes):
    rows = rows_of(sizes)
    received = [(*r[:4], r[4].replace("\n", "") if r[4] and i % 2 else r[4], *r[5:]) for i, r in enumerate(rows)]
    got = jobs.manifest_check(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(received, SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, received)


def test_repeated_and_missing_documents(spark):
    rows = [(1, "a", None, None, "x", 0, "")] * 3 + [(None, "a", None, None, "y", 0, ""), (2, "a", None, None, "z", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.verify_documents(manifest.build_manifest(docs), docs.where("doc_id = 1 OR doc_id IS NULL")).collect()
    assert sorted((str(r.doc_id), r.verified, r.folded_root is None) for r in got) == [
        ("1", True, False)] * 3 + [("2", False, True), ("None", True, False)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert jobs.manifest_check(docs, docs).collect() == []
