import hashlib
import random

from parcelflow.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, node string"


def brute_force(rows, ids=()):
    """All columns of every node, from each conversation's list of turns."""
    convs = {i: [] for i in ids}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = []
    for top, own in members.items():
        below = [n for n in members if n[:len(top)] == top]
        children = {n for n in below if len(n) == len(top) + 1}
        leaves = [n for n in below if not any(m[:len(n)] == n and m != n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if convs[c] == top)
        out.append((min(own), len(top), min(members[top[:-1]]) if top else None, len(own), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_equals_brute_force(spark):
    """Made-up chat turns: common starts, copies, nulls, repeated turn numbers, a long one."""
    rng = random.Random(11)
    rows = []
    for c in range(60):
        for turn in range(rng.choice([1, 2, 4, 6])):
            text = rng.choice(["hi", "hi", "hi", "é" * 5, "", None])
            rows.append((3 * c - 20, rng.choice([turn, turn, turn, None]), rng.choice(["user", "user", None]), text, 9, "x"))
    for c in (1000, 1003, 2500):
        rows += [(c, turn, "user", "hi" if turn < 40 + c // 100 else f"{c}", 9, "x") for turn in range(60)]
    rows += [rows[0], (None, 1, "user", "hi", 9, "x")]
    ids = [-500, 1, 1000]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert got(conversation_trie(df, spark.createDataFrame([(i,) for i in ids], "conv_id long"))) == brute_force(rows, ids)


def test_few_conversations(spark):
    one = [(5, 1, "user", "a", 0, ""), (5, 2, None, None, 0, "")]
    assert got(conversation_trie(spark.createDataFrame(one, SCHEMA))) == brute_force(one)
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).collect() == []
    assert got(conversation_trie(none, spark.createDataFrame([(4,), (4,), (2,), (None,)], "conv_id long"))) == brute_force([], [4, 2])
