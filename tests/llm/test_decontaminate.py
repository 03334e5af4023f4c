import random

import numpy as np

from parcelflow.llm import decontaminate
from parcelflow.llm.decontaminate import banded_edits, benchmark_matches, clean_documents


def edits(a, b):
    """Least edits between ``a`` and any piece of ``b``."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [row[0] + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def garble(rng, text, n):
    text = list(text)
    for _ in range(n):
        at = rng.randrange(len(text))
        text[at : at + rng.choice([0, 1])] = rng.choice(["", "q", "z"])
    return "".join(text)


def test_banded_edits_equal_full_alignment():
    rng = random.Random(4)

    def array(s):
        return np.frombuffer(s.encode(), np.uint8)

    for _ in range(40):
        text = "".join(rng.choices("abcd ", k=120))
        at = rng.randrange(60)
        piece = garble(rng, text[at : at + 60], rng.randrange(5))
        assert banded_edits(array(piece), array(text), at - 12, 25) == edits(piece, text)


def test_passages_side_by_side_stay_in_their_own_text():
    texts = ["abcdefgh", "cdefghij", "xxabcxef"]  # made up; the second holds the end of a passage cut by the first
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    passages = np.frombuffer(b"cdefgh" b"ghijkl" b"abcdef", np.uint8).reshape(3, 6)
    begin = np.array([0, 8, 16])
    found = banded_edits(passages, data, begin - 8, 17, ends=(begin, begin + 8))
    assert found.tolist() == [edits(p.tobytes().decode(), t) for p, t in zip(passages, texts)]
    assert (banded_edits(passages, data, begin - 8, 17, 1, (begin, begin + 8)) <= 1).tolist() == [True, False, True]


def test_finds_edited_passages_only(spark, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    items = [(i, prose(rng.choice([15, 40, 90]))) for i in range(20)] + [(30, "short"), (31, None), (32, "")]
    docs, expected = [], set()
    for i in range(300):
        text = prose(rng.randrange(0, 300))
        if i % 5 == 0:
            item, source = items[rng.randrange(20)]
            expected.add((i, item))
            piece = garble(rng, source.upper(), int(len(source) * rng.choice([0, 0.02, 0.04]))).replace(" ", "\n", 3)
            text = f"{text} {piece} {prose(20)}"
        docs.append((i, text, item if i % 5 == 0 else None))
    docs += [(900, None, 1), (901, "", 1), (902, " \n", 1), (None, items[0][1], 1), (0, docs[0][1], 1)]
    docs, items = (spark.createDataFrame(r, s) for r, s in ((docs, "doc_id long, text string, item_id int"),
                                                            (items, "item_id long, text string")))
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()} == expected
    clean = clean_documents(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - len(expected) - 2
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", 2000)
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()} == expected


def test_finds_every_long_quote_and_short_items_whole(spark):
    rng = random.Random(2)
    item = "".join(rng.choices("abcdefghij ", k=600)).replace("  ", "ab").strip()
    filler = "".join(rng.choices("klmnopqrs ", k=300))
    docs = [(s, f"{filler} {item[s : s + 150]} {filler}") for s in range(0, len(item) - 150, 7)]
    docs += [(1000, f"{filler} {item[40:260]}"), (1001, "So: What is\nthe tallest peak? Tell"), (1002, "what is the tallest peaks"),
             (1003, "say Xyzzy!"), (1004, "xyzzys"), (1005, "xyz"), (1006, "zy")]
    items = [(1, item), (2, "what is the tallest peak"), (3, "xyzzy")]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 1) for i, _ in docs[:-6]} | {(1001, 2), (1003, 3)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x " * 100)], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert benchmark_matches(docs.limit(0), items).collect() == []
    assert clean_documents(docs, items.limit(0)).count() == 1
