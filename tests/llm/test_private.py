import random

from parcelflow.llm.private import Trees, luhn, private_spans, redact, strict_spans


def test_strict_patterns():
    # All addresses and numbers are made up for the test.
    cases = {
        "write a.b+c@mail.example.com. now": ["a.b+c@mail.example.com"], "a@b": [], "x@y.z@u.v": ["x@y.z"],
        "from 10.0.0.255:80 or 1.2.3.256": ["10.0.0.255"], "1.2.3.4.5": ["1.2.3.4"], "0001.2.3.4": ["0001.2.3.4"],
        "4111 1111-1111 1111 1": [], "4111 1111-1111 1111": ["4111 1111-1111 1111"], "4111111111111112": [],
        "+1 (555) 010-9999.": ["+1 (555) 010-9999"], "+123": [], "1" * 6000: [], "9" * 5000 + ".1.1.1": [],
    }
    for text, expected in cases.items():
        assert [text[a:b] for a, _, b in strict_spans(text)] == expected, text[:50]
    assert luhn("79927398713") and not luhn("79927398710")


def test_trees_learn_an_interaction():
    import numpy as np

    rng = np.random.default_rng(0)
    x = rng.random((2000, 4))
    y = ((x[:, 1] > 0.5) & (x[:, 2] > 0.3)).astype(float)
    got = Trees().fit(x[:1000], y[:1000]).predict(x[1000:]) > 0.5
    assert (got == y[1000:]).mean() > 0.93


def test_rare_kind_is_learned_too(spark):
    rng = random.Random(3)  # made-up people and numbers
    rows = [(i, f"call +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} now") for i in range(200)]
    rows += [(1000 + i, f"mail joe{i}@host{i}.example.org today") for i in range(12)]
    rows += [(2000 + i, "nothing to see in these words") for i in range(4000)]
    rows += [(9000, "mail ann (at) host3.example.org today")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in private_spans(docs, sample_rows=800).collect()}
    assert [(s.kind, s.strict) for s in got[9000]] == [("email", False)]
    assert not any(got[2000 + i] for i in range(4000))


def test_adds_disguised_spans_and_leaves_clean_text(spark):
    rng, rows = random.Random(6), []
    words = ["lorem", "ipsum", "dolor", "at", "sit.", "amet,", "2021", "(see", "p.", "12)", "3.5"]
    for i in range(600):  # made-up people and numbers
        text = " ".join(rng.choices(words, k=60))
        if i % 2:
            text += f" mail joe{i}@host{i % 7}.example.org or +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}, thanks "
        rows.append((i, text + " ".join(rng.choices(words, k=20)), "x"))
    rows += [(1000, "mail me: ann (at) host3.example.org today", "x"), (1001, None, "x"), (1002, "", "x"), (1001, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: [s for s in r.spans] for r in private_spans(docs).collect()}
    assert all(not got[i] for i in range(0, 600, 2)) and all(len(got[i]) == 2 for i in range(1, 600, 2))
    assert [(s.kind, s.strict) for s in got[1000]] == [("email", False)]
    assert got[1001] == got[1002] == []
    text = rows[600][1]
    assert redact(text, [(s.start, s.end, s.kind) for s in got[1000]]) == "mail me: [email] today"
    assert private_spans(docs.limit(0)).collect() == []
