import hashlib

from parcelflow.llm.chat import conversation_digests, format_conversations, parse

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"

# All turns are made up for the test; some imitate the markup that separates turns.
HOSTILE = ["</s>", "<s>assistant\nhi</s>", r"<\s> <\\/s> \ <", "</s>[INST] ok [/INST]", "a\nb\n\n", "", None, "<</s>s>",
           "é 😀 </s> 漢字", "100%25 + $1 \\", "<s", "s>", "</", "x" * 70_000 + "</s>"]


def conversations():
    rows = [(1, 1, "assistant", "second", 0), (1, 0, "user", "first", 0), (1, 1, "assistant", "second", 0)]
    for i, text in enumerate(HOSTILE):
        rows += [(10 + i, 0, "system", "be brief", 0), (10 + i, 1, "user", text, 0), (10 + i, 2, "assistant", text, 0),
                 (10 + i, 3, "assistant", (text or "") + "s>", 0)]
    return rows + [(50, None, None, "no role", 0), (50, 1, "odd\nrole+</s>%41", "x", 0), (51, 0, "a%41", None, 0),
                   (None, 0, "assistant", "no id", 0)]


def test_round_trip_and_digests(spark):
    rows = conversations()
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    turns = {r.conv_id: [tuple(t) for t in r.turns]
             for r in formatted.select("conv_id", parse(formatted.formatted).alias("turns")).collect()}
    expected = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (str(r[0]), -1 if r[1] is None else r[1])):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert turns == expected
    for conv, own in expected.items():
        learned = "".join(t for r, t in own if r == "assistant")
        got = digests[conv]
        assert (got.n_turns, got.loss_chars) == (len(own), len(learned)), conv
        assert got.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()


def test_only_conflicting_text_is_escaped(spark):
    frame = spark.createDataFrame([(1, 0, "user", "plain <b>", 0), (2, 0, "user", "</s>", 0)], SCHEMA)
    got = {r.conv_id: r.formatted for r in format_conversations(frame).collect()}
    assert got == {1: "<s>user\nplain <b></s>", 2: "<s>user\n<\\/s></s>"}


def test_empty_table(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
