"""Chat conversations as training text, with a grammar that reads back what was written.

A conversation is one string, a turn after the other: ``<s>``, the role, a line feed, the
text, ``</s>``.  Before a conversation counts as formatted it is parsed again and compared
with its turns.  Only where that comparison fails, because a text holds a control string,
is the conversation written with its control strings escaped by a backslash after the first
character (``<\\s>``; one more backslash where there are some already), which parses back to
the same turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
LOSS_ROLE = "assistant"
_CONTROL = r"<(\\*)(/?s>)"
_ESCAPED = r"<\\(\\*)(/?s>)"
TURN = "struct<role:string,text:string>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<$1$2")


def render(turns: Column, escaped: bool) -> Column:
    """One string for an array of turns (``role``, ``text``)."""
    def turn(t: Column) -> Column:
        role, text = (F.url_encode(t["role"]), escape(t["text"])) if escaped else (t["role"], t["text"])
        return F.concat(F.lit(BEGIN), role, F.lit("\n"), text, F.lit(END))
    return F.array_join(F.transform(turns, turn), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(F.coalesce(F.try_url_decode(F.substring(role, len(BEGIN) + 1, 2**31 - 1)), F.lit("")).alias("role"),
                        unescape(F.substring(part, F.length(role) + 2, F.lit(2**31 - 1))).alias("text"))
    parts = F.split(formatted, END, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def loss_spans(formatted: Column) -> Column:
    """Where the texts to learn from stand: an array of ``start`` and ``length`` in characters."""
    parts = F.split(formatted, END, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        head = F.length(F.substring_index(part, "\n", 1)) + 1
        span = F.struct((state["at"] + head).alias("start"), (F.length(part) - head).alias("length"))
        learn = F.startswith(part, F.lit(f"{BEGIN}{LOSS_ROLE}\n"))
        return F.struct((state["at"] + F.length(part) + len(END)).alias("at"),
                        F.when(learn, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))
    return F.aggregate(parts, start, step, lambda state: state["spans"])


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss`` for a table of ``conv_id, turn, role, text``.

    ``loss`` marks the assistant's texts inside ``formatted`` (see :func:`loss_spans`).
    Turns stand in the order of ``turn``, equal ones in that of role and text, nulls first;
    a null role or text is empty, repeated rows stay, and a null conv_id is a conversation of
    its own.  Other columns are ignored.  A conversation becomes one string, so its turns
    meet in one row.  Fails should a conversation not read back as it was written.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array("rows"), lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    plain, safe = render(F.col("turns"), False), render(F.col("turns"), True)
    return (conversations.groupBy("conv_id").agg(F.collect_list(turn).alias("rows"))
            .select("conv_id", turns.alias("turns"))
            .withColumn("formatted", F.when(parse(plain) == F.col("turns"), plain).otherwise(safe))
            .withColumn("formatted", F.when(parse(F.col("formatted")) == F.col("turns"), F.col("formatted"))
                        .otherwise(F.raise_error(F.lit("a conversation does not read back as written"))))
            .select("conv_id", "formatted", loss_spans(F.col("formatted")).alias("loss")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text alone.

    ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed for each turn),
    ``loss_chars, loss_sha256`` (all text marked to learn from) and ``formatted_chars``.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(
        "loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return (formatted.withColumn("turns", parse(F.col("formatted"))).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
