"""Bring prompt, instruction and message records into one chat format.

Records come in many layouts. The known field paths a record has, and which of
them hold values, form the fingerprint of its layout, and the fingerprint selects
a declarative mapping to turns of (role, text). Records that fit no layout are
given back. Turns are written with one template:

    <s>[INST] role [/INST]text</s>

Control strings inside roles and texts get a backslash after their first
character, and one more for each they already have, so that reading the
formatted text back gives every turn exactly.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import read_table


class Layout(NamedTuple):
    """Turns of a record: fixed (role, field) pairs, or one for each entry of a list."""

    name: str
    pairs: tuple = ()  # (role, path of the text)
    role: str = ""  # path of the role of a record that is one turn
    text: str = ""
    each: str = ""  # path of a list; role and text are then fields of its entries


# By preference, for records with the fields of several: whole conversations, then
# questions with answers, those with more fields first, then single turns.
LAYOUTS = (
    Layout("messages", each="messages", role="role", text="content"),
    Layout("from_value", each="conversations", role="from", text="value"),
    Layout("instruction_input", pairs=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("instruction", pairs=(("user", "instruction"), ("assistant", "output"))),
    Layout("prompt_response", pairs=(("user", "prompt"), ("assistant", "response"))),
    Layout("prompt_completion", pairs=(("user", "prompt"), ("assistant", "completion"))),
    Layout("question_answer", pairs=(("user", "question"), ("assistant", "answer"))),
    Layout("turn", role="role", text="text"),
    Layout("message", role="role", text="content"),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant"}  # of the from/value layout


def _paths(layout: Layout) -> list[str]:
    if layout.each:
        return [f"{layout.each}[0].{layout.role}", f"{layout.each}[0].{layout.text}"]
    return [path for _, path in layout.pairs] or [layout.role, layout.text]


KNOWN_PATHS = sorted({p for layout in LAYOUTS for p in _paths(layout)})


def layout_fingerprint(record: Column) -> Column:
    """Bits of the known field paths that `record`, a variant, has: the low 32 for paths that are there, the high ones for values that aren't null."""
    def bits(kind: str, first: int) -> list[Column]:
        return [F.when(F.try_variant_get(record, f"$.{p}", kind).isNotNull(), F.lit(1 << first + i)).otherwise(F.lit(0)).cast("long")
                for i, p in enumerate(KNOWN_PATHS)]

    return reduce(Column.bitwiseOR, bits("variant", 0) + bits("string", 32))


def _fits(found: Column) -> list[tuple[Column, Layout]]:
    """Conditions on a fingerprint and the layouts they select, by preference.

    All fields of a layout must be there. Layouts without null values come
    first, then those with any value, so the empty columns of a table that
    holds several layouts don't decide.
    """
    masks = [(sum(1 << KNOWN_PATHS.index(p) for p in _paths(layout)), layout) for layout in LAYOUTS]
    return ([(found.bitwiseAND(F.lit(m << 32)) == F.lit(m << 32), layout) for m, layout in masks]
            + [((found.bitwiseAND(F.lit(m)) == F.lit(m)) & (found.bitwiseAND(F.lit(m << 32)) != 0), layout) for m, layout in masks]
            + [(found.bitwiseAND(F.lit(m)) == F.lit(m), layout) for m, layout in masks])


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def canonical_turns(record: Column) -> Column:
    """Turns of a variant record, an array of (role, text); null when no layout fits. Null roles and texts count as empty."""
    def value(path: str) -> Column:
        return F.try_variant_get(record, f"$.{path}", "string")

    def turns(layout: Layout) -> Column:
        if not layout.each:
            return F.array(*[_turn(F.lit(role), value(path)) for role, path in layout.pairs]
                           or [_turn(value(layout.role), value(layout.text))])
        entries = F.try_variant_get(record, f"$.{layout.each}", f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        return F.transform(entries, lambda e: _turn(
            F.coalesce(F.try_element_at(names, e[layout.role]), e[layout.role]) if layout.name == "from_value" else e[layout.role],
            e[layout.text]))

    def number(found: Column) -> Column:
        chosen = F
        for fits, layout in _fits(found):
            chosen = chosen.when(fits, F.lit(LAYOUTS.index(layout)))
        return chosen

    def mapped(no: Column) -> Column:
        chosen = F
        for i, layout in enumerate(LAYOUTS):
            chosen = chosen.when(no == i, turns(layout))
        return chosen

    # One-element transforms compute the fingerprint and the layout's number once.
    return F.transform(F.transform(F.array(layout_fingerprint(record)), number), mapped)[0]


# The first character of a control string, backslashes added by escaping, and the rest.
_CONTROL = r"([<\[])(\\*)(?=/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(?=/?s>|/?INST\])"
_TURN = r"(?s)<s>\[INST\] (.*?) \[/INST\](.*?)</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def format_turns(turns: Column) -> Column:
    """The formatted text of `turns` and its loss mask: a struct of formatted and loss.

    `loss` lists the spans (start, length in code points) of assistant texts,
    the only ones a model should learn to write.
    """
    def add(so_far: Column, turn: Column) -> Column:
        head = F.concat(F.lit("<s>[INST] "), escape(turn["role"]), F.lit(" [/INST]"))
        text = escape(turn["text"])
        start = so_far["at"] + F.length(head)
        span = F.struct(start.alias("start"), F.length(text).alias("length"))
        return F.struct(
            (start + F.length(text) + 4).alias("at"),
            F.array_append(so_far["parts"], F.concat(head, text, F.lit("</s>"))).alias("parts"),
            F.when(turn["role"] == "assistant", F.array_append(so_far["loss"], span)).otherwise(so_far["loss"]).alias("loss"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"),
                     F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    return F.aggregate(turns, start, add, lambda s: F.struct(
        F.array_join(s["parts"], "").alias("formatted"), s["loss"].alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, an array of (role, text)."""
    roles = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, joined without anything between."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def format_conversations(records: DataFrame, conversation: str, order: str) -> DataFrame:
    """One row (conversation, formatted, loss, unread) for each value of `conversation`.

    Each row of `records` is a record in any layout, all its columns taken as
    fields; `order` sorts the records of a conversation, ties by their turns.
    Records that fit no layout add no turns: `unread` lists them, each with a
    fingerprint of its fields and their types, and as JSON. Rows with a null
    conversation form one. A conversation is one text, so it must fit in a
    task's memory.
    """
    record = F.to_variant_object(F.struct("*"))
    unread = F.struct(F.xxhash64(F.schema_of_variant("record")).alias("fingerprint"), F.to_json("record").alias("record"))
    return (records.select(F.col(conversation).alias("conversation"), F.col(order).alias("order"), record.alias("record"))
            .select("conversation", "order", "record", canonical_turns(F.col("record")).alias("turns"))
            .select("conversation", F.struct("order", "turns", F.when(F.col("turns").isNull(), unread).alias("unread")).alias("record"))
            .groupBy("conversation").agg(F.sort_array(F.collect_list("record")).alias("records"))
            .select("conversation", format_turns(F.flatten(F.filter("records.turns", lambda t: t.isNotNull()))).alias("chat"),
                    F.filter("records.unread", lambda u: u.isNotNull()).alias("unread"))
            .select("conversation", "chat.*", "unread"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what reads back: turns, text under the loss mask, length."""
    chats = format_conversations(conversations, "conv_id", "turn")
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chats.select(F.col("conversation").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"),
                         loss_text(F.col("formatted"), F.col("loss")).alias("loss_text"),
                         F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                    "formatted_chars"))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversation_digests(read_table(spark, tables_dir, "conversations"))
