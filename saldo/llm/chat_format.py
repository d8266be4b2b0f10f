"""Formats conversations for training by a declarative template.

The template is a finite-state machine: its states are the roles, and it says which role
may follow which.  Each turn becomes a segment of three texts: a head that names the role,
the turn's own text, and a tail.  A segment says whether its text counts for the loss, and
whether the turn is in order; turns out of order are formatted all the same and reported.

Control strings inside texts can't be mistaken for the template's: a backslash goes into
each one, and backslashes are doubled.  :func:`parse` reads turns back exactly.  Null
texts and roles are empty.  Turns are ordered by ``turn`` (nulls first), ties by role and
text, and repeated rows stay.  Only built-in column functions are used.

A conversation is one formatted text in the end, so all its turns meet in one row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``follows``: for each role the roles that may come before it; "" is the start."""

    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"system": ("",), "user": ("", "system", "assistant"), "assistant": ("user", "tool"), "tool": ("assistant",)}
    )
    learned: tuple[str, ...] = ("assistant",)
    last: tuple[str, ...] = ("assistant",)


#: What opens and closes a mark.  Every control string starts with the one and ends with the other.
OPEN, CLOSE = "<|", "|>"
END = "<|end|>\n"
CHAT = Template()


def escape(text: Column) -> Column:
    for plain, escaped in (("\\", "\\\\"), (OPEN, "<\\|"), (CLOSE, "|\\>")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame, template: Template = CHAT, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """``id_column``, ``segments`` (head, text, tail, loss, valid), the whole ``formatted``
    text, and ``valid``: all turns are in order and the last one may be so."""
    empty = F.lit("")
    own = turns.select(
        F.col(id_column).alias("id"),
        F.struct(
            F.col(turn_column).alias("turn"),
            F.coalesce(F.col(role_column).cast("string"), empty).alias("role"),
            F.coalesce(F.col(text_column).cast("string"), empty).alias("text"),
        ).alias("row"),
    )
    chats = own.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    allowed = F.array(*(F.lit(f"{before}>{role}") for role, others in template.follows.items() for before in others))
    before = F.concat(F.array(empty), F.transform("rows", lambda r: r["role"]))

    def segment(row: Column, role_before: Column) -> Column:
        return F.struct(
            F.concat(F.lit(OPEN), escape(row["role"]), F.lit(CLOSE + "\n")).alias("head"),
            escape(row["text"]).alias("text"),
            F.lit(END).alias("tail"),
            row["role"].isin(*template.learned).alias("loss"),
            F.array_contains(allowed, F.concat(role_before, F.lit(">"), row["role"])).alias("valid"),
        )

    pairs = F.arrays_zip(F.col("rows").alias("row"), F.slice(before, 1, F.size("rows")).alias("before"))
    segments = F.transform(pairs, lambda p: segment(p["row"], p["before"]))
    return chats.select("id", F.element_at("rows", -1)["role"].isin(*template.last).alias("ended"), segments.alias("segments")).select(
        F.col("id").alias(id_column),
        "segments",
        F.array_join(F.transform("segments", lambda s: F.concat(s["head"], s["text"], s["tail"])), "").alias("formatted"),
        (F.col("ended") & F.forall("segments", lambda s: s["valid"])).alias("valid"),
    )


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    parts = F.split(formatted, r"<\|end\|>\n")
    inside = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        head = F.instr(part, CLOSE + "\n")
        role = F.substring(part, F.lit(len(OPEN) + 1), head - len(OPEN) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(part, head + len(CLOSE) + 1, F.length(part))).alias("text"))

    return F.transform(inside, turn)


def learned_text(segments: Column) -> Column:
    """The texts under the loss mask end to end, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
