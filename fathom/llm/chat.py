"""Conversations as training text: segments with a loss flag, from a declarative template.

A conversation's turns are sorted by turn number and walked by a finite-state
machine whose states are the roles.  Each turn gives three segments: the
opening mark, the text and the closing mark.  Only texts of learned roles
carry the loss flag.

Control strings of the template that occur inside a text are escaped: every
backslash is doubled, and one backslash goes between the first and the second
character of each control string.  ``read_back`` undoes this exactly.

Defined results for odd rows: a null text is an empty text; a null role is the
role ``''``; roles that the template doesn't know are marked with their name and
make the order invalid; rows with the same turn number are sorted by role and
text, so repeated rows are repeated turns; null turn numbers come first; rows
without a conversation id form one conversation with a null id.  No row is
dropped: an invalid order is reported in ``valid``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "^"  # the state before the first turn


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each role's text, learned roles and the allowed order of roles."""

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS] ", " [/SYS]"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": ("<s>", "</s>"),
    })
    # Marks of a role that has none of its own: before its name, before its text, after its text.
    other: tuple[str, str, str] = ("[TURN]", "[TEXT]", "[/TURN]")
    learned: tuple[str, ...] = ("assistant",)
    # The roles that may follow each state.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })

    def controls(self) -> list[str]:
        """Every control string, without the blanks around it."""
        return sorted({m.strip() for pair in self.marks.values() for m in pair} | set(self.other))


def escape(text: Column, template: ChatTemplate) -> Column:
    inside = "|".join(re.escape(c[0]) + "(?=" + re.escape(c[1:]) + ")" for c in template.controls())
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), inside, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _by_role(role: Column, values: dict[str, Column], otherwise: Column) -> Column:
    chosen = otherwise
    for name, value in values.items():
        chosen = F.when(role == name, value).otherwise(chosen)
    return chosen


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: conv_id, n_turns, valid, segments (text, loss), formatted.

    ``formatted`` is the segments' text joined.  A conversation is one training
    example, so its turns meet in one row.
    """
    other_open, other_text, other_close = template.other
    role = F.coalesce(F.col(role_col), F.lit(""))
    opening = _by_role(role, {r: F.lit(m[0]) for r, m in template.marks.items()},
                       F.concat(F.lit(other_open), escape(role, template), F.lit(other_text)))
    closing = _by_role(role, {r: F.lit(m[1]) for r, m in template.marks.items()}, F.lit(other_close))
    turn = F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"),
        escape(F.coalesce(F.col(text_col), F.lit("")), template).alias("text"),
        opening.alias("opening"), closing.alias("closing"))
    rows = (turns.select(F.col(conv_col).alias("conv_id"), turn.alias("t"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")))

    def step(state: Column, t: Column) -> Column:
        allowed = _by_role(state["role"], {s: t["role"].isin(*roles) for s, roles in template.follows.items()},
                           F.lit(False))
        return F.struct(t["role"].alias("role"), (state["valid"] & allowed).alias("valid"))

    def segments(t: Column) -> Column:
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in (
            (t["opening"], F.lit(False)), (t["text"], t["role"].isin(*template.learned)),
            (t["closing"], F.lit(False)))))

    walked = F.aggregate("turns", F.struct(F.lit(START).alias("role"), F.lit(True).alias("valid")), step)
    return rows.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), walked["valid"].alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["opening"], t["text"], t["closing"])), "")
        .alias("formatted"))


def read_back(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    other_open, other_text, other_close = template.other
    marks = [*template.marks.values(), (other_open, other_close)]
    pattern = "(?s)" + "|".join(f"{re.escape(a)}.*?{re.escape(b)}" for a, b in marks)

    def turn(piece: Column) -> Column:
        name_end = F.instr(piece, other_text)
        role = F.substring(piece, F.lit(len(other_open) + 1), name_end - len(other_open) - 1)
        text_start = name_end + len(other_text)
        text = F.substring(piece, text_start, F.length(piece) - len(other_close) - text_start + 1)
        for name, (a, b) in template.marks.items():
            known = piece.startswith(a)
            role = F.when(known, F.lit(name)).otherwise(role)
            text = F.when(known, F.substring(piece, F.lit(len(a) + 1), F.length(piece) - len(a) - len(b))
                          ).otherwise(text)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), F.lit(0)), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of every conversation, read back from its formatted text and loss mask."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_conversations(turns, template)
            .withColumns({"turns": read_back(F.col("formatted"), template), "learned": learned})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(told, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))
