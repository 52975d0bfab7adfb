"""Chat conversations as training text, with built-in functions only.

A declarative template says which roles may follow each other, how a turn is
marked, and whose text is learnt.  A finite-state machine whose state is the
last role checks the order of turns.  The result is a list of text segments
with a loss flag each; joined, they are the formatted conversation.

Inside texts, a backslash goes into everything that looks like the start of a
control string (``<|`` becomes ``<\\\\|``, ``<\\\\|`` becomes ``<\\\\\\\\|`` and so on), so
control strings in the output are always marks of the template, and the
original can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, roles whose text bears loss, and the role that may follow each (``""``: at the start)."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"),
        "tool": ("assistant", "tool")})


CHATML = ChatTemplate()
LINE_BREAK = "<|n|>"  # a line break inside a role, where a plain one would end it
RUN = 256  # turns of a conversation put together at a time, before all of them meet


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: ``segments`` of ``(text, loss)`` and ``valid``, whether its turns are in order.

    ``turns`` has ``turn``, ``role`` and ``text``; other columns are ignored.
    NULL roles and texts are empty.  Turns stand in ascending order, NULLs
    first; of equal turn numbers, the smaller role and then text comes first,
    and repeated rows stay.  Conversations out of order are formatted too.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    learnt = role.isin(*template.learnt)
    named = F.replace(escape(role), F.lit("\n"), F.lit(LINE_BREAK))
    turn = F.struct(
        F.col("turn").alias("turn"), role.alias("role"), text.alias("order"),
        F.array(_segment(F.concat(F.lit(template.begin), named, F.lit("\n")), F.lit(False)),
                _segment(escape(text), learnt), _segment(F.lit(template.end + "\n"), F.lit(False))).alias("segments"))
    # long conversations come together in runs of turns first, so that no task gathers single rows of a huge one
    run = F.floor(F.col("turn") / RUN)
    runs = (turns.select(id_col, run.alias("run"), turn.alias("t")).groupBy(id_col, "run")
            .agg(F.array_sort(F.collect_list("t")).alias("turns")))
    whole = (runs.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("run", "turns"))).alias("runs"))
             .select(id_col, F.flatten("runs.turns").alias("turns")))
    allowed = F.create_map(*[F.lit(x) for before, after in template.follows.items()
                             for x in (before, "\n".join(("", *after, "")))])
    step = lambda state, t: F.when(  # the state is the last role, NULL once a turn was out of order
        F.contains(F.element_at(F.lit(allowed), state), F.concat(F.lit("\n"), t["role"], F.lit("\n"))), t["role"])
    last = F.aggregate("turns", F.lit(""), step)
    return whole.select(id_col, F.flatten("turns.segments").alias("segments"), last.isNotNull().alias("valid"))


def read_chat(segments: Column, template: ChatTemplate = CHATML) -> tuple[Column, Column]:
    """``(turns, learnt)`` read back from formatted segments: ``(role, text)`` of each turn, and the text under the loss mask."""
    whole = F.array_join(F.transform(segments, lambda s: s["text"]), "")
    quoted = lambda mark: "".join("\\" + c if c in "|<>" else c for c in mark)
    parts = F.split(whole, quoted(template.begin))
    bodies = F.transform(F.slice(parts, 2, F.size(parts)), lambda p: F.substring_index(p, template.end, 1))
    turns = F.transform(bodies, lambda b: F.struct(
        unescape(F.replace(F.substring_index(b, "\n", 1), F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
        unescape(F.regexp_replace(b, r"^[^\n]*\n", "")).alias("text")))
    learnt = F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return turns, learnt


def chat_digests(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format all conversations, and report digests of what reads back from the result."""
    read, learnt = read_chat(F.col("segments"), template)
    chats = format_chats(turns, template)
    text = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.select("conv_id", "valid", "segments", read.alias("read"), learnt.alias("learnt"))
            .select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(text.cast("binary"), 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
                    F.length(F.array_join("segments.text", "")).cast("long").alias("formatted_chars"), "valid"))
