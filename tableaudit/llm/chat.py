"""Chat formatting: turn order, a declarative template and loss flags per segment."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How a role's turns are written: their marks, whether their text is learned, and who may speak next."""

    opens: str
    closes: str
    learned: bool
    then: tuple[str, ...]


#: Roles of the default template. The role "" stands for any other; its text starts with a line that names it.
TEMPLATE = {
    "system": Turn("<<SYS>>", "<</SYS>>", False, ("user",)),
    "user": Turn("[INST]", "[/INST]", False, ("assistant",)),
    "assistant": Turn("<s>", "</s>", True, ("user",)),
    "": Turn("<TURN>", "</TURN>", False, ()),
}
#: Roles that may speak first.
FIRST = ("system", "user")


def _marks(template: dict[str, Turn]) -> list[str]:
    return [mark for turn in template.values() for mark in (turn.opens, turn.closes)]


def escape(text: Column, template: dict[str, Turn] = TEMPLATE) -> Column:
    """A text in which no mark of the template occurs: backslashes are doubled, marks get one after their first character."""
    return reduce(lambda x, m: F.replace(x, F.lit(m), F.lit(m[0] + "\\" + m[1:])), _marks(template), F.replace(text, F.lit("\\"), F.lit("\\\\")))


def unescape(text: Column, template: dict[str, Turn] = TEMPLATE) -> Column:
    """The inverse of escape."""
    return F.replace(reduce(lambda x, m: F.replace(x, F.lit(m[0] + "\\" + m[1:]), F.lit(m)), _marks(template), text), F.lit("\\\\"), F.lit("\\"))


def _on_one_line(role: Column) -> Column:
    """A role without line breaks: ~1 stands for one, and ~0 for ~."""
    return F.replace(F.replace(role, F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1"))


def _with_lines(role: Column) -> Column:
    """The inverse of _on_one_line."""
    return F.replace(F.replace(role, F.lit("~1"), F.lit("\n")), F.lit("~0"), F.lit("~"))


def format_chats(turns: DataFrame, template: dict[str, Turn] = TEMPLATE, first: tuple[str, ...] = FIRST) -> DataFrame:
    """One formatted text per conversation of turns (conv_id, turn, role, text).

    Returns conv_id, n_turns, valid, segments (text, learned: the text's pieces in
    order and whether a model learns to write them) and formatted, the segments'
    texts in a row. A conversation is valid if a finite-state machine, whose states
    are the roles, accepts its turns; invalid ones are formatted all the same.

    Turns are in order of their number, equal numbers by role and text. Null texts
    and roles count as empty.
    """
    row = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                   F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    moves = [F.lit(x) for role, then in {"first": first, **{r: t.then for r, t in template.items()}}.items() for n in then for x in (f"{role}>{n}", n)]
    state = F.aggregate("turns", F.lit("first"), lambda s, t: F.coalesce(
        F.try_element_at(F.create_map(*moves), F.concat(s, F.lit(">"), t["role"])), F.lit("stopped")))

    def of(role: Column, field: str) -> Column:
        pick = F.lit(getattr(template[""], field))
        for name, turn in template.items():
            pick = F.when(role == name, F.lit(getattr(turn, field))).otherwise(pick) if name else pick
        return pick

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def written(t: Column) -> Column:
        other = F.concat(escape(_on_one_line(t["role"]), template), F.lit("\n"))
        named = F.when(t["role"].isin([r for r in template if r]), F.lit("")).otherwise(other)
        return F.array(segment(F.concat(of(t["role"], "opens"), named), F.lit(False)),
                       segment(escape(t["text"], template), of(t["role"], "learned")),
                       segment(of(t["role"], "closes"), F.lit(False)))

    chats = chats.select("conv_id", F.size("turns").alias("n_turns"), (state != "stopped").alias("valid"),
                         F.flatten(F.transform("turns", written)).alias("segments"))
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: dict[str, Turn] = TEMPLATE) -> Column:
    """The turns (role, text) of a formatted text, as they were before formatting."""
    ends = "|".join(re.escape(turn.closes) for turn in template.values())

    def turn(piece: Column) -> Column:
        rest = F.substring(piece, len(template[""].opens) + 1, 2_147_483_647)
        line = F.instr(rest, "\n")
        out = F.struct(_with_lines(unescape(F.left(rest, line - 1), template)).alias("role"), unescape(F.substring(rest, line + 1, F.length(rest)), template).alias("text"))
        for name, t in template.items():
            if name:
                text = F.substring(piece, len(t.opens) + 1, 2_147_483_647)
                out = F.when(F.startswith(piece, F.lit(t.opens)), F.struct(F.lit(name).alias("role"), unescape(text, template).alias("text"))).otherwise(out)
        return out

    return F.transform(F.filter(F.split(formatted, ends), lambda x: x != ""), turn)
