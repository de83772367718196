"""Conversations with lost, doubled or mislabelled turns: the cheapest edits that make them regular again."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each edit costs. A turn that breaks off and stays costs CUT_OFF more.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
CUT_OFF = 3
#: The digit of each edit's letter; larger for a later letter, and never 0.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
LETTERS = {digit: letter for letter, digit in DIGITS.items()}

# What a repaired conversation has so far: nothing, its system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_COMPLETE = (NOTHING, ASSISTANT)
#: Digits from here on name the state in which a block of turns is left.
_EXIT = 8
#: Turns weighed together; their numbers have five digits a turn.
_BLOCK = 64


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn that stays as it is, or None where it can't."""
    if initial == "s" and state == NOTHING:
        return SYSTEM
    return _NEXT[state] if initial == _ROLE[_NEXT[state]][0] else None


def _weigh_block(turns: list[tuple[str, str]], after: list[int | None]) -> tuple[list[int | None], int]:
    """The least number for each state before a block of turns, given the costs `after` it; and the digits' width in bits.

    A number's high digits are the cost of the edits from here on. Below them stands one
    hexadecimal digit per edit, the next one first, with zeros behind the last. So the
    smaller of two numbers is the cheaper repair, and of equally cheap ones the one whose
    letters come first.
    """
    bits = 4 * (4 * len(turns) + 6)

    def before(letter: str, number: int | None, extra: int = 0) -> int | None:
        if number is None:
            return None
        cost, digits = number >> bits, number & ((1 << bits) - 1)
        return (cost + COSTS[letter] + extra << bits) + (DIGITS[letter] << bits - 4) + (digits >> 4)

    def least(*numbers: int | None) -> int | None:
        return min((x for x in numbers if x is not None), default=None)

    def with_inserts(best: list[int | None]) -> list[int | None]:
        for _ in range(3):  # from any state, three new turns lead to every other one
            best = [least(best[s], before("I", best[_NEXT[s]])) for s in range(4)]
        return best

    best = [None if cost is None else (cost << bits) + (_EXIT + s << bits - 4) for s, cost in enumerate(after)]
    for initial, fault in reversed(turns):
        extra = CUT_OFF if fault == "truncated" else 0
        options = []
        for s in range(4):
            found = [before("D", best[s])]
            if fault not in ("blank", "duplicate"):
                found.append(before("R", best[_NEXT[s]], extra))
                stays = _kept(s, initial)
                if stays is not None:
                    found.append(before("K", best[stays], extra))
            options.append(least(*found))
        best = with_inserts(options)
    return best, bits


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the edits that repair turns, given as (first letter of the role, fault).

    D deletes a turn, I inserts one, K keeps it and R gives it the role that is due. The
    result is empty, or pairs of a user's and an assistant's turn after one system turn at
    most. Long conversations are weighed in blocks, from the last to the first. The edits
    open to one state all differ in their letter, so what follows a block never decides
    between them and its number holds the block's own letters and the state left behind.
    """
    # new turns at the very end belong to a last block without turns of its own
    end = {NOTHING: (0, ""), ASSISTANT: (0, ""), USER: (COSTS["I"], "I"), SYSTEM: (2 * COSTS["I"], "II")}
    after: list[int | None] = [end[s][0] for s in range(4)]
    blocks = []
    for at in reversed(range(0, len(turns), _BLOCK)):
        best, bits = _weigh_block(turns[at : at + _BLOCK], after)
        blocks.append((best, bits))
        after = [None if x is None else x >> bits for x in best]
    state, letters = NOTHING, []
    for best, bits in reversed(blocks):
        number = best[state]
        for shift in range(bits - 4, -1, -4):
            digit = number >> shift & 15
            if digit >= _EXIT:
                state = digit - _EXIT
                break
            letters.append(LETTERS[digit])
    return after[NOTHING], "".join(letters) + end[state][1]


def edited_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Apply the letters of `audit` to (role, text) turns: the letter, role and text of every turn that is left or new."""
    state = NOTHING
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        state = _kept(state, role[:1]) if letter == "K" else _NEXT[state]
        yield letter, role if letter == "K" else _ROLE[state], text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            yield from batch.slice(at, 64).to_pylist()


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str]]]]:
    """Each conversation's findings, and its turns to be read before the next one is asked for."""
    for conv_id, rows in groupby(_rows(batches), itemgetter("conv_id")):
        row = next(rows)
        count = {"blank": 0, "duplicate": 0, "truncated": 0}
        turns, seen, numbers, last, illegal, before = [], set(), 0, None, 0, None
        first = None
        while row and row["part"] < 2:
            if row["part"] == 1:
                initial = row["role"][:1]
                fault = "blank" if not row["last"] else "duplicate" if row["content"] in seen else "" if row["last"] in ".!?" else "truncated"
                seen.add(row["content"])
                if fault:
                    count[fault] += 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                turns.append((initial, fault))
                if row["turn"] is not None and row["turn"] != last:
                    last, numbers = row["turn"], numbers + 1
                    first = last if first is None else first
            row = next(rows, None)
        cost, audit = cheapest_edits(turns)
        texts = ((r["role"], r["text"]) for r in chain([row] if row else [], rows))
        yield {"conv_id": conv_id, "gaps": last - first + 1 - numbers if numbers else 0, **count, "illegal": illegal, "cost": cost, "audit": audit}, texts


_AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_TURN = "conv_id long, place long, edit string, role string, text string"


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a thousand, or fewer where their texts are long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text", ""))
        if len(held) == 1000 or size > 4_000_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _arrow_schema(spec: str) -> pa.Schema:
    return pa.schema([(name, {"long": pa.int64(), "string": pa.string()}[kind]) for name, kind in (x.split() for x in spec.split(", "))])


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for found, turns in _audited(batches):
            digest = hashlib.sha256()
            for k, (_, role, text) in enumerate(edited_turns(found["audit"], turns)):
                digest.update(f"{chr(10) if k else ''}{role}:{text}".encode())
            yield found | {"repaired_sha256": digest.hexdigest()}
    return _in_batches(rows(), _arrow_schema(_AUDIT))


def _turn_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for found, turns in _audited(batches):
            for place, (edit, role, text) in enumerate(edited_turns(found["audit"], turns)):
                yield {"conv_id": found["conv_id"], "place": place, "edit": edit, "role": role, "text": text}
    return _in_batches(rows(), _arrow_schema(_TURN))


def _sorted_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns twice in a row, first without their texts (part 1), then with them (part 2).

    The edits need all turns, and the texts come after them: so a task reads one
    conversation of any length without holding its texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    ending = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    rows = rows.select("*", ending.alias("last"), F.unhex(F.sha2(F.concat_ws("\0", "role", "text"), 256)).alias("content"))
    parts = F.array(F.struct(F.lit(1).alias("part"), F.lit("").alias("text")), F.struct(F.lit(2).alias("part"), F.col("text")))
    rows = rows.select("conv_id", "turn", "role", "last", "content", F.inline(parts))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().withColumn("part", F.lit(0))
        rows = rows.unionByName(named, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "content")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it: one row per conv_id.

    turns: conv_id, turn, role, text. Turns are taken in order, those without a number
    first; of several with one number, equal ones stand together. A null role or text
    is empty, a null conv_id is a conversation of its own.

    gaps: numbers missing between the first and the last turn. Each turn's first fault
    counts: blank (no visible character), duplicate (role and text seen before) or
    truncated (doesn't end with a full stop, exclamation or question mark). illegal:
    neighbours whose roles don't follow each other. cost and audit: see cheapest_edits.
    repaired_sha256: of the repaired turns as role:text, joined by line breaks.

    `conversations` names those that get a row even if they have no turn: its counts are
    0 and its audit is empty.
    """
    return _sorted_turns(turns, conversations).mapInArrow(_audit_batches, _AUDIT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), edit (I, K or R), role, text."""
    return _sorted_turns(turns, None).mapInArrow(_turn_batches, _TURN)
