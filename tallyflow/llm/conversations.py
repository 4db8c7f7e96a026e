"""Repair of damaged conversations by the cheapest edits that make their roles alternate.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn.  Every turn is kept, gets another role or is deleted, and turns may be
inserted; blank and repeated turns must go, and a cut-off turn that stays costs extra.

The edits are a path through a graph whose nodes are "so many turns read, this role last".  An
edge weighs one big integer: its high digits are the cost, and each edit's letter stands in a
digit of its own below, the first letter highest, unused digits at the end zero.  The least sum
is then the cheapest repair and, among equally cheap ones, the first in alphabetical order, so
the shortest path needs plain integer comparisons only.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.python import ship_by_value

ship_by_value(sys.modules[__name__])

#: Space and U+0009 to U+000D.
BLANK = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
ROLES = {"u": "user", "a": "assistant"}
#: Initials of the roles that may follow the last one ("" before the first turn).
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What a sound conversation ends with.
SOUND_ENDS = ("", "a")

#: Letters of the edits, in the order of their digits.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
LETTERS = (DELETE, INSERT, KEEP, REROLE)
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added to the cost of a cut-off turn that stays.
CUT_OFF_COST = 5
_DIGIT_BITS = 3

SOUND, BLANK_TURN, REPEATED, CUT_OFF = range(4)

SCHEMA = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
          "cost bigint, audit string, repaired array<struct<role:string,text:string>>")


def faults(turns: list[tuple[str, str]]) -> list[int]:
    """The first fault of each ``(role, text)``: blank, repeated or cut off."""
    seen: set[tuple[str, str]] = set()
    found = []
    for turn in turns:
        solid = turn[1].rstrip(BLANK)
        if not solid:
            found.append(BLANK_TURN)
        elif turn in seen:
            found.append(REPEATED)
        else:
            found.append(SOUND if solid[-1] in SENTENCE_ENDS else CUT_OFF)
        seen.add(turn)
    return found


def cheapest_edits(initials: list[str], found: list[int]) -> tuple[int, str]:
    """Cost and letters of the least repair of turns with these role initials and faults."""
    # A cheapest path never inserts more than two turns in a row.
    digits = 3 * len(initials) + 2
    cost_at = digits * _DIGIT_BITS
    code = {letter: n for n, letter in enumerate(LETTERS, start=1)}

    #: By last role: the least weight so far, and how many letters it holds.
    Best = dict[str, tuple[int, int]]

    def reach(best: Best, role: str, before: tuple[int, int], letter: str, extra: int = 0) -> None:
        weight, used = before
        weight += (COSTS[letter] + extra << cost_at) + (code[letter] << (digits - 1 - used) * _DIGIT_BITS)
        if role not in best or weight < best[role][0]:
            best[role] = weight, used + 1

    def with_inserts(best: Best) -> Best:
        for _ in range(2):
            for role, before in list(best.items()):
                for new in FOLLOWING[role]:
                    if new in ROLES:
                        reach(best, new, before, INSERT)
        return best

    best: Best = with_inserts({"": (0, 0)})
    for initial, fault in zip(initials, found):
        after: Best = {}
        extra = CUT_OFF_COST if fault == CUT_OFF else 0
        for role, before in best.items():
            reach(after, role, before, DELETE)
            if fault in (BLANK_TURN, REPEATED):
                continue
            for new in FOLLOWING[role]:
                if new == initial:
                    reach(after, new, before, KEEP, extra)
                if new in ROLES:
                    reach(after, new, before, REROLE, extra)
        best = with_inserts(after)
    weight, used = min(best[end] for end in SOUND_ENDS if end in best)
    letters = [LETTERS[(weight >> (digits - 1 - n) * _DIGIT_BITS & (1 << _DIGIT_BITS) - 1) - 1]
               for n in range(used)]
    return weight >> cost_at, "".join(letters)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits; new and changed roles follow from the role before."""
    out: list[tuple[str, str]] = []
    rest = iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLES["a" if out and out[-1][0][:1] == "u" else "u"]
        out.append((role, text))
    return out


def _repaired(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(initials, found)
    known = {n for n in numbers if n is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": found.count(BLANK_TURN), "duplicate": found.count(REPEATED),
        "truncated": found.count(CUT_OFF),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "repaired": [{"role": r, "text": t} for r, t in apply_edits(turns, audit)]}


def _repair_sorted(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Repairs conversations from rows that are sorted by conversation and turn."""
    current, numbers, turns, started = None, [], [], False
    for batch in batches:
        done = []
        for conversation, is_turn, number, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if started and conversation != current:
                done.append({"conv_id": current} | _repaired(numbers, turns))
                numbers, turns = [], []
            current, started = conversation, True
            if is_turn:
                numbers.append(number)
                turns.append((role, text))
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if started:
        yield pa.RecordBatch.from_pylist([{"conv_id": current} | _repaired(numbers, turns)], schema)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), repaired.

    Turns are taken by number, those without one first; equal numbers by role and text.  Returns
    ``conv_id``; ``gaps`` in the numbering; how many turns are ``blank``, ``duplicate`` or
    ``truncated``; ``illegal`` neighbours; the ``cost`` of the repair; its ``audit``, one letter
    an edit; and the ``repaired`` turns.  Null roles and texts count as one space, so such a role
    fits nowhere.  Repeated rows are repeated turns.  Rows without ``conv_id`` form one
    conversation.  Other columns are ignored.

    ``conversations`` optionally names further ``conv_id`` that may have no turn left; they get
    zeros and an empty repair.  A task holds one conversation at a time.
    """
    id_type, turn_type = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", text("role"), text("text"))
    if conversations is not None:
        rows = rows.unionAll(conversations.select(
            "conv_id", F.lit(False), F.lit(None).cast(turn_type), F.lit(""), F.lit("")).distinct())
    schema = f"conv_id {id_type}, {SCHEMA}"
    empty = turns.sparkSession.createDataFrame([], schema)
    arrow = empty.toArrow().schema
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
            .mapInArrow(lambda batches: _repair_sorted(batches, arrow), schema))
