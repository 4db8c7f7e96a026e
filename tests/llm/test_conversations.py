"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql import functions as F

from tallyflow.llm.conversations import (
    BLANK_TURN, CUT_OFF, REPEATED, SOUND, apply_edits, cheapest_edits, faults, repair)


def exhaustive(initials, found):
    """Least (cost, letters) over every sequence of edits with up to two inserts."""
    options = []
    for initial, fault in zip(initials, found):
        extra = 5 if fault == CUT_OFF else 0
        own = [(2, "D", "")]
        if fault not in (BLANK_TURN, REPEATED):
            own += [(extra, "K", initial or "?"), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        options.append(own)
    best = None
    for picked in itertools.product(*options):
        for inserts in range(3):
            for places in itertools.combinations_with_replacement(range(len(picked) + 1), inserts):
                for roles in itertools.product("ua", repeat=inserts):
                    steps = list(picked)
                    for place, role in sorted(zip(places, roles), key=lambda x: -x[0]):
                        steps.insert(place, (5, "I", role))
                    if re.fullmatch("(s?(ua)+)?", "".join(s[2] for s in steps)):
                        one = sum(s[0] for s in steps), "".join(s[1] for s in steps)
                        best = one if best is None else min(best, one)
    return best


@pytest.mark.parametrize("length", range(5))
def test_least_edits_match_an_exhaustive_search(length):
    kinds = [("s", SOUND), ("u", SOUND), ("a", SOUND), ("u", CUT_OFF), ("a", REPEATED), (" ", SOUND)]
    for turns in itertools.islice(itertools.product(kinds, repeat=length), 0, None, 1 if length < 4 else 7):
        initials, found = [t[0] for t in turns], [t[1] for t in turns]
        assert cheapest_edits(initials, found) == exhaustive(initials, found), turns


def test_a_long_conversation_is_repaired_soundly():
    turns = [(("user", "assistant", "user")[n % 3], f"Turn {n}.") for n in range(400)]
    cost, audit = cheapest_edits([r[0] for r, _ in turns], faults(turns))
    roles = "".join(r[0] for r, _ in apply_edits(turns, audit))
    assert re.fullmatch("(s?(ua)+)?", roles) and 0 < cost < 400


def test_faults_count_once_and_in_order():
    turns = [("user", "Hi."), ("user", " \t"), ("user", "Hi."), ("assistant", "and then"), ("assistant", "Yes! \n")]
    assert faults(turns) == [SOUND, BLANK_TURN, REPEATED, CUT_OFF, SOUND]


def _by_id(df):
    return {r.conv_id: r for r in df.collect()}


def test_odd_conversations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
            (2, 5, "user", "Are you there?"), (2, 2, None, None), (2, None, "user", "No number."),
            (3, 7, "assistant", "x" * 300_000 + "."), (3, 7, "assistant", "x" * 300_000 + "."),
            (None, 1, "user", "Whose?")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumns(
        {"audit": F.lit("clash"), "is_turn": F.lit(0)})
    others = spark.createDataFrame([(1,), (9,), (9,)], "conv_id bigint")
    got = _by_id(repair(turns, others))
    assert set(got) == {1, 2, 3, 9, None}
    assert (got[1].cost, got[1].audit, got[1].gaps, got[1].illegal) == (0, "KKK", 0, 0)
    assert [t.role for t in got[1].repaired] == ["system", "user", "assistant"]
    # without a number first, then turn 2 (blank), then turn 5 with its role changed
    assert (got[2].gaps, got[2].blank, got[2].illegal, got[2].cost, got[2].audit) == (2, 1, 2, 3, "KDR")
    assert [(t.role, t.text) for t in got[2].repaired] == [("user", "No number."), ("assistant", "Are you there?")]
    assert (got[3].duplicate, got[3].audit, got[3].cost, got[3].repaired) == (1, "DD", 4, [])
    assert (got[9].cost, got[9].audit, got[9].repaired, got[9].gaps) == (0, "", [], 0)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repair(empty).collect() == [] and repair(empty, empty).collect() == []
