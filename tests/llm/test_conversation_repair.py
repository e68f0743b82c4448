"""Repairs against a search through all edits; the conversations are made up, with faults put in on purpose."""

from __future__ import annotations

import itertools
import random
import re

from tiffin.llm.conversation_repair import COST, faults, lightest_edits, repair_conversations, repaired


def by_trying_all(initials, found):
    """The least (cost, edits) over every way to edit the rows, with up to three turns added."""
    best = None
    for room in itertools.product(range(3), repeat=len(initials) + 1):
        if sum(room) > 3:
            continue
        slots = [slot for n, count in enumerate(room) for slot in [None] * count + ([n] if n < len(initials) else [])]
        choices = []
        for n in slots:
            if n is None:
                choices.append([("I", "u", 2), ("I", "a", 2)])
                continue
            more = found[n] == "truncated"
            kept = [("K", initials[n], more), ("R", "u", 2 + more), ("R", "a", 2 + more)] if found[n] in ("", "truncated") else []
            choices.append([*kept, ("D", "", 3)])
        for edits in itertools.product(*choices):
            if re.fullmatch("(s?(ua)+)?", "".join(role for _, role, _ in edits)):
                best = min(best or (99, ""), (sum(cost for *_, cost in edits), "".join(edit for edit, *_ in edits)))
    return best


def test_repairs_are_the_cheapest():
    rnd = random.Random(3)
    for _ in range(150):
        count = rnd.randint(0, 4)
        initials = [rnd.choice("uuaas ") for _ in range(count)]
        found = [rnd.choice(["", "", "", "truncated", "blank", "duplicate"]) for _ in range(count)]
        cost, edits = lightest_edits(initials, found)
        assert (cost, "".join(edit for edit, _ in edits)) == by_trying_all(initials, found), (initials, found)


def test_long_conversations():
    turns = [("user" if n % 2 else "assistant", f"text {n}.") for n in range(20_001)]
    cost, edits = lightest_edits([role[0] for role, _ in turns], faults(turns))
    assert cost == COST["I"]
    assert re.fullmatch("(ua)+", "".join(role[0] for role, _ in repaired(turns, edits)))


def test_repaired_table(spark):
    rows = [
        (1, 0, "user", "Hello?", 0), (1, 1, "assistant", "Yes.", 0),
        (2, 3, "user", "So.", 0), (2, 3, "user", "So.", 0), (2, 6, "assistant", "cut off", 0), (2, None, None, None, 0),
        (None, None, "tool", " \n", 0),
        (4, 0, "user", "One.\n ", 0), (4, 1, "user", "Two!", 0),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    plain = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.turns])
    assert plain(got[1]) == (0, 0, 0, 0, 0, 0, "KK", [("user", "Hello?"), ("assistant", "Yes.")])
    assert plain(got[2]) == (2, 1, 1, 1, 2, 7, "DKDK", [("user", "So."), ("assistant", "cut off")])
    assert plain(got[None]) == (0, 1, 0, 0, 0, 3, "D", [])
    assert plain(got[4]) == (0, 0, 0, 0, 1, 2, "KR", [("user", "One.\n "), ("assistant", "Two!")])
    assert repair_conversations(table.limit(0)).count() == 0
