"""Conversations turned into what chat templates accept, by the fewest and lightest edits.

A valid conversation is empty, or an optional system turn and then user and assistant turns in pairs. Each way to edit the
rows from some row on is a deduction over the rows behind it. Knuth's generalisation of Dijkstra's algorithm (1977) takes
these from an agenda, lightest first, until the one for the whole conversation is final.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}

# How far a valid conversation has come: nothing yet, or the initial of its last turn's role. It may end at "" or "a".
# For each, what may stand before: (how far it had come, initial of the role that is added).
INTO = {"": [], "s": [("", "s")], "u": [("", "u"), ("s", "u"), ("a", "u")], "a": [("u", "a")]}

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""


def faults(turns: Sequence[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): no text, the same turn earlier, or an end without a full stop."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        found.append(BLANK if not text else DUPLICATE if turn in seen else TRUNCATED if text[-1] not in ".!?" else SOUND)
        seen.add(turn)
    return found


def lightest_edits(initials: Sequence[str], found: Sequence[str]) -> tuple[int, list[tuple[str, str]]]:
    """The cost of the cheapest repair and its edits, each with the initial of the role that the turn then has.

    Among equally cheap repairs the one whose edits spell the least word is taken. An item (row, state) stands for all
    rows from ``row`` on, after a beginning that has come to ``state``. The agenda is ordered by cost, then by rows
    covered, so an item is final once it is taken: what follows from it costs more or covers more. Edits are put in
    front of a final item's, which keeps the order of words, and each edit of an item leads to another one. So the
    first letter decides between equal costs.
    """
    end = len(initials)
    agenda = [(0, 0, "", end, state, "", "") for state in ("", "a")]
    final: dict[tuple[int, str], tuple[str, str]] = {}
    while True:
        cost, covered, edit, row, state, role, _ = heapq.heappop(agenda)
        if (row, state) in final:
            continue
        final[row, state] = edit, role
        if (row, state) == (0, ""):
            break
        for before, added in INTO[state]:
            if added in ROLES:
                heapq.heappush(agenda, (cost + COST[INSERT], covered, INSERT, row, before, added, state))
            if row and found[row - 1] in (TRUNCATED, SOUND):
                change = KEEP if initials[row - 1] == added else REROLE
                if change == KEEP or added in ROLES:
                    more = COST[change] + (TRUNCATED_COST if found[row - 1] == TRUNCATED else 0)
                    heapq.heappush(agenda, (cost + more, covered + 1, change, row - 1, before, added, state))
        if row:
            heapq.heappush(agenda, (cost + COST[DELETE], covered + 1, DELETE, row - 1, state, "", state))
    edits, row, state = [], 0, ""
    while final[row, state][0]:
        edit, role = final[row, state]
        edits.append((edit, role))
        row, state = row + (edit != INSERT), role or state
    return cost, edits


def repaired(turns: Sequence[tuple[str, str]], edits: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """The turns after the edits; an inserted turn has no text."""
    rest, out = iter(turns), []
    for edit, initial in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit != DELETE:
            out.append((role if edit == KEEP else ROLES[initial], text))
    return out


REPAIR = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role:string,text:string>>"
)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conv_id: counts of faults, the cheapest edits (``audit``, their initials in order) and the repaired turns.

    ``gaps`` counts turn numbers that are missing between the least and the greatest; ``illegal`` counts neighbours
    whose roles may not follow each other. Rows are ordered by turn, then role and text; null turns come first and don't
    count for gaps, and repeated rows are duplicates. Null roles and texts are empty. A role is known by its initial; a
    row with another one is given a new role or deleted. Other columns are ignored. A conversation is one training
    example, so its turns meet in one task. No rows give an empty table.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
    key = conversations.schema["conv_id"].dataType.simpleString()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repair(rows: list[dict]) -> tuple:
        turns = [(r["role"], r["text"]) for r in rows]
        numbers = {r["turn"] for r in rows} - {None}
        initials, found = [role[:1] for role, _ in turns], faults(turns)
        cost, edits = lightest_edits(initials, found)
        return (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, "".join(edit for edit, _ in edits), [{"role": role, "text": text} for role, text in repaired(turns, edits)],
        )

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 6 + [pa.string(), turns_type]
        for batch in batches:
            for n in range(batch.num_rows):
                values = repair(batch.column("rows")[n].as_py())
                columns = [pa.array([value], kind) for value, kind in zip(values, types)]
                yield pa.RecordBatch.from_arrays([batch.column("conv_id").slice(n, 1), *columns], names=["conv_id", *names])

    return whole.mapInArrow(repairs, f"conv_id {key}, {REPAIR}")


def repair_digests(conversations: DataFrame) -> DataFrame:
    """``repair_conversations`` with a checksum of the repaired turns instead of their texts."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    return repair_conversations(conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")
