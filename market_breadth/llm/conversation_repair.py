"""Repairs dialogues whose turns were lost, repeated, cut short or given the wrong role.

A sound dialogue is an optional system turn and then pairs of a user and an assistant turn.
Turns are kept, given another role, deleted or inserted, each at a price, and a depth-first
branch-and-bound search finds the cheapest edits: lower bounds for what remains show which
branches cannot beat the best repair so far, and a table per place in the dialogue drops
every way of getting there that is worse than one already seen.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from market_breadth.llm.native_text import SPACE
from market_breadth.llm.words import record_batches

#: What each edit costs. A turn that is cut short costs CUT more unless it is deleted.
REROLE, DELETE, INSERT, CUT = 3, 4, 3, 3
#: The faults of a turn; blank and repeated turns must go.
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""

# Where a repaired dialogue may stand: nothing yet, after the system turn, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _PAIR = range(4)
#: The next user or assistant turn leads from each state to this one.
_NEXT = (_USER, _USER, _PAIR, _USER)


def _steps(initial: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits (letter, cost, next state) that use up a turn."""
    yield "D", DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    cut = CUT if fault == TRUNCATED else 0
    if initial == "s" and state == _START:
        yield "K", cut, _SYSTEM
    elif initial == ("a" if state == _USER else "u"):
        yield "K", cut, _NEXT[state]
    yield "R", REROLE + cut, _NEXT[state]


def _suffix_bounds(turns: list[tuple[str, str]]) -> list[list[int]]:
    """For each place and state, a cost that no repair of the turns from there on undercuts: its cost if a system turn could stand alone."""
    bounds = [[0, 0, INSERT, 0]]
    for initial, fault in reversed(turns):
        later = bounds[-1]
        used = [min(cost + later[after] for _, cost, after in _steps(initial, fault, state)) for state in range(4)]
        bounds.append([min(used[s], INSERT + used[_NEXT[s]], 2 * INSERT + used[_NEXT[_NEXT[s]]]) for s in range(4)])
    return bounds[::-1]


def _order(a: tuple | None, b: tuple | None) -> int:
    """Below, at or above 0 as the edits of ``a`` come before those of ``b``, one continues the other, or they come after.

    Edits are chains of (letter, length, the edits before), so the walk ends where both chains meet.
    """
    while a and a[1] > (b[1] if b else 0):
        a = a[2]
    while b and b[1] > (a[1] if a else 0):
        b = b[2]
    found = 0
    while a is not b:
        if a[0] != b[0]:
            found = -1 if a[0] < b[0] else 1
        a, b = a[2], b[2]
    return found


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest repair of turns (first letter of the role, fault).

    Among equally cheap repairs the first in ASCII order counts.
    """
    bounds = _suffix_bounds(turns)
    best: tuple[int, tuple | None] | None = None
    reached: dict[tuple[int, int], tuple[int, tuple | None]] = {}
    stack: list[tuple[int, int, int, tuple | None]] = [(0, 0, _START, None)]
    while stack:
        cost, place, state, edits = stack.pop()
        least = cost + bounds[place][state]
        if best and (least > best[0] or least == best[0] and _order(edits, best[1]) > 0):
            continue
        seen = reached.get((place, state))
        if seen and (seen[0] < cost or seen[0] == cost and _order(seen[1], edits) <= 0):
            continue
        reached[place, state] = cost, edits
        if place == len(turns) and state in (_START, _PAIR):
            if not best or cost < best[0] or _order(edits, best[1]) < 0:
                best = cost, edits
            continue
        found = [("I", INSERT, _NEXT[state], place)]
        if place < len(turns):
            found += [(*step, place + 1) for step in _steps(*turns[place], state)]
        length = edits[1] + 1 if edits else 1
        # The most promising branch goes last, so that it is followed first.
        for letter, price, after, there in sorted(found, key=lambda x: (x[1] + bounds[x[3]][x[2]], x[0]), reverse=True):
            stack.append((cost + price, there, after, (letter, length, edits)))
    cost, edits = best
    letters = []
    while edits:
        letters.append(edits[0])
        edits = edits[2]
    return cost, "".join(reversed(letters))


def edited_turns(turns: Iterable[tuple], audit: str) -> Iterator[tuple]:
    """(edit, turn, role, text) for each turn that ``audit`` leaves of ``turns`` (turn, role, text), or inserts."""
    turns, due = iter(turns), "user"
    for edit in audit:
        turn, role, text = (None, due, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = due if edit == "R" else role
        yield edit, turn, role, text
        due = "assistant" if role[0] == "u" else "user"


def _each_dialogue(
    turns: DataFrame, conversation: str, turn: str, role: str, text: str, fields: str, rows: Callable[[list, Iterator], Iterable[tuple]]
) -> DataFrame:
    """What ``rows`` makes of each dialogue's turns (turn, role, fault) and of the same turns again as (turn, role, text).

    A dialogue's turns pass one task in order, twice: first without their texts, which decides the repair, then with
    them. So memory holds a few numbers per turn, however long the texts are.
    """
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    repeats = Window.partitionBy("id", "role", "text").orderBy("turn")
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    passes = (
        turns.select(F.col(conversation).alias("id"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
        .repartition("id")
        .withColumn("again", F.row_number().over(repeats) > 1)
        .withColumn("place", F.row_number().over(order))
        .withColumn(
            "fault",
            F.when(trimmed == "", BLANK).when(F.col("again"), DUPLICATE)
            .when(~F.right(trimmed, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(SOUND),
        )
        .select("id", "place", "turn", "role", "fault", "text", F.explode(F.array(F.lit(False), F.lit(True))).alias("texts"))
        .select("id", "texts", "turn", "role", F.when(F.col("texts"), F.col("text")).otherwise(F.col("fault")).alias("body"), "place")
        .sortWithinPartitions("id", "texts", "place")
        .drop("place")
    )
    schema = StructType([passes.schema["id"], *turns.sparkSession.createDataFrame([], fields).schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            every = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
            for id, both in groupby(every, lambda row: row[0]):
                halves = groupby(both, lambda row: row[1])
                marked = [row[2:] for row in next(halves)[1]]
                yield from ((id, *row) for row in rows(marked, (row[2:] for row in next(halves)[1])))

        yield from record_batches(found(), schema)

    return passes.mapInArrow(run, schema).withColumnRenamed("id", conversation)


def _repair(marked: list[tuple]) -> tuple[int, str]:
    return cheapest_edits([((role or "")[:1], fault) for _, role, fault in marked])


def repaired_turns(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of every repaired dialogue: the conversation's id, place (from 0), edit, turn, role and text.

    Turns are ordered by number, then role, then text, nulls first. edit is K (kept), R (given this role) or I
    (inserted: no number and an empty text). Blank turns and repeats of an earlier turn's role and text are gone.
    A null role fits nowhere and a null text is blank. Turns without a conversation id are one conversation. A dialogue
    of which nothing is worth keeping gives no rows, nor does an empty table. Other columns are ignored.
    """

    def listed(marked: list, again: Iterator) -> Iterator[tuple]:
        for place, row in enumerate(edited_turns(again, _repair(marked)[1])):
            yield place, *row

    return _each_dialogue(turns, conversation, turn, role, text, "place int, edit string, turn long, role string, text string", listed)


def repair_reports(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per dialogue: what is wrong with it, and its cheapest repair as in :func:`repaired_turns`.

    gaps counts the missing turn numbers between the first and the last, blank, duplicate and truncated the turns with that
    fault (the first that applies), and illegal the neighbours whose roles may not follow each other. cost and audit
    (one letter per edit) describe the repair, and repaired_sha256 is the checksum of its ``role:text`` lines.
    """

    def summed_up(marked: list, again: Iterator) -> Iterator[tuple]:
        numbers = {number for number, _, _ in marked if number is not None}
        faults = Counter(fault for *_, fault in marked)
        roles = [(role or "")[:1] for _, role, _ in marked]
        cost, audit = _repair(marked)
        digest, between = hashlib.sha256(), b""
        for _, _, speaker, body in edited_turns(again, audit):
            digest.update(between + f"{speaker}:{body}".encode())
            between = b"\n"
        yield (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED],
            sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles)), cost, audit, digest.hexdigest(),
        )

    fields = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _each_dialogue(turns, conversation, turn, role, text, fields, summed_up)
