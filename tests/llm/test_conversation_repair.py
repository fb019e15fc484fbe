"""Dialogue repair against an exhaustive search and hand-worked dialogues. All turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from market_breadth.llm.conversation_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, cheapest_edits, repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def _plain(turns):
    """Every way of editing, by recursion over (place, roles so far)."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(place, last, inserted=0):
        found = []
        if place == len(turns) and last in ("", "a"):
            found.append((0, ""))
        if inserted < 3:
            for role in after[last].replace("s", ""):
                cost, rest = best(place, role, inserted + 1)
                found.append((cost + 3, "I" + rest))
        if place < len(turns):
            initial, fault = turns[place]
            cost, rest = best(place + 1, last)
            found.append((cost + 4, "D" + rest))
            if fault not in (BLANK, DUPLICATE):
                cut = 3 * (fault == TRUNCATED)
                for role in after[last]:
                    cost, rest = best(place + 1, role)
                    if role == initial:
                        found.append((cost + cut, "K" + rest))
                    if role != "s":
                        found.append((cost + cut + 3, "R" + rest))
        return min(found, default=(10**6, ""))

    return best(0, "")


def test_edits_are_the_cheapest_and_first():
    random.seed(5)
    for _ in range(3000):
        turns = [(random.choice("ssuuuaaat "), random.choice([SOUND] * 5 + [BLANK, DUPLICATE, TRUNCATED])) for _ in range(random.randint(0, 9))]
        assert cheapest_edits(turns) == _plain(tuple(turns)), turns


@pytest.mark.parametrize("roles", ["ua", "u", "uua", "s", "sua", "a", "random"])
def test_long_dialogues_are_searched_quickly(roles):
    random.seed(6)
    roles = "".join(random.choices("sua", k=300)) if roles == "random" else roles
    turns = [(roles[k % len(roles)], DUPLICATE if k % 7 == 3 else SOUND) for k in range(9_000)]
    cost, audit = cheapest_edits(turns)
    assert len(audit.replace("I", "")) == 9_000 and cost > 0


def test_reports_and_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "assistant", "It is so"), (2, 5, "assistant", " \t"),
        (3, None, "user", None), (3, None, None, "x."), (None, 7, "user", "Lost."), (4, 2, "user", "é" * 100_000 + "!"),
        (5, 0, "user", "Same."), (5, 0, "user", "Same."), (5, 0, "assistant", "First."),
    ]
    table = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(4)
    found = {r[0]: tuple(r)[1:] for r in repair_reports(table).collect()}
    text = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", text("system:Be kind.", "user:Hello?", "assistant:Hi.")),
        2: (2, 1, 1, 1, 2, 11, "KDKD", text("user:Why?", "assistant:It is so")),
        3: (0, 1, 0, 0, 1, 8, "DD", text()),
        4: (0, 0, 0, 0, 0, 3, "KI", text("user:" + "é" * 100_000 + "!", "assistant:")),
        5: (0, 0, 1, 0, 1, 10, "IKKDI", text("user:", "assistant:First.", "user:Same.", "assistant:")),
        None: (0, 0, 0, 0, 0, 3, "KI", text("user:Lost.", "assistant:")),
    }
    turns = [tuple(r) for r in repaired_turns(table).where("conv_id = 2 OR conv_id IS NULL").orderBy("conv_id", "place").collect()]
    assert turns == [
        (None, 0, "K", 7, "user", "Lost."), (None, 1, "I", None, "assistant", ""),
        (2, 0, "K", 0, "user", "Why?"), (2, 1, "K", 4, "assistant", "It is so"),
    ]
    assert not repair_reports(table.limit(0)).collect() and not repaired_turns(table.limit(0)).collect()
