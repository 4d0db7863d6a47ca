"""Repair of conversations against trying every edit."""

from __future__ import annotations

import hashlib
import random
import re

from tillroll.llm.conversations import BLANK, DUPLICATE, FINE, TRUNCATED, cheapest_edits, digest_repairs, repair_conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def every_repair(initials, faults):
    """The cheapest of all edits with up to three insertions, by trying them all."""
    found = []

    def go(row, roles, cost, audit, added):
        if row == len(initials) and LEGAL.fullmatch(roles):
            found.append((cost, audit))
        if added < 3:
            for role in "ua":
                go(row, roles + role, cost + 3, audit + "I", added + 1)
        if row < len(initials):
            go(row + 1, roles, cost + 4, audit + "D", added)
            if faults[row] in (FINE, TRUNCATED):
                more = 3 * (faults[row] == TRUNCATED)
                go(row + 1, roles + initials[row], cost + more, audit + "K", added)
                for role in "ua":
                    go(row + 1, roles + role, cost + 3 + more, audit + "R", added)

    go(0, "", 0, "", 0)
    return min(found)


def test_edits_are_the_cheapest_of_all():
    draw = random.Random(4)
    for _ in range(120):
        size = draw.randrange(5)
        initials = "".join(draw.choice("suuaa x") for _ in range(size))
        faults = bytes(draw.choice([FINE, FINE, TRUNCATED, DUPLICATE, BLANK]) for _ in range(size))
        assert cheapest_edits(initials, faults) == every_repair(initials, faults)


def test_long_conversations_take_steps_in_proportion():
    assert cheapest_edits("sua" * 20_000, bytes(60_000)) == (4 * 19_999, "KKK" + "DKK" * 19_999)


def test_reports_and_repaired_turns(spark):
    # Made-up chat turns; other columns clash with the report's names.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 3, "user", "And"), (1, 3, "user", "And"), (1, 5, "assistant", " \n"),
        (2, None, None, None), (3, 1, "assistant", "x."), (3, 0, "system", "s."), (None, 7, "user", "Why? "),
    ]
    turns = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, cost int").repartition(3)
    repaired = repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in digest_repairs(repaired).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 1, 1, 1, 1, 12, "KKDDD", sha("user:Hi.\nassistant:Hello!")),
        2: (0, 1, 0, 0, 0, 4, "D", sha("")),
        3: (0, 0, 0, 0, 1, 3, "KIK", sha("system:s.\nuser:\nassistant:x.")),
        None: (0, 0, 0, 0, 0, 3, "KI", sha("user:Why? \nassistant:")),
    }
    assert {r.text for r in repaired.where("conv_id = 3 and edit = 'K'").collect()} == {"s.", "x."}
    assert digest_repairs(repair_conversations(turns.limit(0))).count() == 0
