"""Repair of conversations whose turns were lost, repeated, emptied or given to the wrong speaker.

A model can be trained on a conversation if, after an optional system turn,
user and assistant take turns and the assistant has the last word.  The
cheapest edits that lead there are found by depth-first branch-and-bound.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}

# What an unfinished sentence costs if its turn stays.
TRUNCATED_COST = 3

FINE, TRUNCATED, DUPLICATE, BLANK = range(4)

BLANKS = " \t\n\x0b\f\r"

# What came last: nothing yet, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The turn that may be added, or a turn be made into, after each of them.
NEXT = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}


def _steps(initial: str, fault: int, last: int) -> Iterator[tuple[str, int, int]]:
    """(edit, its cost, what comes last then) for a turn, in the order of the edits' letters."""
    yield DELETE, COSTS[DELETE], last
    if fault in (FINE, TRUNCATED):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        kept = AFTER_KEPT.get(initial, {}).get(last)
        if kept is not None:
            yield KEEP, COSTS[KEEP] + more, kept
        yield REROLE, COSTS[REROLE] + more, NEXT[last]


def _bounds(initials: str, faults: bytes) -> array:
    """The least that the rest can cost, for each turn and what came last before it.

    It leaves aside the order of equally cheap edits.
    """
    n = len(initials)
    least = array("q", bytes(32 * (n + 1)))
    for row in range(n, -1, -1):
        if row == n:
            rest = [0, 2 * COSTS[INSERT], COSTS[INSERT], 0]
        else:
            after = least[4 * row + 4 : 4 * row + 8]
            rest = [min(cost + after[then] for _, cost, then in _steps(initials[row], faults[row], last)) for last in range(4)]
        for _ in range(2):  # two insertions lead back to the same place
            rest = [min(rest[last], COSTS[INSERT] + rest[NEXT[last]]) for last in range(4)]
        least[4 * row : 4 * row + 4] = array("q", rest)
    return least


def cheapest_edits(initials: str, faults: bytes) -> tuple[int, str]:
    """The least cost of a repair, and its edits' letters; of equally cheap repairs, the first in ASCII order.

    ``initials`` has the first letter of each turn's role, ``faults`` its
    fault.  Edits are tried in ASCII order from an explicit stack.  A branch
    ends where its cost and the bound of the rest reach the best repair so far,
    or where a branch before it came to the same place as cheaply.
    """
    n, least = len(initials), _bounds(initials, faults)
    best, edits = least[START] + 1, None
    seen = array("q", [best]) * (4 * n + 4)
    stack = [(0, START, 0, None)]
    while stack:
        row, last, cost, path = stack.pop()
        place = 4 * row + last
        if cost + least[place] >= best or cost >= seen[place]:
            continue
        seen[place] = cost
        if row == n and last in (START, ASSISTANT):
            best, edits = cost, path
            continue
        steps = [(INSERT, cost + COSTS[INSERT], row, NEXT[last])]
        if row < n:
            steps += [(edit, cost + more, row + 1, then) for edit, more, then in _steps(initials[row], faults[row], last)]
        for edit, total, then_row, then in sorted(steps, reverse=True):  # the first letter is popped first
            stack.append((then_row, then, total, (edit, path)))
    letters = []
    while edits is not None:
        letters.append(edits[0])
        edits = edits[1]
    return best, "".join(reversed(letters))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Two rows for each turn, those with its faults before those with its text, all in the order of the conversation.

    A conversation's rows lie in one partition.  Its faults are known before
    its first text comes, so texts can be repaired as they are read.
    """
    in_order = [F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("text")]
    said = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    fault = (
        F.when(said == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
        .when(F.substring(said, -1, 1).isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    )
    return (
        turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
        .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*in_order)))
        .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")))
        .withColumn("fault", fault.cast("byte"))
        .withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("text", F.when(F.col("with_text"), F.coalesce("text", F.lit(""))))
        .select("conv_id", "with_text", "place", "turn", F.coalesce("role", F.lit("")).alias("role"), "text", "fault")
        .sortWithinPartitions("conv_id", "with_text", "place")
    )


REPAIRED = (
    "conv_id long, edit string, role string, text string, "
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def _report(conv_id: int | None, rows: Iterator[tuple]) -> dict:
    """The counts of a conversation's faults, and its cheapest repair."""
    initials, faults, turns, least, last = [], bytearray(), 0, None, None
    for _, _, _, turn, role, _, fault in rows:
        initials.append(role[:1] or " ")
        faults.append(fault)
        if turn is not None and turn != last:
            turns, last = turns + 1, turn
            least = turn if least is None else least
    roles = "".join(initials)
    cost, audit = cheapest_edits(roles, bytes(faults))
    return {
        "conv_id": conv_id,
        "gaps": last - least + 1 - turns if turns else 0,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "cost": cost,
        "audit": audit,
    }


def _repaired(conv_id: int | None, audit: str, rows: Iterator[tuple]) -> Iterator[dict]:
    """The turns that are left, in order, with those that were added."""
    last = START
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)[4:6]
        if edit == DELETE:
            continue
        if edit == KEEP:
            last = AFTER_KEPT[role[:1]][last]
        else:
            last = NEXT[last]
            role = ROLES[last]
        yield {"conv_id": conv_id, "edit": edit, "role": role, "text": text}


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``size`` characters."""
    held, room = [], size
    for row in rows:
        held.append(row)
        room -= 200 + len(row.get("text") or "") + len(row.get("audit") or "")
        if room < 0:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, room = [], size
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 500).columns))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation's report, followed by its repaired turns in order, in one partition.

    The report (null ``edit``) counts missing turn numbers, blank, duplicate
    and truncated turns and illegal changes of speaker, and has the repair's
    cost and its edits (``audit``): K keep, R other role, D delete, I insert an
    empty turn.  Each turn counts for its first fault; blank and repeated turns
    are always deleted.  Turns are taken by number, null first, then by role
    and text.  A null role or text counts as empty; a null ``conv_id`` is a
    conversation of its own.  Other columns are ignored.

    A conversation's turns pass through one task, since their order matters.
    Texts are passed on as they are read; about 200 bytes a turn are held.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), *((name, pa.string()) for name in ("edit", "role", "text"))]
        + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        + [("audit", pa.string())]
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            audit = ""
            for (conv_id, with_text), part in groupby(_read(batches), key=lambda row: row[:2]):
                if with_text:
                    yield from _repaired(conv_id, audit, part)
                else:
                    report = _report(conv_id, part)
                    audit = report["audit"]
                    yield report

        return _batches(rows(), schema)

    return ordered_turns(turns).mapInArrow(repair, REPAIRED)


def digest_repairs(repaired: DataFrame) -> DataFrame:
    """The reports of ``repair_conversations``, each with ``repaired_sha256``, the digest of the repaired turns.

    These are written as ``role:text`` and joined by line feeds.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    schema = pa.schema([*((name, pa.int64()) for name in names[:-1]), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            report, turns = None, hashlib.sha256()
            for conv_id, edit, role, text, *counts in _read(batches):
                if edit is None:
                    if report is not None:
                        yield report | {"repaired_sha256": turns.hexdigest()}
                    report, turns, mark = dict(zip(names, [conv_id, *counts])), hashlib.sha256(), ""
                else:
                    turns.update(f"{mark}{role}:{text}".encode())
                    mark = "\n"
            if report is not None:
                yield report | {"repaired_sha256": turns.hexdigest()}

        return _batches(rows(), schema)

    return repaired.mapInArrow(
        digest, ", ".join(f"{name} long" for name in names[:-1]) + ", audit string, repaired_sha256 string"
    )
