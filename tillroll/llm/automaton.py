"""Many search patterns as one deterministic automaton over bytes.

Patterns become one nondeterministic automaton, subset construction makes it
deterministic, and merging states that behave alike keeps its table small.
Patterns and text are both read backwards, so that a match is known by the place
where it begins.  The scan walks thousands of stretches of text side by side, one array step per
byte, and repairs stretches that a pattern enters from the one before.
"""

from __future__ import annotations

import re
from re import _constants as ops
from re import _parser

import numpy as np

# A byte that no UTF-8 text contains; it parts texts and resets the automaton.
SEPARATOR = 0xFF

STRETCH = 1024


def _bytes(op, argument, fold: bool) -> frozenset[int]:
    if op is ops.LITERAL:
        found = {argument}
    elif op is ops.IN:
        found = set()
        for kind, value in argument:
            if kind is ops.LITERAL:
                found.add(value)
            elif kind is ops.RANGE:
                found.update(range(value[0], value[1] + 1))
            else:
                raise ValueError(f"a scan pattern cannot contain {kind}")
    else:
        raise ValueError(f"a scan pattern cannot contain {op}")
    if fold:
        found |= {ord(chr(b).swapcase()) for b in found if chr(b).isascii() and chr(b).isalpha()}
    return frozenset(found)


def _backwards(parsed) -> list:
    """A parsed pattern for the same text read from its end."""
    found = []
    for op, argument in reversed(list(parsed)):
        if op is ops.SUBPATTERN:
            argument = (*argument[:3], _backwards(argument[3]))
        elif op is ops.BRANCH:
            argument = (argument[0], [_backwards(branch) for branch in argument[1]])
        elif op is ops.MAX_REPEAT:
            argument = (*argument[:2], _backwards(argument[2]))
        found.append((op, argument))
    return found


class _Graph:
    """States with byte steps and free steps."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, parsed, start: int, fold: bool = False) -> int:
        """Add a parsed pattern after ``start``; returns the state it ends in."""
        for op, argument in parsed:
            if op is ops.SUBPATTERN:
                start = self.add(argument[3], start, fold or bool(argument[1] & re.I))
            elif op is ops.BRANCH:
                end = self.state()
                for branch in argument[1]:
                    self.free[self.add(branch, start, fold)].append(end)
                start = end
            elif op is ops.MAX_REPEAT:
                least, most, body = argument
                for _ in range(least):
                    start = self.add(body, start, fold)
                if most is ops.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(body, loop, fold)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    self.free[start].append(end)
                    for _ in range(most - least):
                        start = self.add(body, start, fold)
                        self.free[start].append(end)
                    start = end
            else:
                end = self.state()
                self.steps[start].append((_bytes(op, argument, fold), end))
                start = end
        return start

    def closure(self, states: set[int]) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            for state in self.free[open_.pop()]:
                if state not in found:
                    found.add(state)
                    open_.append(state)
        return frozenset(found)


class Automaton:
    """Finds which of ``patterns`` begin where, anywhere in a text.

    Patterns are regular expressions of ASCII literals, classes, groups,
    alternatives and repeats.  ``step[state * classes + class]`` is the next
    state; states from ``accepting`` on complete a pattern, and ``rules`` tells
    which, one bit each.
    """

    def __init__(self, patterns: list[str]) -> None:
        graph = _Graph()
        root = graph.state()
        ends = {graph.add(_backwards(_parser.parse(p)), root): i for i, p in enumerate(patterns)}
        sets = {bytes_ for steps in graph.steps for bytes_, _ in steps}
        likes = {b: tuple(b in s for s in sets) for b in range(256)}
        numbers = {like: i for i, like in enumerate(dict.fromkeys(likes.values()))}
        of_byte = np.array([numbers[likes[b]] for b in range(256)])
        examples = [next(b for b in range(256) if of_byte[b] == c) for c in range(len(numbers))]

        first = graph.closure({root})
        states, table, todo = {first: 0}, [], [first]
        for current in todo:  # grows meanwhile
            row = []
            for byte in examples:
                after = graph.closure({root} | {to for s in current for bytes_, to in graph.steps[s] if byte in bytes_})
                if after not in states:
                    states[after] = len(states)
                    todo.append(after)
                row.append(states[after])
            table.append(row)
        step = np.array(table)
        rules = np.array([sum(1 << ends[s] for s in state if s in ends) for state in states])

        # States are alike if they complete the same patterns and step to alike states.
        _, group = np.unique(rules, return_inverse=True)
        while True:
            _, finer = np.unique(np.column_stack([group, group[step]]), axis=0, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == group.max():
                break
            group = finer
        _, example = np.unique(group, return_index=True)
        order = np.argsort(rules[example] > 0, kind="stable")
        place = np.argsort(order)
        self.start = int(place[group[0]])
        self.step = place[group[step[example[order]]]].astype(np.int32).ravel() * len(examples)
        self.rules = rules[example[order]]
        self.accepting = int((self.rules == 0).sum())
        self.classes = len(examples)
        self.of_byte = of_byte.astype(np.int32)

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions where patterns begin, ascending, and the bits of those patterns."""
        lanes = -(-len(data) // STRETCH)
        padded = np.full(lanes * STRETCH, SEPARATOR, np.uint8)
        padded[: len(data)] = data[::-1]
        columns = np.ascontiguousarray(self.of_byte[padded].reshape(lanes, STRETCH).T)
        start = self.start * self.classes
        begins, ends = np.full(lanes, start, np.int32), np.full(lanes, -1, np.int32)
        open_ = np.arange(lanes)
        hits_at, hits_state, hits_round = [], [], []
        latest = np.zeros(lanes, np.int64)
        count = 0
        while len(open_):
            count += 1
            latest[open_] = count
            state = begins[open_]
            part = columns if len(open_) == lanes else np.ascontiguousarray(columns[:, open_])
            for k in range(STRETCH):
                state = self.step[state + part[k]]
                if state.max() >= self.accepting * self.classes:
                    hit = np.flatnonzero(state >= self.accepting * self.classes)
                    hits_at.append(open_[hit] * STRETCH + k)
                    hits_state.append(state[hit] // self.classes)
                    hits_round.append(np.full(len(hit), count))
            ends[open_] = state
            # A stretch must begin in the state that the one before it ended in.
            wrong = np.flatnonzero(begins[1:] != ends[:-1]) + 1
            begins[wrong] = ends[wrong - 1]
            open_ = wrong
        if not hits_at:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, states, rounds = map(np.concatenate, (hits_at, hits_state, hits_round))
        valid = rounds == latest[at // STRETCH]
        begins, found = len(data) - 1 - at[valid], self.rules[states[valid]]
        order = np.argsort(begins)
        return begins[order], found[order]
