"""One deterministic automaton for many patterns, run over bytes in lanes.

Patterns are compiled together: a nondeterministic automaton, subset
construction, then minimisation, ending in one transition array.  A text is
read once whatever the number of patterns.  numpy steps thousands of lanes
(equal pieces of the text) at a time.  Each lane first assumes that it starts
afresh; where the lane before it ends in another state, its beginning is read
again from that state until both readings agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

LANES = 4096
_SETS = {"d": b"0123456789", "n": b"\n", "t": b"\t", "r": b"\r"}


class _Parser:
    """Patterns of literals, sets, groups, ``|``, ``?``, ``*``, ``+`` and ``{m}``, ``{m,}``, ``{m,n}``, on bytes."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def node(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, pattern: str) -> tuple[int, int]:
        """First and last node of the pattern."""
        self.text, self.at = pattern, 0
        tree = self._either()
        if self.at < len(pattern):
            raise ValueError(f"can't read {pattern!r} from {self.at}")
        start = self.node()
        return start, self._build(tree, start)

    def _peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _either(self):
        options = [self._row()]
        while self._peek() == "|":
            self.at += 1
            options.append(self._row())
        return "either", options

    def _row(self):
        items = []
        while self._peek() and self._peek() not in "|)":
            if self._peek() == "(":
                self.at += 1
                item = self._either()
                self.at += 1
            else:
                item = "set", self._set() if self._peek() == "[" else frozenset(self._one())
            items.append(self._repeated(item))
        return "row", items

    def _one(self) -> bytes:
        c = self._take()
        if c != "\\":
            return c.encode("latin-1")
        c = self._take()
        if c == "x":
            self.at += 2
            return bytes([int(self.text[self.at - 2 : self.at], 16)])
        return _SETS.get(c, c.encode("latin-1"))

    def _set(self) -> frozenset[int]:
        self.at += 1
        out: set[int] = set()
        while self._peek() != "]":
            low = self._one()
            if self._peek() == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                low = bytes(range(low[0], self._one()[0] + 1))
            out.update(low)
        self.at += 1
        return frozenset(out)

    def _repeated(self, item):
        mark = self._peek()
        if not mark or mark not in "?*+{":
            return item
        self.at += 1
        low, high = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, 0)}[mark]
        if mark == "{":
            end = self.text.index("}", self.at)
            first, comma, last = self.text[self.at : end].partition(",")
            self.at, low, high = end + 1, int(first), int(last) if last else None if comma else int(first)
        return "repeat", (item, low, high)

    def _build(self, tree, start: int) -> int:
        kind, parts = tree
        if kind == "set":
            self.edges[start].append((parts, end := self.node()))
        elif kind == "row":
            end = start
            for part in parts:
                end = self._build(part, end)
        elif kind == "either":
            end = self.node()
            for part in parts:
                self.free[start].append(first := self.node())
                self.free[self._build(part, first)].append(end)
        else:
            part, low, high = parts
            for _ in range(low):
                start = self._build(part, start)
            end = self.node()
            self.free[start].append(end)
            if high is None:
                self.free[start].append(again := self.node())
                self.free[self._build(part, again)].extend([again, end])
            for _ in range((high or low) - low):
                self.free[start := self._build(part, start)].append(end)
        return end


class Automaton:
    """Finds, in one pass, where each pattern's matches end (their first possible ends included)."""

    def __init__(self, patterns: Sequence[str]) -> None:
        parser = _Parser()
        spans = [parser.add(p) for p in patterns]

        def closed(nodes) -> frozenset[int]:
            out, waiting = set(nodes), list(nodes)
            while waiting:
                for n in parser.free[waiting.pop()]:
                    if n not in out:
                        out.add(n)
                        waiting.append(n)
            return frozenset(n for n in out if parser.edges[n] or n in ends)

        ends = {end: k for k, (_, end) in enumerate(spans)}
        # Bytes that no pattern tells apart share a class; the last class stands between texts.
        sets = sorted({s for edges in parser.edges for s, _ in edges}, key=sorted)
        told = [tuple(b in s for s in sets) for b in range(256)]
        kinds = {t: k for k, t in enumerate(dict.fromkeys(told))}
        self.classes = np.array([kinds[t] for t in told], np.int32)
        self.reset = len(kinds)
        sample = [told.index(t) for t in kinds]

        start = closed([s for s, _ in spans])
        steps = {(n, k): closed([to for s, to in parser.edges[n] if b in s]) for n in range(len(parser.edges)) for k, b in enumerate(sample)}
        states, rows, at = {start: 0}, [], 0
        order = [start]
        while at < len(order):
            row = []
            for k in range(len(sample)):
                to = start.union(*(steps[n, k] for n in order[at]))
                if to not in states:
                    states[to] = len(order)
                    order.append(to)
                row.append(states[to])
            rows.append([*row, 0])
            at += 1
        table = np.array(rows, np.int32)
        found = np.array([sum({1 << ends[n] for n in s if n in ends}) for s in order], np.int64)
        self.table, self.found = self._minimal(table, found)

    def _minimal(self, table: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge states that no text tells apart; states with matches come last."""
        group = np.unique(found, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == group.max():
                break
            group = finer
        members = np.unique(group, return_index=True)[1]
        order = np.argsort(found[members] > 0, kind="stable")
        new = np.empty(len(order), np.int32)
        new[order] = np.arange(len(order))
        self.start = int(new[group[0]])
        return new[group[table[members[order]]]].astype(np.int32), found[members[order]]

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the texts that ``offsets`` bound in ``data``: text number and pattern bits of each end of a match."""
        width = self.table.shape[1]
        n = len(data) + len(offsets) - 1
        lanes = max(1, min(LANES, n // 64))
        length = -(-n // lanes)
        kinds = np.full(lanes * length, self.reset, np.int32)
        heads = offsets[:-1] + np.arange(len(offsets) - 1)
        body = np.ones(n, bool)
        body[heads] = False
        kinds[:n][body] = self.classes[data]
        kinds = np.ascontiguousarray(kinds.reshape(lanes, length).T)
        flat = (self.table * width).ravel()
        first = int(np.searchsorted(self.found > 0, True)) * width
        at, states = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

        def note(step: int, which: np.ndarray, state: np.ndarray) -> None:
            if state.size and state.max() >= first:
                hit = np.flatnonzero(state >= first)
                at.append(which[hit] * length + step)
                states.append(state[hit] // width)

        every = np.arange(lanes)
        afresh = self.start * width
        state = np.full(lanes, afresh, np.int32)
        for step in range(length):
            state = flat.take(state + kinds[step])
            note(step, every, state)
        final, begun = state, np.full(lanes, afresh, np.int32)
        while True:
            given = np.concatenate([[afresh], final[:-1]]).astype(np.int32)
            todo = np.flatnonzero(given != begun)
            if not len(todo):
                break
            old, new = begun[todo], given[todo]
            begun[todo] = new
            for step in range(length):
                old, new = flat.take(old + kinds[step, todo]), flat.take(new + kinds[step, todo])
                note(step, todo, new)
                apart = old != new
                todo, old, new = todo[apart], old[apart], new[apart]
                if not len(todo):
                    break
            final[todo] = new
        at, states = np.concatenate(at), np.concatenate(states)
        return np.searchsorted(heads, at, side="right") - 1, self.found[states]
