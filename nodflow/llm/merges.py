"""Pair merges over many short symbol sequences at once.

Byte-pair and piece vocabularies join adjacent symbols, the best-ranked pair
first and of equals the leftmost.  Each sequence keeps an agenda of its
pairs.  The agendas of short sequences are rows of a matrix, which all take
one step at a time; a long sequence has a heap of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np

#: Symbols are below 2**SYMBOL_BITS.
SYMBOL_BITS = 21
#: Longest sequence that is merged as a matrix row.
ROW_SYMBOLS = 64
#: Cells of the matrices that are worked on together.
CELLS = 1 << 20

_NONE = np.iinfo(np.int32).max
_BLANK = (1 << SYMBOL_BITS) - 1


class MergeTable:
    """What each pair of symbols becomes, and its rank (lowest first), in a hash table with open addressing."""

    def __init__(self, pairs: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        """``pairs``: (left, right) to (rank, joined symbol)."""
        bits = max(8, (8 * len(pairs)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.full((1 << bits) + len(pairs) + 1, -1, np.int64)  # spare slots, so that none wraps round
        self.ranks, self.joined = np.full(len(self.keys), _NONE, np.int32), np.zeros(len(self.keys), np.int32)
        wanted = np.array([(a << SYMBOL_BITS) | b for a, b in pairs], np.int64)
        for key, slot, (rank, joined) in zip(wanted.tolist(), self._slots(wanted).tolist(), pairs.values()):
            while self.keys[slot] >= 0:
                slot += 1
            self.keys[slot], self.ranks[slot], self.joined[slot] = key, rank, joined

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined symbol of each pair; the rank is _NONE where a pair can't be joined."""
        wanted = (left.astype(np.int64) << SYMBOL_BITS) | right
        slots = self._slots(wanted)
        while True:
            held = self.keys[slots]
            taken = (held != wanted) & (held >= 0)
            if not taken.any():
                return self.ranks[slots], self.joined[slots]
            slots += taken

    @cached_property
    def by_pair(self) -> dict[int, tuple[int, int]]:
        used = self.keys >= 0
        return dict(zip(self.keys[used].tolist(), zip(self.ranks[used].tolist(), self.joined[used].tolist())))


def _merge_rows(symbols: np.ndarray, table: MergeTable) -> np.ndarray:
    """Merge each row of a matrix whose last column and unused cells are blank; joined cells become blank."""
    count, width = symbols.shape
    ranks, joined = np.full((count, width), _NONE, np.int32), np.zeros((count, width), np.int32)
    ranks[:, :-1], joined[:, :-1] = table.find(symbols[:, :-1], symbols[:, 1:])
    after = np.tile(np.minimum(np.arange(1, width + 1, dtype=np.int32), width - 1), (count, 1))
    before = np.tile(np.arange(-1, width - 1, dtype=np.int32), (count, 1))  # -1: the last column, always blank
    row = np.arange(count)
    while True:
        at = ranks[row].argmin(axis=1)
        open_ = ranks[row, at] < _NONE
        row, at = row[open_], at[open_]
        if not len(row):
            return symbols
        taken = after[row, at]
        following, previous = after[row, taken], before[row, at]
        symbols[row, at] = joined[row, at]
        symbols[row, taken], ranks[row, taken] = _BLANK, _NONE
        after[row, at], before[row, following] = following, at
        ranks[row, at], joined[row, at] = table.find(symbols[row, at], symbols[row, following])
        ranks[row, previous], joined[row, previous] = table.find(symbols[row, previous], symbols[row, at])


def _merge_long(symbols: list[int], table: MergeTable) -> list[int]:
    pairs = table.by_pair
    after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
    agenda: list[tuple[int, int, int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] >= 0:
            a, b = symbols[i], symbols[after[i]]
            if found := pairs.get((a << SYMBOL_BITS) | b):
                heapq.heappush(agenda, (found[0], i, a, b, found[1]))

    for i in range(len(symbols)):
        offer(i)
    while agenda:
        _, i, a, b, joined = heapq.heappop(agenda)
        j = after[i]
        if symbols[i] != a or j < 0 or symbols[j] != b:
            continue
        symbols[i], symbols[j] = joined, -1
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        offer(before[i])
        offer(i)
    return [s for s in symbols if s >= 0]


def merge(symbols: np.ndarray, sizes: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge sequences that lie one after the other in ``symbols``; returns the same form."""
    starts, out_sizes = np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.int64)
    parts: list[tuple[np.ndarray, np.ndarray]] = []  # sequence numbers and their symbols
    shorter = 0
    for width in (4, 8, 16, 32, ROW_SYMBOLS):
        chosen = np.flatnonzero((sizes > shorter) & (sizes <= width))
        shorter = width
        for some in np.array_split(chosen, -(-len(chosen) * width // CELLS) or 1):
            cells = np.arange(width + 1)
            used = cells < sizes[some, None]
            rows = np.where(used, symbols[np.minimum(starts[some, None] + cells, max(len(symbols) - 1, 0))], _BLANK) if len(some) else used
            if len(some):
                rows = _merge_rows(rows.astype(np.int32), table)
                left = rows != _BLANK
                out_sizes[some] = left.sum(axis=1)
                parts.append((some, rows[left]))
    for i in np.flatnonzero(sizes > ROW_SYMBOLS):
        merged = np.array(_merge_long(symbols[starts[i] : starts[i] + sizes[i]].tolist(), table), np.int32)
        out_sizes[i] = len(merged)
        parts.append((np.array([i]), merged))
    out, firsts = np.zeros(int(out_sizes.sum()), np.int32), np.cumsum(out_sizes) - out_sizes
    for some, merged in parts:
        out[spans(firsts[some], out_sizes[some])] = merged
    return out, out_sizes


def spans(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions first, first + 1, ... of each span, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(firsts - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)
