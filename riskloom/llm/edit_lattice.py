"""Cheapest edits that turn a conversation into a well-formed one.

A node of the lattice is a number of rows read and what the kept part ends with; an edge is an edit.
Dijkstra's search runs from both ends at once. Where the two meet, every crossing of least cost is
finished, so that of all cheapest lists of edits the first in ASCII order can be told.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

#: What a row may begin its role with, and what may be wrong with it.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, CUT, UNFIT = range(3)
KEEP, REROLE, DELETE, INSERT, CUT_COST = 0, 1, 2, 5, 5

#: What the kept rows end with: nothing yet, the system's row, a user's or an assistant's.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)


def code(role: int, state: int) -> int:
    """One byte for a row."""
    return role + 4 * state


def _turn(end: int) -> int:
    """What follows when the next role in turn is added."""
    return _ASSISTANT if end == _USER else _USER


def _kept(end: int, role: int) -> int | None:
    if role == SYSTEM:
        return _SYSTEM if end == _NONE else None
    return _turn(end) if (role, _turn(end)) in ((USER, _USER), (ASSISTANT, _ASSISTANT)) else None


def _onward(rows: bytes, node: int) -> Iterator[tuple[str, int, int]]:
    """Edits possible at a node, in ASCII order, with their cost and the node they lead to."""
    i, end = divmod(node, 4)
    if i < len(rows):
        yield "D", DELETE, node + 4
    yield "I", INSERT, 4 * i + _turn(end)
    if i < len(rows) and rows[i] // 4 != UNFIT:
        more = CUT_COST if rows[i] // 4 == CUT else 0
        after = _kept(end, rows[i] % 4)
        if after is not None:
            yield "K", KEEP + more, 4 * (i + 1) + after
        yield "R", REROLE + more, 4 * (i + 1) + _turn(end)


def _back(rows: bytes, node: int) -> Iterator[tuple[int, int]]:
    """Nodes from which an edit leads to this one, with its cost."""
    i = node // 4
    for before in range(4 * max(0, i - 1), 4 * (i + 1)):
        for _, cost, to in _onward(rows, before):
            if to == node:
                yield cost, before


@lru_cache(maxsize=100_000)
def cheapest_edits(rows: bytes) -> tuple[int, str]:
    """Least cost, and its first list of edits: D(elete), I(nsert), K(eep), R(erole).

    ``rows`` has a ``code`` for each row. What remains is nothing, or users and assistants in turn, from a
    user to an assistant, after at most one row of the system.
    """
    last = 4 * len(rows)
    ahead, behind = {0: 0}, {last + _NONE: 0, last + _ASSISTANT: 0}
    heaps = [(0, 0)], [(0, last + _NONE), (0, last + _ASSISTANT)]
    done: tuple[dict[int, int], dict[int, int]] = {}, {}
    least = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = 0 if heaps[0][0] <= heaps[1][0] else 1
        cost, node = heapq.heappop(heaps[side])
        if node in done[side]:
            continue
        done[side][node] = cost
        own, other = (ahead, behind) if side == 0 else (behind, ahead)
        if node in other:
            least = min(least, cost + other[node])
        for step, to in ((c, t) for _, c, t in _onward(rows, node)) if side == 0 else _back(rows, node):
            if cost + step < own.get(to, float("inf")):
                own[to] = cost + step
                heapq.heappush(heaps[side], (cost + step, to))
                if to in other:
                    least = min(least, cost + step + other[to])

    # Every node of a cheapest path is done from one side at least. Mark those done from the start only.
    start, rest = done
    goals = (last + _NONE, last + _ASSISTANT)
    open_ends = {v for v in goals if start.get(v) == least}
    for v in sorted(start, key=lambda v: (v // 4, start[v]), reverse=True):
        if v not in rest and any(start[v] + c + rest[t] == least if t in rest else t in open_ends and start[v] + c == start[t] for _, c, t in _onward(rows, v)):
            open_ends.add(v)
    node, cost, edits = 0, 0, []
    while node not in goals or cost < least:
        for edit, c, to in _onward(rows, node):
            if cost + c + rest[to] == least if to in rest else to in open_ends and cost + c == start[to]:
                node, cost = to, cost + c
                edits.append(edit)
                break
        else:
            raise AssertionError("no cheapest path goes on here")
    return int(least), "".join(edits)
