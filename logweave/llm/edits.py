"""Cheapest edits that give a conversation its proper order, in memory that grows only with its length.

A proper conversation is empty, or user and assistant take turns, the user first and the assistant last,
after at most one system turn.  So only four states matter: nothing yet, after the system turn, after a
user turn, after an assistant turn.  The cheapest edits up to the middle, by the state they reach, and the
cheapest ones after it, by the state they start from, meet in one crossing state; both halves are then
solved alike.  Of equally cheap edits those count whose letters come first in ASCII order.

The same holds for runs of turns: a run is summed up by its costs from state to state, and runs are
joined as single turns are.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

STATES = range(4)
NOTHING, SYSTEM, USER, ASSISTANT = STATES

#: The state after an inserted or renamed turn; which role that turn has follows from it.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}

RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
NEVER = 1 << 40

#: A turn as a number: its role's place in ROLES, plus these.
ROLES = "sua"
FAULTY, TRUNCATED = 4, 8

#: Stands for the end of the conversation.
END = 16


class Costs(NamedTuple):
    """From each state to each: the least cost, and the letters' place among those from the same state."""

    cost: tuple[tuple[int, ...], ...]
    place: tuple[tuple[int, ...], ...]


def keeps(role: int, state: int) -> int | None:
    """The state after a turn whose role stays, if it may stand there."""
    if role < 3 and (role == 0 and state == NOTHING or role == 1 and state != USER or role == 2 and state == USER):
        return role + 1
    return None


def options(turn: int, state: int) -> list[tuple[int, int, str]]:
    """State after the turn, cost and letters of every sensible edit; inserted turns come before it."""
    found, now = [], state
    if turn != END:
        found.append((state, DELETE, "D"))
    for inserted in range(3):
        cost, letters = INSERT * inserted, "I" * inserted
        if turn == END:
            if now in (NOTHING, ASSISTANT):
                found.append((ASSISTANT, cost, letters))
        elif not turn & FAULTY:
            cost += CUT_OFF * bool(turn & TRUNCATED)
            kept = keeps(turn & 3, now)
            if kept is not None:
                found.append((kept, cost, letters + "K"))
            found.append((NEXT[now], cost + RENAME, letters + "R"))
        now = NEXT[now]
    return found


BEST = [[{to: min((c, letters) for t, c, letters in options(turn, state) if t == to)
          for to in {t for t, _, _ in options(turn, state)}} for state in STATES] for turn in range(END + 1)]


def _places(letters: dict[int, str]) -> tuple[int, ...]:
    order = sorted(letters, key=letters.__getitem__)
    return tuple(order.index(to) if to in letters else 0 for to in STATES)


TURNS = [Costs(tuple(tuple(best[to][0] if to in best else NEVER for to in STATES) for best in row),
               tuple(_places({to: letters for to, (_, letters) in best.items()}) for best in row)) for row in BEST]


def forward(items: list[Costs], start: int) -> tuple[list[int], list[int]]:
    """Least cost from a state to each state, and the order of the letters that lead there."""
    costs, places = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for item in items:
        best = [min((costs[f] + item.cost[f][to], places[f], item.place[f][to]) for f in STATES) for to in STATES]
        costs = [min(b[0], NEVER) for b in best]
        order = sorted(b[1:] for b in best)
        places = [order.index(b[1:]) for b in best]
    return costs, places


def backward(items: list[Costs], end: int) -> list[int]:
    """Least cost from each state to a state."""
    costs = [NEVER] * 4
    costs[end] = 0
    for item in reversed(items):
        costs = [min(item.cost[f][to] + costs[to] for to in STATES) for f in STATES]
    return costs


def crossings(items: list[Costs], start: int, end: int) -> list[int]:
    """The states between neighbouring items on the best way."""
    if len(items) < 2:
        return []
    half = len(items) // 2
    (before, places), after = forward(items[:half], start), backward(items[half:], end)
    middle = min(STATES, key=lambda s: (before[s] + after[s], places[s]))
    return crossings(items[:half], start, middle) + [middle] + crossings(items[half:], middle, end)


@lru_cache(maxsize=1 << 14)
def run_costs(turns: bytes) -> Costs:
    """Sum up a run of turns."""
    costs, places = zip(*(forward([TURNS[t] for t in turns], start) for start in STATES), strict=True)
    return Costs(tuple(map(tuple, costs)), tuple(map(tuple, places)))


@lru_cache(maxsize=1 << 14)
def run_edits(turns: bytes, start: int, end: int) -> tuple[tuple[int, str], ...]:
    """For every turn of a run, the state before it and the letters of its edits."""
    states = [start, *crossings([TURNS[t] for t in turns], start, end), end]
    return tuple((f, BEST[turn][f][to][1]) for turn, f, to in zip(turns, states, states[1:], strict=False))


def apply(state: int, letters: str, role: str, text: str) -> list[tuple[str, str]]:
    """The turns that stand in place of one turn."""
    found = []
    for letter in letters:
        state = NEXT[state]
        if letter == "I":
            found.append((NAMES[state], ""))
        elif letter == "R":
            found.append((NAMES[state], text))
        elif letter == "K":
            found.append((role, text))
    return found
