"""Minimum-cost edits that make a sequence of turns well-formed, using iterative-deepening A* (Korf, 1985).

A well-formed conversation is empty, or has an optional system turn followed by user/assistant pairs. A finite-state
automaton validates it, with each turn as one step between states. The search only depends on steps and their
transitions, so `compose_steps` can collapse a sequence of steps into a single step of a coarser search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)
# Turns are encoded by role as s, u, a or OTHER, in upper case if truncated. CLOSING follows the last turn.
OTHER, UNUSABLE, CLOSING = "o", "x", "$"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATION_COST = 3

# Maps each state to the expected role and the resulting state.
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}


class Transition(NamedTuple):
    cost: int
    state: int
    edits: str = ""


# The outgoing transitions of each state, sorted by edit string in ASCII order.
Step = Sequence[Sequence[Transition]]


class PathSearch:
    """Finds paths through all `steps` that end in state `goal`. Bounds from failed branches are reused across searches."""

    def __init__(self, steps: Sequence[Step], goal: int) -> None:
        self._steps, self._goal = steps, goal
        min_costs = [
            min(transition.cost for transitions in step for transition in transitions)
            for step in steps
        ]
        self._estimates = list(accumulate(reversed(min_costs), initial=0))[::-1]
        # Transposition table: a lower bound on the remaining cost for each failed (position, state).
        self._failed: dict[tuple[int, int], float] = {}

    def path(self, entry: int) -> list[tuple[int, Transition]]:
        """Return the first minimum-cost path from `entry` as (index, transition) pairs. The goal must be reachable."""
        reversed_path: list[tuple[int, Transition]] = []
        bound = self._estimates[0]
        while (next_bound := self._descend(0, entry, bound, reversed_path)) > bound:
            bound = next_bound
        return reversed_path[::-1]

    def _descend(
        self,
        position: int,
        state: int,
        budget: float,
        reversed_path: list[tuple[int, Transition]],
    ) -> float:
        """Append the first path within `budget` to `reversed_path` and return its cost, or else return a larger bound."""
        if position == len(self._steps):
            return 0 if state == self._goal else math.inf
        if (
            lower_bound := self._failed.get(
                (position, state), self._estimates[position]
            )
        ) > budget:
            return lower_bound
        min_cost = math.inf
        for index, transition in enumerate(self._steps[position][state]):
            cost = transition.cost + self._descend(
                position + 1, transition.state, budget - transition.cost, reversed_path
            )
            if cost <= budget:
                reversed_path.append((index, transition))
                return cost
            min_cost = min(min_cost, cost)
        self._failed[position, state] = min_cost
        return min_cost


def compose_steps(steps: Sequence[Step]) -> Step:
    """Collapse `steps` into one step, with a transition for the best path from each state to each reachable state."""
    searches = [PathSearch(steps, goal) for goal in range(DONE + 1)]

    def get_transitions(entry: int) -> list[Transition]:
        reachable = {entry}
        for step in steps:
            reachable = {
                transition.state for state in reachable for transition in step[state]
            }
        paths = sorted(searches[goal].path(entry) for goal in reachable)
        return [
            Transition(
                sum(transition.cost for _, transition in path), path[-1][1].state
            )
            for path in paths
        ]

    return [get_transitions(entry) for entry in _EXPECTED_TRANSITIONS]


def build_steps(spelling: str) -> list[Step]:
    return [_build_step(letter) for letter in spelling]


def repair(
    spelling: str, entry: int = START, goal: int = DONE
) -> tuple[str, int, list[tuple[int | None, str | None]]]:
    """Return the edits, their cost, and each output turn's source index (None if inserted) and new role (None if kept)."""
    transitions = [
        transition
        for _, transition in PathSearch(build_steps(spelling), goal).path(entry)
    ]
    turns: list[tuple[int | None, str | None]] = []
    for index, (state, transition) in enumerate(
        zip([entry, *(t.state for t in transitions)], transitions, strict=False)
    ):
        for edit in transition.edits.removesuffix(DELETE):
            role, state = _EXPECTED_TRANSITIONS[state]
            turns.append(
                (None if edit == INSERT else index, None if edit == KEEP else role)
            )
    return (
        "".join(t.edits for t in transitions),
        sum(t.cost for t in transitions),
        turns,
    )


@cache
def _build_step(letter: str) -> Step:
    """Build one turn's step. Only the first minimum-cost transition between two states is kept, as no other is chosen."""

    def get_transitions(state: int) -> list[Transition]:
        best_by_state: dict[int, Transition] = {}
        for transition in sorted(
            _candidate_transitions(letter, state), key=lambda t: (t.cost, t.edits)
        ):
            best_by_state.setdefault(transition.state, transition)
        return sorted(best_by_state.values(), key=lambda t: t.edits)

    return [get_transitions(state) for state in _EXPECTED_TRANSITIONS]


def _candidate_transitions(letter: str, state: int) -> Iterator[Transition]:
    """Yield transitions of up to two insertions and one edit. A third insertion would reach the same state as the first."""
    for insertions in ("", INSERT, INSERT * 2):
        role, next_state = _EXPECTED_TRANSITIONS[state]
        state_by_edit = {DELETE: state}
        if letter == CLOSING:
            state_by_edit = {"": DONE} if state in (START, AFTER_ASSISTANT) else {}
        elif letter != UNUSABLE:
            state_by_edit[REROLE] = next_state
            if letter.lower() == role[0]:
                state_by_edit[KEEP] = next_state
            elif letter.lower() == "s" and state == START:
                state_by_edit[KEEP] = AFTER_SYSTEM
        for edit, target_state in state_by_edit.items():
            penalty = TRUNCATION_COST if letter.isupper() and edit != DELETE else 0
            yield Transition(
                sum(COSTS[op] for op in insertions + edit) + penalty,
                target_state,
                insertions + edit,
            )
        state = next_state
