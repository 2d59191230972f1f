"""State machine of valid role transitions, with a dynamic programming search for the minimum-cost repair.

A state is the role of the most recent message. Each turn is represented by a matrix of minimum transition costs, and a
sequence of turns by the min-plus product of their matrices. The same search therefore works on both turns and blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

START = "start"

# Map role aliases found in chat logs to their canonical names.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


class RepairStep(NamedTuple):
    """The repair applied to a single turn."""

    cost: float
    inserted: tuple[str, ...]
    """Roles of the empty messages inserted before the turn."""
    merged: bool
    """Whether the turn is merged into the previous message."""
    role: str
    relabelled: bool


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(lambda left, right: (left[:, :, None] + right).min(axis=1), matrices)


def min_cost_path(
    matrices: Sequence[np.ndarray], entry_state: int, exit_costs: np.ndarray
) -> list[int]:
    """Return the minimum-cost (Viterbi) path: the state before each matrix, followed by the final state.

    Ties are broken by the lowest state index, backtracking from the end.
    """
    costs = np.where(np.arange(len(exit_costs)) == entry_state, 0, np.inf)
    backpointers = []
    for matrix in matrices:
        candidate_costs = costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        costs = candidate_costs.min(axis=0)
    path = [int((costs + exit_costs).argmin())]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _default_transitions() -> dict[str, tuple[str, ...]]:
    return {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    }


@dataclass(frozen=True)
class Grammar:
    """Allowed role transitions and repair costs.

    The default is an optional system turn followed by alternating user and assistant turns.
    """

    follows: Mapping[str, Sequence[str]] = field(default_factory=_default_transitions)
    last_roles: Sequence[str] = ("user", "assistant")
    merge_cost: float = 1
    insert_cost: float = 2
    relabel_cost: float = 3
    label_cost: float = 1
    """Cost of assigning a role to a turn whose role is null or unknown."""

    @cached_property
    def states(self) -> list[str]:
        return [START, *(role for role in self.follows if role != START)]

    def known_role(self, role: str | None) -> str | None:
        """Return the canonical role for a name, ignoring case and surrounding whitespace, or None if it is unknown."""
        name = (role or "").strip().lower()
        return next(
            (
                candidate
                for candidate in (name, ROLE_ALIASES.get(name))
                if candidate in self.states[1:]
            ),
            None,
        )

    def _routes(self, state: str) -> dict[str, tuple[str, ...]]:
        """Return the shortest path from `state` to each reachable role, including the target role."""
        paths, queue = {}, [(state, ())]
        for current_state, path in queue:
            for role in self.follows[current_state]:
                if role not in paths:
                    paths[role] = (*path, role)
                    queue.append((role, paths[role]))
        return paths

    def _step(self, input_role: str | None, state: str, target_role: str) -> RepairStep:
        role_cost = (
            0
            if target_role == input_role
            else self.relabel_cost if input_role else self.label_cost
        )
        candidates = [(np.inf, (), False)]
        if path := self._routes(state).get(target_role):
            candidates.append(
                (role_cost + self.insert_cost * (len(path) - 1), path[:-1], False)
            )
        if target_role == state != START:
            candidates.append((role_cost + self.merge_cost, (), True))
        return RepairStep(*min(candidates), target_role, target_role != input_role)

    @cached_property
    def _steps(self) -> dict[str | None, list[list[RepairStep]]]:
        """The minimum-cost repair step for each input role and pair of states."""
        input_roles = [None, *self.states[1:]]
        return {
            role: [
                [self._step(role, src, dst) for dst in self.states]
                for src in self.states
            ]
            for role in input_roles
        }

    @cached_property
    def matrices(self) -> dict[str | None, np.ndarray]:
        return {
            role: np.array([[step.cost for step in row] for row in rows])
            for role, rows in self._steps.items()
        }

    @cached_property
    def closings(self) -> dict[str, tuple[str, ...]]:
        """The roles of the empty messages needed to end a conversation, for each state that can reach a final role."""
        closings = dict.fromkeys(self.last_roles, ())
        for state in self.states:
            if paths := [
                path
                for role, path in self._routes(state).items()
                if role in self.last_roles
            ]:
                closings.setdefault(state, min(paths, key=len))
        return closings

    def exit_costs(self, exit_state: int | None) -> np.ndarray:
        """Return each state's terminal cost for turns that must end in `exit_state`, or end the conversation if None."""
        if exit_state is not None:
            return np.where(np.arange(len(self.states)) == exit_state, 0, np.inf)
        closings = map(self.closings.get, self.states)
        return np.array(
            [
                np.inf if closing is None else self.insert_cost * len(closing)
                for closing in closings
            ]
        )

    def repair(
        self,
        roles: Sequence[str | None],
        entry_state: int = 0,
        exit_state: int | None = None,
    ) -> list[RepairStep]:
        """Return the minimum-cost repair steps for canonical `roles`, given the entry and exit state indices."""
        path = min_cost_path(
            [self.matrices[role] for role in roles],
            entry_state,
            self.exit_costs(exit_state),
        )
        return [
            self._steps[role][src][dst] for role, src, dst in zip(roles, path, path[1:])
        ]
