"""State machine of valid chat turns, used to find the minimum-cost repair of a conversation.

A state is the role of the latest turn. Each message is a matrix of transition costs between states.
These matrices multiply in the (min, +) semiring, so a sequence of messages reduces to a single
matrix and a conversation can be solved in chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np

START_STATE = 0

_DEFAULT_TRANSITIONS = {
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}


@dataclass(frozen=True)
class TurnRules:
    """Allowed first roles, transitions and final roles, plus role aliases and repair costs."""

    openers: tuple[str, ...] = ("system", "user")
    followers: Mapping[str, tuple[str, ...]] = field(
        default_factory=_DEFAULT_TRANSITIONS.copy
    )
    closers: tuple[str, ...] = ("assistant",)
    aliases: Mapping[str, str] = field(
        default_factory=lambda: {
            "human": "user",
            "bot": "assistant",
            "model": "assistant",
        }
    )
    merge_cost: int = 1
    insert_cost: int = 2
    relabel_cost: int = 4
    # Cost of assigning a role to a message whose role is null or unknown.
    label_cost: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.merge_cost, self.insert_cost, self.relabel_cost, self.label_cost)
            <= 0
        ):
            raise ValueError("repair costs must be positive")

    @cached_property
    def states(self) -> list[str | None]:
        """The start state (None), followed by every role."""
        return [None, *self.followers]

    def state_of(self, role: str | None) -> int | None:
        """Return the state index for a raw role name, or None if the role is unknown."""
        name = (role or "").strip().lower()
        name = self.aliases.get(name, name)
        return self.states.index(name) if name in self.followers else None

    @cached_property
    def bridges(self) -> dict[tuple[int, int], tuple[int, ...]]:
        """The shortest sequence of empty turns to insert for each reachable (source, target)."""
        transitions = [self.openers, *self.followers.values()]
        shortest_paths: dict[tuple[int, int], tuple[int, ...]] = {}
        for source in range(len(self.states)):
            queue = [(source,)]
            for path in queue:
                for target in map(self.states.index, transitions[path[-1]]):
                    if (source, target) not in shortest_paths:
                        shortest_paths[source, target] = path[1:]
                        queue.append((*path, target))
        return shortest_paths

    def merges(self, source: int, target: int) -> bool:
        """Return whether this transition should merge the message into the latest turn."""
        bridge = self.bridges.get((source, target))
        is_cheaper = bridge is None or self.merge_cost <= len(bridge) * self.insert_cost
        return source == target != START_STATE and is_cheaper

    def ending(self, state: int) -> tuple[int, ...] | None:
        """Return the fewest empty turns from `state` to a final state, or None if unreachable."""
        final_states = [self.states.index(role) for role in self.closers]
        paths = [
            (*self.bridges[state, end], end)
            for end in final_states
            if (state, end) in self.bridges
        ]
        return () if state in final_states else min(paths, key=len, default=None)

    @cached_property
    def ending_costs(self) -> np.ndarray:
        """The cost of ending a conversation from each state."""
        endings = map(self.ending, range(len(self.states)))
        return np.array(
            [np.inf if e is None else len(e) * self.insert_cost for e in endings]
        )

    @cached_property
    def message_costs(self) -> dict[int | None, np.ndarray]:
        """The transition cost matrix of a message, keyed by its role's state (None if unknown)."""
        size = len(self.states)
        costs = np.full((size, size), np.inf)
        for transition in np.ndindex(size, size):
            if self.merges(*transition):
                costs[transition] = self.merge_cost
            elif transition in self.bridges:
                costs[transition] = len(self.bridges[transition]) * self.insert_cost
        by_state = {
            s: costs + self.relabel_cost * (np.arange(size) != s)
            for s in range(1, size)
        }
        return {None: costs + self.label_cost, **by_state}

    def cheapest_walk(
        self, matrices: Sequence[np.ndarray], start: int, end: int | None
    ) -> list[int]:
        """Return the minimum-cost state sequence from `start` to `end`, inclusive (Viterbi).

        If `end` is None, the last state is chosen to include the cost of ending the conversation.
        Ties go to the lowest index in `states`, working backwards from the last state.
        """
        costs = [np.where(np.arange(len(self.states)) == start, 0, np.inf)]
        for matrix in matrices:
            costs.append((costs[-1][:, None] + matrix).min(0))
        path = [int((costs[-1] + self.ending_costs).argmin()) if end is None else end]
        for cost, matrix in zip(costs[-2::-1], matrices[::-1]):
            path.append(int((cost + matrix[:, path[-1]]).argmin()))
        return path[::-1]


def compose_cost_matrices(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the (min, +) product of the cost matrices, in order."""
    return reduce(lambda left, right: (left[:, :, None] + right).min(1), matrices)
