"""Turn-order rules for conversations, and a weighted automaton for finding minimum-cost repairs.

A state is the role of the current turn. Each message defines a small matrix of state transition
costs, and the optimal repair is the minimum-cost path through these matrices. A sequence of
messages also has a cost matrix, so long conversations can be processed in chunks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np

START_ROLE = ""

# The roles that may follow each role. START_ROLE lists those that may start a conversation.
ALLOWED_TRANSITIONS = {
    START_ROLE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}

# Maps dataset-specific role names to canonical roles.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}


@dataclass(frozen=True)
class TurnRules:
    """The allowed role transitions and the cost of each edit.

    A conversation must end with one of `final_roles`. A message can only be relabelled as one of
    `speakers`, which costs `guess_cost` instead of `relabel_cost` if its original role is unknown.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_TRANSITIONS.copy
    )
    aliases: Mapping[str, str] = field(default_factory=ROLE_ALIASES.copy)
    final_roles: Sequence[str] = ("assistant",)
    speakers: Sequence[str] = ("user", "assistant")
    merge_cost: int = 3
    insert_cost: int = 4
    relabel_cost: int = 5
    guess_cost: int = 1


class Transition(NamedTuple):
    """The edits needed to accept a message (empty turns, merge, relabel) and their total cost."""

    cost: float
    inserted: tuple[str, ...] = ()
    merged: bool = False
    relabelled: bool = False


class TurnAutomaton:
    """Minimum-cost transition tables for the rules. State 0 is the start; role None is unknown."""

    def __init__(self, rules: TurnRules) -> None:
        self.rules = rules
        self.states = [
            START_ROLE,
            *(role for role in rules.follows if role != START_ROLE),
        ]
        self.moves = {
            role: [
                [self._best_move(src, dst, role) for dst in self.states]
                for src in self.states
            ]
            for role in (None, *self.states[1:])
        }
        self.costs = {
            role: np.array(
                [[transition.cost for transition in row] for row in transitions], float
            )
            for role, transitions in self.moves.items()
        }
        self.endings = [self._ending(state) for state in self.states]

    def known_role(self, role: str | None) -> str | None:
        """Return the canonical role for a label, ignoring case, or None if it is unknown."""
        name = (role or START_ROLE).strip().lower()
        name = self.rules.aliases.get(name, name)
        return name if name in self.moves else None

    def cheapest_path(
        self, cost_matrices: Sequence[np.ndarray], start: int, end: int | None
    ) -> list[int]:
        """Return the minimum-cost state sequence, including both endpoints (Viterbi algorithm).

        If `end` is None, the conversation ends here and the cost of any closing turns is included.
        Ties are broken by the order of states in the rules.
        """
        path_costs = np.where(np.arange(len(self.states)) == start, 0, np.inf)
        backpointers = []
        for matrix in cost_matrices:
            candidate_costs = path_costs[:, None] + matrix
            backpointers.append(candidate_costs.argmin(axis=0))
            path_costs = candidate_costs.min(axis=0)
        if end is None:
            end = np.argmin(
                path_costs
                + [self.rules.insert_cost * len(ending) for ending in self.endings]
            )
        path = [int(end)]
        for predecessors in reversed(backpointers):
            path.append(int(predecessors[path[-1]]))
        return path[::-1]

    def _routes(self, state: str) -> dict[str, tuple[str, ...]]:
        """Map each role reachable from `state` to the intermediate turns on its shortest path."""
        paths = {}
        queue = [(role, ()) for role in self.rules.follows[state]]
        for role, path in queue:
            if role not in paths:
                paths[role] = path
                queue += [
                    (next_role, (*path, role)) for next_role in self.rules.follows[role]
                ]
        return paths

    def _best_move(self, state: str, target: str, role: str | None) -> Transition:
        rules, relabelled = self.rules, target != role
        candidates = [Transition(math.inf)]
        if not relabelled or target in rules.speakers:
            label_cost = relabelled * (rules.relabel_cost if role else rules.guess_cost)
            if state == target:
                candidates.append(
                    Transition(label_cost + rules.merge_cost, (), True, relabelled)
                )
            if (inserted := self._routes(state).get(target)) is not None:
                cost = label_cost + rules.insert_cost * len(inserted)
                candidates.append(Transition(cost, inserted, False, relabelled))
        return min(candidates)

    def _ending(self, state: str) -> tuple[str, ...]:
        """Return the shortest sequence of empty turns that leads from `state` to a final role."""
        if state in self.rules.final_roles:
            return ()
        paths = self._routes(state)
        endings = [
            (*paths[role], role) for role in self.rules.final_roles if role in paths
        ]
        if not endings:
            raise ValueError(f"No final role can follow {state or 'the start'}.")
        return min(endings, key=len)


def min_plus_product(cost_matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Combine consecutive cost matrices into one using min-plus matrix multiplication."""
    return reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
    )
