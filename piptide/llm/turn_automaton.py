"""Role transition rules for chats, and the minimum-cost edits that make a sequence of turns valid."""

from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np

from piptide.errors import SettingError

# The state before the first turn. Every other state is the role of the previous turn.
START_STATE = 0
# Sentinel target state: end in any state, then close the conversation.
END_STATE = -1

_ROLE_TRANSITIONS = {
    None: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}
# Role names used by other chat formats.
_ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions (None marks the start of a chat), allowed final roles, and the cost of each edit."""

    followers: Mapping[str | None, Sequence[str]] = field(
        default_factory=_ROLE_TRANSITIONS.copy
    )
    last_roles: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(default_factory=_ROLE_ALIASES.copy)
    merge_cost: int = 3
    insert_cost: int = 4
    relabel_cost: int = 5
    # Cost of assigning a role to a turn whose role is null or unknown.
    label_cost: int = 1


class TurnAutomaton:
    """Turn rules compiled into cost matrices.

    `step(role)[a, b]` is the minimum cost of moving from state a to state b on a turn with that role. `bridges[a, b]`
    lists the roles of the empty turns to insert first, or is None if the turn is merged into the previous one.
    """

    def __init__(self, rules: TurnRules):
        self.rules = rules
        self.roles = [None, *(role for role in rules.followers if role)]
        num_states = len(self.roles)
        self.bridges, self.closings = {}, {}
        transition_costs = np.full((num_states, num_states), np.inf)
        self.closing_costs = np.full(num_states, np.inf)
        for state, role in enumerate(self.roles):
            paths = self._routes_from(role)
            for target_role, path in paths.items():
                transition = state, self.roles.index(target_role)
                self.bridges[transition], transition_costs[transition] = path[
                    :-1
                ], rules.insert_cost * (len(path) - 1)
            if role and rules.merge_cost < transition_costs[state, state]:
                self.bridges[state, state], transition_costs[state, state] = (
                    None,
                    rules.merge_cost,
                )
            closing_paths = [
                path
                for target_role, path in (paths | {role: ()}).items()
                if target_role in rules.last_roles
            ]
            if not closing_paths:
                raise SettingError(
                    f"No legal chat goes on from {role or 'its start'} to an end"
                )
            self.closings[state] = min(closing_paths, key=len)
            self.closing_costs[state] = rules.insert_cost * len(self.closings[state])
        relabel_costs = rules.relabel_cost * (1 - np.eye(num_states))
        relabel_costs[START_STATE] = rules.label_cost
        self._steps = {
            role: transition_costs + costs
            for role, costs in zip(self.roles, relabel_costs)
        }

    def _routes_from(self, role: str | None) -> dict[str, tuple[str, ...]]:
        """Return the shortest valid sequence of turns from `role` to each reachable role, by breadth-first search."""
        paths, queue = {}, deque([(role, ())])
        while queue:
            current_role, path = queue.popleft()
            for next_role in self.rules.followers[current_role]:
                if next_role not in paths:
                    paths[next_role] = (*path, next_role)
                    queue.append((next_role, paths[next_role]))
        return paths

    def known_role(self, role: str | None) -> str | None:
        name = (role or "").strip().lower()
        name = self.rules.aliases.get(name, name)
        return name if name in self.roles else None

    def step(self, role: str | None) -> np.ndarray:
        return self._steps[self.known_role(role)]

    def cheapest_states(
        self, steps: Sequence[np.ndarray], first: int, last: int
    ) -> tuple[float, list[int]]:
        """Return the minimum cost from state `first` through `steps` to state `last`, and the state after each step.

        Ties are broken at the first differing step, in favour of the role listed earlier in `followers`.
        """
        costs_to_go = [
            (
                self.closing_costs
                if last == END_STATE
                else np.where(np.arange(len(self.roles)) == last, 0, np.inf)
            )
        ]
        for step in reversed(steps):
            costs_to_go.append((step + costs_to_go[-1]).min(axis=1))
        cost, states = costs_to_go.pop()[first], [first]
        for step in steps:
            states.append(int((step[states[-1]] + costs_to_go.pop()).argmin()))
        return cost, states[1:]


def compose_steps(steps: Iterable[np.ndarray]) -> np.ndarray:
    """Compose several steps into one by taking the min-plus product of their matrices."""
    return reduce(lambda acc, step: (acc[:, :, None] + step).min(axis=1), steps)
