"""Online Viterbi decoding of minimum-cost paths through a trellis, using survivor coalescence.

Each state keeps one survivor, the minimum-cost path into it. The survivors are the leaves of a
reference-counted backpointer tree, so a branch is freed as soon as no survivor uses it. Once all
survivors share an ancestor, the transitions up to it are final and are emitted and discarded.
Memory therefore scales with the unresolved suffix rather than the input length.

A state that cannot be re-entered would retain its branch indefinitely. The caller therefore passes
``prune_margin``, an upper bound on the cost any state can gain on another over the remaining steps.
Survivors that trail the best by more than that are pruned, which never discards an optimal path.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Transition(NamedTuple):
    """An edge in a trellis step. Cost ties go to the path whose first differing ``label`` is smaller."""

    source: int
    target: int
    cost: int
    label: str | int


Step = Sequence[Transition]


@dataclass(slots=True, eq=False)
class _Node:
    cost: int
    move: Transition | None = None
    parent: "_Node | None" = None
    n_references: int = 1

    def __lt__(self, other: "_Node") -> bool:
        """Compare equal-length paths by cost, breaking ties by label where they diverge, however far back."""
        if self.cost != other.cost:
            return self.cost < other.cost
        node = self
        while node.parent is not other.parent:
            node, other = node.parent, other.parent
        return node.move.label < other.move.label


class SurvivorPaths:
    """Tracks the minimum-cost path from a start state to every state that can still be on an optimal path."""

    def __init__(self, start_state: int, prune_margin: int):
        self._leaves = {start_state: _Node(0)}
        self._lead = prune_margin
        self._unresolved: deque[list[_Node]] = deque()

    @property
    def n_nodes(self) -> int:
        """The number of tree nodes held for unresolved steps."""
        return sum(map(len, self._unresolved))

    def advance(self, step: Step) -> list[Transition]:
        """Process one step and return the transitions newly shared by all survivors."""
        leaves: dict[int, _Node] = {}
        for transition in step:
            if parent := self._leaves.get(transition.source):
                node = _Node(parent.cost + transition.cost, transition, parent)
                if transition.target not in leaves or node < leaves[transition.target]:
                    leaves[transition.target] = node
        max_cost = min(node.cost for node in leaves.values()) + self._lead
        leaves = {
            state: node for state, node in leaves.items() if node.cost <= max_cost
        }
        for node in leaves.values():
            node.parent.n_references += 1
        for node in self._leaves.values():
            self._release(node)
        self._leaves = leaves
        self._unresolved.append(list(leaves.values()))

        resolved = []
        while self._unresolved and len(self._unresolved[0]) == 1:
            (ancestor,) = self._unresolved.popleft()
            ancestor.parent = None
            resolved.append(ancestor.move)
        return resolved

    def suffix(self, state: int) -> list[Transition]:
        """Return the transitions on a state's survivor path that have not been emitted yet."""
        node, transitions = self._leaves[state], []
        for _ in self._unresolved:
            transitions.append(node.move)
            node = node.parent
        return transitions[::-1]

    def ranked(self) -> list[tuple[int, int]]:
        """Return (state, cost) for each surviving state, sorted by the labels on its survivor path."""
        states = sorted(
            self._leaves,
            key=lambda state: [transition.label for transition in self.suffix(state)],
        )
        return [(state, self._leaves[state].cost) for state in states]

    def _release(self, node: _Node) -> None:
        for level in reversed(self._unresolved):
            node.n_references -= 1
            if node.n_references:
                return
            level.remove(node)
            node = node.parent


def decode(
    steps: Iterable[Step], start_state: int, end_state: int, prune_margin: int
) -> Iterator[Transition]:
    """Yield the minimum-cost path between two states, one transition per step, as soon as each is resolved."""
    survivors = SurvivorPaths(start_state, prune_margin)
    for step in steps:
        yield from survivors.advance(step)
    yield from survivors.suffix(end_state)


def compose_steps(steps: Sequence[Step], prune_margin: int) -> list[Transition]:
    """Compose several steps into one, so that a long trellis can be decoded in independent chunks.

    Each transition represents the minimum-cost path between its states. Its label is that path's rank
    among those from the same source, which preserves the tie-breaking of the original steps.
    """
    composed = []
    for source in sorted({transition.source for transition in steps[0]}):
        survivors = SurvivorPaths(source, prune_margin)
        for step in steps:
            survivors.advance(step)
        composed += [
            Transition(source, state, cost, rank)
            for rank, (state, cost) in enumerate(survivors.ranked())
        ]
    return composed
