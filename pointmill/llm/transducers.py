"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

State = Hashable


class Arc(NamedTuple):
    """A transition with an output symbol, a target state and a weight."""

    output: Hashable
    target: State
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with `arcs` keyed by state and input symbol, and accepting states `finals`."""

    start: State
    arcs: Mapping[State, Mapping[Hashable, list[Arc]]]
    finals: frozenset

    def compose(self, other: "Transducer") -> "Transducer":
        """Feed this transducer's output into `other`, building only the reachable state pairs."""
        arcs, stack = {}, [(self.start, other.start)]
        while stack:
            left_state, right_state = pair = stack.pop()
            if pair not in arcs:
                arcs[pair] = {
                    symbol: [
                        Arc(
                            right.output,
                            (left.target, right.target),
                            left.weight * right.weight,
                        )
                        for left in symbol_arcs
                        for right in other.arcs[right_state].get(left.output, ())
                    ]
                    for symbol, symbol_arcs in self.arcs[left_state].items()
                }
                stack += [
                    arc.target
                    for symbol_arcs in arcs[pair].values()
                    for arc in symbol_arcs
                ]
        finals = (
            pair for pair in arcs if pair[0] in self.finals and pair[1] in other.finals
        )
        return Transducer((self.start, other.start), arcs, frozenset(finals))

    def total_weight(self, symbols: Iterable[Mapping[Hashable, float]]) -> float:
        """Sum the weights of all accepting paths, given weighted symbols at each input position."""
        state_weights = {self.start: 1.0}
        for symbol_weights in symbols:
            next_weights = defaultdict(float)
            for state, state_weight in state_weights.items():
                for symbol, weight in symbol_weights.items():
                    for arc in self.arcs[state].get(symbol, ()):
                        next_weights[arc.target] += state_weight * weight * arc.weight
            state_weights = next_weights
        return sum(
            weight for state, weight in state_weights.items() if state in self.finals
        )
