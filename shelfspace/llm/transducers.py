"""Small weighted finite-state transducers over classes of words, and their composition.

A transducer maps (state, symbol) to (next state, output symbol, weight). Pairs
that it doesn't list keep the symbol, have weight 1 and lead to the state that
``rest`` names for the state. State 0 is the start.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Transducer:
    steps: dict[tuple[int, str], tuple[int, str, float]]
    rest: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        return self.steps.get((state, symbol)) or (self.rest.get(state, state), symbol, 1.0)


def compose(first: Transducer, second: Transducer, symbols: str) -> Transducer:
    """One transducer that does what ``first`` and then ``second`` do to inputs over ``symbols``."""
    number, steps, new = {(0, 0): 0}, {}, [(0, 0)]
    for pair in new:  # grows while states are found
        for symbol in symbols:
            a, between, u = first.step(pair[0], symbol)
            b, out, v = second.step(pair[1], between)
            if (a, b) not in number:
                number[a, b] = len(new)
                new.append((a, b))
            steps[number[pair], symbol] = (number[a, b], out, u * v)
    return Transducer(steps)


def window(opens: str, changes: dict[str, tuple[str, float]], words: int | None) -> Transducer:
    """Apply ``changes`` to symbols after one of ``opens``: to the next ``words`` symbols, or to the end of the clause."""
    last = 1 if words is None else words
    steps = {(s, o): (last, o, 1.0) for s in range(last + 1) for o in opens}
    rest = {s: s if words is None else s - 1 for s in range(1, last + 1)}
    return Transducer(steps | {(s, c): (rest[s], *to) for s in rest for c, to in changes.items()}, rest)
