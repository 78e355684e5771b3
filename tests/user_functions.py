"""A fold and an aggregate such as a user would write, in a module that workers import."""

from tidewater.operators.aggregates import Aggregate


def never_forgets(state, vc):
    """A fold that isn't associative and whose state depends on every earlier row."""
    state = ((state or 7) * 31 + (vc or 0)) % 1_000_003
    return state, state


class Spread(Aggregate):
    """Largest minus smallest vc."""

    def add(self, state, rows):
        values = [v for v in rows.column("vc").to_pylist() if v is not None]
        return self.merge(state or (), (min(values), max(values)) if values else ())

    def merge(self, state, other):
        both = (*state, *other)
        return (min(both), max(both)) if both else ()

    def result(self, state):
        return (state[1] - state[0] if state else None,)
