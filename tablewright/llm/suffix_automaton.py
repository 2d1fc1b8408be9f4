"""Generalized suffix automaton (Blumer et al., 1987) that indexes all substrings of many sequences in linear space."""

from collections.abc import Hashable, Iterable

ROOT = 0


class SuffixAutomaton:
    """Accepts a sequence, starting from ``ROOT``, if and only if it is a substring of one of the input sequences.

    Attributes:
        moves: the transitions of each state, mapping a symbol to the next state.
        length: the length of the longest sequence that reaches each state.
        link: the suffix link of each state, i.e. the state of its longest suffix that reaches a different state;
            -1 for the root.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]):
        self.moves: list[dict] = [{}]
        self.length = [0]
        self.link = [-1]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def _add_state(self, transitions: dict, length: int, suffix_link: int) -> int:
        self.moves.append(transitions)
        self.length.append(length)
        self.link.append(suffix_link)
        return len(self.moves) - 1

    def _extend(self, state: int, symbol: Hashable) -> int:
        if symbol in self.moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add_state({}, self.length[state] + 1, ROOT)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: Hashable) -> int:
        """Return the successor that is exactly one symbol longer than ``state``, cloning a longer one if needed."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.length[state] + 1, self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone
