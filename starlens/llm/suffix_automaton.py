"""Generalized suffix automaton for substring matching against multiple sequences.

See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents the substrings with the same end positions.

    ``lengths[state]`` is the length of the longest such substring, and ``links[state]`` is the
    suffix link. There are at most two states per input symbol. The built automaton is stored in
    flat integer arrays to save memory, since every worker holds a copy.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        builder = _Builder()
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = builder.extend(state, symbol)
        self.links = builder.links
        self.lengths = builder.lengths
        self._first_move = array("i", [0])
        self._symbols = array("i")
        self._targets = array("i")
        for transitions in builder.moves:
            symbols = sorted(transitions)
            self._symbols.extend(symbols)
            self._targets.extend(map(transitions.get, symbols))
            self._first_move.append(len(self._symbols))

    def moves(self, state: int) -> Iterator[tuple[int, int]]:
        """Return the outgoing transitions of ``state`` as (symbol, target state) pairs."""
        state_slice = slice(self._first_move[state], self._first_move[state + 1])
        return zip(self._symbols[state_slice], self._targets[state_slice])

    def step(self, state: int, symbol: int) -> int | None:
        """Return the next state for ``symbol``, or None if there is no such transition."""
        end = self._first_move[state + 1]
        index = bisect_left(self._symbols, symbol, self._first_move[state], end)
        return (
            self._targets[index]
            if index < end and self._symbols[index] == symbol
            else None
        )

    def walk(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        state, match_length = ROOT, 0
        for symbol in symbols:
            while (target := self.step(state, symbol)) is None and state != ROOT:
                state = self.links[state]
                match_length = self.lengths[state]
            if target is not None:
                state, match_length = target, match_length + 1
            yield state, match_length


class _Builder:
    """Incremental builder that extends the automaton one symbol at a time."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links = array("i", [-1])
        self.lengths = array("i", [0])

    def extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.moves[last_state]:
            return self._exact_successor(last_state, symbol)
        new_state = self._add({}, ROOT, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor exactly one symbol longer, cloning the target state if needed."""
        target = self.moves[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
