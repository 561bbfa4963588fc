"""The suffix automaton of several sequences: a machine that accepts every run of symbols in any of them."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """``next`` has the transitions of each state, ``length`` its longest run, ``link`` the state of shorter ones."""

    def __init__(self, sequences: Iterable[Iterable[Hashable]] = ()):
        self.next: list[dict[Hashable, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for symbol in sequence:
                last = self._extend(last, symbol)

    def _copy(self, state: int, symbol: Hashable, old: int) -> int:
        new = len(self.next)
        self.next.append(dict(self.next[old]))
        self.link.append(self.link[old])
        self.length.append(self.length[state] + 1)
        self.link[old] = new
        while state >= 0 and self.next[state].get(symbol) == old:
            self.next[state][symbol] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self.next[last]:
            old = self.next[last][symbol]
            return old if self.length[old] == self.length[last] + 1 else self._copy(last, symbol, old)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        state = last
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            old = self.next[state][symbol]
            self.link[new] = old if self.length[old] == self.length[state] + 1 else self._copy(state, symbol, old)
        return new

    def states(self, symbols: Iterable[Hashable]) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest match that ends there."""
        state = longest = 0
        for at, symbol in enumerate(symbols):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                longest = self.length[state]
            if symbol in self.next[state]:
                state, longest = self.next[state][symbol], longest + 1
            yield at, state, longest
