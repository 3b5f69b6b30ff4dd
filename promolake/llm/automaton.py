"""Suffix automata: the smallest machines that accept every substring of what they were fed."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Grows symbol by symbol; state 0 is the start.

    ``moves`` has each state's transitions, ``length`` its longest substring, and
    ``link`` the state of that substring's longest ending that leads elsewhere.
    """

    def __init__(self, symbols: Iterable[Hashable] = ()):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link, self.length, self.last = [-1], [0], 0
        self.feed(symbols)

    def _state(self, length: int, link: int, moves: dict[Hashable, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(moves)
        return len(self.moves) - 1

    def feed(self, symbols: Iterable[Hashable]) -> None:
        moves, link, length = self.moves, self.link, self.length
        for symbol in symbols:
            at, new = self.last, self._state(length[self.last] + 1, 0, {})
            while at >= 0 and symbol not in moves[at]:
                moves[at][symbol] = new
                at = link[at]
            if at >= 0:
                target = moves[at][symbol]
                if length[target] == length[at] + 1:
                    link[new] = target
                else:
                    copy = self._state(length[at] + 1, link[target], dict(moves[target]))
                    link[new] = link[target] = copy
                    while at >= 0 and moves[at].get(symbol) == target:
                        moves[at][symbol] = copy
                        at = link[at]
            self.last = new

    def matches(self, symbols: Iterable[Hashable]) -> Iterator[int]:
        """Matching statistics: for each symbol, the longest known substring that ends with it."""
        moves, link, length = self.moves, self.link, self.length
        at = size = 0
        for symbol in symbols:
            while at and symbol not in moves[at]:
                at = link[at]
                size = length[at]
            if symbol in moves[at]:
                at = moves[at][symbol]
                size += 1
            yield size
