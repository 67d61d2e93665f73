"""Suffix automata over word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every run of consecutive tokens of a few reference texts.

    Takes time and memory in proportion to the references. ``end[state]`` is the
    place, in the references laid end to end, of the last token of one
    occurrence of the state's runs. A match never spans two references.
    """

    def __init__(self, references: Iterable[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.end = [-1], [0], [-1]
        self.starts: list[int] = []
        self.references = list(references)
        at = 0
        for reference in self.references:
            self.starts.append(at)
            last = 0
            for token in reference:
                last = self._add(last, token, at)
                at += 1

    def _state(self, length: int, end: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.end.append(end)
        return len(self.next) - 1

    def _split(self, state: int, token: int, old: int) -> int:
        """The state for what ``state`` and ``token`` spell, apart from longer runs in ``old``."""
        if self.length[state] + 1 == self.length[old]:
            return old
        clone = self._state(self.length[state] + 1, self.end[old], dict(self.next[old]), self.link[old])
        self.link[old] = clone
        while state >= 0 and self.next[state].get(token) == old:
            self.next[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, last: int, token: int, at: int) -> int:
        known = self.next[last].get(token)
        if known is not None:  # an earlier reference has this run
            return self._split(last, token, known)
        new, state = self._state(self.length[last] + 1, at, {}, 0), last
        while state >= 0 and token not in self.next[state]:
            self.next[state][token] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, token, self.next[state][token])
        return new

    def places(self) -> list[list[int]]:
        """For each state, all places where its runs end, in ascending order."""
        places: list[list[int]] = [[] for _ in self.next]
        for start, reference in zip(self.starts, self.references):
            state = 0
            for at, token in enumerate(reference, start):
                state = suffix = self.next[state][token]
                while suffix > 0:
                    places[suffix].append(at)
                    suffix = self.link[suffix]
        return places

    def matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Matching statistics: at each token, the length of the longest run ending there
        that the references have, and the state that recognises it."""
        follow, link, length = self.next, self.link, self.length
        state = found = 0
        for token in tokens:
            while state and token not in follow[state]:
                state = link[state]
                found = length[state]
            to = follow[state].get(token)
            if to is None:
                found = 0
            else:
                state = to
                found += 1
            yield found, state
