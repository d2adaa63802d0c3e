"""Minimal acceptors of word lists, and their composition with a one-edit transducer.

An acceptor reads a word letter by letter; words with the same possible endings share a state.
Composing it with a transducer that changes one letter, and with an acceptor again, gives a
machine that accepts exactly the pairs of words one edit apart.  Its states are walked without
being stored: both words are read together up to the edit, then must end alike.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

END = 0                          # the state after the last letter


class Acceptors:
    """Acceptors that share their states.  Each state knows how many words it accepts, so a
    path through the acceptor also yields the position of its word in the sorted list."""

    def __init__(self) -> None:
        self.edges: list[dict[str, tuple[int, int]]] = [{}]  # letter: next state, words before it
        self.words = [1]
        self.known: dict[tuple, int] = {}

    def state(self, edges: list[tuple[str, int]]) -> int:
        """The one state with these edges."""
        key = tuple(edges)
        if key not in self.known:
            before, out = 0, {}
            for letter, following in edges:
                out[letter] = (following, before)
                before += self.words[following]
            self.known[key] = len(self.edges)
            self.edges.append(out)
            self.words.append(before)
        return self.known[key]

    def add(self, words: list[str]) -> int:
        """The first state of the minimal acceptor of ``words``: sorted, distinct and of equal
        length, at least one.  It is built from the last letters to the first."""
        shared = [-1, *(len(os.path.commonprefix(pair)) for pair in itertools.pairwise(words))]
        level = [(i, END) for i in range(len(words))]
        for at in range(len(words[0]) - 1, -1, -1):
            starts, edges = [], []
            for i, following in level:
                if shared[i] < at:                           # another beginning than the word before
                    starts.append(i)
                    edges.append([])
                edges[-1].append((words[i][at], following))
            level = [(i, self.state(e)) for i, e in zip(starts, edges, strict=True)]
        return level[0][1]

    def common(self, a: int, b: int, *, first_not: str = "") -> Iterator[tuple[int, int]]:
        """Positions of the endings that both states accept and that don't begin with ``first_not``."""
        if a == b and not first_not:
            yield from ((i, i) for i in range(self.words[a]))
            return
        if a == b == END:
            yield 0, 0
            return
        open_ = [(a, b, 0, 0, first_not)]
        while open_:
            a, b, i, j, banned = open_.pop()
            if a == b and not banned:
                yield from ((i + k, j + k) for k in range(self.words[a]))
                continue
            theirs = self.edges[b]
            for letter, (to, before) in self.edges[a].items():
                if letter in theirs and letter != banned:
                    other, ahead = theirs[letter]
                    open_.append((to, other, i + before, j + ahead, ""))

    def replaced(self, start: int) -> Iterator[tuple[int, int]]:
        """Positions of the pairs of words that differ in one letter, each pair once."""
        known: dict[int, list[tuple[int, int]]] = {}
        open_ = [(start, 0)]
        while open_:
            state, before = open_.pop()
            if state not in known:
                known[state] = [(i + x, j + y)
                                for (a, i), (b, j) in itertools.combinations(self.edges[state].values(), 2)
                                for x, y in self.common(a, b)]
            yield from ((before + i, before + j) for i, j in known[state])
            open_.extend((to, before + i) for to, i in self.edges[state].values())

    def inserted(self, short: int, long: int) -> Iterator[tuple[int, int]]:
        """Positions of the pairs of a word and that word with one more letter, each pair once.
        A letter added to a run of the same letter counts as the run's last."""
        open_ = [(short, long, 0, 0)]
        while open_:
            a, b, i, j = open_.pop()
            for letter, (to, before) in self.edges[b].items():
                yield from ((i + x, j + before + y) for x, y in self.common(a, to, first_not=letter))
                if letter in self.edges[a]:
                    other, ahead = self.edges[a][letter]
                    open_.append((other, to, i + ahead, j + before))
