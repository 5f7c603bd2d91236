"""A suffix automaton over several word sequences, and streaming of texts through it.

The automaton accepts every run of words that stands inside one of its items.
A text is read word by word; after each word it knows the longest run ending
there that some item contains (the matching statistics).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from cashtrail.llm.words import Words


class SuffixAutomaton:
    """Built from items given as arrays of word hashes.

    ``window``: runs of this many words are looked up by item.  ``phrases``:
    numbers of the items to report wherever they occur as a whole.
    """

    def __init__(self, items: list[np.ndarray], window: int = 0, phrases: Iterable[int] = ()):
        self.items = items
        self.vocabulary = np.unique(np.concatenate([*items, np.zeros(0, np.uint64)]))
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.ends: list[dict[int, int]] = [{}]  # item -> where a run of this state first ends in it
        whole = {}
        for number, item in enumerate(items):
            state = 0
            for place, word in enumerate(np.searchsorted(self.vocabulary, item).tolist()):
                state = self._extend(state, word)
                self.ends[state].setdefault(number, place)
            if len(item):
                whole[number] = state
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        for state in reversed(order):
            above = self.ends[self.link[state]]
            if self.link[state]:
                for number, place in self.ends[state].items():
                    above[number] = min(place, above.get(number, place))
        #: Phrases that end wherever a state is reached: (number of words, item).
        self.phrases: list[tuple] = [()] * len(self.length)
        for number in phrases:
            if number in whole:
                self.phrases[whole[number]] += ((len(items[number]), number),)
        #: For matches of ``window`` words or more, the state of their last ``window`` words.
        self.window_state = list(range(len(self.length)))
        for state in order:
            if self.link[state]:
                self.phrases[state] += self.phrases[self.link[state]]
            if window and self.length[self.link[state]] >= window:
                self.window_state[state] = self.window_state[self.link[state]]

    def _new(self, length: int, copied: int | None = None) -> int:
        self.length.append(length)
        self.next.append({} if copied is None else dict(self.next[copied]))
        self.link.append(0 if copied is None else self.link[copied])
        self.ends.append({})
        return len(self.length) - 1

    def _target(self, state: int, word: int) -> int:
        """The state after ``word`` that holds exactly the runs of ``state`` with it; split off if needed."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._new(self.length[state] + 1, target)
        self.link[target] = split
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def _extend(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._target(state, word)
        new = self._new(self.length[state] + 1)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        self.link[new] = 0 if state < 0 else self._target(state, word)
        return new

    def statistics(self, words: Words, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of words, with match length and state after each.

        Runs of known words shorter than ``shortest`` cannot hold a match of
        that length and are passed over.
        """
        none = np.zeros(0, np.int64)
        if not len(self.vocabulary) or not len(words.code):
            return none, none, none
        number = np.searchsorted(self.vocabulary, words.code)
        number[number == len(self.vocabulary)] = 0
        known = self.vocabulary[number] == words.code
        inside = np.concatenate([[False], known, [False]])
        begins = inside[1:] & ~inside[:-1]
        edges = words.first[1:-1]
        edges = edges[inside[edges] & inside[edges + 1]]
        begins[edges] = True  # a match never goes on into the next text
        begins = np.flatnonzero(begins)
        if not len(begins):
            return none, none, none
        stops = np.flatnonzero(inside[:-1] & ~inside[1:])
        stops = np.unique(np.concatenate([stops, edges]))
        good = stops - begins >= shortest
        places, lengths, states = [], [], []
        follow, link, longest = self.next, self.link, self.length
        for a, b in zip(begins[good].tolist(), stops[good].tolist(), strict=True):
            state = length = 0
            for place, word in enumerate(number[a:b].tolist(), a):
                while word not in follow[state]:
                    state = link[state]
                    length = longest[state]
                state = follow[state][word]
                length += 1
                if length >= shortest:
                    places.append(place)
                    lengths.append(length)
                    states.append(state)
        return np.array(places, np.int64), np.array(lengths, np.int64), np.array(states, np.int64)
