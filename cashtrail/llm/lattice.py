"""Probability of words under a unigram model of subword pieces, summed over all ways to cut them.

The pieces are those of an existing SentencePiece vocabulary.  A word is written as
"▁word" and closed by a line end, so that the probabilities of all words, the empty
one included, add up to one at most.  Characters without a piece of their own are
spelled by their bytes.  All words of a call share each step of the recursion, which
goes by the position within a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

from cashtrail.llm.words import mixed

#: Words are cut after so many characters; no piece crosses a cut.
STRETCH = 256
_FILTER = 1 << 20


def _extended(code: np.ndarray, char: np.ndarray) -> np.ndarray:
    """Hash of a run of characters with one more."""
    return mixed(code * np.uint64(0x9E3779B97F4A7C15) + char.astype(np.uint64) + np.uint64(1))


@dataclass
class _Paths:
    """All pieces found in some words: ``steps`` are (first places, characters, units) in order of the place within a word."""

    steps: list[tuple[np.ndarray, int, np.ndarray]]
    start: np.ndarray  # first place of each stretch
    end: np.ndarray
    word: np.ndarray  # word of each stretch
    chars: list[np.ndarray]  # bytes of each character that has no piece; its unit follows those of the pieces


class PieceLattice:
    """Sums over all segmentations; ``weights`` are natural logarithms, one a piece of the vocabulary."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self.size = len(numbers)
        self.first_byte = next(i for i in numbers if model.is_byte(i))
        own = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) and model.get_score(i) > -1e8]
        rank = np.full(self.size, np.inf)
        rank[own] = [-model.get_score(i) for i in own]
        rank[self.first_byte:self.first_byte + 256] = rank[own].max() + 1
        #: The vocabulary's own scores are merge ranks; by Zipf's law, a piece is as frequent as its rank is small.
        self.scores = -np.log((rank + 2) * np.sum(1 / (rank + 2)))
        pieces = [np.frombuffer(model.id_to_piece(i).encode("utf-32-le"), np.uint32) for i in own]
        self.longest = max(map(len, pieces))
        known: dict[int, int] = {}
        codes = np.zeros(len(own), np.uint64)
        for size in range(1, self.longest + 1):
            there = np.array([k for k, p in enumerate(pieces) if len(p) >= size])
            codes[there] = _extended(codes[there], np.array([pieces[k][size - 1] for k in there]))
            for k, code in zip(there.tolist(), codes[there].tolist(), strict=True):
                unit = own[k] if len(pieces[k]) == size else -1
                known[code] = max(unit, known.get(code, -1))
        self.codes = np.array(sorted(known), np.uint64)
        self.units = np.array([known[c] for c in self.codes.tolist()], np.int64)
        self.maybe = np.zeros(_FILTER, bool)
        self.maybe[self.codes % np.uint64(_FILTER)] = True

    def _paths(self, words: list[str]) -> _Paths:
        whole = [f"▁{w}\n" for w in words]
        word = np.arange(len(whole))
        if max(map(len, whole), default=0) > STRETCH:
            cut = [[w[k:k + STRETCH] for k in range(0, len(w), STRETCH)] for w in whole]
            word = np.repeat(word, [len(x) for x in cut])
            whole = [x for parts in cut for x in parts]
        length = np.array([len(x) for x in whole], np.int64)
        end = np.cumsum(length + 1) - 1
        start = end - length
        chars = np.frombuffer("\n".join([*whole, ""]).encode("utf-32-le"), np.uint32)
        within = np.arange(len(chars)) - np.repeat(start, length + 1)
        place = np.delete(np.arange(len(chars)), end)
        code, steps, missing = np.zeros(len(place), np.uint64), [], []
        for size in range(1, self.longest + 1):
            code = _extended(code, chars[place + size - 1])
            near = self.maybe[code % np.uint64(_FILTER)]
            at = np.searchsorted(self.codes, code[near])
            at[at == len(self.codes)] = 0
            hit = self.codes[at] == code[near]
            near[near] = hit
            unit = self.units[at[hit]]
            found = place[near]
            full = unit >= 0
            firsts, units = found[full], unit[full]
            if size == 1:
                alone = np.ones(len(chars), bool)
                alone[firsts] = alone[end] = False
                alone = np.flatnonzero(alone)
                kinds, number = np.unique(chars[alone], return_inverse=True)
                missing = [np.frombuffer(chr(c).encode(), np.uint8) for c in kinds.tolist()]
                firsts, units = np.append(firsts, alone), np.append(units, self.size + number)
            order = np.argsort(within[firsts].astype(np.uint16), kind="stable")
            firsts, units = firsts[order], units[order]
            edge = np.searchsorted(within[firsts], np.arange(length.max(initial=0) + 1))
            steps += [(k, size, firsts[a:b], units[a:b]) for k, (a, b) in enumerate(zip(edge, edge[1:])) if b > a]
            # No piece has a line end, so those that go on stay within their word; stretches end at a line end as well.
            place, code = found, code[near]
        steps.sort(key=lambda s: s[:2])
        return _Paths([(firsts, size, units) for _, size, firsts, units in steps], start, end, word, missing)

    def _weights(self, paths: _Paths, weights: np.ndarray) -> np.ndarray:
        return np.append(weights, [weights[self.first_byte + b.astype(np.int64)].sum() for b in paths.chars])

    def _forward(self, paths: _Paths, weight: np.ndarray) -> np.ndarray:
        total = np.full(paths.end[-1] + 1, -np.inf)
        total[paths.start] = 0
        for first, size, unit in paths.steps:
            total[first + size] = np.logaddexp(total[first + size], total[first] + weight[unit])
        return total

    def log_probability(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability."""
        if not words:
            return np.zeros(0)
        paths = self._paths(words)
        total = self._forward(paths, self._weights(paths, weights))
        return np.bincount(paths.word, total[paths.end], minlength=len(words))

    def expected_pieces(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is used in all words together, over all segmentations by their probability."""
        count = np.zeros(self.size)
        if not words:
            return count
        paths = self._paths(words)
        weight = self._weights(paths, weights)
        before = self._forward(paths, weight)
        after = np.full(len(before), -np.inf)
        after[paths.end] = -before[paths.end]
        used = np.zeros(len(weight))
        for first, size, unit in reversed(paths.steps):
            through = weight[unit] + after[first + size]
            after[first] = np.logaddexp(after[first], through)
            np.add.at(used, unit, np.exp(before[first] + through))
        count += used[:self.size]
        for number, chars in enumerate(paths.chars):
            np.add.at(count, self.first_byte + chars.astype(np.int64), used[self.size + number])
        return count
