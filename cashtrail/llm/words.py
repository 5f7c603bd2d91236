"""Words of many texts at once, as arrays of 64-bit hashes.

A column of texts is one run of UTF-8 bytes in memory.  Word borders, word
hashes and hashes of word windows are computed on that run with array
operations, so no text is turned into single Python strings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)

#: Bytes that belong to words when words are split at white space (space, tab to carriage return).
UNSPACED = np.ones(256, bool)
UNSPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that belong to words made of digits, lower-case letters and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Bytes after lower-casing A-Z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Words:
    """Words of a column of texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    code: np.ndarray  # 64-bit hash of each word
    first: np.ndarray  # index of each text's first word, and the number of words

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[1]
    x = (x ^ (x >> np.uint64(29))) * _MIX[2]
    return x ^ (x >> np.uint64(32))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts (null: empty) and the byte offset of each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, word_bytes: np.ndarray, lower: bool) -> Words:
    """Words of every text: longest runs of ``word_bytes``; with ``lower``, after lower-casing A-Z."""
    data, offsets = utf8(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    start = inside[1:] & ~inside[:-1]
    end = inside[:-1] & ~inside[1:]
    border = offsets[1:-1]
    border = border[inside[border] & inside[border + 1]]  # a text ends in a word and the next begins with one
    start[border] = end[border] = True
    start, end = np.flatnonzero(start), np.flatnonzero(end)
    return Words(data, start, end, _word_codes(data, start, end), np.searchsorted(start, offsets))


def _byte_codes(byte: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Hash of each byte together with its place in its word."""
    x = place.astype(np.uint64) * _MIX[0] ^ _BYTE[byte]
    x = (x ^ (x >> np.uint64(32))) * _MIX[1]
    return x ^ (x >> np.uint64(29))


#: Hashes of all bytes at the first places of a word, by place and byte.
_NEAR = 32
_NEAR_CODES = _byte_codes(np.arange(_NEAR * 256) % 256, np.arange(_NEAR * 256) // 256)


def _word_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, block: int = 8192) -> np.ndarray:
    """Hash of each word, the sum of its bytes' hashes; a block of words at a time stays in the processor's cache."""
    code = np.empty(len(start), np.uint64)
    for i in range(0, len(start), block):
        size = end[i:i + block] - start[i:i + block]
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(first, size)
        byte = data[np.repeat(start[i:i + block], size) + place]
        codes = _NEAR_CODES[np.minimum(place, _NEAR - 1) * 256 + byte]
        far = np.flatnonzero(place >= _NEAR)
        codes[far] = _byte_codes(byte[far], place[far])
        code[i:i + block] = np.add.reduceat(codes, first)
    return mixed(code)


def window_codes(code: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on (borders between texts are not looked at)."""
    n = max(0, len(code) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _MIX[0]
        out += code[k:k + n]
    return mixed(out)


def window_starts(words: Words, size: int) -> np.ndarray:
    """True for positions (of ``window_codes``) whose window lies within one text."""
    last = np.repeat(words.first[1:], np.diff(words.first)) - size
    n = max(0, len(words.code) - size + 1)
    return np.arange(n) <= last[:n]


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in windows of ``size`` words from the given starts."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n), -1)
    return np.cumsum(change[:n]) > 0


def kept_text(words: Words, text: int, keep: np.ndarray) -> str:
    """Words of one text that are marked in ``keep``, joined by one space."""
    a, b = words.first[text], words.first[text + 1]
    data = words.data
    return b" ".join(data[s:e].tobytes() for s, e in zip(words.start[a:b][keep[a:b]], words.end[a:b][keep[a:b]],
                                                         strict=True)).decode("utf-8", "replace")
