"""Removal of benchmark passages: texts are streamed through a suffix automaton of the test items.

A window is ``window`` consecutive words of an item; an item of fewer words is
one window.  While a document is read word by word, the automaton tells how many
of the last words stand together in some item; a match of ``window`` words or
more marks them.  Test sets are small, but none is too large: items are dealt
into automata of bounded size, and the documents pass them one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from cashtrail.llm.automaton import SuffixAutomaton
from cashtrail.llm.tables import slices, stored
from cashtrail.llm.words import ALNUM, covered, split_words

#: Bytes of item text in one automaton (about a hundred times that in memory).
AUTOMATON_BYTES = 2_000_000


def _mark(texts: list[str | None], ids: list[str], window: int, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = split_words(pa.array(texts, pa.string()), ALNUM, lower=True)
        items = [words.code[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        short = [i for i, x in enumerate(items) if 0 < len(x) < window]
        automaton = SuffixAutomaton(items, window, short)
        shortest = min([window, *(len(items[i]) for i in short)])
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), ALNUM, lower=True)
                place, length, state = automaton.statistics(words, shortest)
                doc, n = words.text_of(), len(words.code)
                full = length >= window
                hit = covered(place[full] - window + 1, window, n)
                found = {i: set(x) for i, x in enumerate(part.column("items").to_pylist()) if x}
                for at, number in {(d, automaton.window_state[s]) for d, s in
                                   zip(doc[place[full]].tolist(), state[full].tolist(), strict=True)}:
                    found.setdefault(at, set()).update(ids[i] for i in automaton.ends[number])
                if short:
                    for p, m, s in zip(place.tolist(), length.tolist(), state.tolist(), strict=True):
                        for size, number in automaton.phrases[s]:
                            if size <= m:
                                hit[p - size + 1:p + 1] = True
                                found.setdefault(int(doc[p]), set()).add(ids[number])
                masks = []
                for i, old in enumerate(part.column("hits").to_pylist()):
                    bits = hit[words.first[i]:words.first[i + 1]]
                    if old:
                        bits = bits | np.frombuffer(old, bool)
                    masks.append(bits.tobytes())
                named = [sorted(found.get(i, ())) for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), pa.array(masks, pa.binary()), pa.array(named, pa.list_(pa.string()))],
                    names=[*columns, "hits", "items"])
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``hits`` (one byte per word, 1 inside a benchmark window) and ``items`` (their item ids).

    Words are runs of digits, letters and non-ASCII characters after lower-casing
    A-Z.  Null texts have no words; columns named hits or items are replaced;
    an item without id is reported as the empty string.
    """
    docs = docs.drop("hits", "items")
    columns = docs.columns
    kinds = StructType([f for f in docs.schema.fields]).add("hits", BinaryType()).add("items", ArrayType(StringType()))
    benchmark = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // AUTOMATON_BYTES
    out = docs.withColumns({"hits": F.lit(None).cast("binary"), "items": F.array().cast("array<string>")})
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        out = out if block == 0 else stored(out)
        out = out.mapInArrow(_mark([r.text for r in items], [r.item_id for r in items], window, columns), kinds)
    return out


def _cut(columns: list[str], most: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hits = [np.frombuffer(x, bool) for x in part.column("hits").to_pylist()]
                share = np.array([x.mean() if len(x) else 0.0 for x in hits])
                texts = part.column("text").to_pylist()
                if share.any():
                    words = split_words(part.column("text"), ALNUM, lower=True)
                    for i in np.flatnonzero(share):
                        texts[i] = _without(texts[i], words, i, hits[i])
                stay = np.flatnonzero(share <= most)
                out = part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
                yield out.take(pa.array(stay)).select(columns)
    return run


def _without(text: str, words, number: int, hit: np.ndarray) -> str:
    """The text without its marked words and what stands between them; the rest is unchanged."""
    data = text.encode()
    a, b = words.first[number], words.first[number + 1]
    # the text's own bytes begin where its first word does, less what stands before that word
    start, end = words.start[a:b], words.end[a:b]
    shift = start[0] - _first_word(data)
    start, end = start - shift, end - shift
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    parts, at = [], 0
    for i, j in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
        parts.append(data[at:start[i]])
        at = end[j - 1]
    return b"".join([*parts, data[at:]]).decode()


def _first_word(data: bytes) -> int:
    lower = np.frombuffer(data.lower(), np.uint8)
    return int(np.argmax(ALNUM[lower]))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages; documents that consist of them by more than ``most`` are left out.

    Texts without a passage, null ones included, stay as they are.
    """
    columns = [c for c in docs.columns if c not in ("hits", "items")]
    kept = StructType([f for f in docs.schema.fields if f.name in columns])
    return benchmark_hits(docs, benchmark, window).mapInArrow(_cut(columns, most), kept)
