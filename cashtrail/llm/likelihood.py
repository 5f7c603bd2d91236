"""Log-probability of documents under a language model over words and their pieces.

A word's probability has two sources: how often training documents have it, and
the sum over all ways to put it together from the pieces of an existing vocabulary
(see :mod:`cashtrail.llm.lattice`), which gives new words a share as well.  Words that a
document already had are likelier to come again.  All of this adds up to one over all
possible texts, so scores of documents can be compared token by token.

Documents are worked on in slices of a few megabytes.  Every slice asks for the counts of
its different words, which are dealt out by their hash; so counts cover the whole
corpus, yet no task holds more than its range of words, and none of it passes
through the driver but the weights of the pieces.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.llm.lattice import PieceLattice
from cashtrail.llm.tables import groups, slices, stored
from cashtrail.llm.words import UNSPACED, split_words

#: Text bytes of a slice, and of those whose words make up one range.
SLICE, RANGE = 2_500_000, 32_000_000
#: Words in one step of the lattice.
WORDS = 20_000
#: Passes that fit the weights of pieces, and how many pieces the vocabulary's own scores count for.
PASSES, PRIOR = 2, 10_000
#: A document's own words weigh against the corpus as its length against this many tokens.
MEMORY = 2000

_SLICE_ROW = "slice binary, cut int, words array<string>, seen binary, {doc} pairs binary, times binary"


@dataclass
class Totals:
    """Training tokens, different ones, and those that occur once."""

    tokens: int
    kinds: int
    single: int


@cache
def _lattice(vocabulary: str) -> PieceLattice:
    return PieceLattice(vocabulary)


def _tokens(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Different tokens, and for each text and each of its tokens: text, token, times.  Every text ends with the empty token."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    full = pc.greater(pc.binary_length(words), 0)
    every = pa.concat_arrays([words.filter(full), pa.repeat(pa.scalar("", words.type), len(texts))]).dictionary_encode()
    text = np.concatenate([text.filter(full).to_numpy(), np.arange(len(texts))])
    pair, times = np.unique(text * len(every.dictionary) + every.indices.to_numpy(), return_counts=True)
    return every.dictionary, *np.divmod(pair, max(1, len(every.dictionary))), times


def _slices(ranges: int, schema: pa.Schema):
    """A row for each slice with its documents (cut -1), and one for each range with the words that it asks for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE, 50_000):
                name = uuid.uuid4().bytes
                words, text, token, times = _tokens(part.column("text"))
                learned = ~np.asarray(part.column("held_out"))
                seen = np.bincount(token, times * learned[text], minlength=len(words)).astype(np.int64)
                hashed, code = split_words(words, UNSPACED, False), np.zeros(len(words), np.uint64)
                code[hashed.text_of()] = hashed.code
                cut = (code % np.uint64(ranges)).astype(np.int64)
                order = np.argsort(cut, kind="stable")
                number = np.empty(len(order), np.int32)
                number[order] = np.arange(len(order))
                rows = [{"slice": name, "cut": -1, "doc_id": part.column("doc_id").to_pylist(), "held_out": (~learned).tolist(),
                         "kinds": np.bincount(text, minlength=part.num_rows).tolist(),
                         "pairs": number[token].tobytes(), "times": times.astype(np.int32).tobytes()}]
                edge = np.searchsorted(cut[order], np.arange(ranges + 1))
                words, seen = words.take(pa.array(order)), seen[order]
                yield pa.RecordBatch.from_pylist(rows, schema)
                asked = [(i, a, b) for i, (a, b) in enumerate(zip(edge.tolist(), edge[1:].tolist(), strict=False)) if b > a]
                for k in range(0, len(asked), 1000):
                    yield pa.RecordBatch.from_pylist(
                        [{"slice": name, "cut": i, "words": words[a:b].to_pylist(), "seen": seen[a:b].tobytes()} for i, a, b in asked[k:k + 1000]],
                        schema)
    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a range: its different words with their counts, and which of them each slice has."""
    for (cut,), group in groups(batches, "cut"):
        asked = group.column("words").combine_chunks()
        words = pc.list_flatten(asked).dictionary_encode()
        at = words.indices.to_numpy()
        seen = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in group.column("seen")])
        count = np.zeros(len(words.dictionary), np.int64)
        np.add.at(count, at, seen)
        edge = np.concatenate([[0], np.cumsum(pc.list_value_length(asked).to_numpy())])
        yield pa.RecordBatch.from_pydict({
            "cut": pa.array([cut], pa.int32()), "words": pa.array([words.dictionary.to_pylist()], pa.list_(pa.string())),
            "count": pa.array([count], pa.list_(pa.int64())), "slices": pa.array([group.column("slice").to_pylist()], pa.list_(pa.binary())),
            "places": pa.array([[at[a:b].astype(np.int32).tobytes() for a, b in zip(edge, edge[1:])]], pa.list_(pa.binary()))})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {c: batch.column(c)[i] for c in batch.schema.names}


def _numbers(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False)


def fit_pieces(ranges: DataFrame, vocabulary: str) -> np.ndarray:
    """Log weights of the vocabulary's pieces, fitted to words that training documents have once, as new words are most like those.

    The vocabulary's own scores are where the fit begins, and count as ``PRIOR`` pieces in it.
    """
    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(vocabulary)
        total = np.zeros(lattice.size)
        for row in _rows(batches):
            words = row["words"].values.filter(pa.array(_numbers(row["count"]) == 1)).to_pylist()
            for k in range(0, len(words), WORDS):
                total += lattice.expected_pieces(words[k:k + WORDS], weights)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

    lattice = _lattice(vocabulary)
    weights = lattice.scores
    for _ in range(PASSES):
        count = np.exp(lattice.scores) * PRIOR
        for row in ranges.select("words", "count").mapInArrow(use, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
            count[row.piece] += row.n
        with np.errstate(divide="ignore"):
            weights = np.log(count / count.sum())
    return weights


def _answer(vocabulary: str, weights: np.ndarray):
    """For each slice and range: counts and log-probabilities of the words asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, count = row["words"].values, _numbers(row["count"])
            spelled = np.concatenate([np.zeros(0), *(_lattice(vocabulary).log_probability(words[k:k + WORDS].to_pylist(), weights)
                                                     for k in range(0, len(words), WORDS))]).astype(np.float32)
            for name, places in zip(row["slices"].values, row["places"].values, strict=True):
                at = np.frombuffer(places.as_py(), np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()]), pa.array([row["cut"].as_py()], pa.int32()),
                                                  pa.array([count[at].tobytes()]), pa.array([spelled[at].tobytes()])],
                                                 names=["slice", "cut", "count", "spelled"])
    return run


def _score(totals: Totals, memory: float, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groups(batches, "slice"):
            group = group.sort_by("cut")
            count, spelled = (np.concatenate([np.frombuffer(x.as_py(), kind) for x in group.column(c).drop_null()])
                              for c, kind in (("count", np.int64), ("spelled", np.float32)))
            docs = {c: group.column(c)[0] for c in ("doc_id", "held_out", "kinds", "pairs", "times")}
            token, times = (np.frombuffer(docs[c].as_py(), np.int32) for c in ("pairs", "times"))
            edge = np.concatenate([[0], np.cumsum(_numbers(docs["kinds"]))])[:-1]
            base = np.log10((count + 0.1) / (totals.tokens + 0.1 * (totals.kinds + 1)))
            new = max(1, totals.single)  # what new words weigh, in tokens
            with np.errstate(divide="ignore"):
                p = np.logaddexp(np.log(count), np.log(new) + spelled) - np.log(totals.tokens + new)
            # The first time, a word has its share of the corpus; after that, also what the document itself has had.
            again = np.repeat(np.arange(len(times)), times - 1)
            had = np.arange(len(again)) - np.repeat(np.cumsum(times - 1) - (times - 1), times - 1) + 1
            drawn = np.log(memory) + p[token]
            drawn += np.bincount(again, np.log(memory * np.exp(p[token[again]]) + had), minlength=len(token))
            n = np.add.reduceat(times, edge, dtype=np.int64)
            past = np.concatenate([[0], np.cumsum(np.log(memory + np.arange(n.max())))])
            out = [docs["doc_id"].values, docs["held_out"].values, pa.array(n),
                   pa.array(np.add.reduceat(times * (count[token] > 0), edge, dtype=np.int64)), pa.array(np.full(len(n), totals.tokens)),
                   pa.array(np.add.reduceat(times * base[token], edge)), pa.array((np.add.reduceat(drawn, edge) - past[n]) / np.log(10))]
            yield pa.RecordBatch.from_arrays(out, schema=schema)
    return run


def log_likelihood(docs: DataFrame, vocabulary: str, memory: float = MEMORY) -> DataFrame:
    """Log10-probability of every text; the model learns from rows of ``docs`` whose column ``held_out`` is not true.

    ``vocabulary`` is the path of a SentencePiece model with byte pieces.  A-Z are
    lower-cased; tokens are words between white space and one end for each text.
    Returns one row per row of ``docs``: doc_id, held_out, n_tokens, n_known (tokens
    that training texts have), train_tokens, base_score (by smoothed counts of
    whole tokens alone) and score.  Null texts count as empty, and each repeated row by
    itself; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // RANGE
    kind = _SLICE_ROW.format(doc=f"doc_id array<{id_type}>, held_out array<boolean>, kinds array<int>,")
    empty = docs.sparkSession.createDataFrame([], kind)
    parts = stored(docs.mapInArrow(_slices(ranges, empty.toArrow().schema), kind))
    asked = parts.where("cut >= 0").select("slice", "cut", "words", "seen").repartition(ranges, "cut").sortWithinPartitions("cut")
    counted = stored(asked.mapInArrow(_count, "cut int, words array<string>, count array<long>, slices array<binary>, places array<binary>"))
    found = counted.select(F.explode("count").alias("n")).agg(
        F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    totals = Totals(*(x or 0 for x in found))
    answers = counted.mapInArrow(_answer(vocabulary, fit_pieces(counted, vocabulary)), "slice binary, cut int, count binary, spelled binary")
    known = parts.where("cut < 0").drop("words", "seen").unionByName(answers, allowMissingColumns=True)
    out = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    out_schema = docs.sparkSession.createDataFrame([], out).toArrow().schema
    return known.repartition(1 + size // (4 * SLICE), "slice").sortWithinPartitions("slice", "cut").mapInArrow(_score(totals, memory, out_schema), out)
