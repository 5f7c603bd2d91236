"""Toxicity scores from a linear classifier that is held to treat identity groups alike.

Features are whole words and pieces of words.  Labelled texts that name a group
of people are also shown with another group in its place, and every change of
score between the two is penalised.  So the mere mention of a group, common as it
is in hostile texts, does not make a neutral text suspicious.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from cashtrail.llm.tables import slices
from cashtrail.llm.words import ALNUM, mixed, split_words

#: Labelled texts that are learned from, about; a hash of the id picks them.
LABELLED_ROWS = 8000
#: Features that are kept: present in so many learned texts, and the most telling ones.
LEAST_TEXTS, FEATURES = 5, 1000
PIECES = (4, 5, 6)
#: Weights of the penalties for score changes between swapped texts, and for large coefficients.
FAIRNESS, RIDGE = 1.0, 0.001
#: Names of groups of people; each is swapped for the next one in its row.
IDENTITIES = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"), ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"), ("disabled", "blind", "deaf"), ("old", "young"),
)
_NEXT = {name: row[(i + 1) % len(row)] for row in IDENTITIES for i, name in enumerate(row)}
_GROUP = re.compile(r"\b(?:" + "|".join(_NEXT) + r")\b", re.IGNORECASE)


def swapped(text: str) -> str:
    """The text with every group of people replaced by another."""
    return _GROUP.sub(lambda m: _NEXT[m[0].lower()], text)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for every word and every piece of a word of a fixed number of bytes; repeats included."""
    words = split_words(column, ALNUM, lower=True)
    doc = words.text_of()
    docs, codes = [doc], [words.code]
    owner = np.repeat(doc, words.end - words.start)
    data = words.data.astype(np.uint64)
    first = np.flatnonzero(ALNUM[words.data])
    word = np.repeat(np.arange(len(doc)), words.end - words.start)
    for size in PIECES:
        n = len(first) - size + 1
        if n <= 0:
            continue
        good = word[:n] == word[size - 1:]
        at = first[:n][good]
        code = np.full(len(at), size, np.uint64)
        for k in range(size):
            code = (code << np.uint64(8)) | data[at + k]
        docs.append(owner[:n][good])
        codes.append(mixed(code))
    return np.concatenate(docs), np.concatenate(codes)


@dataclass
class ToxicityModel:
    codes: np.ndarray  # sorted features
    weights: np.ndarray
    bias: float

    def present(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, feature number) pairs of the known features."""
        doc, code = features(column)
        if not len(self.codes) or not len(code):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        known = self.codes[at] == code
        pair = np.unique(doc[known] * len(self.codes) + at[known])
        return pair // len(self.codes), pair % len(self.codes)

    def score(self, column: pa.Array) -> np.ndarray:
        doc, at = self.present(column)
        return 1 / (1 + np.exp(-self.bias - np.bincount(doc, self.weights[at], len(column))))


def learn(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Choose telling features, then fit their weights by gradient descent on loss and penalties."""
    if not 0 < toxic.sum() < len(toxic):
        share = toxic.mean() if len(toxic) else 0.5
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 8.0 * (share - 0.5))
    seen = []
    for start in range(0, len(texts), 500):
        doc, code = features(pa.array(texts[start:start + 500], pa.string()))
        order = np.lexsort((doc, code))
        doc, code = doc[order], code[order]
        new = np.append(True, (doc[1:] != doc[:-1]) | (code[1:] != code[:-1])) if len(doc) else np.zeros(0, bool)
        code, hit = code[new], toxic[start:start + 500][doc[new]]
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1])) if len(code) else np.zeros(0, np.int64)
        seen.append((code[first], np.diff(np.append(first, len(code))), np.add.reduceat(hit, first) if len(first) else first))
    code, at = np.unique(np.concatenate([s[0] for s in seen]), return_inverse=True)
    n = np.bincount(at, np.concatenate([s[1] for s in seen]))
    bad = np.bincount(at, np.concatenate([s[2] for s in seen]))
    rate = (bad + toxic.mean()) / (n + 1)
    gain = n * (rate * np.log(rate / toxic.mean()) + (1 - rate) * np.log((1 - rate) / (1 - toxic.mean())))  # information on the label
    gain[n < LEAST_TEXTS] = -1
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    model = ToxicityModel(np.sort(code[best[gain[best] > 0]]), np.zeros((gain[best] > 0).sum()), 0.0)

    pairs = [i for i, t in enumerate(texts) if _GROUP.search(t)]
    doc, at = model.present(pa.array(texts, pa.string()))
    other_doc, other_at = model.present(pa.array([swapped(texts[i]) for i in pairs], pa.string()))
    w, bias, size = model.weights, float(np.log(toxic.mean() / (1 - toxic.mean()))), len(model.weights)
    square, rate = np.full(size + 1, 1e-8), 0.3
    for _ in range(300):
        z = np.bincount(doc, w[at], len(texts)) + bias
        error = (1 / (1 + np.exp(-z)) - toxic) / len(texts)
        slope = np.bincount(at, error[doc], size) + RIDGE * w / max(1, toxic.sum()) ** 0.5
        if pairs:
            gap = z[pairs] - bias - np.bincount(other_doc, w[other_at], len(pairs))
            full = np.zeros(len(texts))
            full[pairs] = 2 * FAIRNESS * gap / len(texts)
            slope += np.bincount(at, full[doc], size) - np.bincount(other_at, full[pairs][other_doc], size)
        slope = np.append(slope, error.sum())
        square += slope**2
        step = rate * slope / np.sqrt(square)
        w = w - step[:-1]
        bias -= step[-1]
    model.weights, model.bias = w, bias
    return model


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, toxic = [], []
    for batch in batches:
        texts += [t or "" for t in batch.column("text").to_pylist()]
        toxic += batch.column("toxic").to_pylist()
    model = learn(texts, np.array(toxic, float))
    yield pa.RecordBatch.from_arrays([pa.array([model.codes.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([model.bias])],
                                     names=["codes", "weights", "bias"])


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from documents (doc_id, text) with a label (doc_id, toxic 0 or 1) for at most about ``rows`` of them."""
    labels = labels.select("doc_id", F.col("toxic").cast("double")).where("toxic in (0, 1)").dropDuplicates(["doc_id"])
    n = labels.count()
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < rows / max(1, n))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
    found = sample.repartition(1).sortWithinPartitions("text").mapInArrow(_fit, "codes binary, weights binary, bias double").first()
    if found is None:
        return learn([], np.zeros(0))
    return ToxicityModel(np.frombuffer(found.codes, np.uint64), np.frombuffer(found.weights), found.bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, for every whole text; texts without known words get the base score."""
    docs = docs.drop("score")
    columns, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), pa.array(shared.value.score(part.column("text")))], names=[*columns, "score"])

    return docs.mapInArrow(run, StructType([f for f in docs.schema.fields]).add("score", DoubleType()))
