"""Language identification by nearest centroid over TF-IDF vectors of letter n-grams.

Texts become normalised vectors of hashed n-grams (log counts times inverse
document frequency).  Every language has several centroids, found by clustering
its texts, so that one language may look different from genre to genre.  A text
takes the language of the centroid with the highest cosine.  Cosines grow with
length, so a text is rejected when it is much farther from its centroid than
texts of that language with about as many different n-grams usually are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from cashtrail.llm.tables import groups, slices, stored
from cashtrail.llm.words import ALNUM, LOWER, mixed, utf8

FEATURES = 1 << 13
SIZES = (2, 3, 4)
#: Texts whose vectors are held in memory together.
AT_ONCE = 256
#: Labelled texts per language that the centroids are learned from, about, and centroids per language.
ROWS_PER_LANGUAGE, CENTROIDS = 1000, 4
#: Texts at less than this share of the usual cosine are rejected; it is taken from so many texts of similar length.
REJECT, ALIKE = 0.4, 50
UNKNOWN = "und"
_LETTER = ALNUM.copy()
_LETTER[0x30:0x3A] = False


def counts(column: pa.Array) -> np.ndarray:
    """Hashed n-gram counts of each text; other characters than letters count as spaces."""
    data, offsets = utf8(column)
    n = len(column)
    data = LOWER[data]
    data = np.where(_LETTER[data], data, np.uint8(0x20)).astype(np.uint64)
    doc = np.repeat(np.arange(n), np.diff(offsets))
    total = np.zeros(n * FEATURES, np.int64)
    code = data
    for size in range(2, max(SIZES) + 1):
        code = (code[:-1] << np.uint64(8)) | data[size - 1:]
        if size in SIZES and len(code):
            inside = doc[:len(code)] == doc[size - 1:]
            slot = (mixed(code) >> np.uint64(51)).astype(np.int64)
            total += np.bincount((doc[:len(code)] * FEATURES + slot)[inside], minlength=n * FEATURES)
    return total.reshape(n, FEATURES)


def vectors(column: pa.Array, weight: np.ndarray) -> np.ndarray:
    """Normalised vectors of all texts; counts, which take several times their room, are held for a part of the texts at a time."""
    out = np.empty((len(column), FEATURES), np.float32)
    for i in range(0, len(column), AT_ONCE):
        x = np.log1p(counts(column.slice(i, AT_ONCE)).astype(np.float32)) * weight
        out[i:i + AT_ONCE] = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    return out


def has_letter(column: pa.Array) -> np.ndarray:
    return np.array([t is not None and any(map(str.isalpha, t)) for t in column.to_pylist()], bool)


def clustered(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of normalised vectors by cosine; each starts at the vector worst covered so far."""
    centers = x.mean(axis=0, keepdims=True)
    while len(centers) < min(k, len(x)):
        centers = np.vstack([centers, x[np.argmin((x @ centers.T).max(axis=1))]])
    for _ in range(rounds):
        near = (x @ centers.T).argmax(axis=1)
        centers = np.stack([x[near == i].mean(axis=0) for i in np.unique(near)])
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
    return centers


def usual_cosines(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Median number of different n-grams and median cosine of groups of texts, from short to long.

    Each half of the texts is compared with centroids of the other half, since
    centroids lie closer to their own texts.  One text alone tells nothing.
    """
    if len(x) < 2:
        return np.zeros(1), np.zeros(1)
    cosine, half = np.empty(len(x)), np.arange(len(x)) % 2 == 0
    for part in (half, ~half):
        cosine[part] = (x[part] @ clustered(x[~part], CENTROIDS).T).max(axis=1)
    size = (x > 0).sum(axis=1)
    alike = np.array_split(np.argsort(size, kind="stable"), max(1, len(x) // ALIKE))
    return np.array([np.median(size[g]) for g in alike]), np.array([np.median(cosine[g]) for g in alike])


@dataclass
class LanguageModel:
    weight: np.ndarray  # inverse document frequency of each feature
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    usual: dict[str, tuple[np.ndarray, np.ndarray]]  # numbers of n-grams and usual cosines of each language

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Nearest language and cosine of each text, and whether it is rejected; unknown without letters."""
        x = vectors(column, self.weight)
        cosine = x @ self.centroids.T
        best, known = np.array(self.languages, object)[cosine.argmax(axis=1)], has_letter(column)
        score, size, rejected = np.clip(cosine.max(axis=1), 0, 1), np.sqrt((x > 0).sum(axis=1)), ~known
        for lang, (sizes, cosines) in self.usual.items():  # below the shortest texts, cosines fall with the root of the size
            usual = np.interp(size, np.append(0, np.sqrt(sizes)), np.append(0, cosines))
            rejected |= (best == lang) & (score < REJECT * usual)
        return np.where(known, best, UNKNOWN).tolist(), np.where(known, score, 0).astype(float), rejected


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for part in slices(batch, "text", 1_000_000, AT_ONCE):
            total += (counts(part.column("text")) > 0).sum(axis=0)
            n += part.num_rows
    yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tobytes()])], names=["n", "df"])


def _cluster(weight: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang,), group in groups(batches, "lang"):
            x = vectors(group.column("text").combine_chunks(), weight)
            centers = clustered(x, CENTROIDS)
            sizes, cosines = usual_cosines(x)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.array([centers.astype(np.float32).tobytes()]), pa.array([sizes.tolist()], pa.list_(pa.float64())),
                 pa.array([cosines.tolist()], pa.list_(pa.float64()))], names=["lang", "centers", "sizes", "cosines"])
    return run


def fit(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from (doc_id, text, lang); rows without a text with letters or without lang are passed over.

    A hash of the id picks about ``rows_per_language`` texts of each language.
    With nothing to learn from, every text with letters is ``und`` and accepted.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text rlike '\\\\p{L}'")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.ones(FEATURES, np.float32), [UNKNOWN], np.zeros((1, FEATURES), np.float32), {})
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, rows_per_language / n)])
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < F.element_at(share, F.col("lang"))
    sample = stored(labelled.where(picked | (F.element_at(share, F.col("lang")) > 0.5)).select("text", "lang"))
    parts = sample.select("text").mapInArrow(_frequencies, "n long, df binary").collect()
    n, df = sum(r.n for r in parts), sum(np.frombuffer(r.df, np.int64) for r in parts)
    weight = np.log((1 + n) / (1 + df)).astype(np.float32) + np.float32(0.1)
    found = sample.repartition("lang").sortWithinPartitions("lang").mapInArrow(
        _cluster(weight), "lang string, centers binary, sizes array<double>, cosines array<double>").orderBy("lang").collect()
    centers = [np.frombuffer(r.centers, np.float32).reshape(-1, FEATURES) for r in found]
    return LanguageModel(weight, [r.lang for r, c in zip(found, centers, strict=True) for _ in c], np.concatenate(centers),
                         {r.lang: (np.array(r.sizes), np.array(r.cosines)) for r in found})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score (cosine, 0 to 1) and rejected for every whole text.

    Texts without any letter, null ones included, are ``und`` with score 0 and
    rejected.  Columns of these names are replaced; only ``text`` is looked at.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    columns, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1_000_000, AT_ONCE):
                names, score, rejected = shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                    names=[*columns, "lang_pred", "score", "rejected"])

    kinds = StructType([f for f in docs.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType())
    return docs.mapInArrow(run, kinds.add("rejected", BooleanType()))


def held_out(doc_id: Column | str, parts: int, part: int) -> Column:
    """True for documents whose id, hashed as text, falls into the given part; these are never learned from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
