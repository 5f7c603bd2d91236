"""Importance resampling against a plain version, with longer runs of words and odd rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cashtrail.llm import queries
from cashtrail.llm.resampling import resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(docs, target, percent, least, longest, buckets):
    """{doc_id: (n_features, weight, score, rank)} from [(doc_id, text)]."""
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    source, aim = (Counter(b for _, text in rows for b in features(text)[1]) for rows in (docs, target))
    s, t = source.total(), aim.total()
    out, able = {}, []
    for i, text in docs:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if n >= least:
            able.append((-out[i][2], i))
    for rank, (_, i) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(x) for i, x in out.items()}


def found(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in df.collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_tables(spark, data_dir, name):
    docs, target = (pd.read_parquet(f"{data_dir}/{name}/{t}.parquet") for t in ("documents", "benchmark"))
    want = plain(list(zip(docs.doc_id, docs.text, strict=True)), [(None, t) for t in target.text], 10, 20, 1, 10_000)
    assert found(queries.benchmark_like_documents(spark, f"{data_dir}/{name}")) == want


@pytest.mark.parametrize("longest", [1, 3])
def test_longer_runs_and_odd_rows(spark, longest):
    random = np.random.default_rng(1)
    rows = [(i, " ".join(random.choice(["one", "Two", "drei-vier", "é", "5"], random.integers(0, 30)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "-- \n"), (103, "long " * 200_000), (104, "x" * 100_000)]
    target = [(0, "two two five é"), (1, None)]
    got = resample(spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, text string, rank string, score int"),
                   spark.createDataFrame(target, "item_id long, text string"), percent=30, least_words=5, longest=longest, buckets=50)
    assert found(got) == plain(rows, target, 30, 5, longest, 50)


def test_repeated_rows_and_empty_tables(spark):
    kind = "doc_id long, text string"
    rows = [(1, "a b c")] * 3 + [(None, "a b c"), (2, "d e f")]
    got = resample(spark.createDataFrame(rows, kind), spark.createDataFrame([], kind), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5]
    assert resample(spark.createDataFrame([], kind), spark.createDataFrame(rows, kind)).collect() == []
