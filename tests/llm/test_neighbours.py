"""Neighbours in the whole corpus against BM25 over one list of all postings."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cashtrail.llm.neighbours import K1, B, Shard, nearest, postings
from cashtrail.llm.packing import NEIGHBOURS, SEED_EVERY, pack
from tests.conftest import data_root


def every_score(texts: dict[int, str | None], seeds: list[int]) -> dict[int, np.ndarray]:
    """BM25 of all documents for each seed, in the order of ``texts``."""
    words = {i: (t or "").encode().lower().split() for i, t in texts.items()}  # of bytes, only A-Z are lower-cased
    counts = [Counter(w) for w in words.values()]
    length = np.array([c.total() for c in counts])
    found = defaultdict(list)
    for i, count in enumerate(counts):
        for word, n in count.items():
            found[word].append((i, n))
    found = {word: np.array(places).T for word, places in found.items()}
    out = {}
    for seed in seeds:
        score = np.zeros(len(texts))
        for word in set(words[seed]):
            at, n = found[word]
            score[at] += np.log1p((len(texts) - len(at) + 0.5) / (len(at) + 0.5)) * n * (K1 + 1) / (
                n + K1 * (1 - B + B * length[at] / length.mean()))
        out[seed] = score
    return out


def test_ten_best_neighbours_are_found(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.1", "documents.parquet")).select("doc_id", "text")
    rows = docs.toPandas()
    texts = dict(zip(rows.doc_id.tolist(), rows.text.tolist(), strict=True))
    seeds = [i for i in texts if i % SEED_EVERY == 0]
    found = nearest(docs.repartition(5), docs.where(f"doc_id % {SEED_EVERY} = 0"), 10).toPandas().groupby("seed")
    ids, hits, wanted = np.array(list(texts)), 0, 0
    for seed, score in every_score(texts, seeds).items():
        score[ids == seed] = 0
        best = ids[np.lexsort((ids, -score))[:min(10, (score > 0).sum())]]
        wanted += len(best)
        hits += len(set(best) & set(found.get_group(seed).doc_id)) if len(best) else 0
    assert wanted and hits / wanted > 0.99


def test_equal_texts_repeated_ids_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "Red green blue"), (3, "red green blue"), (4, "red"), (5, None), (6, ""),
                                  (None, "red green"), (7, "yellow"), (7, "green"), (8, " ")], "doc_id int, text string")
    found = nearest(docs, docs.where("doc_id in (3, 5, 6, 7, 8)"), 3).orderBy("seed", "rank").collect()
    assert [r.doc_id for r in found if r.seed == 3] == [1, 2, 4]  # 4 and 7 have one rare word each, the smaller id wins
    assert {r.seed for r in found} == {3, 7}
    assert not nearest(docs.limit(0), docs.limit(0), 3).count()


def test_scoring_many_seeds_needs_little_more_room_than_the_scores():
    texts = pa.array([" ".join(f"w{(i + 20 * k) % 1000}" for k in range(50)) for i in range(1000)])  # each word in one text of twenty
    word, text, often, length = postings(texts)
    shard = Shard([pa.array(range(1000))], [(word, text, often, length)])
    shard.prepare(length.mean())
    order = np.argsort(text, kind="stable")[:128 * 50]
    tracemalloc.start()
    score = shard.scores(text[order].astype(np.int64), word[order], np.ones(len(order)), 128)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * score.nbytes
    assert all((np.flatnonzero(row) % 20 == i % 20).all() and (row > 0).sum() == 50 for i, row in enumerate(score))


def test_neighbours_follow_their_seed(spark):
    """Two made-up subjects whose texts share no words: each seed's sequence goes on with its own subject."""
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{k}" for k in rng.integers(0, 60, 40))) for i in range(50, 75)]
    rows.append((100, " ".join(f"b{k}" for k in range(40))))
    packed = pack(spark.createDataFrame(rows, "doc_id long, text string"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), window=512).toPandas()
    order = packed[packed.start == 0].sort_values(["sequence_id", "offset"]).doc_id.tolist()
    for seed, rest in ((50, 0), (100, 1)):
        at = order.index(seed)
        assert all(i % 2 == rest for i in order[at + 1:at + 9])
