"""Document likelihoods: counts and base scores against plain Python, the lattice against all segmentations, and odd rows."""

import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from cashtrail.llm import likelihood, queries
from cashtrail.llm.lattice import PieceLattice

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_lattice_sums_all_segmentations(vocabulary):
    lattice, model = PieceLattice(vocabulary), SentencePieceProcessor(model_file=vocabulary)
    weight = {model.id_to_piece(i): w for i, w in enumerate(lattice.scores.tolist()) if w > -math.inf and not model.is_byte(i)}
    words = ["", "the", "nation", "ë漢\U0001f600"]
    for word, got in zip(words, lattice.log_probability(words, lattice.scores), strict=True):
        chars, total = f"▁{word}\n", 0.0
        for cuts in itertools.product([False, True], repeat=len(chars) - 1):
            edge = [0, *(k for k, cut in enumerate(cuts, 1) if cut), len(chars)]
            parts = [chars[a:b] for a, b in itertools.pairwise(edge)]
            if all(p in weight or len(p) == 1 for p in parts):
                total += math.exp(sum(weight[p] if p in weight else sum(lattice.scores[lattice.first_byte + b] for b in p.encode())
                                      for p in parts))
        assert got == pytest.approx(math.log(total))
    assert lattice.expected_pieces(words, lattice.scores)[lattice.first_byte + 10] == pytest.approx(len(words))  # each ends once


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_tables(spark, data_dir, name):
    docs = pd.read_parquet(f"{data_dir}/{name}/documents.parquet")
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), ""] for i, t in zip(docs.doc_id, docs.text, strict=True)}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    count = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    n, kinds = count.total(), len(count)
    got = {r.doc_id: r for r in queries.document_likelihoods(spark, f"{data_dir}/{name}").collect()}
    assert len(got) == len(docs)
    for i, words in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(count[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / (n + 0.1 * (kinds + 1))) for w in words))
        assert -60 * len(str(words)) < r.score < 0


def test_probabilities_add_up_and_follow_the_text(spark, vocabulary):
    """Words of the corpus beat the same letters in another order, and short texts together have a probability of at most one."""
    train = [(i, "der Hund und die Katze und der Hund", False) for i in range(50)]
    asked = [(100, "der Hund", True), (101, "red dnuH", True), (102, "", True), *((200 + k, w, True) for k, w in enumerate("abcdefgh"))]
    docs = spark.createDataFrame(train + asked, "doc_id long, text string, held_out boolean")
    score = {r.doc_id: r.score for r in likelihood.log_likelihood(docs, vocabulary).collect()}
    assert score[100] > score[101] + 3
    assert np.sum(10.0 ** np.array([s for i, s in score.items() if i == 0 or i >= 100])) < 1


def test_odd_rows(spark, vocabulary):
    kind = "doc_id long, text string, held_out boolean, score string, words int"
    rows = [(1, None, None), (1, None, None), (None, "one two", False), (2, " \n", True), (3, "x" * 300_000, False), (4, "a " * 200_000, True)]
    got = likelihood.log_likelihood(spark.createDataFrame([(*r, None, 1) for r in rows], kind), vocabulary).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 3), (1, 1), (1, 1), (2, 1), (3, 2), (4, 200_001)]
    assert all(np.isfinite([r.score, r.base_score]).all() for r in got)
    assert likelihood.log_likelihood(spark.createDataFrame([], kind), vocabulary).collect() == []
    untaught = likelihood.log_likelihood(spark.createDataFrame([(1, "some text", True, None, 1)], kind), vocabulary).first()
    assert (untaught.train_tokens, untaught.n_known, untaught.base_score) == (0, 0, 0.0)
