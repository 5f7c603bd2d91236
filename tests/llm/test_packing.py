"""Neighbours from the index against BM25 written out in plain Python."""

import os
import zlib
from math import log

import numpy as np
import pyarrow as pa
import pytest

from cashtrail.llm.packing import K1, B, Index, pack
from cashtrail.llm.words import UNSPACED, split_words


def test_neighbours_count_every_word_of_the_seed():
    rng = np.random.default_rng(7)
    texts = [[f"w{int(k)}" for k in rng.zipf(1.3, rng.integers(40, 200)) if k < 5000] for _ in range(80)]
    words = split_words(pa.array([" ".join(t) for t in texts]), UNSPACED, lower=True)
    index = Index(words.code, words.text_of(), np.diff(words.first))
    mean = sum(map(len, texts)) / len(texts)
    for seed in range(0, 80, 8):
        index.unused[:] = True
        index.unused[seed] = False
        score = np.zeros(len(texts))
        for word in set(texts[seed]):
            df = sum(word in t for t in texts)
            for i, t in enumerate(texts):
                n = t.count(word)
                score[i] += log(1 + (len(texts) - df + 0.5) / (df + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(t) / mean))
        found = index.neighbours(seed)
        assert len(found) == sum(score > 0) - 1
        assert np.allclose(score[found], np.sort(np.delete(score, seed))[::-1][:len(found)])


@pytest.mark.parametrize("token", ["<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>", "<|startoftext|>", "<|STARTOFTEXT|>"])
def test_special_tokens_count_only_as_written(spark, tokenizer, token):
    texts = {1: f"One {token} two", 2: f"x{token.upper()}y {token}", 3: "Plain words"}
    packed = pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: (r.doc_tokens, r.ids_crc32) for r in packed.collect()}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert got[i] == (len(ids), zlib.crc32(ids.tobytes()))
