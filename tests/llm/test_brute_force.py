"""Corpus operators against plain Python versions of what they promise, on the stored tables and on odd ones."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from cashtrail.llm import queries
from cashtrail.llm.licenses import PHRASES

SPACED = re.compile("[^\x20\x09-\x0d]+")
ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    if not os.path.isdir(f"{data_dir}/{request.param}"):
        pytest.skip("no such tables")
    return f"{data_dir}/{request.param}"


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def documents(folder, name="documents"):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def test_repeated_passages(spark, folder):
    docs = documents(folder)
    words = {i: SPACED.findall(t or "") for i, t in zip(docs.doc_id, docs.text, strict=True)}
    least = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            least.setdefault(tuple(words[i][k:k + 13]), i)
    found = rows(queries.repeated_passage_removal(spark, folder))
    assert len(found) == len(docs)
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - 12):
            if least[tuple(w[k:k + 13])] < i:
                gone.update(range(k, k + 13))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_near_duplicates(spark, folder):
    docs = documents(folder)
    sets, holders = {}, defaultdict(list)
    for i, t in zip(docs.doc_id, docs.text, strict=True):
        w = SPACED.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
        for s in sets[i]:
            holders[s].append(i)
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        common = defaultdict(int)
        for s in sets[i]:
            for j in holders[s]:
                common[j] += 1
        for j, n in common.items():
            if 100 * n >= 85 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    found = rows(queries.near_duplicate_documents(spark, folder))
    assert len(found) == len(docs)
    for i, s in sets.items():
        assert (found[i].n_shingles, found[i].component_id, found[i].kept) == (len(s), top(i), top(i) == i)


def test_benchmark_contamination(spark, folder):
    docs, items = documents(folder), documents(folder, "benchmark")
    windows = defaultdict(set)
    for i, t in zip(items.item_id, items.text, strict=True):
        w = ALNUM.findall((t or "").translate(LOWER))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    sizes = {len(w) for w in windows}
    found = rows(queries.benchmark_contamination(spark, folder))
    assert len(found) == len(docs)
    for i, t in zip(docs.doc_id, docs.text, strict=True):
        w, hit, names = ALNUM.findall((t or "").translate(LOWER)), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    names |= windows[tuple(w[k:k + size])]
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(names), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()


def test_license_phrases(spark, folder):
    docs = documents(folder)
    found = rows(queries.license_scan(spark, folder))
    assert len(found) == len(docs)
    for i, t in zip(docs.doc_id, docs.text, strict=True):
        w, at, labels = ALNUM.findall((t or "").translate(LOWER)), [], set()
        for phrase, label in PHRASES:
            p = phrase.split()
            places = [k for k in range(len(w) - len(p) + 1) if w[k:k + len(p)] == p]
            at += places
            labels |= {label} if places else set()
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted(labels))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_packing(spark, folder, tokenizer):
    docs = documents(folder)
    found = queries.packed_sequences(spark, folder).toPandas()
    pieces = {i: g.sort_values("start") for i, g in found.groupby("doc_id")}
    for i, t in zip(docs.doc_id, docs.text, strict=True):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in pieces[i].itertuples():
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, g in found.sort_values("offset").groupby("sequence_id"):
        assert g.offset.tolist() == [0, *g.length.cumsum()[:-1]]
        assert g.length.sum() <= 2048
    assert found.length.sum() / (found.sequence_id.nunique() * 2048) > 0.97


def test_fingerprints(spark, folder):
    docs = documents(folder).sort_values("doc_id", ascending=False)
    texts = [t or "" for t in docs.text]
    found = rows(queries.document_fingerprints(spark, folder))
    assert len(found) == len(docs)
    by_text = {}
    for i, t, f in zip(docs.doc_id, texts, [*texts[1:], texts[0]], strict=True):
        r = found[i]
        assert r.n_chars == len(t)
        edited = t[:len(t) - len(t) // 2] + f[:len(t) // 2]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_text.setdefault(t, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    long = [r for r in found.values() if r.n_chars > 500]
    assert np.mean([r.near_edited for r in long]) > 0.25 > 0.1 > np.mean([r.near_next for r in long])


def test_archives(spark, folder):
    pages = documents(folder, "pages")
    found = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                   for r in queries.page_archives(spark, folder).collect())
    last = pages.assign(html=pages.html.fillna("")).groupby("html").page_id.max()
    assert len(found) == len(pages)
    for (i, n, key, kind, other), (_, p) in zip(found, pages.sort_values("page_id").iterrows(), strict=True):
        body = (p.html or "").encode()
        assert (i, n, key) == (p.page_id, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (kind, other) == (("response", None) if last[p.html or ""] == i else ("revisit", last[p.html or ""]))


def test_language_accuracy(spark, folder):
    docs = documents(folder).set_index("doc_id")
    found = queries.language_predictions(spark, folder).toPandas().set_index("doc_id").join(docs.lang)
    held = found[found.held_out & found.lang.notna() & (found.lang_pred != "und")]
    assert len(found) == len(docs) and (held.lang_pred == held.lang).mean() > 0.97
    assert found.score.between(0, 1).all() and found[found.lang_pred != "und"].rejected.mean() < 0.01


def test_toxicity_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = documents(folder, "labels").set_index("doc_id")
    found = queries.toxicity_scores(spark, folder).toPandas().set_index("doc_id").join(labels.toxic, how="inner")
    held = found[found.held_out]
    assert (held.predicted == held.toxic).mean() > 0.97
