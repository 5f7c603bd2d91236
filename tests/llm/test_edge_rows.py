"""Corpus operators on rows made up for these tests: nulls, ties, repeated rows, long words, clashing columns, empty tables."""

import os

import numpy as np
import pytest

from cashtrail.llm import (
    decontamination, fingerprints, language_id, licenses, main_text, near_duplicates, packing, repeated_passages, toxicity, warc,
)

SCHEMA = "doc_id long, text string, lang string, score string, hits int, n_words int, extra double"
PASSAGE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, f"Intro here. {PASSAGE} the end", "en", "x", 1, 1, None),
    (2, f"Another start {PASSAGE} and another end of it", "en", None, None, None, 1.0),
    (2, f"Another start {PASSAGE} and another end of it", "en", None, None, None, 1.0),
    (3, None, "en", None, None, None, None),
    (4, "", None, None, None, None, None),
    (5, " \t\n ", "en", None, None, None, None),
    (None, "no id but some words", "en", None, None, None, None),
    (6, "x" * 300_000, "de", None, None, None, None),
    (7, "\U0001f600 1234 --- ", None, None, None, None, None),
    (8, "Licensed under the Apache License, Version 2.0", "en", None, None, None, None),
]


@pytest.fixture(scope="module", params=["rows", "empty"])
def docs(spark, request):
    return spark.createDataFrame(ROWS if request.param == "rows" else [], SCHEMA)


def test_near_duplicates(docs):
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    if got:
        by_id = {r.doc_id: r for r in got}
        assert by_id[2].component_id == 1 and by_id[3].n_shingles == by_id[5].n_shingles == 0 and by_id[8].n_shingles == 3
        assert by_id[None].component_id is None


def test_repeated_passages(docs):
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(got) == docs.count()
    if got:
        texts = {r.doc_id: r.text for r in got}
        assert texts[1] == ROWS[0][1] and texts[2] == "Another start and another end of it"
        assert texts[3] is None and texts[5] == " \t\n " and texts[6] == "x" * 300_000


def test_decontamination(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, "some words"), (None, None), (3, "")], "item_id long, text string")
    got = decontamination.remove_benchmark_passages(docs, items, most=0.99).collect()
    assert len(got) == docs.count()
    if got:
        texts = {r.doc_id: r.text for r in got}
        assert texts[1] == "Intro here.  the end" and texts[None] == "no id but " and texts[3] is None and texts[7] == ROWS[8][1]
    assert decontamination.remove_benchmark_passages(docs, items.limit(0)).count() == docs.count()


def test_licenses(docs):
    got = {r.doc_id: r for r in licenses.license_notices(docs).collect()}
    if got:
        assert got[8].labels == ["apache-2"] and got[8].n_base == 1 and got[3].n_words == 0


def test_language(docs):
    got = language_id.identify(docs, language_id.fit(docs)).collect()
    assert len(got) == docs.count()
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.doc_id in (3, 4, 5, 7))


def test_toxicity(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (9, None)], "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)


def test_neutral_mentions_do_not_raise_the_score():
    """Made-up hostile and friendly sentences; the hostile ones name one group far more often."""
    bad = [f"those muslims are vile trash number{i}" for i in range(60)]
    good = [f"the christians next door are kind number{i}" for i in range(60)]
    texts, label = bad + good, np.array([1.0] * 60 + [0.0] * 60)
    import pyarrow as pa
    pair = pa.array(["the muslims next door", "the christians next door"])
    gap = {}
    for weight in (0.0, 5.0):
        toxicity.FAIRNESS, before = weight, toxicity.FAIRNESS
        scores = toxicity.learn(texts, label).score(pair)
        toxicity.FAIRNESS = before
        gap[weight] = abs(scores[0] - scores[1])
    assert gap[5.0] < 0.5 * gap[0.0]


def test_fingerprints(docs):
    got = fingerprints.compared_fingerprints(docs).collect()
    assert len(got) == docs.count()
    assert len({r.fingerprint for r in got if r.n_chars == 0}) <= 1


def test_packing(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack(docs, path).toPandas()
    assert (got.groupby("doc_id", dropna=False).length.sum() > 0).all() and got.doc_id.nunique(dropna=False) == (9 if len(got) else 0)


def test_archives(spark):
    pages = spark.createDataFrame([(1, "http://a", "<p>x"), (2, None, "<p>x"), (3, "b c", None), (None, "d", "<p>x")],
                                  "page_id long, url string, html string")
    for some in (pages, pages.limit(0)):
        folder = warc.archive_folder(spark)
        got = {r.page_id: r for r in warc.read_archives(warc.write_archives(some, folder), folder, payload=True).collect()}
        assert len(got) == some.count()
        if got:
            assert got[1].record_type == "revisit" and got[1].refers_to == 2 and got[1].payload_bytes == 4
            assert bytes(got[2].payload) == b"<p>x" and got[3].payload_bytes == 0 and got[None].record_type == "response"


def test_damaged_archive():
    record = warc._record(1, "http://a", b"text", None, False)
    import io
    [whole] = warc.members(io.BytesIO(record))
    assert warc.parse(whole)["payload"] == b"text"
    with pytest.raises(ValueError):  # a byte changed on purpose
        warc.parse(whole.replace(b"text\r\n", b"tent\r\n"))
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(record[:-20])))


def test_main_text():
    """A made-up page with all the parts that do not belong to an article."""
    body = "<p>First paragraph, with a <a href=x>link</a>&nbsp;and &amp; sign.<p>Second\n  paragraph of <b>the text<br>goes on here."
    page = (f"<html><head><title>T</title></head><body><header><h2>Site</h2></header><nav><a href=a>Menu</a></nav>"
            f"<div class='cookie-notice'>We use cookies</div><div id='sidebar'><p>Side</div><article><h1>Title</h1>{body}</b></article>"
            f"<div class='comments'><p>I disagree with every word of this long article</div><form>Name<input></form>"
            f"<script>var a = '<p>no</p>';</script><footer>Foot</footer></body></html>")
    assert main_text.main_text(page) == ("Title\n\nFirst paragraph, with a link and & sign.\n\nSecond paragraph of the text goes on here.")
    assert main_text.main_text(page.replace("article", "div")) == main_text.main_text(page)
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<script>x</script>") == ""
    assert main_text.main_text("plain words") == "plain words"


def test_near_duplicates_with_an_id_that_has_words_once(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (2, f"{text} more"), (2, None), (3, ""), (3, text)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got if r.n_shingles} == {1}


def test_many_small_archives_are_read_by_several_tasks(spark):
    folder = warc.archive_folder(spark)
    pages = spark.range(64).selectExpr("id AS page_id", "'u' AS url", "cast(id AS string) AS html").repartition(32)
    records = warc.read_archives(warc.write_archives(pages, folder), folder)
    assert records.count() == 64
    assert records.rdd.getNumPartitions() >= 4
