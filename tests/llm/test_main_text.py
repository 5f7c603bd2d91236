"""Main text of made-up pages whose wrappers have names like those of parts beside the article."""

import pytest

from cashtrail.llm.main_text import extract_main_text, main_text

WORDS = "Rivers carry sand and stones from the hills down to the sea, and leave them where the water slows. "
TEXT = f"<p>{WORDS * 3}</p><p>{WORDS * 4}</p>"
EXPECTED = f"{(WORDS * 3).strip()}\n\n{(WORDS * 4).strip()}"


@pytest.mark.parametrize("opening", [
    "<div class='layout has-sidebar'>", "<div class='content-with-sidebar'>", "<div class='post comments-open'>", "<form id='page-form'>",
    "<div class='widget'>", "<div role='dialog'>"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_keep_the_article(opening, tag):
    closing = "</form>" if "form" in opening[:5] else "</div>"
    side = "<div class='sidebar'><p>Other stories of the week</p></div><nav><a href=a>Home</a></nav>"
    assert main_text(f"<body>{opening}<{tag}>{TEXT}</{tag}>{side}{closing}<footer>Imprint</footer></body>") == EXPECTED
    assert main_text(f"<main>{opening}<article>{TEXT}</article>{side}{closing}</main>") == EXPECTED


@pytest.mark.parametrize("name", ["search", "related-work"])
def test_sections_of_an_article_stay(name):
    assert main_text(f"<article><p>{WORDS * 3}</p><section id='{name}'><p>{WORDS * 4}</p></section></article>") == EXPECTED


def test_long_comments_stay_out():
    comments = "".join(f"<article class='comment'><p>{i} I do not agree. {WORDS * 5}</p></article>" for i in range(20))
    assert main_text(f"<body><div>{TEXT}</div><div class='comments-area'>{comments}</div></body>") == EXPECTED


SHORT = "<h1>Title here</h1><p class=lead>A short lead.</p>"


def test_headings_leads_and_short_sections_without_an_article_tag():
    whole = f"Title here\n\nA short lead.\n\n{EXPECTED}"
    links = "<div><p><a href=a>More of this</a> <a href=b>And of that</a></p></div><nav>Menu</nav>"
    assert main_text(f"<body>{links}<div id=content>{SHORT}<div class=entry>{TEXT}</div></div>{links}</body>") == whole
    assert main_text(f"<body><section>{TEXT}</section><section><h2>Later</h2><p>It rained.</p></section></body>") == f"{EXPECTED}\n\nLater\n\nIt rained."


def test_unclosed_comments_leave_nothing():
    assert main_text(f"<article>{TEXT}</article><!-- oops <p>{WORDS * 9}") == EXPECTED
    assert main_text(f"<script><!-- var a;</script><article>{TEXT}</article>") == EXPECTED


def test_table_with_null_and_long_pages(spark):
    long = WORDS * 20_000
    rows = [(1, "u", None, 1), (2, None, "", 1), (3, "u", f"<article>{TEXT}</article>", 1), (3, "u", f"<article>{TEXT}</article>", 1),
            (None, "u", f"<body><p>{long}</p></body>", 1)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in got) == sorted(
        (i, t, len(t)) for i, t in ((1, ""), (2, ""), (3, EXPECTED), (3, EXPECTED), (0, long.strip())))
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
