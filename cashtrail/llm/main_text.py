"""Main text of web pages by composite text density.

A page becomes a tree.  Every node gets a density: characters per tag, lowered
where much of the text is links.  A node's score is the sum of its children's
densities, so the parent of many full paragraphs stands out.  From the best node
up to the body, the least density on the way is the threshold: neighbours that
reach it belong to the text too.  So do headings, leads and short sections beside it, if
the page doesn't mark its article and they aren't mostly links.  Parts that are not article text by their tag,
role or class name are left out, unless they turn out to hold the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from cashtrail.llm.tables import slices

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
#: Tags whose whole content is never article text.
_NEVER = frozenset("head title script style noscript template button select textarea input iframe object svg canvas video audio".split())
#: Tags of parts beside the article.
_BESIDE = frozenset("nav footer aside form dialog menu".split())
_TALK = r"comments?|disqus|replies|respond"
_WORD = (rf"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|side-?bar|widgets?|menu|nav|"
         rf"navbar|navigation|breadcrumbs?|{_TALK}|related|recommended|share|sharing|social|newsletter|subscribe|signup|login|search|footer|"
         r"masthead|site-header|page-header|pagination|toolbar|hidden)")
#: Whole class names and ids that mark such parts: these words, also with one for the place before or for the kind of box behind.
_NAMES = re.compile(rf"(?:(?:site|page|main|primary|secondary)[_-])?{_WORD}(?:[_-](?:{_WORD}|posts|articles|links?|list|items?|area|box|bar|block|"
                    r"container|wrapper|section|slot|unit|buttons?|icons|form))*", re.IGNORECASE)
_TALKS = re.compile(rf"(?:{_TALK})(?:[_-].*)?", re.IGNORECASE)
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu menubar".split())
#: Tags of written text: parts with one of these belong to an article that has no tag of its own.
_PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
#: An open tag of the first kind ends when one of the second begins.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"},
}
_SCOPES = frozenset("ul ol dl table body article section div main td th".split())


class _Node:
    __slots__ = ("tag", "parent", "children", "drop", "beside", "talk", "chars", "tags", "link_chars", "link_tags", "density", "first", "last", "prose")

    def __init__(self, tag: str, parent: _Node | None, drop: bool, first: int):
        self.tag, self.parent, self.drop, self.first, self.last = tag, parent, drop, first, first
        self.prose = tag in _PROSE
        self.beside = self.talk = False  # a part beside the article by its looks; one with readers' comments
        self.children: list[_Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


class _Tree(HTMLParser):
    """Builds the nodes; ``pieces`` are the texts in page order, with None where a block begins or ends."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("body", None, False, 0)
        self.pieces: list[str | None] = []
        self.nodes = [self.root]
        self.ending = False

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment that is never closed goes on to the end of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 and self.ending else end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag == "br":
            self.pieces.append(" ")
            return
        if tag not in _INLINE:
            self._leave({"p"}, _SCOPES)
            self.pieces.append(None)
        if tag in _CLOSES:
            self._leave(_CLOSES[tag], _SCOPES - _CLOSES[tag])
        if tag in _VOID:
            return
        node = _Node(tag, self.at, self.at.drop or tag in _NEVER, len(self.pieces))
        node.beside = tag in _BESIDE or tag == "header" and not self._within("article", "main")
        if not node.drop and attrs and tag not in ("article", "main"):
            for name, value in attrs:
                if value and name in ("class", "id"):
                    found = [x for x in value.split() if _NAMES.fullmatch(x)]
                    if found and (name == "class" or tag != "section" and not self._within("article", "main")):  # ids there are headings
                        node.beside, node.talk = True, node.talk or any(map(_TALKS.fullmatch, found))
                elif value and (name == "role" and value in _ROLES or name == "aria-hidden" and value == "true") or name == "hidden":
                    node.beside = True
        self.at.children.append(node)
        self.nodes.append(node)
        self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in ("html", "body"):
            return
        if tag not in _INLINE:
            self.pieces.append(None)
        self._leave({tag}, frozenset() if tag not in _INLINE and tag != "p" else _SCOPES)

    def handle_data(self, data: str) -> None:
        if not self.at.drop:
            self.pieces.append(data)
            n = len(data) if not data.isspace() else 0
            self.at.chars += n

    def _within(self, *tags: str) -> bool:
        node = self.at
        while node is not None:
            if node.tag in tags:
                return True
            node = node.parent
        return False

    def _leave(self, tags: set[str], stop: frozenset[str] | set[str]) -> None:
        """Close the nearest open node of these tags, if it is not outside a scope."""
        node = self.at
        while node.parent is not None and node.tag not in tags:
            if node.tag in stop:
                return
            node = node.parent
        if node.parent is not None:
            while self.at is not node.parent:
                self.at.last = len(self.pieces)
                self.at = self.at.parent


def _leave_out(tree: _Tree) -> None:
    """Drop the parts beside the article, but none that holds the article itself.

    Text counts for the innermost such part around it.  A part holds the article
    if it has an ``article`` or ``main`` and most text, or far more text than the
    page around all parts; readers' comments may be longer than the article.
    """
    body = tree.root
    part, plain, links, marked = {body: body}, {body: body.chars}, {body: False}, set()
    for node in tree.nodes[1:]:
        if node.drop:
            continue
        part[node] = own = node if node.beside else part[node.parent]
        if node.beside:
            plain[node] = 0
            node.talk |= part[node.parent].talk
        links[node] = links[node.parent] or node.tag == "a"
        plain[own] += 0 if links[node] else node.chars
        if node.tag in ("article", "main"):
            marked.add(own)
    home = max((p for p in marked if not (p.talk and plain[body])), key=plain.__getitem__, default=body)
    if plain[home] < (4 if body in marked else 1) * plain[body]:
        home = body
    if home is body and (body not in marked or plain[body] < 50):
        most = max((p for p in plain if not p.talk), key=plain.__getitem__)
        if plain[most] > 4 * max(plain[body], 50):
            home = most
    while home is not None:
        home.beside = False
        home = home.parent
    for node in tree.nodes[1:]:
        if node.parent.drop:
            node.drop = True
        elif node.beside and not node.drop:
            tree.pieces[node.first:node.last] = [None if p is None else "" for p in tree.pieces[node.first:node.last]]
            node.drop = True


def _weigh(nodes: list[_Node]) -> None:
    """Fill in sums and densities, from the leaves up."""
    for node in reversed(nodes):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None and not node.drop:
            above = node.parent
            above.chars += node.chars
            above.prose |= node.prose and node.chars > 0
            above.tags += node.tags + 1
            above.link_chars += node.link_chars
            above.link_tags += node.link_tags
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.chars and not node.drop:
            plain = max(1, node.chars - node.link_chars)
            base = log(node.chars / plain * node.link_chars + share * node.chars + e)
            ratio = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * log(max(1.0, ratio)) / max(0.5, log(base))


def main_text(html: str | None) -> str:
    """Text of the article in a page; blocks joined by an empty line, white space in a block by one space."""
    tree = _Tree()
    tree.feed(html or "")
    tree.ending = True
    tree.close()
    while tree.at is not None:
        tree.at.last = len(tree.pieces)
        tree.at = tree.at.parent
    _leave_out(tree)
    _weigh(tree.nodes)
    live = [n for n in tree.nodes if not n.drop and n.chars]
    if not live:
        return ""
    best = max(live, key=lambda n: sum(c.density for c in n.children))
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    marked = [i for i, n in enumerate(path) if n.tag in ("article", "main")]
    if marked:  # an article's own tag tells where it begins and ends
        path = path[marked[0]:]
    threshold = min(n.density for n in path)
    spans = [(path[0].first, path[0].last)]
    for inner, outer in zip(path, path[1:]):
        spans += [(c.first, c.last) for c in outer.children if c is not inner and not c.drop and c.chars and (
            c.density >= threshold or not marked and c.prose and 3 * c.link_chars <= c.chars)]
    blocks, current = [], []
    for first, last in sorted(spans):
        for piece in [*tree.pieces[first:last], None]:
            if piece is not None:
                current.append(piece)
            elif current:
                if text := " ".join("".join(current).split()):
                    blocks.append(text)
                current = []
    return "\n\n".join(blocks)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html", rows=500):
            texts = [main_text(h) for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html); a null html has no text."""
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(_extract, f"page_id {kind}, url string, text string, n_chars long")
