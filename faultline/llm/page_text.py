"""Main text of web pages, by a tree-structured graphical model over the DOM.

Every block element is a node that is boilerplate, content, or a mixture of
both below it.  Its tag, names, links and length speak for one of these states,
and parents speak for their children.  Sum-product messages, up and then down
the tree, give each node's marginal; text in content nodes is kept.

The model is a table of counts learned from labelled pages: made-up layouts
with marked content, and a bounded sample of the pages at hand whose own markup
says where their article is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.words import as_array, slices

BOILERPLATE, MIXED, CONTENT = range(3)
#: Pages from the table that are used for training, chosen by a hash of their id.
SAMPLE = 400
EXTRACTED = "page_id long, url string, text string, n_chars long"

#: Elements that flow inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = set("script style title template noscript iframe object svg textarea select option datalist".split())
#: Open elements that an element closes implicitly, up to the nearest of the barriers.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BARRIERS = set("ul ol dl table body html article section div td th".split())

ROLES = {
    "article": "article main",
    "frame": "nav header footer aside form menu dialog button fieldset",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p blockquote pre figure figcaption address details summary",
    "list": "ul ol li dl dt dd table tbody thead tr td th",
}
ROLE = {tag: role for role, tags in ROLES.items() for tag in tags.split()}
#: Words in class, id and role attributes that authors use for either kind of block.
FRAME_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|alert|popup|modal|overlay"
    r"|comments?|respond|replies|disqus|side-?bar|widget|menu|nav\w*|breadcrumbs?|toolbar|foot(?:er)?|header|masthead"
    r"|copyright|legal|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|pagination"
    r"|pager|tags|skip|complementary|contentinfo)(?:$|[^a-z])"
)
CONTENT_NAMES = re.compile(
    r"(?:^|[^a-z])(?:article\w*|content|post|entry|story|main|text|body|prose|article-?body|post-?content)(?:$|[^a-z])"
)

#: Made-up pages for training.  ``data-main`` marks the elements that hold the article.
LAYOUTS = [
    """<body><header class="site-header"><a href="/">Site</a></header><div class="cookie-notice">We use cookies on this
    site to count visits.<button>Accept</button></div><div id="wrapper"><div class="sidebar"><ul><li><a href="/1">One</a>
    <li><a href="/2">Two</a></ul></div><div class="post-content" data-main><h1>A title</h1><p>A first paragraph that says
    what happened, in some detail, and goes on for a while.</p><p>Another paragraph with a <a href="/3">link</a> and more
    to say about the matter at hand.</p><ul><li>a point</li><li>another point</li></ul></div><div class="comments"><h3>
    Comments</h3><p>I liked this article very much and would like to read more of the same kind.</p><p>Me too.</p></div>
    </div><div class="footer">Copyright, all rights reserved. <a href="/t">Terms</a></div></body>""",
    """<body><div class="nav"><a href="/a">A</a> <a href="/b">B</a></div><div class="ad">Buy now while it lasts.</div>
    <main data-main><h2>News of the day</h2><p>The report begins here with a sentence of the usual length for such
    texts.</p><blockquote>Somebody said so.</blockquote><p>Short end.</p></main><aside><h4>Related</h4><a href="/x">More
    on this</a></aside><form class="newsletter">Subscribe to our letter <input name="mail"></form><footer>Contact</footer>
    </body>""",
    """<body><table><tr><td class="menu"><a href="/a">Start</a><br><a href="/b">Archive</a></td><td data-main><p>This page
    is set in a table, as old pages were, and its text stands in one of the cells.</p><p>It has two paragraphs.</p></td>
    </tr></table><p class="copyright">All rights reserved.</p></body>""",
    """<body><article><h1 data-main>On tides</h1><div class="share">Share this</div><p data-main>Tides follow the moon, and
    the sun adds its part, so that heights differ from week to week.</p><div class="advertisement">An offer for you, only
    today and only here.</div><p data-main>Harbours print tables.</p><section class="comments"><p>First comment, of some
    length, by a reader who disagrees with the article.</p></section></article><footer>Imprint</footer></body>""",
    """<body><nav><a href="/">Home</a></nav><div data-main><h1>Plain page</h1><p>Short start.</p><p>A page whose author gave
    no names to its parts, but wrote some paragraphs, one after another, of different lengths.</p><p>The end.</p></div>
    <div class="ad">Half price.</div><section data-main><h2>More</h2><p>And one more part.</p></section><footer>Imprint
    </footer></body>""",
]


class Block:
    __slots__ = ("tag", "names", "parent", "length", "linked", "marked", "holds_text")

    def __init__(self, tag: str, names: str, parent: int, marked: bool):
        self.tag, self.names, self.parent, self.marked = tag, names, parent, marked
        self.length = self.linked = 0
        self.holds_text = ROLE.get(tag) == "article" or bool(CONTENT_NAMES.search(names))


class Page(HTMLParser):
    """Block elements of a page in document order, and its runs of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("html", "", -1, False)]
        self.open = [("html", 0)]
        self.runs: list[tuple[int, list[str]]] = []
        self.hidden: str | None = None
        self.links = 0
        self.fresh = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        if tag in HIDDEN:
            self.hidden = self.hidden or tag
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        self.fresh, self.links = True, 0
        if tag in VOID or self.hidden or tag in ("html", "head"):
            return
        if self.open[-1][0] == "p":
            self.open.pop()
        closes = CLOSES.get(tag, ())
        while self.open[-1][0] in closes:
            self.open.pop()
        values = dict(attributes)
        names = " ".join(v for k in ("class", "id", "role") if (v := values.get(k))).lower()
        parent = self.open[-1][1]
        marked = self.blocks[parent].marked or "data-main" in values
        self.open.append((tag, len(self.blocks)))
        self.blocks.append(Block(tag, names, parent, marked))

    def handle_endtag(self, tag):
        if self.hidden:
            self.hidden = None if tag == self.hidden else self.hidden
            return
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.fresh, self.links = True, 0
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        if self.hidden:
            return
        at = self.open[-1][1]
        if self.fresh or not self.runs:
            self.runs.append((at, []))
            self.fresh = False
        self.runs[-1][1].append(data)
        size = len(data) if not data.isspace() else 0
        self.blocks[at].length += size
        self.blocks[at].linked += size if self.links else 0

    def evidence(self) -> list[tuple[str, ...]]:
        """What each block shows: its tag's role and share of links, its names, its length."""
        length = [b.length for b in self.blocks]
        linked = [b.linked for b in self.blocks]
        for i in range(len(self.blocks) - 1, 0, -1):
            length[self.blocks[i].parent] += length[i]
            linked[self.blocks[i].parent] += linked[i]
        shown = []
        for block, n, links in zip(self.blocks, length, linked):
            names = "frame" if FRAME_NAMES.search(block.names) else "content" if CONTENT_NAMES.search(block.names) else ""
            share = "no text" if not n else f"links {round(2 * links / n)}"
            shown.append((f"{ROLE.get(block.tag, 'plain')} with {share}", f"named {names}", f"length {min(len(str(n)), 4)}"))
        return shown


def _states(page: Page, is_content) -> list[int]:
    """State of every block, from which of them hold content text themselves."""
    kinds = [set() for _ in page.blocks]
    for i in range(len(page.blocks) - 1, -1, -1):
        if page.blocks[i].length:
            kinds[i].add(CONTENT if is_content(page, i) else BOILERPLATE)
        if i:
            kinds[page.blocks[i].parent] |= kinds[i]
    return [MIXED if len(k) == 2 else next(iter(k), BOILERPLATE) for k in kinds]


def _marked(page: Page, i: int) -> bool:
    return page.blocks[i].marked and not FRAME_NAMES.search(page.blocks[i].names)


def _in_article(page: Page, i: int) -> bool:
    inside = False
    while i > 0:
        block = page.blocks[i]
        if ROLE.get(block.tag) == "frame" or FRAME_NAMES.search(block.names):
            return False
        inside |= ROLE.get(block.tag) == "article"
        i = block.parent
    return inside


class TreeModel:
    """Potentials of single blocks and of parent-child pairs, as logarithms of shares."""

    def __init__(self, labelled: Iterable[tuple[Page, list[int], float]]):
        seen, pairs, states = Counter(), Counter(), Counter()
        for page, labels, weight in labelled:
            for block, state, shown in zip(page.blocks, labels, page.evidence()):
                states[state] += weight
                for fact in shown:
                    seen[fact, state] += weight
                if block.parent >= 0:
                    pairs[page.blocks[block.parent].holds_text, labels[block.parent], state] += weight
        facts = {fact for fact, _ in seen}
        self.single = {f: [math.log((seen[f, s] + 0.3) / (states[s] + 1.5)) for s in range(3)] for f in facts}
        #: For parents that are not, and that are, made or named to hold an article.
        self.pairs = [
            [[(pairs[h, p, s] + 0.1) / (sum(pairs[h, p, x] for x in range(3)) + 0.3) for s in range(3)] for p in range(3)]
            for h in (False, True)
        ]

    def marginals(self, page: Page) -> list[tuple[float, float, float]]:
        """Probability of each state for every block (sum-product on the tree)."""
        none = (0.0, 0.0, 0.0)
        own = []
        for shown in page.evidence():
            logs = [sum(x) for x in zip(*(self.single.get(f, none) for f in shown))]
            top = max(logs)
            own.append([math.exp(x - top) for x in logs])
        belief, up = own, [None] * len(own)
        for i in range(len(own) - 1, 0, -1):
            a, b, c = belief[i]
            pair = self.pairs[page.blocks[page.blocks[i].parent].holds_text]
            message = [p[0] * a + p[1] * b + p[2] * c for p in pair]
            total = sum(message)
            up[i] = x, y, z = [m / total for m in message]
            above = belief[page.blocks[i].parent]
            above[0] *= x
            above[1] *= y
            above[2] *= z
            total = sum(above)
            above[:] = [m / total for m in above]
        for i in range(1, len(own)):
            (a0, b0, c0), (a1, b1, c1), (a2, b2, c2) = self.pairs[page.blocks[page.blocks[i].parent].holds_text]
            # the parent's belief without what this child told it
            x, y, z = (p / max(u, 1e-300) for p, u in zip(belief[page.blocks[i].parent], up[i]))
            a, b, c = belief[i]
            down = a * (a0 * x + a1 * y + a2 * z), b * (b0 * x + b1 * y + b2 * z), c * (c0 * x + c1 * y + c2 * z)
            total = sum(down) or 1.0
            belief[i] = [m / total for m in down]
        return belief

    def text(self, html: str) -> str:
        """Content blocks in page order, joined by an empty line."""
        page = Page(html)
        belief = self.marginals(page)
        blocks = (" ".join("".join(t).split()) for at, t in page.runs if belief[at][CONTENT] > belief[at][BOILERPLATE])
        return "\n\n".join(filter(None, blocks))


def fit_page_model(pages: DataFrame, sample: int = SAMPLE) -> TreeModel:
    """Learn from the made-up layouts and from up to ``sample`` pages with article markup.

    Both sources weigh the same, so that one site's habits don't outvote the rest.
    """
    rows = pages.select("page_id", "html").where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    chosen = rows.orderBy(F.xxhash64("page_id"), "page_id", "html").limit(sample).collect()
    return train([row["html"] for row in chosen])


def train(pages: list[str]) -> TreeModel:
    layouts = [(page, _states(page, _marked), max(1, len(pages) / len(LAYOUTS))) for page in map(Page, LAYOUTS)]
    return TreeModel(layouts + [(page, _states(page, _in_article), 1.0) for page in map(Page, pages)])


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length for every page.

    Nothing of a content block is shortened or dropped.  A page without html or
    without content has an empty text.  Repeated rows give repeated results;
    other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [model.text(html) for html in as_array(part.column("html")).to_pylist()]
                yield pa.record_batch(
                    {
                        "page_id": part.column("page_id"),
                        "url": part.column("url"),
                        "text": pa.array(texts, pa.string()),
                        "n_chars": pa.array(map(len, texts), pa.int64()),
                    }
                )

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, EXTRACTED)
