"""Main text of web pages, from shallow features of their text blocks.

A page becomes a flat list of text blocks. Each is described by its number of
words and its link density, by those of the two blocks on either side, and by the
kind of element it stands in. So a short block between long ones stays, while
short ones among themselves are taken for a menu. A decision tree, learned from a small table of labelled
blocks, decides which are part of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import partial
from html.parser import HTMLParser

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.llm.columns import per_text

#: Elements whose content isn't text.
SILENT = frozenset(("script", "style", "noscript", "template", "svg", "title", "iframe", "object", "select", "textarea"))
#: Elements that don't end a block.
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the first kind ends where one of the second begins.
CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
        "menu nav ol p pre section table ul".split()
    ),
    "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
    "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")),
    "option": frozenset(("option",)),
}

ARTICLE = frozenset(("article", "main"))
AROUND = frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog", "button"))
ROLES = frozenset(("navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "menu", "alert"))
#: Words of class names and ids that mark what surrounds an article.
AROUND_NAMES = re.compile(
    r"(?<![^\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|login|masthead|"
    r"menu|modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|respond|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|tags|toolbar|widget)(?![^\s_-])",
    re.IGNORECASE,
)
#: Names that tell what a page has beside its text, such as "has-sidebar"; they stand on wrappers of the whole page.
LAYOUT_NAMES = re.compile(r"(?<![^\s_-])(?:has|hide|no|show|with|without)[_-]\S+", re.IGNORECASE)
HEADER_NAMES = re.compile(r"(?<![^\s_-])header(?![^\s_-])", re.IGNORECASE)
#: Elements and names of parts that hold articles of their own, such as comments and teasers.
OTHERS = frozenset(("nav", "footer", "aside", "menu", "dialog"))
OTHERS_NAMES = re.compile(
    r"(?<!\S)(?:(?:comments?|promo\w*|related|sponsor\w*|widget)(?![^\s_-])|sidebar(?!\S))", re.IGNORECASE
)

#: The block itself, the two blocks on either side (more words, and the links among all), and its element.
FEATURES = (
    "words", "links", "words_before", "links_before", "words_after", "links_after",
    "words_near_before", "links_near_before", "words_near_after", "links_near_after", "in_article", "around",
)


#: How an element is marked: not at all, as surroundings, or as surroundings in which even an <article> isn't the page's own.
NOT_AROUND, AROUND_ARTICLE, AROUND_OTHERS = range(3)


def _around(tag: str, named: dict[str, str], article: bool) -> int:
    """The mark that an element gets from its own tag, role and names."""
    names = LAYOUT_NAMES.sub(" ", f"{named.get('class', '')} {named.get('id', '')}")
    if article:
        # A heading area inside an article belongs to it.
        names = HEADER_NAMES.sub(" ", names)
    if tag in OTHERS or OTHERS_NAMES.search(names):
        return AROUND_OTHERS
    away = (tag in AROUND and not (tag == "header" and article)) or named.get("role") in ROLES or AROUND_NAMES.search(names)
    return AROUND_ARTICLE if away else NOT_AROUND


class _Blocks(HTMLParser):
    """Collects (text, words, link words, in article, around it) for each block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, bool]] = []
        self.open: list[tuple[str, bool, int]] = []
        self.count: Counter[str] = Counter()
        self.silent = self.links = self.linked = 0
        self.parts: list[str] = []

    def _flush(self) -> None:
        words = "".join(self.parts).split()
        if words:
            _, article, around = self.open[-1] if self.open else ("", False, NOT_AROUND)
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)), article, around > NOT_AROUND))
        self.parts, self.linked = [], 0

    def _close(self, at: int) -> None:
        """Close the open elements from place ``at`` on."""
        if any(tag not in INLINE for tag, _, _ in self.open[at:]):
            self._flush()
        for tag, _, _ in self.open[at:]:
            self.count[tag] -= 1
            self.silent -= tag in SILENT
            self.links -= tag == "a"
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closes = any(self.count[name] and tag in by for name, by in CLOSED_BY.items())
        for at in range(len(self.open) - 1, -1, -1) if closes else ():
            name = self.open[at][0]
            if tag in CLOSED_BY.get(name, ()):
                self._close(at)
                break
            if name not in INLINE:
                break
        if tag not in INLINE:
            self._flush()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, article, around = self.open[-1] if self.open else ("", False, NOT_AROUND)
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        opens = named.get("role") if named.get("role") in ARTICLE else tag if tag in ARTICLE else None
        if tag != "body":
            around = max(around, _around(tag, named, article))
        # A wrapper's mark doesn't hold for the article in it.
        if opens == "main" or (opens and around < AROUND_OTHERS):
            around = NOT_AROUND
        self.open.append((tag, article or opens is not None, around))
        self.count[tag] += 1
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1) if self.count[tag] else ():
            if self.open[at][0] == tag:
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())

    def close(self) -> None:
        super().close()
        self._flush()


def text_blocks(html: str | None) -> list[tuple[str, tuple[float, ...]]]:
    """The text and the features of each block of a page, in order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    nothing = (0.0, 0)
    counts = [nothing, nothing, *((float(words), linked) for _, words, linked, _, _ in parser.blocks), nothing, nothing]
    shape = [(words, linked / words if words else 0.0) for words, linked in counts]
    # The longer of two neighbouring blocks, and the links of both.
    pairs = [
        (a if a > b else b, (x + y) / (a + b) if a + b else 0.0)
        for (a, x), (b, y) in zip(counts, counts[1:], strict=False)
    ]
    return [
        (text, (*shape[k], *shape[k - 1], *shape[k + 1], *pairs[k - 2], *pairs[k + 1], float(article), float(around)))
        for k, (text, _, _, article, around) in enumerate(parser.blocks, 2)
    ]


#: Made-up pages. Blocks of class "keep" are part of the article.
EXAMPLES = (
    """<header><h2>Daily Harbour</h2></header><nav><a>News</a> <a>Sport</a> <a>Weather today</a></nav>
    <article><h1 class=keep>Ferry returns after a long winter</h1><p class=keep>The ferry left the pier at seven in the
    morning with forty passengers, two dogs and the mayor on board.<p class=keep>It was late.</p><p class=keep>Tickets
    can be had on board or in the <a>harbour office</a>, which opens at six on weekdays and at eight on Sundays.</p>
    <div class=share><a>Share</a> <a>Print</a></div></article><aside><h3>Most read</h3><ul><li><a>Storm closes the
    northern road</a><li><a>New school opens its doors</a></ul></aside><footer>All rights reserved by the Daily Harbour
    publishing company and its many partners.</footer>""",
    """<div id=menu><ul><li><a>Home</a><li><a>About us</a></ul></div><div class=cookies>We use cookies to make this page
    work and to count our visitors.</div><div><h1 class=keep>How to prune an old apple tree without harm</h1><p class=keep>
    Wait for a dry day in late winter, when the buds are still closed and the wood is hard enough to cut.</p><p
    class=keep>Take out dead branches first, then those that cross, and leave the strongest ones in peace.</p></div>
    <div><a>Garden</a> <a>Trees</a> <a>Tools for sale</a></div><div>Contact</div><div class=comments><p>I tried this last
    year and it worked very well for our two old trees, thank you.</p></div>""",
    """<main><div class=ad>Buy two lamps and get a third one for free until Friday evening.</div><p class=keep>Yes.</p>
    <p class=keep>The committee met again.</p><ul><li class=keep>Bread, butter and a jar of honey for each guest
    <li class=keep>Tea</ul><form>Your name and address <button>Send</button></form></main><div class=notice>This site will
    be closed on Monday because of repairs to the building.</div>""",
    """<div>Menu</div><div>Search</div><table><tr><td><a>Archive of all issues since
    the first one came out of the old press in the back room</a><td class=keep>In
    the spring of that year the old mill was sold to a group of weavers, who kept it running for three decades and taught
    their craft to anybody who asked.</table><div><a>Previous</a> <a>Next</a></div><div>Imprint</div>""",
    """<div class="page has-sidebar"><div id=sidebar-right><article><header class="entry-header"><h1 class=keep>Bees on the
    roof of the town hall</h1></header><p class=keep>Two hives were carried up the stairs on Monday, and the first honey
    is expected by the end of July.</p></article></div><div class=sidebar><p>Our weekly letter brings the best stories of
    the town to your door.</p></div></div>""",
    """<div class=no-sidebar><div><h1 class=keep>A short history of the village well and its keepers</h1><p class=keep>The
    well was dug by hand in a dry summer and gave clear water to the whole village for two centuries.</p></div></div>""",
    """<div><a>Start</a></div><div><a>Archive</a></div><article><h1 class=keep>The council publishes its plans</h1><p class=keep>
    <a>Read the whole report of the council</a></p><ul><li class=keep><a>Minutes of the first meeting</a><li class=keep><a>Budget</a>
    <li class=keep><a>Map of the new cycle paths along the river and the old town wall</a></ul><p class=keep>See <a>page two</a>.</p>
    <p class=keep>The plans can be seen at the town hall until the end of the month, on weekdays from nine to four.</p><p class=keep>
    <a>Download</a></p></article><div><a>Older</a></div><div>Contact us at the town hall or by letter</div>""",
    """<div>Menu</div><div>Help</div><main><h2 class=keep>Tides</h2><table><tr><td class=keep>Monday<td class=keep>6:10<td class=keep>high
    <tr><td class=keep>Tuesday<td class=keep>6:55<td class=keep>low</table><p class=keep>All times are local.</p><ul><li class=keep>
    <a>Pier</a><li class=keep>Old harbour<li class=keep><a>Lighthouse</a></ul><p class=keep>Why?</p><p class=keep>Because of the moon.</p>
    <p class=keep><a>More on tides</a></p></main><div>Imprint</div><div><a>Terms</a></div><div><a>Privacy and your rights</a></div>""",
    """<div><a>Home</a></div><div>Search</div><div><a>Recipes</a></div><div><h1 class=keep>Bread at home</h1><p class=keep>Short
    intro.</p><p class=keep>Mix flour, water and salt in a large bowl, and leave the dough in a warm place until it has grown to twice
    its size.</p><h2 class=keep>Part two</h2><p class=keep>Heat the oven as far as it goes, with an old iron pot in it, and let the
    dough fall into the hot pot.</p><p class=keep>Yes.</p><p class=keep>Take the lid off after half an hour, so that the crust turns
    brown, and wait for another ten minutes.</p><p class=keep><a>Watch how the dough is folded</a></p><p class=keep>Let the bread cool
    on a rack before you cut it, however hard that may be while it smells so good.</p></div><div><a>Previous</a></div>
    <div><a>Next</a></div><div>Imprint</div>""",
    """<div><a>All letters</a> <a>Authors</a></div><div><a>Help</a></div><h2 class=keep>From the island</h2><p class=keep>Dear friend,</p>
    <p class=keep>the storm has passed, and we are mending the roof with what the sea has left on the beach in front of the house.</p>
    <p class=keep>No boat came.</p><p class=keep>We have bread for a week and more fish than anybody can eat, so do not worry about
    us.</p><p class=keep>Yours, Ann</p><div><a>Next letter</a></div><div><a>Print</a> <a>Save</a></div>""",
    """<div class=page><p class=keep>The old lamp was lit again on Sunday, and the whole street came out to see it.</p></div>""",
    """<div class=banner>Sale of lamps and chairs until the end of the week</div><div><p class=keep>The chairs were made by hand in the
    winter, when there was no work in the fields.</p><p class=keep>They are still in use today, most of them in the school.</p></div>
    <div class=related><a>Lamps</a></div>""",
    """<nav><a>Shop</a></nav><p class=keep>Our letters were written on thin paper, so that they could be sent by air for less.</p><p class=keep>
    <i>How?</i></p><p class=keep>With a fine pen and a steady hand.</p><div id=comments><p>I have kept all of the letters that my aunt sent
    me.</p></div>""",
)


def labelled_blocks() -> list[tuple[tuple[float, ...], bool]]:
    """Features and label of each block of ``EXAMPLES``."""
    kept = re.compile(r"\s*\bclass=keep\b")
    found = []
    for page in EXAMPLES:
        marked = text_blocks(re.sub(r"(class=keep>)", r"\1KEEP ", page))
        plain = text_blocks(kept.sub("", page))
        found += [(features, text.startswith("KEEP ")) for (text, _), (_, features) in zip(marked, plain, strict=True)]
    return found


Tree = tuple[int, float, "Tree", "Tree"] | bool


def train(spark: SparkSession, labelled: Iterable[tuple[tuple[float, ...], bool]] | None = None, depth: int = 7) -> Tree:
    """Learn which blocks belong to an article. Returns nested (feature, limit, up to it, above it)."""
    rows = [(Vectors.dense(features), float(label)) for features, label in labelled or labelled_blocks()]
    model = DecisionTreeClassifier(maxDepth=depth, seed=1).fit(spark.createDataFrame(rows, ["features", "label"]).coalesce(1))

    def nested(node) -> Tree:
        if node.subtreeDepth() == 0:
            return node.prediction() == 1.0
        split = node.split()
        return split.featureIndex(), split.threshold(), nested(node.leftChild()), nested(node.rightChild())

    return nested(model._call_java("rootNode"))


def _keeps(tree: Tree, features: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if features[feature] <= limit else high
    return tree


def extract_text(tree: Tree, html: str | None) -> str:
    """The blocks of a page that the tree keeps, one a line."""
    return "\n".join(text for text, features in text_blocks(html) if _keeps(tree, features))


def extract(pages: DataFrame, tree: Tree, html: str = "html", output: str = "text") -> DataFrame:
    """Add ``output``, the main text of each page: a line per block, white
    space within a block as single spaces. It is empty for a null or empty
    page and for one without an article. A column of that name is replaced."""
    return pages.withColumn(output, per_text(lambda: partial(extract_text, tree), "string")(F.col(html)))
