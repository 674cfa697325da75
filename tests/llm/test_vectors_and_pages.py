"""Nearest vectors against brute force, and text of made-up pages."""

import math

import numpy as np
import pytest

from shelfcheck.llm import html_text, projection_forest


def test_nearest_vectors(spark):
    random = np.random.default_rng(4)
    data = random.standard_normal((1500, 16)).astype(np.float32) * random.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    data[200:500] = data[200]
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [math.nan] * 16), (2060, [1.0]), (None, data[0].tolist()), (2080, [None] * 16)]
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = projection_forest.nearest(given, given["vec_id"] % 20 == 0).collect()
    exact = data.astype(np.float64)
    hits = 0
    for query in range(0, 1500, 20):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        score = (exact * exact[query]).sum(axis=1)
        score[query] = -np.inf
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert [(-r["score"], r["vec_id"]) for r in own] == sorted((-r["score"], r["vec_id"]) for r in own)
        assert all(abs(r["score"] - score[r["vec_id"]]) < 1e-12 for r in own)
        hits += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(1500), -score))[:20].tolist()))
    assert len(found) == 75 * 20 and hits >= 0.9 * len(found)
    in_parts = projection_forest.nearest(given, given["vec_id"] % 20 == 0, queries_at_once=20).collect()
    assert sorted(in_parts) == sorted(found)
    assert projection_forest.nearest(given.limit(0), given["vec_id"] == 0).count() == 0
    for n in (1, 12, 23):
        few = given.where(f"vec_id < {n}")
        assert projection_forest.nearest(few, few["vec_id"] == 0).count() == min(20, n - 1)


PAGES = {
    "<body><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One\n  two<br>three<p>Yes.<script>x()</script></article>"
    "<footer>The company that made this page and its friends</footer>": "A & B\nOne two three\nYes.",
    "<div class='cookie-notice'>We use cookies to count all of our visitors here</div><main><p>Short.</p>"
    "<div id=comments><p>What a nice text, thank you for it, dear author</p></div></main>": "Short.",
    "": "",
    None: "",
    "<<<": "",
}


@pytest.fixture(scope="module")
def tree(spark):
    return html_text.train(spark)


def test_page_text(spark, tree):
    given = spark.createDataFrame([(k, html, "old") for k, html in enumerate(PAGES)], "page_id int, html string, text string")
    found = html_text.extract(given, tree).orderBy("page_id").collect()
    assert [r["text"] for r in found] == list(PAGES.values())


def test_wrappers_named_after_their_layout_keep_the_article(tree):
    body = "<p>The old bridge was closed on Friday, and nobody knows when it will open again.</p>"
    text = "The old bridge was closed on Friday, and nobody knows when it will open again."
    for wrapper in ("has-sidebar", "no-sidebar", "layout--with-sidebar", "sidebar-right", "page-header-fixed"):
        for inner in ("article", "main"):
            assert html_text.extract_text(tree, f"<div class='{wrapper}'><{inner}>{body}</{inner}></div>") == text
    assert html_text.extract_text(tree, f"<div id=no-sidebar><div>{body}</div></div>") == text
    for header in ("<header class='entry-header'>", "<div class='post-header'>"):
        page = f"<article>{header}<h1>Bridge closed</h1></{header[1:].split()[0]}>{body}</article>"
        assert html_text.extract_text(tree, page) == f"Bridge closed\n{text}"
    for around in ("aside", "div class=comments", "div class=related-posts", "div class=sidebar"):
        page = f"<main>{body}<{around}><article>{body}</article></{around.split()[0]}></main>"
        assert html_text.extract_text(tree, page) == text


def test_tree_agrees_with_its_examples(tree):
    labelled = html_text.labelled_blocks()
    assert sum(html_text._keeps(tree, features) == label for features, label in labelled) == len(labelled)


#: Made-up pages that the tree hasn't learned from. A block that begins with "+" belongs to the article.
UNSEEN = (
    """<nav><a>Front page</a> <a>Culture</a></nav><article><h1>+Museum opens new wing</h1><p>+The new wing shows ships' models
    from three centuries, and the oldest one is no longer than a finger.</p><p>+<a>Opening hours and prices</a></p><p>+Free.</p>
    <ol><li>+<a>Floor plan</a><li>+<a>List of all models</a></ol></article><footer>Museum society, founded in the last century</footer>""",
    """<main><h2>+Results</h2><table><tr><td>+North<td>+4<tr><td>+South<td>+2</table><p>+Read <a>the whole report</a></p></main>
    <aside>Become a member of the club today and get a scarf for free</aside><div class="newsletter">Our letter, each Friday</div>""",
    """<div><a>Home</a></div><div><a>Walks</a></div><h1>+Round the lake</h1><p>+Two hours.</p><p>+The path starts behind the church and
    follows the shore, at first through reeds and later under tall old beeches.</p><h2>+Half way</h2><p>+There is a bench with a view of
    the island, where herons nest from March until the first weeks of summer.</p><p>+Look up!</p><p>+Past the weir the path leaves the
    water and climbs to the road, which leads back to the church in ten minutes.</p><div><a>Previous walk</a></div><div>Contact</div>""",
    """<div class=menu><a>Shop</a></div><div id=content><p>+Our watch has run since the day on which the station was built, and it has
    been wound by hand every single morning.</p><p>+<b>Why?</b></p><p>+Because the keeper likes it, and because no spring or motor has ever
    kept the time as well as he does.</p></div><div class=comments><p>My father knew the keeper and told me the same story.</p></div>""",
    """<header><a>The Mill Paper</a></header><div class=breadcrumbs><a>Home</a> <a>Letters</a></div><article><h1>+A wheel for the mill</h1>
    <p>+By Tom</p><p>+The wheel came on a cart.</p><blockquote>+Mind the step!</blockquote><p>+It took nine men to lift it, and they were
    given soup.</p><figure><figcaption>+The wheel in its place</figcaption></figure></article><div class=share><a>Send</a></div>""",
    """<div><a>Index</a></div><div><a>Maps</a></div><div>Language</div><h1>+The ferry timetable has changed for good</h1><p>+From Monday on the
    ferry leaves at the full hour, so that passengers of the northern train need not wait.</p><p>+Dogs travel free.</p><p>+In strong wind the
    ferry stays in the harbour, and a bus takes the passengers round the bay instead.</p><div><a>Top</a></div><div>Legal</div>""",
)


def test_blocks_of_unseen_pages(tree):
    kept = dropped = wrong = 0
    for page in UNSEEN:
        wanted = [text[1:].strip() for text, _ in html_text.text_blocks(page) if text.startswith("+")]
        others = [text for text, _ in html_text.text_blocks(page) if not text.startswith("+")]
        found = html_text.extract_text(tree, page.replace("+", "")).split("\n")
        kept, dropped = kept + len(wanted), dropped + len(others)
        wrong += len(set(wanted) - set(found)) + len(set(found) & set(others))
    assert kept > 30 and dropped > 12 and wrong <= 3


def test_long_and_empty_pages(spark, tree):
    long_page = "<article>" + "<p>The keeper of the lighthouse wrote down the weather of every single day.</p>" * 20_000
    assert html_text.extract_text(tree, long_page).count("keeper") == 20_000
    assert html_text.extract(spark.createDataFrame([], "page_id int, html string"), tree).count() == 0
