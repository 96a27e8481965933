"""Web pages and vectors. All pages are made up for the tests."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import neighbours, webpages
from tarmac.llm.hilbert import hilbert_keys

PAGE = """<html><head><title>t</title></head><body><header class=top><a href=/>Home</a> Site</header>
<div class="cookie-notice">We use cookies, accept them, please</div><div class="sidebar"><p>Side text that goes on, and on.</div>
<div class="post post-{n}"><h1>Title &amp; more</h1><p>First <b>bold</b> words,<br>and enough text to matter {n}.<p>Second&nbsp;part
 with lines.<ul><li>one<li>two</ul></div>
<section id="comments"><p>A reader's long and chatty comment, with commas, and more commas, and more.</section><script>x="<p>"</script></body></html>"""


def test_main_text_through_host_paths(spark):
    rows = [(n, f"https://a.test/{n}", PAGE.format(n=n)) for n in range(5)]
    rows += [(90, None, None), (91, "https://a.test/x", ""), (92, "https://b.test", "plain text only"), (93, "b.test", "<p>un<b>closed")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("path", F.lit("clash"))
    found = {r.page_id: r.text for r in webpages.extract_main_text(pages).collect()}
    body = "Title & more\n\nFirst bold words, and enough text to matter {n}.\n\nSecond part with lines.\n\none\n\ntwo"
    assert all(found[n] == body.format(n=n) for n in range(5))
    assert found[90] == found[91] == "" and found[92] == "plain text only" and found[93] == "unclosed"
    assert webpages.extract_main_text(pages.limit(0)).count() == 0


PARAGRAPH = "<p>A sentence that goes on for a while, as sentences do, and then comes to its end.</p>"
ITEMS = "<ul>" + "<li>An item that is as long as a sentence, and longer than most</li>" * 30 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<article><h1>Title</h1><section>{PARAGRAPH * 20}</section></article>",
        f"<article><h1>Title</h1><p>Lead</p><div class=body>{PARAGRAPH * 20}</div></article>",
        f"<article><h1>Title</h1><section>{PARAGRAPH * 3}</section><section><div>{PARAGRAPH * 9}</div></section></article>",
        f"<div class=post><div class=top><h1>Title</h1></div><div class=body>{PARAGRAPH * 20}</div></div>",
        f"<div class=post><p>Lead</p><div class=body>{PARAGRAPH * 20}</div></div>",
        f"<div class=post><h1>Title</h1>{PARAGRAPH}{ITEMS}{PARAGRAPH}</div>",
        f"<div class=post><h1>Title</h1>{PARAGRAPH}<blockquote>{PARAGRAPH * 20}</blockquote></div>",
        f"<div class=post><h1>Title</h1>{PARAGRAPH}<table><tr><td>{PARAGRAPH * 20}</table></div>",
    ],
)
def test_title_lead_and_all_parts_stay(page):
    html = f"<html><body><div class=links><a href=/>Elsewhere</a></div>{page}<div class=end>Imprint</div></body></html>"
    path = webpages.main_container(webpages.blocks_of(html)).path
    whole = [b.text for b in webpages.blocks_of(page)]
    assert webpages.main_text(html, path).split("\n\n") == whole
    assert webpages.main_text(html, None).split("\n\n") == whole


@pytest.mark.parametrize("frame", ["div class='layout has-sidebar'", "div class=no-sidebar", "div class=comments-open", "div id=sidebar-layout", "form id=page"])
@pytest.mark.parametrize("part", ["article", "main", "div"])
def test_a_frame_around_the_page_is_no_boilerplate(frame, part):
    side = f"<div class=sidebar>{PARAGRAPH}</div><section id=comments>{PARAGRAPH * 3}</section>"
    html = f"<body><{frame}><{part}><h1>Title</h1>{PARAGRAPH * 5}</{part}>{side}</{frame.split()[0]}></body>"
    assert [b.text for b in webpages.blocks_of(html)] == [b.text for b in webpages.blocks_of(f"<h1>Title</h1>{PARAGRAPH * 5}")]


def test_long_remarks_and_adverts_stay_out():
    html = f"<body><div class=post>{PARAGRAPH}</div><div id=comments>{PARAGRAPH * 9}</div></body>"
    assert len(webpages.blocks_of(html)) == 1
    html = f"<body><article>{PARAGRAPH}</article><div class=ad>{PARAGRAPH * 9}</div></body>"
    assert len(webpages.blocks_of(html)) == 1


def test_curve_visits_neighbouring_cells():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(2)
    data = random.standard_normal((700, 12)).astype("f4")
    data[50:90] = data[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(7, data[7].tolist()), (800, None), (900, [0.0] * 12), (1000, [float("nan")] * 12), (1100, [None] * 12), (1200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    exact = data.astype(float)
    for query in range(0, 700, 50):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(700), distance))[:10]
        own = found[found.query_id == query].sort_values("rank")
        assert own.vec_id.tolist() == best.tolist()
        assert np.allclose(own.score, distance[best], rtol=1e-12)
    assert set(found.query_id) == set(range(0, 700, 50))
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    few = neighbours.nearest_neighbours(table.where("vec_id < 3"), F.lit(True))
    assert few.count() == 6


@pytest.mark.parametrize(
    "extra",
    [
        "<svg-icon name=x></svg-icon>",
        "<template-part></template-part>",
        "<img alt=Bob's photo>",
        "<img alt='a > b' title=it's>",
        f"<div class=related-work>{PARAGRAPH}</div>",
        f"<div class=share-price>{PARAGRAPH}</div>",
    ],
)
def test_nothing_after_or_inside_an_odd_element_is_lost(extra):
    html = f"<article>{PARAGRAPH}<p>Before {extra}{PARAGRAPH * 2}<p>It's the end, and Bob's too.</p></article>"
    text = webpages.main_text(html, None)
    assert text.count("A sentence that goes on") == html.count("A sentence that goes on") and text.endswith("Bob's too.")


@pytest.mark.parametrize("name", ["related-posts", "share-buttons", "newsletter", "comments", "ad"])
def test_boilerplate_within_an_article_goes(name):
    html = f"<article>{PARAGRAPH * 3}<div class={name}>{PARAGRAPH}</div></article>"
    assert webpages.main_text(html, None).count("A sentence") == 3


def test_repeated_and_very_long_pages(spark):
    long_page = f"<article>{PARAGRAPH * 20_000}</article>"
    rows = [(1, "https://a.test/1", long_page), (1, "https://a.test/1", long_page), (None, None, "<p>Some text.")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = webpages.extract_main_text(pages).collect()
    assert sorted(r.text.count("A sentence") for r in found) == [0, 20_000, 20_000]
