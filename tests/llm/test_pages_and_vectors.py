"""Main text of made-up pages, and vector links against brute force."""

import time

import numpy as np
import pytest

from martkit.llm import main_text, training_pages
from martkit.llm.page_blocks import blocks


def test_blocks_follow_the_markup():
    page = """<!doctype html><title>T</title><style>p{a:b}</style><script>var x="</p>";</script><div class="Post body"><p>One <b>two
    </b>&amp;&nbsp;three<p title="a>b">four<br>five<!-- no --></div><form>search</form> last</x><li>item"""
    assert blocks(page) == [
        (("<div>", "post", "body", "<p>"), "One two & three"),
        (("<div>", "post", "body", "<p>"), "four"),
        (("<div>", "post", "body", "<p>"), "five"),
        (("<form>",), "search"),
        ((), "last"),
        (("<li>",), "item"),
    ]
    assert blocks(None) == blocks("") == blocks("<p> </p><!-- open") == []
    assert blocks("a &lt;b&gt; < c") == [((), "a <b> < c")]


def test_text_in_and_after_forms_stays(spark):
    """Made-up pages whose article stands in a form, or after one or a list without end tags."""
    r = np.random.default_rng(5)
    words = lambda n: " ".join("".join(r.choice(training_pages.SYLLABLES, 3)) for _ in range(n))
    text = [words(6), words(40), words(55), words(30)]
    article = f"<div class=content><h1>{text[0]}</h1>" + "".join(f"<p>{t}</p>" for t in text[1:]) + "</div>"
    menu, end = "<nav><a href=x>ba do</a></nav>", "<footer>ri ne</footer>"
    pages = [
        f"<body><form id=form method=post>{menu}{article}{end}</form></body>",
        f"<body>{menu}<form>{article}{end}</body>",
        f"<body>{menu}<datalist id=list><option>ku<option>la mo</datalist>{article}{end}</body>",
        f"<body>{menu}<form class=search><button>ku</button></form>{article}{end}</body>",
    ]
    got = main_text.extract_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string"))
    assert [x["main_text"] for x in got.orderBy("page_id").collect()] == ["\n".join(text)] * len(pages)


def test_labeller_on_unseen_pages(spark):
    r = np.random.default_rng(77)
    made = [training_pages.page(r) for _ in range(300)]
    want = ["\n".join(t for (_, t), keep in zip(blocks(p), labels) if keep) for p, labels in made]
    rows = [(i, p) for i, (p, _) in enumerate(made)] + [(None, None), (1000, ""), (1001, "<nav>x</nav>" + "<p>a word</p>" * 5000)]
    got = main_text.extract_main_text(spark.createDataFrame([(*x, 1) for x in rows], "page_id long, html string, main_text int"))
    assert got.columns == ["page_id", "html", "main_text"]
    texts = {x["page_id"]: x["main_text"] for x in got.collect()}
    assert texts[None] == texts[1000] == ""
    assert np.mean([texts[i] == w for i, w in enumerate(want)]) > 0.93


def test_closed_drawings_and_open_cells():
    page = "<svg class=icon /><p>text</p><svg><path/><text>no</text></svg><dl><dt>a<dd>b<dt>c</dl><table><tr><td>d<td>e<tr><th>f</table>"
    assert blocks(page) == [
        (("<p>",), "text"),
        (("<dl>", "<dt>"), "a"),
        (("<dl>", "<dd>"), "b"),
        (("<dl>", "<dt>"), "c"),
        (("<table>", "<tr>", "<td>"), "d"),
        (("<table>", "<tr>", "<td>"), "e"),
        (("<table>", "<tr>", "<th>"), "f"),
    ]


@pytest.mark.parametrize("piece", ["<div>a", "<dt>a<dd>b", "<a title='>x", '<p class="x>y', "<tr><td>a"])
def test_long_pages_of_open_tags_take_seconds(piece):
    started = time.process_time()
    assert blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 20
