"""Main texts of web pages made up for the tests."""

import pytest

from muster.llm import page_trees, wrappers

SCHEMA = "page_id bigint, url string, html string, host string, row int"


def texts(spark, pages: list[tuple]) -> dict:
    rows = [(i, url, source, "mine", i) for i, (url, source) in enumerate(pages)]
    got = wrappers.main_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.page_id, r.url, r.html, r.host, r.row) for r in got} == set(rows)
    return {r.page_id: r.text for r in got}


def test_template_is_what_stays_the_same(spark):
    def page(i: int) -> str:
        return (f"<body><div><div>Daily Herald</div><div><a href=/>Home</a> <a href=/n{i}>Number {i}</a></div></div>"
                f"<div><h1>Title {i}</h1><p>Story {i} &amp; more<br>of <b>it</b>.<p>End {i}</div><div>All rights reserved</div>")

    pages = [(f"http://a.example/{i}", page(i)) for i in range(30)]
    pages += [("http://a.example/copy", page(7))] * 200  # copies don't make the story a template
    got = texts(spark, pages)
    for i in range(30):
        assert got[i] == f"Title {i}\n\nStory {i} & more of it.\n\nEnd {i}"
    assert {got[i] for i in range(30, 230)} == {got[7]}


def test_named_parts_are_left_out_of_single_pages(spark):
    source = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
      <header>Site</header><nav>Menu</nav><div id="cookie-notice">Cookies!</div><main><article><header><h1>A&nbsp;title</h1></header>
      <script>var x = "</p><p>no";</script><p>One\n two</p><!-- <p>no</p> --><div class="ad-box">Buy</div><ul><li>x<li>y</ul>
      <form><p>Mail?</form><p title="a > b">1 < 2 &lt;b&gt; &copy</p><section class="comments"><p>First!</section></article></main>
      <aside>See also</aside><footer>Foot</footer>"""
    odd = [None, "", "plain text", "<p", "<p>a<p>b</div>c", "<script>x", "<div>" * 5000 + "deep", "<p class='x>y", "<p>é</p>" * 20_000]
    got = texts(spark, [("https://u:p@B.example:80/x", source), *[(None, s) for s in odd]])
    assert got[0] == "A title\n\nOne two\n\nx\n\ny\n\n1 < 2 <b> ©"
    assert [got[i] for i in range(1, 9)] == ["", "", "plain text", "", "a\n\nbc", "", "deep", "y"]
    assert got[9] == "\n\n".join(["é"] * 20_000)


def test_empty_table(spark):
    assert wrappers.main_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_matching(a: tuple, b: tuple) -> int:
    """The largest matching, by trying every way to pair children in order."""
    def best(x: tuple, y: tuple) -> int:
        if not x or not y:
            return 0
        return max(best(x[1:], y), best(x, y[1:]), brute_matching(x[0], y[0]) + best(x[1:], y[1:]))

    return 0 if a[0] != b[0] else 1 + best(a[1], b[1])


@pytest.mark.parametrize(("one", "other"), [
    ("<div><p>a</div><div><ul><li>b</ul></div>", "<div><ul><li>b</ul></div><p>c"),
    ("<h1>a</h1><p>b<h2>c</h2><p>d<table><tr><td>e</table>", "<p>b<h1>a</h1><table><tr><td>e<td><p>f</table><h2>g"),
    ("", "<p>a"),
])
def test_matching_and_merging(one, other):
    a, b = page_trees.parse_page(one).shape, page_trees.parse_page(other).shape
    assert page_trees.matching(a, b) == page_trees.matching(b, a) == brute_matching(a, b)
    both = page_trees.merge(a, b)
    assert len(page_trees.slots(a, both)) == page_trees.leaves(a)
    assert len(page_trees.slots(b, both)) == page_trees.leaves(b)
