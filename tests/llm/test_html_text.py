import time

import pytest

from blotter.llm.html_text import extract_text, main_text

# Made-up pages.
ARTICLE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie notice">We use cookies</div>
<article><h1>A &amp; B</h1><p><b>First   part<br>of it.<p>Second&nbsp;one.</p><aside>See also</aside>
<form>Name <input></form><p>x</p></article>
<div id="comments"><p>A long comment by a reader that says a lot about nothing at all.</p></div>
<footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize(
    "html, text",
    [
        (ARTICLE, "A & B\nFirst part of it.\nSecond one.\nx"),
        (ARTICLE.replace("</article>", ""), "A & B\nFirst part of it.\nSecond one.\nx"),
        ("", ""),
        ("plain text", "plain text"),
        ("<nav>menu</nav>", ""),
        ("<div><a href=x>only</a> <a href=y>links</a></div>", "only links"),
        ("<table><tr><td>one<td>two</table>", "one\ntwo"),
        ("<main><header><h1>Title</h1></header><p>1 &lt; 2</main><p>after", "Title\n1 < 2"),
        ("<div>" * 3000 + "deep", "deep"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("opening", ["<div>", "<p><object><div>", "<ul><li>", "<p>x<b>", "<table><tr><td>", "<section><header>"])
def test_time_does_not_grow_with_nesting(opening):
    start = time.process_time()
    main_text(opening * 100_000 + "deep")
    assert time.process_time() - start < 2 * opening.count("<")


@pytest.mark.parametrize(
    "html",
    [
        "<div class='content-sidebar-wrap'><main>{}</main><div class=sidebar>Other news</div></div>",
        "<div class='layout has-sidebar'><article>{}</article><div class=sidebar><article>Teaser</article></div></div>",
        "<div class='post no-comments'>{}</div><div class=ad>Buy this</div>",
        "<main><div class='has-sidebar'>{}</div></main><div id=comments>A comment</div>",
        "<div class='has-sidebar'><div>{}</div><div id=comments><p>" + "A longer comment. " * 9 + "</p></div></div>",
    ],
)
def test_a_marked_wrapper_keeps_the_article(html):
    assert main_text(html.format("<p>The first part of it.</p><p>And the second part.</p>")) == (
        "The first part of it.\nAnd the second part."
    )


def test_density_finds_the_article_without_its_tag():
    links = "".join(f"<li><a href=/{i}>section {i} of the site</a></li>" for i in range(40))
    parts = "".join(f"<p>{'A sentence of the article. ' * 8}</p>" for _ in range(6))
    page = f"<body><div><ul>{links}</ul></div><div><div>{parts}</div></div></body>"
    assert main_text(page) == "\n".join(["A sentence of the article. " * 8] * 6).replace(". \n", ".\n").strip()


def test_keeps_other_columns(spark):
    schema = "page_id long, url string, html string, text string, _html string"
    rows = [(1, None, ARTICLE, "old", "x"), (None, "u", None, "old", "x"), (1, None, ARTICLE, "old", "x")]
    df = extract_text(spark.createDataFrame(rows, schema))
    assert df.columns == ["page_id", "url", "_html", "text"]
    assert sorted(r["text"][:5] for r in df.collect()) == ["", "A & B", "A & B"]
    assert extract_text(spark.createDataFrame([], schema)).count() == 0
