import pytest
from pyspark.sql import functions as F

from harvestframe.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body>
<header><a href="/">Site</a></header><nav><ul><li>Home<li>News</ul></nav>
<div class="cookie-notice">We use cookies</div><!-- hidden <p>x</p> -->
<article><header><h1>Title {0}</h1></header><p>First <b>bo</b>ld &amp; <i>more{0}</i>.<br>Next&nbsp;line
<p>Second &#233;t&eacute; a &lt; b<script>var a = "</p>no";</script>
<div class="share">Share this</div><p>Read on our site</p><ul><li>one<li>two {0}</ul>
<section id="comments"><p>A reader says no</p></section></article>
<aside><p>Also read</p></aside><form><label>Mail</label><input></form><footer>&copy; Site</footer></body></html>"""


def test_article_without_its_surroundings():
    want = "Title 7 First bold & more7. Next line Second été a < b Read on our site one two 7"
    assert html_text.main_text(PAGE.format(7)) == want


@pytest.mark.parametrize("page, want", [
    (None, ""), ("", ""), ("<p></p><br>", ""), ("plain text", "plain text"),
    ("<div>a<div>b</div>c</div>", "a b c"), ("<p>open <b>bold<p>next", "open bold next"),
    ("<nav>menu</nav><p>a &am", "a &am"), ("<p>a</p><!-- cut <p>b", "a"), ("<p>1 < 2 and 3 > 2</p>", "1 < 2 and 3 > 2"),
    ("<body class='has-sidebar'><p>text</p></body>", "text"), ("<p>a<script>x", "a"),
    ("<p title=it's>The first words don't stay.</p>", "The first words don't stay."),
    ("<p title='a>b' data-id=menu>text</p>", "text"),
    ("<article><p>a<div class='related-work'>b</div><div class='related-links'>c</div></article>", "a b"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"), ("</div></p>x<span>y</span>", "xy")])
def test_odd_markup(page, want):
    assert html_text.main_text(page) == want


def test_texts_of_the_host_template_are_left_out(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i)) for i in range(8)]
    rows += [(20 + i, "https://copy.example/x", PAGE.format(0)) for i in range(8)]
    rows += [(40, None, None), (41, "no url", "<p>alone</p>"), (41, "no url", "<p>alone</p>")]
    rows += [(50 + i, "https://b.example/", f"<article><p>same words<!--{i}--></p></article>") for i in range(9)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    out = html_text.extract_text(table).collect()
    assert len(out) == len(rows) and out[0].host == 1
    got = {r.page_id: r.text for r in out}
    assert got[3] == "Title 3 First bold & more3. Next line two 3"
    assert got[21] == html_text.main_text(PAGE.format(0))
    assert (got[40], got[41], got[55]) == ("", "alone", "same words")


def test_empty_table(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_classes_match_a_plain_comparison_of_occurrence_vectors(spark):
    pages = [PAGE.format(i) for i in range(7)] + [f"<nav>Top</nav><p>other {i}</p>" for i in range(6)]
    rows = [(i, "https://a.example/", p) for i, p in enumerate(pages)]
    found = html_text.deduce_templates(spark.createDataFrame(rows, "page_id long, url string, html string"))
    vectors = {}
    for i, page in enumerate(pages):
        texts, paths = html_text.blocks(page)
        for token in [(path, None) for path in paths.elements()] + [(b[0], b[1]) for b in texts]:
            vectors.setdefault(token, [0] * len(pages))[i] += 1
    expected = {html_text.token_id(path, text) for (path, text), v in vectors.items()
                if text and sum(map(bool, v)) >= html_text.MIN_PAGES
                and any(w == v and t is None and path.startswith(p) for (p, t), w in vectors.items())}
    assert set(found.first().texts) == expected and html_text.token_id("/nav", "Top") in expected


#: Made-up markup without telling names: links, a heading and text, then an advert that changes.
UNNAMED = """<body><div class="k1"><a href="/{0}">Go to {0}</a></div><div class="k2"><h1>Title {0}</h1>
<p>Lead {0}.</p><div class="k3 w-1/2"><p>{1}</p><p>End {0}.</p></div><ul><li>Point {0}</ul><div class="k4">Buy {0} now</div>
</div><div class="k5">Seen {0} times</div></body>"""


def test_template_finds_the_article_where_names_say_nothing(spark):
    body = "Many words of an article that goes on for a while. " * 8
    rows = [(i, "https://a.example/", UNNAMED.format(i, body + str(i))) for i in range(6)]
    rows += [(10 + i, "https://few.example/", UNNAMED.format(i, body)) for i in range(2)]
    rows += [(20, "https://a.example/", "<p>another template</p>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    template = {r.host: r for r in html_text.deduce_templates(table).collect()}
    assert "/body/div[k2]/div[k3 w-1|2]" in template["a.example"].slots and "few.example" not in template
    got = {r.page_id: r.text for r in html_text.extract_text(table).collect()}
    assert got[3] == f"Title 3 Lead 3. {body}3 End 3. Point 3"
    assert got[11].startswith("Go to 1 Title 1") and got[20] == "another template"


def test_very_long_page(spark):
    page = "<article>" + "<p>some words</p>" * 100_000 + "</article><footer>no</footer>"
    table = spark.createDataFrame([(1, "https://a.example/", page)], "page_id long, url string, html string")
    assert html_text.extract_text(table).first().text == " ".join(["some words"] * 100_000)
