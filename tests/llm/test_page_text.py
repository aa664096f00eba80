"""Main texts of made-up web pages."""

from airshed.llm.page_text import main_texts, read_page

SCHEMA = "page_id long, url string, html string"
STORY = "Report {0} covers item {0} in full.", "It ends with remark {0}."


def page(i, site="https://News.example.org/a/"):
    body = "".join(f"<p>{text.format(i)}<br>" for text in STORY)
    menu = "".join(f"<div>{word}</div>" for word in ("Home", "World", "Contact"))
    return i, f"{site}{i}", f"<html><head><title>t</title></head><body><div>{menu}</div><section><h2>Summary</h2>{body}</section><div>All rights reserved</div>"


def story(i):
    return "\n\n".join(["Summary", *(text.format(i) for text in STORY)])


def test_what_pages_of_a_site_share_is_removed(spark):
    rows = [page(i) for i in range(30)]
    rows += [page(3), (40, None, None), (41, "not a url", ""), (42, "http://one.example.org", "<p>Alone"), (None, None, "<!-- <p>x</p> -->")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", low int")
    got = sorted(((r.page_id if r.page_id is not None else -1), r.text, r.n_chars) for r in main_texts(pages).collect())
    expected = [(i, story(i)) for i in [*range(30), 3]] + [(40, ""), (41, ""), (42, "Alone"), (-1, "")]
    assert got == sorted((i, text, len(text)) for i, text in expected)


def test_a_site_of_copies_keeps_its_article(spark):
    rows = [(i, f"http://copies.example.org/{i}", "<body><article><p>One text for all.</p></article>") for i in range(20)]
    assert {r.text for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()} == {"One text for all."}


def test_parts_named_as_no_article_go_and_broken_markup_is_read():
    html = """<body class="no-sidebar"><header>Site</header><nav>Menu</nav><form>Mail <input></form><div class=cookieNotice>We bake</div>
        <article><header><h1>Fish &amp; chips</h1></header><p>a <b>b<p>c&nbsp;&lt;i&gt; < d <a title="x > y">e</a><script>var s = "</p>";</script>
        <ul><li>one<li>two</ul><table><tr><td>1<td>2</table><section id="comments"><p>Nice!</section></article><style>p{}</style><footer>(c)"""
    blocks, _ = read_page(html)
    assert [b.text for b in blocks if not b.element.aside] == ["Fish & chips", "a b", "c <i> < d e", "one", "two", "1", "2"]
    deep = "<div>" * 20_000 + "end"
    assert [b.text for b in read_page(deep)[0]] == ["end"]
    assert len(read_page("word " * 1_000_000)[0][0].text) == 4_999_999


def test_empty_table(spark):
    assert main_texts(spark.createDataFrame([], SCHEMA)).count() == 0
