import random

import pytest

from stintlab.llm import host_reputation, page_text
from stintlab.llm.page_text import main_text

PAGE = """<html><head><title>t</title><style>p{}</style><script>var a = "</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a><li><a href=/x>More</a></ul></nav><header><h2>Site name</h2></header>
<div class="cookie-notice"><p>We, too, use cookies. Really, we do. Accept, please.</p></div>
<div id="content"><h1>A &amp; B</h1><p>First, a <b>long</b> paragraph,
  with text. And &lt;more&gt; text.<br>Same block.<p>Second paragraph, with commas, too.
<ul><li>one<li>two</ul><form><p>Your name, please.</p></form><div class="comments"><p>Nice, post. Really, good.</p></div></div>
<aside>Other, stories. And, more.</aside><footer>&copy; somebody</footer></body></html>"""


def test_article_text():
    assert main_text(PAGE).split("\n") == [
        "A & B",
        "First, a long paragraph, with text. And <more> text. Same block.",
        "Second paragraph, with commas, too.",
        "one",
        "two",
    ]


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<nav>Menu</nav>", ""),
        ("no markup", "no markup"),
        ("<article><p><b>Short.<br></article><div class='ad'>Buy, now. Buy, here.</div>", "Short."),
        ("<article><h1>T</h1>" + "<p>word, word. " * 20_000 + "</article>", "T" + "\nword, word." * 20_000),
        ("<p>broken <<b attr='", "broken <"),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html).startswith(text) if html and "broken" in html else main_text(html) == text


TEXT = "<h1>Title</h1><p>First, a long paragraph, with text.</p><p>And a second one, also long.</p>"
LINES = "Title\nFirst, a long paragraph, with text.\nAnd a second one, also long."


@pytest.mark.parametrize(
    "html",
    [
        f"<html class='no-widget'><body class='home has-sidebar'><div>{TEXT}</div><div class='sidebar'>Other, things.</div>",
        f"<body><article class='post no-comments'>{TEXT}</article><div class='comments'><article>Nice, post.</article></div>",
        f"<main id='search'>{TEXT}</main>",
        f"<div class='page with-sidebar'>{TEXT}</div>",
        f"<div class='sidebar left'><article>{TEXT}</article><div class='sidebar'>Other, things.</div></div>",
        f"<div class='header'><h1>Site</h1></div><div class='page sidebar-left'>{TEXT}</div>",
        f"<div class='menu'><a href=/>Home</a></div><div class='banner page'><main>{TEXT}</main></div>",
        f"<html><head><title>t</title><meta charset=utf-8><body><div>{TEXT}</div></body></html>",
        f"<html><head><title>t</title><noscript><p>Scripts, please.</p></noscript><div>{TEXT}</div></html>",
        f"<body><a href=#c>Skip</a><form id=aspnetForm><div class=menu>Menu</div><div>{TEXT}</div></form>",
        f"<body><form><article>{TEXT}</article></form>{'<p>Other, text.</p>' * 30}",
    ],
)
def test_article_in_elements_that_look_like_other_parts(html):
    assert main_text(html) == LINES


@pytest.mark.parametrize(
    "html",
    [
        f"<![foo[bar]]><article>{TEXT}</article>",
        f"<article>{TEXT}</article><!-- left open <p>Other, text. And, more.</p>",
        f"<body><div>{TEXT}</div><article class=teaser><p>Read, this.</p></article>",
        "<article><h2 class='header'>Title</h2><p class='share-price'>First, a long paragraph, with text.</p>"
        "<p>And a second one, <span class='menu-item'>also long</span>.</p><p class='ad'>Buy, now.</p></article>",
    ],
)
def test_no_article_text_is_lost_or_added(html):
    assert main_text(html) == LINES


def test_deep_nesting_takes_time_in_proportion():
    deep = "<div><p>Some text, with commas.</p><a href=/x>more</a>" * 20_000
    assert main_text(deep).count("Some text") == 20_000


def test_any_markup_is_read():
    """Random pieces of markup, made up for this test: no page may stop a job."""
    rng = random.Random(6)
    bits = ["<div>", "</div>", "<![a[b]]>", "<![CDATA[x]]>", "<!--", "-->", "<!x", "<?y", "</", "<", ">", "&amp", "&#x110000;", "\0"]
    bits += ["<p>", "<a href=x>", "</a>", "words, here.", "<article>", "</article>", "<li>", "<table>", "<td>", "<script>", "<b class=ad>"]
    for _ in range(3000):
        assert isinstance(main_text("".join(rng.choices(bits, k=rng.randint(1, 25)))), str)


def test_threshold_of_tag_paths_decides(monkeypatch):
    """On a page that marks no article, only paths above the threshold lead to the text."""
    prices = "".join(f"<tr><td>Part {n}</td></tr>" for n in range(30))
    text = f"<section><h1>Title</h1><p>{'Words, and more. ' * 20}</p></section>"
    page = f"{MENU}<div><h2>Shop</h2><table>{prices}</table></div>{text}"
    assert "Part" not in main_text(page) and "Words" in main_text(page)
    monkeypatch.setattr(page_text, "content_paths", lambda blocks: {b.element.path for b in blocks})
    assert "Part 29" in main_text(page)


def test_forms_beside_the_text_are_left_out():
    fields = "".join(f"<p><label>Field {n}:</label><input></p>" for n in range(20))
    assert main_text(f"<div>{TEXT}<form>{fields}</form></div>") == LINES
    assert main_text("<div class='cookie-notice'><p>We, too, use cookies.</p></div>") == ""


BODY = "<div class=body><p>First, a long paragraph, with text.</p><p>And a second one, also long.</p></div>"
MENU = "<ul><li><a href=/>Home</a><li><a href=/x>More</a></ul>"


@pytest.mark.parametrize(
    "html, before, after",
    [
        (f"<div id=content><h1>Title</h1>{BODY}<ul><li>short</li></ul></div>", ["Title"], ["short"]),
        (f"<div>{MENU}</div><div id=content><h1><a href=/1>Title</a></h1><div>A lead</div>{BODY}</div>", ["Title", "A lead"], []),
        (f"<div><h1>Title</h1><div>By <a href=/j>Joe Smith</a></div>{BODY}</div>", ["Title"], []),
        (f"<div><h1>Title</h1><div><div><a href=/j>Joe</a></div><p>A lead</p>{BODY}</div></div>", ["Title", "A lead"], []),
        (f"<div>{MENU}<div><h1>Title</h1>{BODY}</div><div>Imprint</div></div><div>Contact</div>", ["Title"], []),
    ],
)
def test_titles_and_lists_beside_the_text(html, before, after):
    assert main_text(html).split("\n") == [*before, *LINES.split("\n")[1:], *after]


def test_extract_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, "u", "<p>é!</p>", "y")], "page_id long, url string, html string, text string")
    got = page_text.extract(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "é!", 2), (1, None, "", 0)]
    assert page_text.extract(pages.limit(0)).count() == 0


def verdicts(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in host_reputation.judge(pages).collect()}


def test_rules(spark):
    urls = ["http://A.Example.ORG/es/1", "http://example.org/en/12?q", "http://example.org/en/2#/de/", "x://notexample.org/es/"]
    urls += ["https://a.com/de/", "https://a.com", None, "no url", "http://"]
    got = verdicts(spark, urls)
    assert [(r.rule, r.verdict) for _, r in sorted(got.items())][:5] == [
        ("example.org/es/", "block"),
        ("example.org/en/1", "block"),
        ("org/", "allow"),
        ("org/", "allow"),
        ("com/de/", "block"),
    ]
    assert [(r.host, r.path, r.rule) for _, r in sorted(got.items())][5:] == [("a.com", "", None), *[("", "", None)] * 3]
    assert verdicts(spark, ["http://a.net/"])[0].verdict == "allow"
    assert host_reputation.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_reputation_is_shrunk_towards_the_domain(spark):
    """A host with many bad pages is bad; one with a single bad page follows its domain."""
    rows = [("bad.a.com", False)] * 60 + [("good.a.com", True)] * 60 + [("b.b.com", True)] * 80 + [("c.b.com", False)]
    rows += [(None, True), ("new.b.com", None)]
    outcomes = spark.createDataFrame(rows, "host string, good boolean")
    got = {r.host: r for r in host_reputation.host_reputation(outcomes).collect()}
    assert got["bad.a.com"].upper < 0.5 < got["good.a.com"].estimate
    assert got["c.b.com"].upper > 0.5 and got["new.b.com"].pages == 0 and 0 < got["new.b.com"].estimate < 1
