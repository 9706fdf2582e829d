"""Made-up pages with known articles."""

from time import process_time

from pyspark.sql import functions as F

from changelane.llm.html_text import extracted, main_text

LONG = "A sentence, with commas, that is long enough to look like prose in an article. " * 3


def page(article):
    return (
        '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>'
        '<header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- x --><div class="ad">Buy this, now, cheap, good.</div>'
        f"{article}<aside>Side</aside><div id='comments'><p>{LONG}</p></div><form>Name <input></form><footer>&copy; x</footer></body></html>"
    )


def test_article_blocks_in_order():
    article = f"<article><h1>Head  &amp;\n line</h1><p><b>{LONG}<br><p>Sh.</p><ul><li>one<li>two</ul><p>a <i>b</i>c &lt;d&gt;</p></article>"
    assert main_text(page(article)) == f"Head & line\n{LONG.strip()}\nSh.\none\ntwo\na bc <d>"


def test_siblings_without_article_tag():
    parts = f"<div><div><p>{LONG}</p></div><div><p>{LONG}</p></div></div>"
    assert main_text(page(parts)) == "\n".join([LONG.strip()] * 2)


def test_nested_articles_are_whole():
    text = LONG.strip()
    inner = f"<h1>Head</h1><p>Lead.</p><div><p>{LONG}</p><p>{LONG}</p></div><section><h2>More</h2><p>Short.</p></section>"
    whole = f"Head\nLead.\n{text}\n{text}\nMore\nShort."
    links = "<ul><li><a href='/1'>One link</a></li><li><a href='/2'>Another</a></li></ul>"
    assert main_text(page(f"<article>{inner}</article>{links}")) == whole
    assert main_text(page(f"<article><header><h1>Top</h1></header><div>{inner}</div></article>")) == f"Top\n{whole}"
    assert main_text(page(f"<div>{inner}{links}</div>")) == whole
    assert main_text(page(f"{links}<div>Bare lead<div>{inner}</div></div>")) == f"Bare lead\n{whole}"
    assert main_text(page(f"<article>{inner}</article><article><h2>Another story</h2><p>Next.</p></article>")) == whole


def test_pages_inside_a_form():
    text = LONG.strip()
    for article in (f"<article><p>{LONG}</p></article>", f"<div><p>{LONG}</p></div>"):
        assert main_text(f"<body><form id='page'><nav>Menu</nav>{article}<form><p>Your name</p></form></form></body>") == text
        assert main_text(f"<body>{article}<form><p>Your name</p></form></body>") == text


def test_names_with_several_parts():
    text = LONG.strip()
    beside = "".join(f"<div class='{name}'><p>Some words.</p></div>" for name in ("comment-list", "site-footer", "cookie-banner", "x siteFooter", "js_sidebar"))
    assert main_text(f"<body><div class='no-sidebar'><h1 class='entry-header'>Head</h1><p>{LONG}</p></div>{beside}</body>") == f"Head\n{text}"
    assert main_text(f"<body><div class='page-with-sidebar'><p>{LONG}</p></div>{beside}</body>") == text


def test_deeply_nested_comments_take_time_in_proportion():
    took = []
    for depth in (2_000, 16_000):
        start = process_time()
        assert main_text(f"<article><p>{LONG}</p></article>" + "<div class='comment'>No." * depth) == LONG.strip()
        took.append(process_time() - start)
    assert took[1] < 24 * took[0]


def test_names_that_say_nothing_about_the_text():
    text = LONG.strip()
    article = f"<p>{LONG}</p><p>Short.</p>"
    for start, end in (
        ("<body class='has-sidebar'><div>", "</div>"),
        ("<body class='sidebar'><div>", "</div>"),
        ("<body><div class='content no-sidebar'>", "</div>"),
        ("<body><div class='content sidebar'>", "</div>"),
        ("<body><main id='social'>", "</main>"),
        ("<body><article class='post comments'>", "</article>"),
    ):
        assert main_text(f"{start}{article}<div class='big ad'>Buy <b>this</b></div>{end}") == f"{text}\nShort.", start
    assert main_text(f"<article><p>One <span class='ad'>buy</span>two</p></article><div class='comments'>{article}</div>") == "One two"


def test_short_broken_and_empty_pages(spark):
    assert main_text(page("<article><p>Hi.</p></article>")) == "Hi."
    assert main_text("<article><p>Hi &am") == "Hi &am"
    assert main_text("just text") == "just text"
    rows = spark.createDataFrame([(None,), ("",), ("<p></p>",), ("<b>x</b>",)], "html string")
    assert [r[0] for r in rows.select(extracted(F.col("html"))).collect()] == ["", "", "", "x"]
