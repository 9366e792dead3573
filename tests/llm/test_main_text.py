"""The main text of pages written by hand."""

from time import process_time

from railboard.llm.main_text import main_text, page_texts

LONG = "The river rose in the night, slowly at first, and by morning the lower road was under water."
PAGE = f"""<!doctype html><html><head><title>Flood</title><script>var a = "</p><p>code";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav>
<div class="cookie-notice"><p>{LONG} We use cookies.</p></div>
<div id=content><h1>Flood &amp; after</h1><p>{LONG}<p>{LONG.replace("river", "<b>lake</b>")}  <br> next&nbsp;line
<ul><li>First<li>Second</ul><form><p>Search here</p></form></div>
<div class="comments"><p>{LONG} says a reader.</p></div><aside>{LONG}</aside><footer>&copy; owner</footer></body></html>"""


def test_only_the_article_is_kept():
    assert main_text(PAGE).split("\n\n") == ["Flood & after", LONG, LONG.replace("river", "lake") + " next line", "First", "Second"]


def test_wrappers_named_like_asides_keep_the_article():
    comments = f'<div class="comments"><article class="comment-body"><p>{LONG}</p></article><article><p>{LONG}</p></article></div>'
    article = f"<article><h1>Flood</h1><p>{LONG}</p></article>"
    plain = f"<div><p>{LONG}</p><p>{LONG}</p></div>"
    for start, end in (('<div class="layout has-sidebar">', "</div>"), ("<form>", "</form>"), ('<form><div id="page-widget">', "</div></form>")):
        aside = f'<div class="sidebar"><p>{LONG} Read on.</p></div><nav>Home</nav>'
        assert main_text(f"<body>{start}{article}{aside}{comments}{end}</body>") == f"Flood\n\n{LONG}"
        assert main_text(f"<body>{start}{plain}<nav>Home</nav>{end}</body>") == f"{LONG}\n\n{LONG}"
    assert main_text(f"<body>{article}{comments * 9}</body>") == f"Flood\n\n{LONG}"


def test_title_lead_and_short_sections_beside_the_best_container():
    body = "\n".join(f"<p>{LONG}</p>" for _ in range(10))
    page = f"""<body><h1>Flood</h1><p>The lower road is shut.</p><p>{LONG}</p><div>{body}</div><h2>After</h2><div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div>
        <p><a href=/>{LONG}</a></p><h3>More news</h3><ul><li><a href=/a>Storm</a><li><a href=/b>Wind</a></ul></body>"""
    assert main_text(page).split("\n\n") == ["Flood", "The lower road is shut.", *[LONG] * 11, "After", *[LONG] * 3]


def test_pages_without_text_or_markup():
    assert [main_text(x) for x in (None, "", "<p>", "<nav>menu</nav>", "<script>x")] == [""] * 5
    assert main_text("only  text") == "only text"
    assert main_text("<p>" + LONG * 3000 + "</p>") == LONG * 3000
    assert main_text("<div>" * 2000 + f"<p>{LONG}") == LONG


def test_every_row_gets_a_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None)], "page_id long, url string, html string, text string")
    found = page_texts(pages).collect()
    assert sorted(r.n_chars for r in found) == [0, len(main_text(PAGE)), len(main_text(PAGE))]
    assert page_texts(pages.limit(0)).count() == 0


def test_names_inside_the_article_drop_none_of_its_text():
    page = f"""<article><h1>Care</h1><p>See <a class="related" href=/x>this page</a> now.</p><section class="social-care"><p>{LONG}</p></section>
        <div class="related-stories"><a href=/a>{LONG}</a></div><div class="share-this-now"><a href=/a>Post it</a></div><p><a class="newsletter">Join us</a></p></article>"""
    assert main_text(page) == f"Care\n\nSee this page now.\n\n{LONG}"


def test_tags_with_many_attributes_are_no_text():
    attributes = " ".join(f'data-{k}="{k}"' for k in range(3000))
    assert main_text(f"<p {attributes}>{LONG}</p>") == LONG


def test_time_grows_with_the_page_not_its_square():
    def seconds(n):
        start = process_time()
        assert main_text("<b><i>" * n + f"<p>{LONG}</p></u>" * n).count(LONG) == n
        return process_time() - start

    seconds(500)
    assert seconds(16_000) < 40 * seconds(2_000)
