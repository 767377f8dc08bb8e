import time

import pytest

from loanwise.llm import html_text

SCHEMA = "page_id long, url string, html string, text string, host string"

NEWS = """<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
<div id="page"><div class="post post-%d"><h1>Title %d</h1><div class="entry"><p>First &amp; <b>bo</b>ld,
  text.<p>Second one with more words in it.<ul><li>an item<li>another</ul></div>
<div class="ad">Buy now</div><form><input><button>Go</button></form><div class="comments"><p>Nice article, thanks a lot!</p></div></div>
<aside>Read more of our best stories here</aside></div><footer>&copy; 2026</footer><script>x = "<p>no</p>"</script></body></html>"""
WHOLE = "Title %d First & bold, text. Second one with more words in it. an item another"

PAGES = {
    1: ("http://News.example/a", NEWS % (1, 1), WHOLE % 1),
    2: ("http://news.example/b", NEWS % (2, 2), WHOLE % 2),
    3: ("http://news.example/c", "<div><p>Plain page</div>", "Plain page"),
    4: ("http://news.example/d", None, ""),
    5: (None, "", ""),
    6: ("no url", "just text &lt;b&gt; 𝄞\n\n end", "just text <b> 𝄞 end"),
    7: ("http://x.example", "<article><h1>A</h1><p><b>One<br>two<p>three</article><footer>no</footer>", "A One two three"),
    8: ("http://x.example", "<nav>menu only</nav><script>1", ""),
    9: ("http://y.example", "<article>" + "<div>" * 3000 + "deep " + "w " * 50_000, "deep " + "w " * 49_999 + "w"),
    10: ("http://z.example", "<body><main><article><header><h2>Head</h2></header><p>Body text</p></article></main>", "Head Body text"),
}


@pytest.fixture(scope="module")
def found(spark):
    df = spark.createDataFrame([(i, u, h, "x", "y") for i, (u, h, _) in PAGES.items()], SCHEMA)
    return {r["page_id"]: r["text"] for r in html_text.main_text(df).collect()}


@pytest.mark.parametrize("i", PAGES)
def test_main_text(found, i):
    assert found[i] == PAGES[i][2]


def test_a_host_agrees_on_generalised_paths(spark):
    df = spark.createDataFrame([("h", NEWS % (i, i)) for i in range(5)] + [("h", "<p>odd one</p>")] * 2, "host string, html string")
    [row] = html_text.winning_paths(df).collect()
    assert row["paths"][0].endswith("/div.post.post-#")


def test_the_winning_path_decides_for_an_unclear_page():
    page = html_text.Page("<body><div class=story><p>Short story here.</div><div class=extra><p>Teaser</div>")
    assert page.text([]) == "Short story here."
    unclear = html_text.Page("<body><div class=story><p>Short story.</div><div class=extra><p>Longish</div>")
    assert unclear.text([]) == "Short story. Longish"


LEAD = "The lead says in a sentence what happened."
BODY = "The body then tells the whole story in many more words, with all that was said, seen and written about it that day. " * 2


@pytest.mark.parametrize("name", ["has-sidebar", "content-with-sidebar", "elementor-widget-container", "with-header", "has-comments"])
def test_a_wrapper_named_after_what_it_holds_keeps_its_article(name):
    page = html_text.Page(f"<body><div class='{name}'><h1>Title</h1><p>{LEAD}<p>{BODY}</div><div class=sidebar>Our other offers</div>")
    assert page.text([]) == f"Title {LEAD} {BODY.strip()}"


def test_notices_within_an_article_stay_and_link_lists_go():
    page = html_text.Page(f"<article><p>{BODY}<div class='notice'>Mind the step.</div><div class=related><a href=/>More on this</a></div>"
                          "<div class=comments>I liked it.</div></article><div class=alert>We have moved.</div>")
    assert page.text([]) == f"{BODY}Mind the step."


def test_long_comments_and_advertisements_do_not_replace_a_short_article():
    page = html_text.Page(f"<body><article><p>{LEAD}</article><div class=ad>{BODY}</div><div class=comments>{BODY}</div>")
    assert page.text([]) == LEAD


@pytest.mark.parametrize("start", ["<body>", "", "<body class=x><div>"])
def test_a_head_ends_without_its_end_tag(start):
    page = html_text.Page(f"<html><head><meta charset=utf-8><title>t</title><script>1</script>{start}<p>{LEAD}")
    assert page.text([]) == LEAD


def test_a_lead_beside_the_body_text_stays_and_what_all_pages_repeat_goes(spark):
    page = "<div class=all><div class=lead>%s</div><div class=about>We print this on every page.</div><div class=body>%s</div></div>"
    rows = [(i, "http://lead.example", page % (f"Lead {i}. {LEAD}", f"{i} {BODY * 2}"), "", "") for i in range(5)]
    plain = "<div class=all><div class=about>We print this on every page.</div><div class=body>%s</div></div>"
    rows += [(i, "http://plain.example", plain % f"{i} {BODY}", "", "") for i in range(10, 15)]
    found = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(f"Lead {i}. {LEAD}" in found[i] and BODY.strip() in found[i] for i in range(5))
    assert all(found[i] == f"{i} {BODY.strip()}" for i in range(10, 15))


@pytest.mark.parametrize("start", ["<body><form id=aspnet action=/>", "<body style='display: none'>", "<body hidden>",
                                   "<body><div style='display:none'>"])
def test_a_form_or_hidden_element_around_the_whole_page_keeps_its_article(start):
    page = html_text.Page(f"{start}<div><h1>Title</h1><p>{LEAD}<p>{BODY}</div><div hidden>Not to be seen by any reader.</div>"
                          "<form>Please enter your address here <input></form>")
    assert page.text([]) == f"Title {LEAD} {BODY.strip()}"


def test_a_form_or_hidden_text_beside_or_without_an_article_goes():
    form = f"<form><label>Search</label>{BODY}</form>"
    assert html_text.Page(f"<article><p>{LEAD}</article>{form}<div hidden>{BODY}</div>").text([]) == LEAD
    assert html_text.Page("<nav>Home</nav><form><label>Search</label><input></form>").text([]) == ""
    assert html_text.Page(f"<p>{LEAD} <span hidden>secret</span>").text([]) == LEAD


@pytest.mark.parametrize("name", ["has-main-menu", "domain-x", "article-page"])
def test_a_body_named_after_an_article_does_not_keep_the_header_of_the_site(name):
    page = html_text.Page(f"<body class='{name}'><header><p>{LEAD}</header><div><h1>Title</h1><p>{BODY}</div>")
    assert page.text([]) == f"Title {BODY.strip()}"


@pytest.mark.parametrize("post", ["<div class='post'><h2>Post</h2><p>%s</div>", "<div class='widget ad share'><p>%s</div>",
                                  "<article><p>%s</article>", "<div class='comment'><div class='related'>%s</div>"])
def test_the_time_for_a_page_grows_with_its_length_only(post):
    def seconds(posts: int) -> float:
        html, start = "<body>" + (post % BODY) * posts, time.process_time()
        page = html_text.Page(html)
        page.text(["/body/div.post", "/body/article"])
        return time.process_time() - start

    assert seconds(16_000) < 12 * max(seconds(4_000), 0.05)


def test_no_pages_give_no_rows(spark):
    assert html_text.main_text(spark.createDataFrame([], SCHEMA)).count() == 0
