"""Main text and revisits of web pages made up for the tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from vulnlake.llm import html_text, revisits


def test_reads_broken_markup():
    text = lambda html, gone=(): html_text.parse(html).text(set(gone))
    assert text(None) == text("") == text("<p></p><!-- x") == text("<script>var a='<p>b</p>'") == ""
    assert text("a &amp; b&nbsp;\n c <b>d<br>e") == "a & b c d e"
    assert text("<body><nav>menu</nav><header>top</header><article><header><h1>T</h1></header><p><b>one<br><p>two  lines\n</p>"
                "<div class='ad box'>buy</div><section id=comments>me!</section></article><p>rest</p><footer>&copy;</footer>") == "T\none\ntwo lines"
    assert text("<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>") == "a\nb\nc\nd\ne\nf"
    assert text("<p title='a > b'>x < y</p></div></p>z<style>p{}</style>") == "x < y\nz"


def test_names_that_only_mention_other_parts_keep_the_article():
    kept = ["<div class='content has-sidebar'><p>Text</p></div>", "<article class='post comments-open'><p>Text</p></article>",
            "<article id='how-search-works'><p>Text</p></article>", "<div class='widget'><div><article><p>Text</p></article></div></div>",
            "<article><p>Text</p></article><div class='related-posts'><article class='card'>Other</article></div>",
            "<article>Text</article><ol class='comment-list'><li><article id='comment-5'>Other</article><article class='comment-body'>Other</article></ol>"]
    for html in kept:
        assert html_text.parse(html).text(set()) == "Text"
    for html in ("<div class='sidebar'>x</div>", "<div id='comments-12'>x</div>", "<article class='comment'>x</article>", "<div class='site-footer'><p>x</div>"):
        assert html_text.parse(html).text(set()) == ""


def test_removes_what_a_site_repeats(spark):
    box = "<div><ul><li>Home<li>About us</ul></div>"
    page = lambda k, host, text: (k, f"https://{host}/p{k}", f"<body>{box if k % 2 else box + ' '}<div><p>{text}</p><p>Shared words.</p></div></body>", "x")
    rows = [page(k, "a.example.org", f"Article number {k} speaks at some length.") for k in range(20)]
    rows += [page(k, "A.example.org:80", "The same long article is copied to many pages.") for k in range(20, 30)]
    rows += [page(k, f"b{k}.example.org", "Only one page on this host, its box stays.") for k in range(30, 33)]
    rows += [(40, None, None, "x"), (41, "", "", "x"), (42, "nonsense", "<p>y", "x")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert len(got) == len(rows) and got[3] == "Article number 3 speaks at some length.\nShared words."
    assert got[25] == "The same long article is copied to many pages.\nShared words."
    assert got[31].startswith("Home\nAbout us\nOnly one page") and (got[40], got[41], got[42]) == ("", "", "y")


def test_copies_of_an_article_keep_their_parts(spark):
    box = "<div><ul><li>Home<li>About</ul></div>"
    article = "<ul><li>One point.<li>Another.</ul><div><p>Half of the text.</p></div><div><p>Half of the text.</p></div>"
    rows = [(k, f"http://a.example.org/p?ref={k}", f"{box}<article>{article}</article>" if k % 2 else box + article) for k in range(20)]
    rows += [(k, f"http://a.example.org/{k}", f"{box}<p>Article number {k} speaks at some length.") for k in range(20, 30)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[k] for k in range(20)} == {"One point.\nAnother.\nHalf of the text.\nHalf of the text."}
    assert got[25] == "Article number 25 speaks at some length."


def test_removes_a_box_that_few_pages_of_a_large_site_have(spark):
    box = "<div><ul><li>Spring offers<li>Opening hours</ul></div>"
    rows = [(k, f"http://a.example.org/{k}", f"{box if k < 6 else ''}<p>Article number {k} speaks at some length, and then goes on.") for k in range(1000)]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text) for r in got} == {(k, f"Article number {k} speaks at some length, and then goes on.") for k in range(1000)}


def test_canonical_urls(spark):
    urls = [("HTTP://www.Example.org:80/a/?b=2&utm_source=x&a=1#top", "example.org/a?a=1&b=2"), ("https://example.org/", "example.org"),
            ("example.org/A?ref=1", "example.org/A"), ("", ""), (None, None)]
    got = spark.createDataFrame(urls, "url string, want string").select(revisits.canonical_url(F.col("url")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_revisits_take_the_latest_earlier_response(spark):
    t0 = datetime(2024, 5, 1, 12, 50)
    at = lambda minutes: t0 + timedelta(minutes=minutes)
    page = lambda i, m, tag, url="http://x.org/a", status=200, body="b": (i, "response", url, at(m), status, tag, body and f"{body}{i}", 0)
    ask = lambda i, m, tag, url="https://www.x.org/a#f": (i, "revisit", url, None if m is None else at(m), 304, tag, None, 0)
    rows = [page(1, 0, {"ETag": '"v1"', "Content-Length": "2", "Date": "old"}), page(2, 5, {"ETag": '"v2"'}), page(3, 6, {"ETag": '"v3"'}, status=404),
            page(4, 7, {}, body=None), page(5, 300, None), page(6, 400, {"Last-Modified": "Mon"}),
            ask(10, 1, {"etag": 'W/"v1"', "Content-Length": "0", "Date": "new"}), ask(11, 5, {"ETag": '"v1"'}), ask(12, 200, {"ETag": '"v2"'}),
            ask(13, 8, {"ETag": '"v1"'}), ask(14, 0, {}), ask(15, 301, {"ETag": "1"}), ask(16, 401, {"Last-Modified": "Mon", "ETag": "2"}),
            ask(17, None, {}), ask(18, 9, {}, None), ask(19, 9, {}, "http://y.org"), ask(19, 9, {}, "http://y.org")]
    rows.append(rows[0])  # a response stored twice
    schema = "record_id long, record_type string, url string, fetched_at timestamp, status int, headers map<string,string>, body string, page int"
    got = revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.record_id, r.response_id, r.outcome) for r in got if r.record_id < 17) == [
        (10, 1, "resolved"), (11, 1, "resolved"), (12, 2, "resolved"), (13, 2, "changed"), (14, None, "missing"), (15, 5, "unverified"), (16, 6, "resolved")]
    assert [r.outcome for r in got if r.record_id >= 17] == ["missing"] * 4
    one = next(r for r in got if r.record_id == 10)
    assert one.body == "b1" and one.headers == {"etag": 'W/"v1"', "content-length": "2", "date": "new"}
    assert revisits.resolve_revisits(spark.createDataFrame([], schema)).count() == 0
