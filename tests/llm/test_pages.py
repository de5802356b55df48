"""Main text of pages and web archives."""

import base64
import hashlib
import time

from flightdeck.llm import archives, main_text
from flightdeck.llm.common import new_folder

# Made-up pages.
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="single comments-open">
<header><h1>My site</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy now</div>
<article><header><h1>Title &amp; more</h1></header><p>First   paragraph, with a <a href="/x">link</a> and<br>a break.<p>Second.
<form><p>Your mail</p></form><div class="comments"><p>Nice article, I liked it a lot</p></div></article>
<aside>More</aside><footer>&copy; me</footer><script>if (a < b) "</p>"</script>"""
PLAIN = """<div id="page"><div class="top"><a href="1">one</a> <a href="2">two</a></div><div class="body"><h2>Head</h2>
<section><p>A long first paragraph of the text itself.</p><p>And a second one of similar length.</p></section>
<section><h3>Part</h3><p>The second section goes on with more text.</p></section></div>
<div class="cookie-notice">We use cookies</div></div>"""


def test_article_without_its_surroundings():
    assert main_text.extract(ARTICLE) == "Title & more\n\nFirst paragraph, with a link and a break.\n\nSecond."
    assert main_text.extract(PLAIN).split("\n\n") == [
        "Head", "A long first paragraph of the text itself.", "And a second one of similar length.", "Part", "The second section goes on with more text."]


def test_layout_around_the_article_stays():
    # Made-up pages.
    text = "<p>A long first paragraph of the text itself.</p><p>And a second one of similar length.</p>"
    want = "A long first paragraph of the text itself.\n\nAnd a second one of similar length."
    around = '<div class="sidebar">Other things</div>'
    for inner in (text, f"<article>{text}</article>"):
        for wrapper in ('div class="content has-sidebar"', 'div class="post no-comments"', 'form id="page"', 'div role="banner"'):
            page = f"<{wrapper}>{inner}{around}</{wrapper.split()[0]}>"
            assert main_text.extract(page) == want, page
    comments = '<div class="comments-area"><ol class="comment-list">' + f'<li class="comment"><article>{text[:49]}</article></li>' * 9 + "</ol></div>"
    assert main_text.extract(f'<div class="has-sidebar"><article>{text}</article>{comments}</div>') == want
    assert main_text.extract('<div class="ad">Buy now, and buy much more</div><article><p>Short.</p></article>') == "Short."


def test_density_decides_beside_and_inside_landmarks():
    # Made-up pages.
    long, short = ("<p>" + "word " * n + "end.</p>" for n in (60, 45))
    one, two = (" ".join(p[3:-4].split()) for p in (long, short))
    teaser = '<article><a href="/x">Read this too</a></article>'
    for around in ("body", "main"):
        page = f"<{around}><article><h1>Head</h1><div>{long * 9}</div></article><div><article>{short * 9}</article></div>{teaser}</{around}>"
        assert main_text.extract(page).split("\n\n") == ["Head"] + [one] * 9 + [two] * 9
    assert main_text.extract(f"<div>{long * 9}</div><article><p>Something else</p></article>").split("\n\n") == [one] * 9
    links = '<div><a href="/1">one</a> <a href="/2">two</a></div>'
    assert main_text.extract(f"<article><div>{long * 9}</div>{links}</article>").split("\n\n") == [one] * 9
    assert main_text.extract(f"<article>{long}</article><div>Imprint</div>") == one


def test_odd_pages():
    assert main_text.extract(None) == main_text.extract("") == main_text.extract("<p> </p>") == ""
    assert main_text.extract("just &lt;text&gt;") == "just <text>"
    assert main_text.extract("<div>" * 3000 + "deep") == "deep"
    assert len(main_text.extract("<p>" + "word " * 200_000)) == 999_999


def test_archives_round_trip(spark):
    big = "é" * 1_200_000
    rows = [(1, "http://a b\n", big), (2, None, big), (3, "u", None), (4, "u", ""), (5, "u", "\r\n\r\nWARC/1.1"), (5, "u", "\r\n\r\nWARC/1.1"),
            (None, "u", "x"), (7, "v", "x"), (None, "u", "only")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    chunks = archives.read_chunks(archives.write_archives(pages, new_folder(spark, "warc"))).cache()
    got = sorted((tuple(r) for r in archives.payloads(chunks).collect()), key=str)
    holder = {3: 4, 1: 2, None: 7}
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        refers = holder.get(page) if html != "only" else None
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if refers else "response", refers))
    assert got == sorted(want, key=str)
    parts = sorted(chunks.filter("page_id = 2").collect(), key=lambda r: r.chunk)
    assert len(parts) == 3 and b"".join(r.data for r in parts) == big.encode()


def test_small_payloads_are_not_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    read = lambda df: archives.payloads(archives.read_chunks(archives.write_archives(df, new_folder(spark, "warc"), min_bytes=3)))
    assert {r.page_id: r.refers_to for r in read(pages).collect()} == {1: None, 2: None, 3: 4, 4: None}
    assert read(pages.limit(0)).count() == 0


def test_pages_may_leave_out_the_end_of_the_head():
    # Made-up pages.
    for head in ("<head><title>T</title><meta charset=utf-8>", "<html><head><title>T</title>", "<head><script>x</script></head>"):
        for body in ("<body>", ""):
            assert main_text.extract(f"{head}{body}<p>Some words.<p>And more.") == "Some words.\n\nAnd more.", (head, body)
    assert main_text.extract("<head><title>T</title>Only text") == "Only text"


def test_names_made_from_headings_do_not_cut_an_article():
    # A made-up page.
    page = """<article><h1>Shop sites</h1><h2 id="search">Search</h2><p>How to find things.</p><h2 id="comments">Comments</h2><p class="notice">Mind the gap.</p>
<section id="advertising"><h2>Advertising</h2><p>What it is about.</p></section><section id="comments"><p>First! Nice text.</p></section></article>"""
    assert main_text.extract(page).split("\n\n") == ["Shop sites", "Search", "How to find things.", "Comments", "Mind the gap.", "Advertising", "What it is about."]


def test_formulas_and_drawings_stay_inside_their_paragraph():
    # Made-up pages.
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x = 1</annotation></semantics></math>"
    for inner in ("<svg><path d='0'/><text>no</text></svg>", "<script>no</script>", "<button>no</button>", "<select><option>no</select>"):
        assert main_text.extract(f"<p>Let {formula} be{inner} true.</p><p>More.</p>") == "Let x=1 be true.\n\nMore.", inner


def test_stray_tags_take_no_longer_than_others():
    # Made-up pages whose tags do not match.
    began = time.process_time()
    assert main_text.extract("<i>" * 50_000 + "</u>" * 100_000 + "text") == "text"
    assert main_text.extract("<b><div>" + "<i>" * 50_000 + "</b>" * 100_000 + "text") == "text"
    assert main_text.extract("<p><object></object><i>" + "<i>" * 50_000 + "<br>" * 50_000 + "text") == "text"
    assert time.process_time() - began < 30
