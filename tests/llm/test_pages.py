"""Main text of pages built by hand."""

from __future__ import annotations

import random

from alertlens.llm import pages


def texts(spark, rows):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, host string, path int")
    return {r.id: r.text for r in pages.main_text(frame).collect()}


def test_marked_up_page(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
    <nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>hidden</p> --><div class="ad">Buy</div>
    <article><h1>Head &amp; more</h1><p><b>One  two\n three<br><p>Fish &lt;b&gt; &#233;<div class="share">Share</div></p>
    <form><p>Sign up</p></form><section id="comments"><p>First!</p></section><p title="a > b">End</article>
    <div class="read-more">Outside</div><footer>&copy; x</footer></body></html>"""
    found = texts(spark, [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, ""), (None, "x", "<p>a")])
    assert found == {1: "Head & more\nOne two three\nFish <b> é\nEnd", 2: "", 3: "", None: "a"}


def test_only_whole_labels_mark_asides():
    text = lambda page: [line for line, _ in pages.page_lines(page)]
    kept = """<div class="overflow-hidden content-sidebar-wrap" data-state="hidden"><article><h2 id="search">Search</h2>
    <section id="related-work"><p>Earlier</p></section><div class="section" id="notice">Notice</div>
    <div class="x sidebar">gone</div><p hidden>gone</p><p style="display: none">gone</p></article></div>"""
    assert text(kept) == ["Search", "Earlier", "Notice"]


def test_asides_around_the_article_are_kept():
    text = lambda page: [line for line, held in pages.page_lines(page) if held]
    for start in ('<form id="all">', '<div class="widget">', "<div hidden>", '<form><div class="sidebar">'):
        assert text(f"{start}<p>Top</p><article>Long text<div class=share>x</div></article><aside><article>Teaser</article></aside>") == ["Long text"]
    assert text("<article>Text</article><div id=comments><article>First!</article></div>") == ["Text"]
    assert pages.page_lines("<aside><article>Teaser</article></aside><p>Text") == [("Text", False)]
    assert pages.page_lines("<div class=related><article>Other</article></div><p>Long text") == [("Other", False), ("Long text", False)]


def test_shared_lines_of_nearest_page_go(spark):
    build = lambda *own: "".join(f"<div>{line}</div>" for line in ("Site name", *own, "Contact", "Imprint"))
    rows = [
        (1, "http://a.example/news/1", build("red", "fox")),
        (2, "http://a.example/news/2?x=1", build("blue", "bird")),
        (3, "http://a.example/zoo/1", "<p>Contact</p><p>zebra</p>"),
        (4, "http://b.example/news/1", build("alone")),
        (5, "http://c.example/1", build("same")),
        (5, "http://c.example/1", build("same")),
    ]
    found = texts(spark, rows)
    assert found[1] == "red\nfox" and found[2] == "blue\nbird" and found[3] == "zebra"
    assert found[4] == "Site name\nalone\nContact\nImprint" and found[5] == "Site name\nsame\nContact\nImprint"


def test_pages_that_differ_by_query_or_have_articles_are_compared(spark):
    rows = [(i, f"http://a.example/page.php?id={i:03}", f"<div>Menu</div><div>own {i}</div><div>Contact</div>") for i in range(300)]
    rows += [(1000 + i, "http://a.example/page.php?id=007#top", rows[7][2]) for i in range(3)]
    rows += [(2000, "http://b.example/1", "<p>Menu</p><article>Copy</article>"), (2001, "http://b.example/2", "<p>Menu</p><p>Copy</p>")]
    rows += [(3000 + i, None, "<p>Menu</p>") for i in range(3)]
    found = texts(spark, rows)
    assert all(found[i] == f"own {i}" for i in range(300)) and all(found[1000 + i] == "own 7" for i in range(3))
    assert found[2000] == found[2001] == "Copy" and found[3001] == "Menu"


def test_headline_above_an_article_is_told_by_comparison(spark):
    build = lambda n: f"<div>Site name</div><h1>Headline {n}</h1><article>Text {n}<p>Contact</p></article><div>More {n}</div><div>Contact</div>"
    rows = [(n, f"http://a.example/{n}", build(n)) for n in range(3)]
    rows += [(3, "http://b.example/1", build(3)), (4, None, build(4)), (5, "http://a.example/2/x", "<article>Site name</article>")]
    found = texts(spark, rows)
    assert all(found[n] == f"Headline {n}\nText {n}\nContact" for n in range(3))
    assert found[3] == "Text 3\nContact" and found[4] == "Text 4\nContact" and found[5] == "Site name"


def test_neighbours_across_ranges(spark):
    rows = [(host, f"/{i:04}", [i]) for host in "ab" for i in range(500)]
    frame = spark.createDataFrame(rows, "host string, path string, loose array<long>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that there are several ranges
    try:
        found = {(r.host, r.path): (r.before, r.after) for r in pages.neighbours(frame).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 1000
    for host, path, (i,) in rows:
        before, after = found[host, path]
        assert (before and (before.host, before.loose)) == ((host, [i - 1]) if i else None)
        assert (after and (after.host, after.loose)) == ((host, [i + 1]) if i < 499 else None)


def test_common_lines_is_longest():
    rng = random.Random(3)

    def length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for i, y in enumerate(b):
                new.append(row[i] + 1 if x == y else max(row[i + 1], new[i]))
            row = new
        return row[-1]

    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        shared = pages.common_lines(a, b)
        rest = iter(b)
        assert len(shared) == length(a, b) and all(a[i] in rest for i in sorted(shared))


def test_long_and_broken_pages(spark):
    rows = [(1, "u", "<div>" * 30_000 + "deep"), (2, "v", "<p>a</b></p>< b <3 <i"), (3, "w", "<script>never closed"), (4, "x", "word " * 50_000)]
    found = texts(spark, rows)
    assert found[1] == "deep" and found[2].startswith("a") and found[3] == "" and len(found[4]) == 249_999
    assert texts(spark, []) == {}


def test_symbols_that_close_themselves(spark):
    rows = [(1, "u", '<article><p>One</p><svg class="icon"/><p>Two</p><svg><text>no</text></svg>Three</article>')]
    assert texts(spark, rows) == {1: "One\nTwo\nThree"}
