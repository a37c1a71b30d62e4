"""Main text, URL rules, web archives and shards."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidewater.llm import html, sharding, urls, warc


def test_main_text():
    assert html.main_text(None) == html.main_text("") == html.main_text("<html><head><title>x</title></head>") == ""
    assert html.main_text("plain &amp; simple\n text") == "plain & simple text"
    page = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
      <div class="cookie-notice">We use cookies, and we have much to say about it. """ + "Really. " * 20 + """</div><header>Site</header>
      <article><header><h1>Head&shy;line</h1></header><p>One <b>two</b>&nbsp;
      three<br>four<p title="a > b">Five.</p><div class="ad"><div>Buy</div> now</div><p>Six &lt;7&gt;</p><form>mail</form>
      <div id="comments"><p>First!</p></div></article><aside>More</aside><footer>&copy;</footer></body></html>"""
    assert html.main_text(page) == "Head­line One two three four Five. Six <7>"
    body = "Much text stands in this paragraph, so that it makes a surge in the distribution of text over lines. "
    page = f"<div><a href=x>Start</a></div><div><a href=y>News</a></div><div><a>Sport</a></div><div><a>More</a></div><p>{body}</p><p>Short.</p><p>{body * 2}</p><div><a>1</a></div><div><a>2</a></div><div><a>3</a></div><div>Imprint</div>"
    assert html.main_text(page) == f"{body}Short. {body * 2}".strip()
    assert html.main_text("<nav>never closed <a>x</a><article><p>Text</p>") == "Text"


def test_main_text_beside_a_teaser_article():
    body = "Much text stands in this paragraph, so that it makes a surge in the distribution of text over lines."
    teaser, text = "<article><h2>Also new</h2><p>A few words on it.</p></article>", f"<div><h1>Headline</h1><p>{body}</p><p>{body}</p></div>"
    assert html.main_text(teaser + text) == html.main_text(text + teaser) == f"Headline {body} {body}"
    # Where an article element holds the most text, short ones beside it are kept, and other text is not.
    assert html.main_text(f"<div>{body}</div><article>{body} {body}</article><article>Short.</article>") == f"{body} {body} Short."


def test_main_text_in_elements_named_like_asides():
    body = "Much text stands in this paragraph, so that it makes a surge in the distribution of text over lines."
    text, long = f"<p>{body}</p><p>{body}</p>", f"{body} {body}"
    side = '<div class="sidebar"><p>Also new</p></div>'
    assert html.main_text('<div class="layout has-sidebar"><p>Short text.</p></div>') == "Short text."
    assert html.main_text(f'<div class="layout has-sidebar">{side}<div id="search-page">{text}</div></div><footer>Imprint</footer>') == long
    assert long in html.main_text(f'<div>Welcome</div><div class="layout has-sidebar">{side}{text}</div>')
    assert html.main_text(f'<form id="page">{text * 2}</form><footer>Imprint</footer>') == f"{long} {long}"
    assert html.main_text(f'<article>Teaser</article><div class="has-sidebar">{text * 2}{side}</div>') == f"{long} {long}"
    assert html.main_text(f'<div class="has-sidebar"><article>{body}</article></div><div>{body}</div>') == body
    # Void elements hold nothing, whatever they are called.
    assert html.main_text(f'<p>{body}</p><input id="search"><img class="ad"><p>{body}</p>') == long
    assert html.main_text(f"<nav><a>Home</nav>{text}") == long
    # Real asides go, also long ones.
    assert html.main_text(f'<div>{text}</div><div id="comments">{text}</div>{side}<footer>{text}</footer>') == long
    assert html.main_text(f"<nav>{body}</nav>") == ""


def test_long_asides_never_replace_a_short_article():
    body = "Much text stands in this paragraph, so that it makes a surge in the distribution of text over lines."
    much = f"<p>{body}</p>" * 10
    asides = [f"<footer>{much}</footer>", f'<div class="cookie-notice">{much}</div>', f'<section id="comments"><article class="comment">{much}</article></section>',
              f"<aside>{much}</aside>", f'<div class="widget sidebar">{much}</div>', f"<nav>{much}</nav>", f'<div role="contentinfo">{much}</div>', f"<form>{much}</form>",
              f'<ul class="comments-list">{much}</ul>', f'<div class="page-footer">{much}</div>']
    for text in (f"<article><p>{body}</p></article>", f"<div><p>{body}</p></div>", "<article>Short.</article>", "<p>Short.</p>", f'<div class="has-comments"><p>{body}</p></div>'):
        for aside in [*asides, "".join(asides)]:
            alone = html.main_text(text)
            assert alone and html.main_text(text + aside) == html.main_text(f"<body>{aside}{text}</body>") == alone, (text, aside[:40])
    assert html.main_text(f"<footer>{much}</footer>") == ""


def test_main_text_needs_no_article_element(sf01):
    pages = pq.read_table(f"{sf01}/pages.parquet", columns=["html"])["html"].to_pylist()
    for page in pages:
        assert html.main_text(page.replace("<article>", "<div>").replace("</article>", "</div>")) == html.main_text(page) != ""


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("", "/x", "block"), (None, "/", "block"), ("com", "/", "allow")]
    links = ["http://www.EXAMPLE.com/en/1?q#f", "https://example.com/en/", "https://notexample.com/en/a", "http://a.b.net/es/../?x", "http://a.net/ES/", "http://com", "x.com/en/",
             None, "", "://", "http://a.net?://b.com/", "http://deep.example.com/en/http://x.net/es/", "http://example.com/en\n/"]

    def judge(url):
        rest = (url or "").partition("://")[2]
        host = rest.replace("?", "/", 1).replace("#", "/").split("/")[0] if rest else ""
        path = rest[len(host):].split("?")[0].split("#")[0]
        host = host.lower()
        fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules if h is not None and host and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fit)[2:] if fit else (None, "allow")))

    df = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(links * 2)], "page_id long, url string, rule string")
    got = urls.judge(df, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert sorted(map(tuple, got.select("page_id", "host", "path", "rule", "verdict").collect())) == [(i, *judge(u)) for i, u in enumerate(links * 2)]
    assert urls.judge(df, spark.createDataFrame([], "host string, path string, verdict string")).where("verdict = 'allow' and rule is null").count() == len(links) * 2


def test_archives_round_trip(spark, tmp_path):
    draw = random.Random(9)
    pages = [(i * 7, f"http://a.com/{i} é\n", "".join(draw.choice("abc é世") for _ in range(draw.randrange(3000)))) for i in range(150)]
    same = "x" * 999
    pages += [(2000 + i, None, same + "é") for i in range(5)] + [(3000, "u", same), (3001, "u", same), (3002, None, None), (2004, "other", same + "é"), (None, "n", same + "é"), (None, "n", "short")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    folders = [f"file://{tmp_path}/{n}" for n in "ab"]
    for folder in folders:
        warc.write(df.repartition(3), folder, file_bytes=20_000, shard_bytes=60_000)
    rows = warc.read(spark, folders[0]).collect()
    assert len(rows) == len(pages)
    payload = lambda p: (p[2] or "").encode()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in rows) == Counter((p[0], len(payload(p)), hashlib.sha1(payload(p)).hexdigest()) for p in pages)
    revisits = [r for r in rows if r.record_type == "revisit"]
    assert len(revisits) == 6 and {r.refers_to for r in revisits} == {2004} and all(r.payload is None for r in revisits)
    assert all(hashlib.sha1(r.payload).hexdigest() == r.payload_digest and r.refers_to is None for r in rows if r.record_type == "response")
    files = [{n: hashlib.sha256((tmp_path / x / n).read_bytes()).hexdigest() for n in os.listdir(tmp_path / x) if n.endswith(".gz")} for x in "ab"]
    assert files[0] == files[1] and len(files[0]) > 5


def test_shards_move_rows_only_to_the_new_one(spark):
    rows = spark.range(30_000).select(F.col("id"), *(sharding.shard("id", sharding.tree(n)).alias(f"s{n}") for n in (24, 25, 26)))
    assert rows.where("s24 <> s25 and s25 <> 24 or s25 <> s26 and s26 <> 25").count() == 0
    counts = [r["count"] for r in rows.groupBy("s25").count().collect()]
    assert len(counts) == 25 and 1000 < min(counts) and max(counts) < 1400
    heavy = {"a": {"r": {0: 1.0, 1: 3.0}}, "b": {"r": {2: 4.0}, "q": {3: 0.0}}}
    counts = {r[0]: r[1] for r in rows.groupBy(sharding.shard("id", heavy)).count().collect()}
    assert set(counts) == {0, 1, 2} and abs(counts[1] - 11250) < 600 and abs(counts[2] - 15000) < 600


def test_slots_are_gapless_with_a_hot_shard_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 50)
    rows = [(i % 90, i % 7 and 1, None) for i in range(900)] + [(None, 1, "same")] * 400
    got = sharding.number_rows(spark.createDataFrame(rows, "id long, shard int, note string"), "shard").collect()
    assert Counter((r.id, r.shard, r.note) for r in got) == Counter(rows)
    for s in (0, 1):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r[1] == s for r in rows)))
