"""Page texts and URL verdicts on small made-up pages."""

from __future__ import annotations

import random
from html.parser import HTMLParser

from gridcase.llm import html_text, url_filter
from tests.conftest import data_dir

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><a href="/">Home</a></nav>
<div class="story-{n}"><h1>Head &amp; line</h1>{body}<div class="cookie-notice">We use cookies</div>
<form><p>Mail</p></form></div><div id="comments"><p>{chat}</p></div><aside>More</aside>
<footer>&copy;</footer></body></html>"""


def test_pages_of_a_host_agree_on_their_container(spark):
    long = "<p>Some  <b>long\n</b> text, and more of it.<br>Next<p>Last &lt;one&gt;" * 3
    short = "<p>Tiny"
    rows = [(i, f"http://a.org/{i}", PAGE.format(n=i, body=long, chat="Nice")) for i in range(5)]
    rows += [(10, "http://a.org/x", PAGE.format(n=10, body=short, chat="Nice")
              .replace("<aside>", "<div>Untagged text beside the story</div><aside>")),
             (11, None, None), (12, "http://b.org", ""), (13, "no address", "just <i>text</i>"),
             (14, "http://b.org", "<p>a < b</p><li>c<li>d")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_pages(frame).collect()}
    want = "\n".join(["Head & line"] + ["Some long text, and more of it. Next", "Last <one>"] * 3)
    assert all(got[i] == want for i in range(5))
    assert got[10] == "Head & line\nTiny"  # alone, this page would take its whole body
    assert (got[11], got[12], got[13], got[14]) == ("", "", "just text", "a < b\nc\nd")
    assert html_text.extract_pages(frame.limit(0)).count() == 0


def test_all_parts_of_an_article_are_kept(spark):
    body = "<div class=body>" + "<p>A long story is told here.</p>" * 20 + "</div>"
    story = "\n".join(["A long story is told here."] * 20)
    items = "<ul>" + "<li>One of very many things.</li>" * 400 + "</ul>"
    few = "<ul><li>A thing.</li></ul>"
    page = "<html><body><nav>Menu</nav>{}<footer>End</footer></body></html>"
    rows = [  # the second page outweighs all others of its host
        (1, "http://a.org/1", f"<article><h1>Head</h1><p>Lead.</p>{body}</article>"),
        (2, "http://a.org/2", f"<article><h1>Things</h1>{items}</article>"),
        (3, "http://a.org/3", f"<article><h1>Head</h1>{few}{body}</article>"),
        (4, "http://b.org/1", f"<div class=post><h1><a href=/1>Head</a></h1><p>Lead.</p>{body}</div>"),
        (5, "http://b.org/2", f"<div class=post><p>Teaser.</p></div><div class=long>{body}</div>"),
        (6, "http://c.org/1", f"<main><h1>Head</h1><article>{body}</article></main>"),
        (7, "http://d.org/1", f"<article class=a>{body}</article><article class=b><p>Short.</p></article>")]
    frame = spark.createDataFrame([(i, u, page.format(h)) for i, u, h in rows],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_pages(frame).collect()}
    assert got == {1: f"Head\nLead.\n{story}", 2: "\n".join(["Things"] + ["One of very many things."] * 400),
                   3: f"Head\nA thing.\n{story}", 4: f"Head\nLead.\n{story}", 5: f"Teaser.\n{story}",
                   6: f"Head\n{story}", 7: f"{story}\nShort."}


def test_article_text_is_not_dropped(spark):
    """Class names that only mention a part, leads outside the container, formulas, and marked articles."""
    body = "<p>A long story is told here.</p>" * 20
    story = "\n".join(["A long story is told here."] * 20)
    math = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mn>2</mn></mrow><annotation>E=2</annotation></semantics></math>"
    pages = {
        f"<div class='content with-sidebar'>{body}</div>": story,
        f"<div class='post has-comments'>{body}</div><div class='comment-list'><p>Nice.</p></div>": story,
        f"<article>{body}<section id=share-price><p>Up.</p></section><div class=share-buttons>Mail</div></article>": f"{story}\nUp.",
        f"<p>The lead.</p><article>{body}</article><div>Stray</div>": f"The lead.\n{story}",
        f"<div class=post><div class=lead>Short lead</div><div class=body>{body}</div></div>": f"Short lead\n{story}",
        f"<article><p>So {math} holds.</p></article>": "So E=2 holds.",
        f"<div class=sponsored>{body}</div><div>Label</div>": f"{story}",
        "<article><p>Tiny.</p></article><div id=comments>" + "<p>A long comment.</p>" * 50 + "</div>": "Tiny."}
    rows = [(i, f"http://h{i}.org/", f"<html><body><nav>Menu</nav>{h}<footer>End</footer></body></html>") for i, h in enumerate(pages)]
    # On one host, most pages have no lead, so the path that wins is the inner element.
    rows += [(100 + i, "http://h4.org/x", f"<html><body><div class=post><div class=body>{body}</div></div></body></html>") for i in range(3)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_pages(frame).collect()}
    assert [got[i] for i in range(len(pages))] == list(pages.values())


def test_repeated_and_long_pages(spark):
    """Copies give the same text, very long pages are read whole, and a column named text gives way."""
    long = "<article>" + "<p>word &amp; word.</p>" * 60_000 + "</article>"
    frame = spark.createDataFrame([(1, "http://a.org", long, "old")] * 2, "page_id long, url string, html string, text string")
    rows = html_text.extract_pages(frame).collect()
    assert [r.text for r in rows] == ["\n".join(["word & word."] * 60_000)] * 2 and rows[0].asDict().keys() == {"page_id", "url", "text"}


class PlainExtractor(HTMLParser):
    """Text of the article element of simple pages, block by block, read with the standard parser."""

    def __init__(self):
        super().__init__()
        self.inside, self.blocks = 0, [""]

    def handle_starttag(self, tag, attrs):
        self.inside += tag == "article"
        if tag == "br":
            self.blocks[-1] += " "
        elif tag not in ("b", "i", "a", "span", "em", "strong"):
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.inside -= tag == "article"
        if tag not in ("b", "i", "a", "span", "em", "strong", "br"):
            self.blocks.append("")

    def handle_data(self, data):
        if self.inside:
            self.blocks[-1] += data


def test_pages_with_articles_equal_a_plain_extractor(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet")
    got = {r.page_id: r for r in html_text.page_texts(spark, data_dir("sf0.001")).collect()}
    rows = pages.collect()
    assert len(got) == len(rows)
    for row in rows:
        plain = PlainExtractor()
        plain.feed(row.html or "")
        plain.close()
        text = "\n".join(b for b in (" ".join(block.split()) for block in plain.blocks) if b)
        assert got[row.page_id].text == text and got[row.page_id].n_chars == len(text), row.page_id


def test_hosts_paths_and_rules(spark):
    rows = [("HTTP://WWW.Example.NET/en/a?x://y", "www.example.net", "/en/a", "example.net/en/"),
            ("http://example.net", "example.net", "", None), ("//x.net/a", "", "", None),
            ("http://a.net/en/", "a.net", "/en/", "net/"), (None, "", "", None),
            ("x://\u00c4.Com#://z/", "\u00c4.com", "", None), ("http://badexample.com/de/", "badexample.com", "/de/", None),
            ("http://example.com/de/x\ny", "example.com", "/de/x\ny", "example.com/de/")]
    frame = spark.createDataFrame([(r[0], 1) for r in rows], "url string, host int")
    got = {r.url: (r.host, r.path, r.rule) for r in url_filter.judge_urls(frame).collect()}
    assert got == {u: (h, p, r) for u, h, p, r in rows}
    assert url_filter.judge_urls(frame.limit(0)).count() == 0


def test_models_tell_unseen_urls_apart(spark):
    rng = random.Random(4)
    good, bad = ["river", "stone", "garden", "bread"], ["xxwin", "pillz", "casin0", "l0an"]
    name = lambda words: "".join(rng.choice(words) for _ in range(3))
    rows = [(f"http://{name(good)}.org/fr/{i}",) for i in range(200)]
    rows += [(f"http://{name(bad)}.net/{i}",) for i in range(200)]
    rows += [(f"http://{name(w)}.info/{i}",) for i in range(50) for w in (good, bad)]
    frame = spark.createDataFrame(rows, "url string")
    judged = url_filter.judge_urls(frame).where("rule is null").collect()
    right = [(r.verdict == "allow") == any(g in r.url for g in good) for r in judged]
    assert len(right) == 100 and sum(right) >= 95
