"""Main text of web pages, taken from the container on which the pages of a host agree.

First the containers of every page are scored by the running text in and close below them, links
not counted.  The best one is named by its path of tags and classes without their numbers.  The pages
of a host vote on those paths with their scores in one grouped aggregation, and then every page is
read again through the winning path of its host.

Text outside that path stays if it is marked up as text (paragraphs, headings, lists and the like) or
stands beside the path in a common element.  So the path takes away only links and stray labels, and
no text is dropped for its length.  Parts around an article are known by their tag, role or class.  A
class counts only if all words in it speak of such a part: ``comment-list`` does, ``has-comments`` and
``share-price`` don't.  If there is no text outside such classes, they are not believed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.session import scratch_folder

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|annotation|annotation-xml|object|textarea|select)\b
        (?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)
        |<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>|</[^>]*>""",
    re.I | re.S | re.X)
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label
    mark q s samp small span strike strong sub sup time tt u var wbr ruby rb rt rp nobr
    math semantics mrow mi mo mn ms mtext mspace mstyle mfrac msqrt mroot msub msup msubsup munder
    mover munderover mtable mtr mtd mpadded menclose""".split())
_NO_TEXT = frozenset("""head nav footer aside form button dialog menu audio video canvas
    map fieldset""".split())
_CLOSED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                      "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Parts of a text, which never are the container of it.
_PARTS = _INLINE | _HEADINGS | frozenset("""p ul ol dl li dt dd table caption thead tbody tfoot tr th
    pre blockquote figure figcaption details summary address header hgroup""".split())
_SENTENCE = re.compile(r"[.!?\u2026\u3002\uff01\uff1f\u0964\u06d4\u061f]")
_ROLES = frozenset("""navigation banner contentinfo complementary search dialog alert alertdialog
    menu menubar toolbar form""".split())
# Words in class names and ids that mark parts around an article, ...
_AROUND = frozenset("""ad ads advert adverts advertisement advertisements adsense banner banners breadcrumb
    breadcrumbs comment comments commentlist cookie cookies consent disqus disclaimer footer foot gdpr
    masthead menu menus modal nav navbar navigation newsletter notice notices notification outbrain pager
    pagination popup promo promos promoted promotion recommended related replies responses share sharing
    sidebar sidebars signup skip social sponsor sponsors sponsored subscribe taboola toolbar widget
    widgets""".split())
# ... and words that may stand beside them there.
_BESIDE = frozenset("""area article articles bar block blog body bottom box btn button buttons center col column
    container content desktop fixed form global google group icon icons inner item items left link links
    list main media message mobile outer page panel post posts primary reader right row secondary section
    site slot sticky text thread title top unit user wrap wrapper""".split())
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_SPACE = re.compile(r"\s+")
_WORDS = re.compile(r"[a-z]+")


@dataclass
class _Node:
    tag: str
    path: str
    dropped: bool
    around: bool  # whether a class or id says that it is no part of the article
    linked: bool
    parent: _Node | None


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(text)}


def _marks_part_around(name: str, in_article: bool) -> bool:
    """Whether a class or id speaks of nothing but a part around an article.

    A header is one unless it lies in an article.
    """
    words = set(_WORDS.findall(_CAMEL.sub("-", name).lower()))
    about = words & _AROUND or ("header" in words and not in_article)
    return bool(about) and words <= _AROUND | _BESIDE | {"header"}


def _open(tag: str, attributes: str, parent: _Node) -> _Node:
    found = _attributes(attributes) if attributes.strip() else {}
    names = [*found.get("class", "").split(), *found.get("id", "").split()]
    label = ".".join([tag, *sorted({re.sub(r"\d+", "#", c) for c in found.get("class", "").split()})])
    within = f"{parent.path}/"
    in_article = re.search(r"/(?:article|main)[./]", within) is not None
    around = tag not in ("html", "body", "article", "main") and any(_marks_part_around(n, in_article) for n in names)
    hidden = ("hidden" in found or found.get("aria-hidden") == "true"
              or "display:none" in found.get("style", "").replace(" ", "").lower())
    return _Node(tag, within + label, parent.dropped or tag in _NO_TEXT or hidden or (tag == "header" and not in_article)
                 or found.get("role", "").lower() in _ROLES, parent.around or around, parent.linked or tag == "a", parent)


def _blocks(html: str) -> list[tuple[_Node, str, int]]:
    """The page's text blocks outside dropped parts, each with its element and linked length."""
    root = _Node("", "", False, False, False, None)
    node, blocks = root, []
    text: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        if text:
            block = _SPACE.sub(" ", unescape("".join(text))).strip()
            if block:
                owner = node
                while owner.tag in _INLINE:
                    owner = owner.parent
                blocks.append((owner, block, linked))
            text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not node.dropped:
            text.append(piece)
            linked += len(piece) if node.linked else 0

    for match in _TAG.finditer(html):
        add(html[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in _VOID:
            if tag == "hr":
                flush()
            elif tag == "br":
                add(" ")
            continue
        if tag not in _INLINE:
            flush()
        if match[2]:
            up = node
            while up is not root and up.tag != tag:
                up = up.parent
            node = up.parent if up is not root else node
            continue
        if tag not in _INLINE:  # a block ends an open paragraph, an item the item before it
            closed = {"p"} | _CLOSED_BY_SIBLING.get(tag, set())
            up = node
            while up.tag in _INLINE or up.tag in closed:
                if up.tag in closed:
                    node = up.parent
                up = up.parent
        node = _open(tag, match[4], node)
    add(html[at:])
    flush()
    article = [block for block in blocks if not block[0].around]
    return article if any(_is_text(*block) for block in article) else blocks


def _running(owner: _Node, block: str, linked: int) -> int:
    """Length of a block's running text; headings are running text even if they are links."""
    return len(block) if owner.tag in _HEADINGS else max(0, len(block) - 2 * linked)


def _is_text(owner: _Node, block: str, linked: int) -> bool:
    """Whether a block is running text in an element for text."""
    return owner.tag in _PARTS and _running(owner, block, linked) > 0


def _container(blocks: list[tuple[_Node, str, int]]) -> tuple[str, float]:
    """Path and score of the best container.

    A block's running text counts for the element around it, half for the next one, and so on.  Of
    equal scores the inner element's counts, in page order.
    """
    scores: dict[str, float] = {}
    for owner, block, linked in blocks:
        share = float(_running(owner, block, linked))
        while share and owner is not None:
            if owner.tag not in _PARTS:
                scores[owner.path] = scores.get(owner.path, 0.0) + share
                share = share / 2 if owner.tag not in ("article", "main") else 0.0
            owner = owner.parent
    best = max(scores, key=scores.get, default="")
    return best, scores.get(best, 0.0)


def page_container(html: str) -> tuple[str, float]:
    """Path and score of the element that holds the page's article best."""
    return _container(_blocks(html))


def _within(owner: _Node, path: str) -> bool:
    return not path or owner.path == path or owner.path.startswith(path + "/")


def main_text(html: str, path: str | None) -> str:
    """The page's text blocks, one per line, without links and labels outside the elements at ``path``.

    A page without text at ``path`` is read through its own best container.
    """
    blocks = _blocks(html)
    if not path or not any(_within(block[0], path) for block in blocks):
        path = _container(blocks)[0]
    around = path.rpartition("/")[0]
    common = around if re.match(r"(?:article|main|section|div)(?:\.|$)", around.rpartition("/")[2]) else path
    semantic = re.search(r"/(?:article|main)(?:[./]|$)", path)

    def belongs(owner: _Node, block: str, linked: int) -> bool:
        return _within(owner, path) or _running(owner, block, linked) > 0 and (
            owner.tag in _PARTS or _within(owner, common) or not semantic and _SENTENCE.search(block) is not None)

    return "\n".join(block[1] for block in blocks if belongs(*block))


def extract_pages(pages: DataFrame, *, url: str = "url", html: str = "html",
                  output: str = "text") -> DataFrame:
    """Replace the ``html`` column by ``output``, the page's main text; other columns stay.

    Blocks stand in page order, one per line.  A null or empty page gives an empty text.  Pages
    without a host vote together.  Repeated pages vote repeatedly.  If another column is called
    ``output``, it gives way.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))
    kept = [c for c in pages.columns if c not in (html, output)]
    source = pages.select(F.struct(*kept).alias("kept"), host.alias("host"), F.col(html).alias("html"))

    def vote(batches):
        for batch in batches:
            found = [page_container(x.as_py() or "") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["host", "path", "score"])

    votes = (source.select("host", "html").mapInArrow(vote, "host string, path string, score double")
             .where("path != ''").groupBy("host", "path").agg(F.sum("score").alias("score"))
             .groupBy("host").agg(F.max(F.struct("score", "path"))["path"].alias("path")))
    folder = scratch_folder(pages.sparkSession, "host-paths")  # stored, so its size is known
    votes.write.parquet(folder)

    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py() or "", path.as_py())
                     for page, path in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             ["kept", "text"])

    winners = pages.sparkSession.read.parquet(folder)
    kind = source.schema["kept"].dataType.simpleString()
    return (source.join(winners, "host", "left").select("kept", "html", "path")
            .mapInArrow(extract, f"kept {kind}, text string")
            .select("kept.*", F.col("text").alias(output)))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html")
    return extract_pages(pages).withColumn("n_chars", F.char_length("text").cast("long"))
