"""Main text of web pages, with the templates of each site removed.

A site repeats its menus, boxes and notices on many pages. Each element's subtree is hashed,
Spark counts per host how many different articles it stands beside, and subtrees that recur are
deleted before the text is taken. Copies of one article count once, so its own parts stay. Elements that HTML itself marks as no part of the article go as well.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.common import read_table, stored

#: A subtree belongs to the template if it is on pages with this many different articles of its host.
LEAST_PAGES = 5

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Elements whose content isn't markup.
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "xmp", "template"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
_ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu", "object", "canvas", "audio", "video"}
#: Words in class, id or role that name such parts.
_NOISE = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb
breadcrumbs cookie cookies consent notice notices alert popup modal newsletter subscribe subscription comment comments disqus replies share
sharing social related recommended footer masthead widget toolbar pagination pager complementary contentinfo search login signup""".split())
#: Words that make such a name a remark on the page's state, as in ``has-sidebar`` or ``comments-open``.
_STATES = set("has have with without no not is open opened closed enabled disabled allowed on off".split())
#: Words that name reader comments even if they are marked up as articles.
_REMARKS = {"comment", "comments", "disqus", "replies"}
_CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "figure", "details", "center", "fieldset", "header"}
_BLOCKS = _CONTAINERS | set("""address article aside blockquote body caption dd dt figcaption footer form h1 h2 h3 h4 h5 h6 hr html li main nav p
pre summary tbody td tfoot th thead tr""".split())
#: Which open elements end when one of these starts, and what they can't end beyond.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


def _hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "surrogatepass")), "big", signed=True)


def _named_noise(tag: str, attributes: str) -> bool:
    """Whether the names of an element say that it isn't part of the article.

    One word is enough, unless another makes it a remark on state. An ``article`` is kept if its
    names say anything else too, since they are often made from its headline.
    """
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            words = set(re.findall("[a-z]+", name))
            noise = words & _NOISE
            if noise and not words & _STATES and (tag != "article" or noise == words or noise & _REMARKS):
                return True
    return False


@dataclass
class _Open:
    tag: str
    start: int
    dropped: bool
    within: tuple[int, ...]
    main: int
    #: Where the element starts whose names had this one dropped.
    cause: int | None = None


@dataclass
class Page:
    """Blocks of text that may belong to the article, and the subtrees that hold them."""

    #: Text of each block, the subtrees around it, and how surely it is in the article (2, 1, 0).
    blocks: list[tuple[str, tuple[int, ...], int]] = field(default_factory=list)
    #: Hash of each container's subtree, and the characters of text in it.
    hashes: list[int] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)

    def template_candidates(self) -> set[int]:
        """Hashes of the subtrees that aren't most of the page's text themselves."""
        total = sum(len(text) for text, _, _ in self.blocks)
        return {h for h, n in zip(self.hashes, self.sizes) if 2 * n <= total}

    def article(self) -> int:
        """Hash of the blocks that are most surely in the article, equal for copies of a page."""
        surest = max((b[2] for b in self.blocks), default=0)
        return _hash("\n".join(text for text, _, sure in self.blocks if sure == surest))

    def text(self, template: set[int]) -> str:
        """The article's blocks, one per line, without the site's template."""
        gone = self.template_candidates() & template
        left = [b for b in self.blocks if not any(self.hashes[k] in gone for k in b[1])]
        surest = max((b[2] for b in left), default=0)
        return "\n".join(text for text, _, sure in left if sure == surest)


def parse(html: str | None, spared: frozenset[int] = frozenset()) -> Page:
    """Read a page as browsers do, closing elements that were left open.

    If the only ``article`` or ``main`` elements stand inside elements that were dropped for their
    names, the page is read again with these, which start at the places ``spared``, kept.
    """
    html = html or ""
    wronged: set[int] = set()
    page, parts = Page(), []
    stack = [_Open("", 0, False, (), 0)]

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            top = stack[-1]
            page.blocks.append((text, top.within, top.main))
            for k in top.within:
                page.sizes[k] += len(text)

    def close(depth: int, end: int) -> None:
        while len(stack) > depth:
            top = stack[-1]
            if top.tag in _BLOCKS:
                flush()
            stack.pop()
            if len(top.within) > len(stack[-1].within):
                page.hashes[top.within[-1]] = _hash(html[top.start:end])

    at = 0
    while found := _TAG.search(html, at):
        if not stack[-1].dropped:
            parts.append(html[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                close(depth, at)
            continue
        if tag in _RAW:
            over = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = over.end() if over else len(html)
            continue
        if tag == "br":
            parts.append(" ")
        if tag in _VOID and tag != "hr":
            continue
        ends, beyond = _ENDS.get(tag, (({"p"}, {"table", "article", "div", "section"}) if tag in _BLOCKS else (set(), set())))
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in beyond:
                break
            if stack[k].tag in ends:
                close(k, found.start())
                break
        if tag in _BLOCKS:
            flush()
        if tag == "hr":
            continue
        top = stack[-1]
        main = max(top.main, 2 if tag == "article" else 1 if tag == "main" else 0)
        dropped = top.dropped or tag in _ASIDE or tag == "header" and not main
        cause = top.cause
        if not dropped and found[3] and tag not in ("html", "body", "main"):
            dropped = bool(_HIDDEN.search(found[3]))
            if not dropped and found.start() not in spared and _named_noise(tag, found[3]):
                dropped, cause = True, found.start()
        elif cause is not None and tag in ("article", "main") and not _named_noise(tag, found[3] or ""):
            wronged.add(cause)
        within = top.within
        if tag in _CONTAINERS and not dropped:
            within = (*within, len(page.hashes))
            page.hashes.append(0)
            page.sizes.append(0)
        stack.append(_Open(tag, found.start(), dropped, within, main, cause))
    if not stack[-1].dropped:
        parts.append(html[at:])
    close(1, len(html))
    flush()
    if wronged and not any(sure for _, _, sure in page.blocks):
        return parse(html, spared | wronged)
    return page


def _host(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(F.col(url).cast("string"), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def site_templates(inside: DataFrame) -> DataFrame:
    """The subtrees (``host, subtree``) that stand beside enough different articles of their host.

    ``inside`` has a row ``host, article, subtree`` for each subtree of each page.
    """
    return inside.select("host", "subtree", "article").distinct().groupBy("host", "subtree").count().where(F.col("count") >= LEAST_PAGES).drop("count")


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of each row of ``pages`` (``page_id, url, html``).

    Returns ``page_id, url, text``: character references decoded, white space within a block
    turned into one space, one block per line. If a page marks an article, only what is inside
    counts. A null or empty page, or one without an article's text, gives an empty text. Paragraphs
    that articles share are kept; only the containers around text can be template. Pages without
    a readable host share one template. Repeated rows are each returned; other columns are ignored.

    Pages are parsed once and stored. Each page is then joined with those of its own subtrees that are
    template, so a site's template can have any length.
    """
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string"), _host("url").alias("host"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [parse(html) for html in batch["html"]]
            yield batch.drop(columns="html").assign(article=[page.article() for page in made], subtrees=[list(page.template_candidates()) for page in made],
                                                    page=[pickle.dumps(page) for page in made])

    parsed = stored(rows.mapInPandas(read, "row long, page_id long, url string, host string, article long, subtrees array<long>, page binary"), "parsed-pages")
    inside = parsed.select("row", "host", "article", F.explode("subtrees").alias("subtree"))
    # Written first, so that Spark knows their size when it plans the joins.
    templates = stored(site_templates(inside), "site-templates")
    gone = stored(inside.join(templates, ["host", "subtree"]).groupBy("row").agg(F.collect_list("subtree").alias("template")), "page-templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [pickle.loads(page).text(set() if gone is None else set(gone)) for page, gone in zip(batch["page"], batch["template"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    return parsed.join(gone, "row", "left").select("page_id", "url", "page", "template").mapInPandas(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of the whole ``pages`` table."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
