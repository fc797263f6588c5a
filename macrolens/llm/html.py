"""Extract the main text of web pages by deducing the template of their host.

Pages of one host come from a common template.  Its tokens, elements and the texts in them,
occur equally often on each page, so they share an occurrence vector; tokens with the same
vector form an equivalence class.  An element whose class also holds all the text that
stands in it says the same on every page: it is template, such as a notice, and no slot.
Elements whose text differs are slots.  Those filled mostly with links on the pages of a
host are furniture, and so are elements that say what they are by their tag or name.

Neither rule reaches into the element that holds most of a page's text: a heading or a word
between two others belongs to an article even if all articles of the host have it.

Occurrence vectors are compared by an order-free hash that is aggregated per host, so a
host with very many pages is spread over all tasks.
"""

from __future__ import annotations

import hashlib
import html as references
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.reputation import host_and_path
from macrolens.session import materialize, read_table

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>|<[!?][^>]*+>", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Content of these is no markup and no text for readers.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "big", "cite", "code", "del", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "img", "wbr", "input", "td", "th"}
FURNITURE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
#: A class, id or role that tells furniture from text.
FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "advertising", "sponsored", "promo", "banner", "cookie", "cookies", "consent",
                   "notice", "newsletter", "subscribe", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar",
                   "footer", "comment", "comments", "disqus", "share", "sharing", "social", "related", "recommended", "popup", "modal",
                   "login", "search", "complementary", "contentinfo"}
MAIN = {"article", "main"}
HOLDERS = MAIN | {"body", "center", "div", "section", "td"}  # what can hold a whole article
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Element:
    """An open element: its tag, its path of names from the root, and what it is.

    Names do not make furniture of headings, of the page, of an article or of what holds one.
    Only articles within an article, which are comments on it, go by their names.  A name that
    only contains a telling word, such as ``site-footer`` or ``no-sidebar``, counts unless the
    element holds most of the page's text.
    """

    __slots__ = ("above", "tag", "path", "main", "article", "named", "hinted", "holds_main")

    def __init__(self, tag: str, attributes: str, above: "Element | None"):
        names = " ".join(filter(None, (v for m in NAMES.finditer(attributes) for v in m.groups()))) if "=" in attributes else ""
        words = set(names.lower().split())
        self.above, self.tag = above, tag
        self.path = (above.path if above else "") + "/" + tag + ("." + ".".join(sorted(names.split())) if names else "")
        starts = tag in MAIN or names == "main"
        self.main = bool(above and above.main) or starts
        self.article = bool(above and above.article) or tag == "article"
        self.named = tag not in HEADINGS and (bool(words & FURNITURE_NAMES) or "header" in words and not self.main)
        self.hinted = tag not in HEADINGS and bool(words) and not FURNITURE_NAMES.isdisjoint(re.split(r"[\s_-]+", names.lower()))
        self.holds_main = tag in ("html", "body")
        if starts and not (above and above.article):
            holder = self
            while holder and not holder.holds_main:
                holder.holds_main, holder = True, holder.above

    @property
    def hidden(self) -> bool:
        """Whether this itself is no text for readers; to be asked when the whole page is read."""
        return self.tag in FURNITURE_TAGS or self.tag == "header" and not self.main or self.named and not self.holds_main


def read_page(page: str):
    """Yield (element, text, in a link) for each text, and (element, None, False) where a block starts or ends."""
    stack: list[Element] = []
    here, at, link = None, 0, False
    size = len(page)
    while at < size:
        m = MARKUP.search(page, at)
        text = page[at:m.start() if m else size]
        if text:
            yield here, text, link
        if not m:
            return
        at = m.end()
        closing, tag = m[1], (m[2] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link = not closing
        if not closing and tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else size
            continue
        if tag in VOID or tag in INLINE and tag != "span":
            if tag in ("br", "td", "th"):
                yield here, " ", link
            elif tag not in INLINE:
                yield here, None, False
            continue
        if tag != "span":
            yield here, None, False
        if closing:
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
        else:
            while stack and (stack[-1].tag == "p" and tag != "span" or stack[-1].tag == tag in ("li", "option", "tr", "dt", "dd")):
                stack.pop()  # these end where the next one begins
            stack.append(Element(tag, m[3], stack[-1] if stack else None))
        here = stack[-1] if stack else None
        if not closing and tag != "span":
            yield here, None, False


def page_elements(nodes: list) -> list[Element]:
    """All elements of a page that was read, each after the one that holds it."""
    found, seen = [], set()
    for element, _, _ in nodes:
        new = []
        while element and element not in seen:
            seen.add(element)
            new.append(element)
            element = element.above
        found += reversed(new)
    return found


def content_holders(nodes: list, elements: list[Element]) -> list[Element]:
    """The innermost element with more than half of a page's text outside furniture and links, and those that hold it."""
    furniture, chars = {None: False}, dict.fromkeys([None, *elements], 0)
    for e in elements:
        furniture[e] = furniture[e.above] or e.hidden
    for element, text, link in nodes:
        if text and not link and not furniture[element]:
            chars[element] += len(text.strip())
    for e in reversed(elements):
        chars[e.above] += chars[e]
    found = [e for e in elements if 2 * chars[e] > chars[None] and e.tag in HOLDERS][-1:]
    while found and found[-1].above:
        found.append(found[-1].above)
    return found


def text_token(element: Element | None, text: str) -> int:
    """A number for a text and the path of its element."""
    key = f"{element.path if element else ''}\n{' '.join(text.split())}"
    return int.from_bytes(hashlib.blake2b(key.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def page_tokens(page: str | None) -> list[dict]:
    """Each token of a page with how often it occurs: elements by path, with their characters and those in links, and the texts in them."""
    nodes = list(read_page(page or ""))
    elements: dict[str, list[int]] = {}
    texts: Counter = Counter()
    for e in page_elements(nodes):
        elements.setdefault(e.path, [0, 0, 0])[0] += 1
    for element, text, link in nodes:
        if element and text and (n := len(text.strip())):
            elements[element.path][1] += n
            elements[element.path][2] += n * link
            texts[element.path, text_token(element, text)] += 1
    return ([{"path": p, "times": a, "chars": b, "linked": c} for p, (a, b, c) in elements.items()]
            + [{"path": p, "text": t, "times": n} for (p, t), n in texts.items()])


def main_text(page: str | None, link_slots: set[str] = frozenset(), fixed_texts: set[int] = frozenset()) -> str:
    """The text of a page without furniture.

    ``link_slots`` are template paths that hold links on this host, ``fixed_texts`` the tokens of texts that its template fixes.
    """
    nodes = list(read_page(page or ""))
    elements = page_elements(nodes)
    holders = content_holders(nodes, elements)
    content, keeps = {None: False}, {None: True}
    for e in elements:
        content[e] = content[e.above] or e in holders[:1]
        by_name = e.hidden or e.hinted and not e.holds_main and e not in holders
        linked = e.path in link_slots and not e.main and not content[e] and e not in holders
        keeps[e] = keeps[e.above] and not by_name and not linked

    blocks: list[tuple[bool, str]] = []
    parts: list[str] = []
    inside = False

    def close():
        text = " ".join(references.unescape("".join(parts)).split())
        if text:
            blocks.append((inside, text))
        parts.clear()

    for element, text, _ in nodes:
        if text is None:
            close()
        elif keeps[element] and (content[element] or element and element.main or not fixed_texts or text_token(element, text) not in fixed_texts):
            parts.append(text)
        inside = bool(element and element.main)
    close()
    in_main = sum(len(text) for main, text in blocks if main)
    only_main = 2 * in_main >= sum(len(text) for _, text in blocks)
    return "\n\n".join(text for main, text in blocks if main or not only_main)


def host_templates(pages: DataFrame, share: float = 0.8, most_linked: float = 0.6) -> DataFrame:
    """``host``, ``link_slots`` (template paths whose text stands mostly in links) and ``fixed_texts``.

    ``pages`` has host and html.  A token belongs to the template if it is on at least
    ``share`` of the different pages of its host.  A text is fixed if its element is in the
    same class; that takes two pages, since a single one does not tell what varies.
    """
    fields = [("path", pa.string()), ("text", pa.int64()), ("times", pa.int64()), ("chars", pa.int64()), ("linked", pa.int64())]

    @F.arrow_udf("array<struct<path:string,text:bigint,times:bigint,chars:bigint,linked:bigint>>")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([page_tokens(t.as_py()) for t in texts], pa.list_(pa.struct(fields)))

    paged = pages.select("host", F.xxhash64("html").alias("page"), "html")
    n_pages = paged.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("n_pages"))
    found = paged.select("host", "page", F.inline(tokens("html"))).withColumn("place", F.xxhash64("path"))
    found = found.withColumn("path", F.when(F.col("text").isNull(), F.col("path"))).distinct()  # copies of a page tell nothing
    vectors = found.groupBy("host", "place", "text").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("on_pages"), F.first("path").alias("path"),
        F.sum("chars").alias("chars"), F.sum("linked").alias("linked")).where("text is null or on_pages > 1")
    template = materialize(vectors.join(n_pages, "host").where(F.col("on_pages") >= share * F.col("n_pages")), pages.sparkSession, "page-classes")
    elements = template.where("text is null")
    slots = elements.where((F.col("chars") > 0) & (F.col("linked") > most_linked * F.col("chars"))).groupBy("host").agg(F.collect_set("path").alias("link_slots"))
    fixed = (template.where("text is not null").join(elements.select("host", "place", "vector"), ["host", "place", "vector"], "left_semi")
             .groupBy("host").agg(F.collect_set("text").alias("fixed_texts")))
    return slots.join(fixed, "host", "full")


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each row of ``pages`` (page_id, url, html).

    Null or empty HTML, and pages without text, give an empty text.  Pages with a null url
    count as those of one nameless host.
    """
    hosted = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    templates = materialize(host_templates(hosted), pages.sparkSession, "page-templates")

    @F.arrow_udf("string")
    def text_of(html: pa.Array, slots: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), set(s.as_py() or ()), set(t.as_py() or ())) for h, s, t in zip(html, slots, texts)], pa.string())

    return (hosted.join(templates, "host", "left").select("page_id", "url", text_of("html", "link_slots", "fixed_texts").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, sf_dir, "pages"))
