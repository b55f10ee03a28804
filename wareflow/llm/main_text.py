"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree: elements with the same path of
tags and classes are one node. Over the pages that have a node, the entropy of
its layouts (the tags below it) and of its texts tells how much it matters. A
node that looks and reads the same on most pages is part of the template; its
branch is removed from every page.

A name that speaks of a menu, a notice or comments lowers the importance of its
node by the share of such words in it: all of ``comment-list``, half of
``share-price-table``. Elements that HTML itself defines as no content (menus,
headers, footers, asides, forms, scripts, styles) have no importance anywhere. If
a page marks its article and that holds most of what is left, only that is read.

Pages are read twice, once for the digests of their nodes and once for their
text. Only digests are shuffled: the template of each host is sent to the pages,
or joined with them in ``SALTS`` parts of each host where templates are too large.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from wareflow.llm.columns import own_names
from wareflow.session import work_root
from wareflow.sources.tables import read_table

#: A node below this importance is template, if it is on so many different pages.
LOW, PAGES = 0.3, 5
LAYOUT_SHARE = 0.1
#: How much of its importance a node loses that is named after boilerplate alone.
NAME_SHARE = 0.8
#: Up to so many template nodes, of eight bytes each, are sent to every task.
SENT_NODES = 2_000_000
SALTS = 32

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SKIPPED = {"nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "title",
           "iframe", "object", "svg", "canvas", "button", "select", "textarea", "menu", "dialog"}
NAMED = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "header", "menu", "modal", "nav",
         "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sidebar",
         "social", "sponsored", "subscribe", "widget"}
#: Words that say how something is laid out, not what it is.
ARRANGED = {"area", "bar", "block", "bottom", "box", "container", "inner", "item", "items", "left", "list", "outer",
            "right", "section", "site", "slot", "top", "wrap", "wrapper"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", *SKIPPED}
#: Elements that an element of the same group ends.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]


@lru_cache(maxsize=10_000)
def _named(marks: str) -> float:
    """The share of words for boilerplate in the name that has most of them."""
    names = [[w for w in re.split(r"[^a-z]+", name.lower()) if w and w not in ARRANGED] for name in marks.split()]
    return max((sum(w in NAMED for w in words) / len(words) for words in names if words), default=0.0)


class _Page(HTMLParser):
    """``blocks``: (node, text, in the article?); ``layouts``: tags below each
    node; ``names``: what ``_named`` says of each node, if anything."""

    def __init__(self, html: str, template: frozenset = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.template, self.blocks, self.layouts, self.names = template, [], {}, {}
        self.open = [("", 0, False, False)]  # tag, node, skipped, in the article
        self.places: dict[str, list[int]] = {}  # of each tag in ``open``, so that any depth is found at once
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((self.block_node, text, self.block_main))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            return self.handle_data(" ")
        if tag in BLOCKS:
            self.end_block()
            self.leave("p", {"article", "body", "div", "section", "td", "blockquote", "li"})
        for group in SIBLINGS:
            if tag in group:
                for other in group:
                    self.leave(other, {"ul", "ol", "dl", "table", "select"})
        if tag in VOID:
            return
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        _, above, skipped, main = self.open[-1]
        style = f"{tag}.{' '.join(v or '' for k, v in attrs if k == 'class')}"
        node = int.from_bytes(hashlib.blake2b(f"{above}/{style}".encode("utf-8", "replace"), digest_size=7).digest())
        self.layouts.setdefault(above, []).append(style)
        named = _named(marks) if marks and tag not in ("html", "body", "main", "article") else 0.0
        if named:
            self.names[node] = max(named, self.names.get(node, 0.0))
        # Not even texts that differ on every page can make up for such a name.
        skipped |= tag in SKIPPED or node in self.template or 1 - NAME_SHARE * named < LOW
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, node, skipped, main or tag in ("article", "main")))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def leave(self, tag: str, within: set) -> None:
        """Close the innermost ``tag`` unless one of ``within`` is open in it."""
        last = lambda t: (self.places.get(t) or [0])[-1]
        at = last(tag)
        if at and all(last(t) <= at for t in within):
            for other, *_ in self.open[at:]:
                self.places[other].pop()
            del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.leave(tag, {"article", "body"} - {tag} if tag not in ("html", "body", "main") else set())

    def handle_data(self, data: str) -> None:
        _, node, skipped, main = self.open[-1]
        if not skipped:
            if not self.text:
                self.block_node, self.block_main = node, main
            self.text.append(data)


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=7).digest())


_NODE = StructType([StructField(n, LongType()) for n in ("node", "layout", "content")] + [StructField("named", DoubleType())])
_PAGE = StructType([StructField("page", LongType()), StructField("nodes", ArrayType(_NODE))])


@F.arrow_udf(_PAGE)
def _nodes(pages: pa.Array) -> pa.Array:
    """A digest of each page, and its nodes that hold text with digests of their
    layout and text."""
    out = []
    for html in pages:
        html = html.as_py() or ""
        page, texts = _Page(html), {}
        for node, text, _ in page.blocks:
            texts.setdefault(node, []).append(text)
        out.append({"page": _digest(html), "nodes": [
            {"node": n, "layout": _digest(" ".join(page.layouts.get(n, ()))), "content": _digest("\n".join(t)),
             "named": page.names.get(n, 0.0)} for n, t in texts.items()]})
    node = pa.struct([*((n, pa.int64()) for n in ("node", "layout", "content")), ("named", pa.float64())])
    return pa.array(out, pa.struct([("page", pa.int64()), ("nodes", pa.list_(node))]))


@F.arrow_udf(StringType())
def _main(pages: pa.Array, template: pa.Array) -> pa.Array:
    out = []
    for html, nodes in zip(pages, template):
        blocks = _Page(html.as_py() or "", frozenset(nodes.as_py() or ())).blocks
        marked = [text for _, text, main in blocks if main]
        if 2 * sum(map(len, marked)) < sum(len(text) for _, text, _ in blocks):
            marked = [text for _, text, _ in blocks]
        out.append("\n\n".join(marked))
    return pa.array(out, pa.string())


def template_nodes(pages: DataFrame) -> DataFrame:
    """``(host, nodes)``: the nodes of each host of ``pages(host, html)`` that
    hardly matter. Pages of a host that are the same throughout count as one."""
    found = pages.where("host IS NOT NULL").select("host", _nodes(F.col("html")).alias("found")).select("host", "found.*")
    seen = (found.dropDuplicates(["host", "page"]).select("host", F.inline("nodes"))
            .groupBy("host", "node", "layout", "content").agg(F.count("*").alias("n"), F.max("named").alias("named")).checkpoint())

    def entropy(feature: str) -> DataFrame:
        """Entropy over a node's pages, 0 for one value, 1 for all different."""
        n = F.sum("n")
        bits = F.log(n) - F.sum(F.col("n") * F.log("n")) / n
        return (seen.groupBy("host", "node", feature).agg(n.alias("n"), F.max("named").alias("named")).groupBy("host", "node")
                .agg(n.alias("pages"), F.max("named").alias("named"), (bits / F.log(F.greatest(n, F.lit(2)))).alias(feature)))

    importance = (LAYOUT_SHARE * F.col("layout") + (1 - LAYOUT_SHARE) * F.col("content")) * (1 - NAME_SHARE * F.col("named"))
    return (entropy("content").join(entropy("layout").drop("pages", "named"), ["host", "node"])
            .where((importance < LOW) & (F.col("pages") >= PAGES))
            .groupBy("host").agg(F.collect_set("node").alias("nodes")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages(url, html)`` with ``main_text``: blocks in page order, joined by an
    empty line. It is empty for null and empty pages. A page whose url has no
    host has no site to learn from. Other columns are kept, but for one named
    ``main_text``; an empty table gives an empty one."""
    work_root(pages.sparkSession)
    pages = pages.drop("main_text")
    host = F.nullif(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    template = template_nodes(pages.select("html", host.alias("host"))).checkpoint()
    # Names of their own, so that no column of the pages can clash with them.
    site, salt, nodes = own_names("site", "salt", "nodes")
    template, sited, keys = template.toDF(site, nodes), pages.withColumn(site, host), [site]
    if (template.select(F.sum(F.size(nodes))).first()[0] or 0) <= SENT_NODES:
        template = F.broadcast(template)
    else:
        template = template.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        sited, keys = sited.withColumn(salt, (F.monotonically_increasing_id() % SALTS).cast("int")), [site, salt]
    text = _main(F.col("html"), F.coalesce(nodes, F.array().cast("array<bigint>")))
    return (sited.join(template, keys, "left").withColumn("main_text", text)
            .select(*[f"`{c}`" for c in pages.columns], "main_text"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    found = extract_main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.char_length("main_text").cast("bigint").alias("n_chars"))
