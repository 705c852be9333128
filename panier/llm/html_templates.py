"""Extract the main text of web pages, using the template that pages of one host share.

A page is read as tokens: its elements, each told by the elements around it, and
its blocks of text. Tokens that occur equally often on every page of a host have
one occurrence vector and form an equivalence class. Classes nest: each lies inside
elements of one other class. Those of several tokens that are on nearly all pages, and
lie in such classes only, make up the template. Text in the template, such as a notice
under every article, is left out; what pages fill in between, the slots, is the
main text, unless its element is named as a menu, form, advert and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.llm.hosts import url_host
from panier.llm.tables import read_table
from panier.session import materialize

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|select|button)\b.*?(?:</(?P=raw)\s*>|\Z)"
    # An unfinished tag ends at the next one, so broken pages are read in one pass too.
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+[^<>]*+)>?"
    r"|<[!?][^>]*>?", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Templates with so many texts in all, some 10 MB, are sent to all tasks.
BROADCAST_TEXTS = 300_000
#: Elements that stay within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end where the next one of their kind starts.
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())
#: Elements that never hold the main text, and parts of class names, ids and roles of such elements.
ASIDE = frozenset("head nav footer aside form menu dialog".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices alert menu nav "
    "navbar navigation breadcrumb breadcrumbs sidebar complementary widget footer contentinfo comment comments disqus respond "
    "newsletter subscribe popup modal overlay share sharing social related recommended".split())


def _names(attributes: str) -> str:
    return " ".join("".join(found).lower() for found in _NAMES.findall(attributes))


def _is_aside(name: str, names: str, in_article: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article or {"header", "site-header", "page-header"} & set(names.split()):
        return True
    return name not in ("html", "body", "article", "main") and not ASIDE_NAMES.isdisjoint(re.split(r"[\s_-]+", names))


def _token(*parts: object) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class Block(NamedTuple):
    """A block of text outside menus and the like; ``parent`` is the token of the element around the block's own."""

    text: str
    parent: int
    in_article: bool

    @property
    def token(self) -> int:
        return _token(self.parent, "text", self.text)


class _OpenElements:
    """Names and tokens of the elements around a place of a page. The page itself has token 0."""

    def __init__(self) -> None:
        self.names, self.tokens, self.count = [""], [0], Counter()

    def start(self, name: str, names: str) -> tuple[int, int]:
        if self.names[-1] in OPEN_ENDED and self.names[-1] in (name, "p"):
            self.end(self.names[-1])
        self.names.append(name)
        self.tokens.append(_token(self.tokens[-1], name, names))
        self.count[name] += 1
        return self.tokens[-1], self.tokens[-2]

    def end(self, name: str) -> None:
        while self.count[name]:
            last = self.names.pop()
            self.tokens.pop()
            self.count[last] -= 1
            if last == name:
                break


def read_page(html: str) -> tuple[list[tuple[int, int]], list[Block]]:
    """Elements as (token, token of the element around it), and blocks of text, both outside menus and the like."""
    elements, blocks, line = [], [], []
    around, aside, depth, article, at = _OpenElements(), "", 0, 0, 0

    def close() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            blocks.append(Block(text, around.tokens[max(0, len(around.tokens) - 2)], article > 0))
        line.clear()

    for found in _MARKUP.finditer(html):
        if not aside:
            line.append(html[at:found.start()])
        at, name = found.end(), (found["name"] or "").lower()
        if not name:
            continue
        ends = bool(found["end"])
        if aside:
            if name == aside:
                depth += -1 if ends else 1
                aside = aside if depth else ""
            continue
        if name == "br":
            line.append(" ")
        if name not in INLINE:
            close()
        names = _names(found["attributes"]) if found["attributes"] else ""
        if name in ("article", "main"):
            article = max(0, article + (-1 if ends else 1))
        elif not ends and name not in VOID and _is_aside(name, names, article > 0):
            close()
            aside, depth = name, 1
            continue
        if name not in INLINE and name not in VOID:
            if ends:
                around.end(name)
            else:
                elements.append(around.start(name, names))
    if not aside:
        line.append(html[at:])
    close()
    return elements, blocks


def page_tokens(html: str) -> Counter:
    """How often each (token, token around it, whether it is text) occurs on a page."""
    elements, blocks = read_page(html)
    return Counter([*((*element, False) for element in elements), *((block.token, block.parent, True) for block in blocks)])


def template_texts(tokens: Iterable[dict]) -> list[int]:
    """Texts of a host's template, given its tokens on nearly all pages with ``parent``, ``is_text`` and ``vector``."""
    known = {t["token"]: t for t in tokens}

    def nested_class(token: int) -> tuple:
        vector = outer = known[token]["vector"]
        while outer == vector:
            token = known[token]["parent"]
            outer = known[token]["vector"] if token in known else None
        return vector, outer

    classes = {token: nested_class(token) for token in known}
    sizes = Counter(classes.values())

    def in_template(token: int) -> bool:
        while token in known and sizes[classes[token]] > 1:
            token = known[token]["parent"]
        return token == 0

    return [token for token, t in known.items() if t["is_text"] and in_template(token)]


def host_templates(pages: DataFrame, min_share: float = 0.9, min_pages: int = 5) -> DataFrame:
    """(host, template): the texts in the template of each host that has some.

    ``pages`` has ``host``, ``page`` and ``html``. A token of the template is on at
    least ``min_share`` of the host's pages and on ``min_pages``, as a few pages can share a
    line by chance. An occurrence vector is known by sums of a hash of the page times
    the count, so no host's pages are gathered; the tokens gathered for a host are no more
    than a page has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64())
        for batch in batches:
            rows = [(host, page, *token, n) for host, page, html in zip(*(c.to_pylist() for c in batch.columns))
                    for token, n in page_tokens(html or "").items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                                             ["host", "page", "token", "parent", "is_text", "n"])

    @F.arrow_udf("array<long>")
    def nest(hosts: pa.Array) -> pa.Array:
        return pa.array(map(template_texts, hosts.to_pylist()), pa.list_(pa.int64()))

    tokens = pages.select("host", "page", "html").mapInArrow(
        count, "host string, page long, token long, parent long, is_text boolean, n long")
    part = lambda seed: F.sum((F.xxhash64(F.lit(seed), "page") % (1 << 40)) * F.col("n")).cast("string")
    vectors = tokens.groupBy("host", "token", "parent", "is_text").agg(
        F.count("*").alias("on"), F.concat_ws(" ", part(1), part(2)).alias("vector"))
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    usual = vectors.join(sizes, "host").where((F.col("on") >= min_share * F.col("pages")) & (F.col("on") >= min_pages))
    gathered = usual.groupBy("host").agg(F.collect_list(F.struct("token", "parent", "is_text", "vector")).alias("tokens"))
    return gathered.select("host", nest("tokens").alias("template")).where(F.size("template") > 0)


def main_text(html: Column, template: Column) -> Column:
    """Blocks of text that are not in the template, joined by an empty line.

    Where article elements hold more of that text than the rest of the page, it is theirs alone;
    else they are teasers beside the main text. A page with no text but the template's keeps all of it.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array, templates: pa.Array) -> pa.Array:
        out = []
        for page, known in zip(pages.to_pylist(), templates.to_pylist()):
            _, blocks = read_page(page or "")
            if known:
                fixed = set(known)
                blocks = [block for block in blocks if block.token not in fixed] or blocks
            inside = [block.text for block in blocks if block.in_article]
            texts = [block.text for block in blocks]
            out.append("\n\n".join(inside if 2 * sum(map(len, inside)) > sum(map(len, texts)) else texts))
        return pa.array(out, pa.string())
    return extract(html, template)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text``, which replaces a column of that name.

    A null or empty page has an empty text. Pages without a host form a host of
    their own. Hosts with too few pages for a template have slots only. A page that is
    listed twice counts twice and is returned twice.
    """
    hosted = pages.withColumn("__host", url_host(F.col(url_col)))
    templates = materialize(host_templates(hosted.select(
        F.col("__host").alias("host"), F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("page"), F.col(html_col).alias("html"))))
    known = templates.select(F.col("host").alias("__host"), F.col("template").alias("__template"))
    texts = templates.agg(F.count("*") + F.sum(F.size("template"))).first()[0] or 0
    if texts <= BROADCAST_TEXTS:  # pages then stay where they are; else hosts are joined by a shuffle
        known = F.broadcast(known)
    joined = hosted.join(known, "__host", "left").withColumn("main_text", main_text(F.col(html_col), F.col("__template")))
    return joined.select(*[c for c in pages.columns if c != "main_text"], "main_text")


def run_html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
