"""The main text of web pages, found through a wrapper of each site.

The folded tags of all pages of a host are aligned to one wrapper
(``tickline.llm.wrappers``).  Equal foldings are counted once, so a host with very
many pages brings only its few different layouts together, and these are merged in
two steps.  The wrapper shows which element holds the article and which repeated
groups are menus.  Texts are no part of the foldings: they are counted by host and
element.  Where no element is known to hold the article, the texts that most pages of
a host repeat show what lies outside of it.  Then every page is read whole with the
marks of its host."""

from __future__ import annotations

import html as references
import json
from collections import Counter
from collections.abc import Collection
from hashlib import blake2b
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tickline.llm.rows import with_text_columns
from tickline.llm.url_filters import url_host
from tickline.llm.wrappers import align, page_parts, page_wrapper

MERGE_PARTS = 16

# Elements, and names in their class, id or role, that hold no article text.
SIDE_TAGS = {"nav", "footer", "aside", "form", "head", "dialog", "menu", "button", "select"}
SIDE_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "sponsor", "sponsored", "promo", "banner", "cookie",
              "cookies", "consent", "notice", "notices", "alert", "sidebar", "menu", "nav", "navigation", "navbar",
              "breadcrumb", "breadcrumbs", "footer", "comment", "comments", "replies", "share", "sharing", "social",
              "related", "recommended", "newsletter", "subscribe", "signup", "login", "popup", "modal", "pagination"}
# Words that may stand beside these in a name: a site-footer is a footer, but has-sidebar or no-comments is no side matter.
PLACE_WORDS = {"site", "page", "main", "top", "bottom", "left", "right", "primary", "secondary", "global", "box", "bar", "block",
               "area", "section", "widget", "list", "links", "header", "post", "form"}
ARTICLE_WORDS = ({"article"}, {"main"}, {"content", "post", "entry", "story"})
# Elements around a page or its article, whatever they are called.
OUTER_TAGS = {"html", "body", "main"}


def _side_name(name: str) -> bool:
    words = set(name.split("-"))
    return bool(words & SIDE_WORDS) and words <= SIDE_WORDS | PLACE_WORDS


def _aside(kind: str, inside: bool) -> bool:
    """Whether an element holds side matter; a header within the article is part of it."""
    tag, *names = kind.split(".")
    return tag not in OUTER_TAGS and (tag in SIDE_TAGS or any(map(_side_name, names)) or not inside and (
        tag == "header" or any(name in ("header", "site-header", "page-header") for name in names)))


def _article_rank(kind: str) -> int | None:
    """The place in ARTICLE_WORDS of an element that is named like an article."""
    words = {w for name in kind.split(".") if not SIDE_WORDS.intersection(name.split("-")) for w in name.split("-")}
    return next((n for n, known in enumerate(ARTICLE_WORDS) if words & known), None)


def _holds_article(level: list) -> bool:
    """Whether there is one article below, not a list of them."""
    return any(kind[0] != "#" and not _aside(kind, False) and (not repeated and _article_rank(kind) is not None or _holds_article(inner))
               for repeated, items in level for kind, (_, inner) in items.items())


def site_marks(wrapper: list) -> dict[str, list[str]]:
    """Paths of the elements that hold the article (``main``), and of side matter
    (``side``).  A form around the article is no side matter.  If no article stands
    elsewhere, nor is another element around one; as it may be a teaser, ``main`` stays empty."""
    def only_links(level: list) -> bool:
        kinds = [(k, inner) for _, items in level for k, (_, inner) in items.items()]
        return bool(kinds) and all(k == "#link" or k != "#text" and only_links(inner) for k, inner in kinds)

    def visit(level: list, path: str, inside: bool, anywhere: bool) -> None:
        for repeated, items in level:
            for kind, (_, inner) in items.items():
                own = f"{path}/{kind}"
                if kind[0] == "#":
                    continue
                tag = kind.split(".")[0]
                wraps = not inside and (tag == "form" or anywhere and tag not in SIDE_TAGS) and _holds_article(inner)
                if _aside(kind, inside) and not wraps or repeated and not inside and only_links(inner):
                    side.append(own)
                    continue
                rank = _article_rank(kind)
                if rank is not None:
                    found[rank].append(own)
                visit(inner, own, inside or rank is not None, anywhere)

    for anywhere in (False, True):
        found: tuple[list[str], ...] = ([], [], [])
        side: list[str] = []
        visit(wrapper, "", False, anywhere)
        if any(found):
            break
    return {"main": [] if anywhere else next(x for x in found if x), "side": side}


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str, tuple[int, ...]]]:
    """(path, text, numbers) of each block of text; white space within a block is one
    space.  The numbers tell elements of the same path apart."""
    blocks: list[tuple[tuple[str, ...], str, tuple[int, ...]]] = []
    parts: list[str] = []
    at: tuple[str, ...] = ()
    opened: Counter[tuple[str, ...]] = Counter()

    def close() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((at, text, tuple(opened[at[:n]] for n in range(1, len(at) + 1))))
        parts.clear()

    for what, path, text in page_parts(page):
        if what in ("open", "break"):
            close()
            opened[path] += what == "open"
        else:
            at = path
            parts.append(references.unescape(text))
    close()
    return blocks


def block_key(path: tuple[str, ...], text: str) -> int:
    """A number for a text in its element."""
    return int.from_bytes(blake2b("\0".join((*path, text)).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def main_text(page: str, marks: dict[str, list[str]], repeated: Collection[int] = ()) -> str:
    """The blocks of the article, one to a line.  A page without the article element
    of its site gives the smallest element around all texts of its own, those whose
    key isn't in ``repeated``; what the site repeats outside of it is left out.
    Within the article nothing is, however many pages have it."""
    main, side = set(marks["main"]), set(marks["side"])
    state: dict[tuple[str, ...], tuple[bool, bool]] = {(): (False, False)}

    def look(path: tuple[str, ...]) -> tuple[bool, bool]:
        if path not in state:
            inside, dropped = look(path[:-1])
            own = "/" + "/".join(path)
            state[path] = (inside or own in main, dropped or own in side)
        return state[path]

    blocks = [b for b in page_blocks(page) if not look(b[0])[1]]
    article = [text for path, text, _ in blocks if look(path)[0]]
    if article:
        return "\n".join(article)
    own = [tuple(zip(path, numbers))[:-1] for path, text, numbers in blocks if block_key(path, text) not in repeated]
    around = tuple(commonprefix(own))
    return "\n".join(text for path, text, numbers in blocks if tuple(zip(path, numbers))[:len(around)] == around)


def _repeated_texts(hosted: DataFrame, html: str, url: str) -> DataFrame:
    """(_host, _repeated): the keys of texts that more than half of the pages of a
    host have in the same element, on several addresses."""
    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([list({block_key(path, text) for path, text, _ in page_blocks(t)}) for t in texts.to_pylist()], pa.list_(pa.int64()))]

    site = F.xxhash64("_host").alias("_site")
    # addresses that differ in scheme, query or ending mostly show one page
    address = F.xxhash64(F.regexp_replace(F.lower(F.coalesce(F.col(url), F.lit(""))), r"^[a-z]+://|[?#].*$|(?:/|\.html?)(?=$|[?#])", ""))
    keys = with_text_columns(hosted.select(site, address.alias("_address"), html), html,
                             StructType([StructField("_keys", ArrayType(LongType()))]), compute)
    counts = keys.select("_site", "_address", F.explode("_keys").alias("_key")).groupBy("_site", "_key").agg(
        F.count("*").alias("n"), F.min("_address").alias("_low"), F.max("_address").alias("_high")).where("_low < _high")
    pages = hosted.groupBy("_host").agg(F.count("*").alias("pages")).withColumn("_site", site)
    return counts.join(pages, "_site").where("2 * n > pages").groupBy("_host").agg(
        F.to_json(F.sort_array(F.collect_list("_key"))).alias("_repeated"))


def _merge(column: str, finish: bool):
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = None
        for layout in sorted(rows[column]):
            wrapper = json.loads(layout) if wrapper is None else align(wrapper, json.loads(layout))
        out = rows.iloc[:1][["_host"]].copy()
        out["_layout"] = json.dumps(site_marks(wrapper) if finish else wrapper)
        return out

    return merge


def extract_page_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with ``text``, the main text of each page (empty if there is none).
    Pages without a host share one wrapper."""
    hosted = pages.withColumn("_host", F.coalesce(url_host(F.col(url)), F.lit("")))
    layout = StructType([StructField("_layout", StringType())])
    folded = with_text_columns(hosted.select("_host", html), html, layout, lambda texts, _: [
        pa.array([json.dumps(page_wrapper(t)) for t in texts.to_pylist()], pa.string())])
    layouts = folded.select("_host", "_layout").distinct().withColumn("_part", F.pmod(F.xxhash64("_layout"), F.lit(MERGE_PARTS)))
    result = "_host string, _layout string"
    merged = layouts.groupBy("_host", "_part").applyInPandas(_merge("_layout", False), result)
    marks = merged.groupBy("_host").applyInPandas(_merge("_layout", True), result).withColumnRenamed("_layout", "_marks")

    def compute(texts: pa.Array, rows: pa.RecordBatch) -> list[pa.Array]:
        known: dict[tuple[str, str], tuple[dict[str, list[str]], set[int]]] = {}
        found = []
        for page, *told in zip(texts.to_pylist(), rows.column("_marks").to_pylist(), rows.column("_repeated").to_pylist()):
            of_site = tuple(told)
            if of_site not in known:
                known[of_site] = json.loads(told[0]), set(json.loads(told[1]))
            found.append(main_text(page, *known[of_site]))
        return [pa.array(found, pa.string())]

    marks = marks.join(_repeated_texts(hosted, html, url), "_host", "left").na.fill("[]", ["_repeated"])
    joined = hosted.join(marks, "_host")
    return with_text_columns(joined, html, StructType([StructField("text", StringType())]), compute).drop(
        "_host", "_marks", "_repeated")
