"""The main text of web pages, found with a site style tree.

The pages of one host are merged into a tree of styles: blocks that sit at the same place (the same
chain of elements with their classes) form one branch. A branch that looks and reads alike on all
pages of its host carries little information; one whose layout or content differs from page to page
carries much. That entropy, from 0 to 1, is the branch's importance, and it decides what stays. Two
declarations add to it: menus, adverts and the like are left out beforehand, and an article element
stays whole, constant headings included, if any branch in it is important.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemart.llm.store import staged, text_slices

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements whose content is never text of the page. Raw ones run to their end tag or that of the page;
#: the others hold elements, and only hide what is before their end tag.
RAW = "script|style|noscript|title|textarea|iframe"
UNSEEN = "template|select|button|object|svg|math"
#: Elements of one style that make up separate branches if one parent has several.
CONTAINERS = frozenset("div section ul ol dl table".split())
#: Elements, and whole names in class, id or role, that declare a branch to be around the article, not in it.
CHROME_TAGS = frozenset("nav footer aside form menu dialog fieldset".split())
CHROME_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: The same for names of several parts, such as ``site-footer``, by their last part.
CHROME_ENDINGS = frozenset(
    "ad ads advert adverts banner breadcrumb breadcrumbs comments disqus footer masthead menu modal nav navbar "
    "navigation newsletter popup sidebar toolbar widget".split())
#: Last parts that only say where or how something is shown, so that the part before counts, as in ``ad-slot``.
PLACE_PARTS = frozenset(
    "area bar block bottom box container inner left list outer panel right slot top unit wrap wrapper".split())
#: Parts that tell of a branch elsewhere on the page, or of none, as in ``no-sidebar``.
OTHER_PARTS = frozenset("has hide hidden no not with without".split())
#: Elements that hold the text itself, so that no name makes them chrome.
CONTENT_TAGS = frozenset("body main article h1 h2 h3 h4 h5 h6".split())
#: A block of these ends at the next one of the same group, as their end tags are optional.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}}

LEAST_IMPORTANCE = 0.3
#: A branch on fewer distinct pages of its host shows no pattern, and stays.
LEAST_PAGES = 3

#: Attributes up to the end of a tag. A value without quotes may hold them, as in ``title=it's``.
_ATTRIBUTES = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)?)*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(?:svg|math)(?=[\s/>]){_ATTRIBUTES}(?<=/)>|<({UNSEEN})(?=[\s/>]){_ATTRIBUTES}>.*?</\2\s*>"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _is_chrome(name: str) -> bool:
    """Whether a class, id or role declares something around the article."""
    if name in CHROME_WORDS:
        return True
    parts = re.split("[-_]+", name)
    if len(parts) == 1 or not OTHER_PARTS.isdisjoint(parts):
        return False
    placed = len(parts) == 2 and parts[1] in PLACE_PARTS and parts[0] in CHROME_WORDS
    return placed or parts[-1] in CHROME_ENDINGS


class Block(NamedTuple):
    """One block of text: its branch, that of the nearest article around it, if any, and whether it is chrome."""

    branch: str
    article: str
    chrome: bool
    text: str


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space single."""
    out: list[Block] = []
    # Each open element's tag, branch, article, whether it is chrome, and its containers so far by style.
    stack: list[tuple[str, str, str, bool, dict[str, int]]] = [("", "", "", False, {})]
    parts: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, branch, article, chrome, _ = stack[-1]
            out.append(Block(branch, article, chrome, text))
        parts.clear()

    def close(tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    at = 0
    for token in _TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if token["end"]:
            close({tag})
            continue
        if tag == "p" or tag not in SIBLINGS:
            close({"p"}, frozenset({"td", "th", "li", "article", "section", "div"}))
        else:
            close(SIBLINGS[tag], frozenset({"ul", "ol", "dl", "table", "menu"}))
        if tag == "hr":
            continue
        names = " ".join(filter(None, (n for found in _NAMES.findall(token["attributes"]) for n in found))).lower()
        _, branch, article, chrome, containers = stack[-1]
        own = tag in CHROME_TAGS or (tag == "header" and not article) or (
            tag not in CONTENT_TAGS and any(map(_is_chrome, names.split())))
        style = f"{tag}.{'.'.join(sorted(names.split()))}" if names else tag
        if tag in CONTAINERS:
            containers[style] = containers.get(style, 0) + 1
            if containers[style] > 1:
                style = f"{style}:{containers[style]}"
        branch = f"{branch}/{style}"
        stack.append((tag, branch, branch if tag in ("article", "main") else article, chrome or own, {}))
    parts.append(page[at:])
    flush()
    return out


def _parsed(pages: DataFrame) -> DataFrame:
    """Each page's runs of blocks that share a branch, without chrome."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            rows = []
            for page in batch["html"].to_pylist():
                runs: list[dict] = []
                seen: set[str] = set()
                for b in page_blocks(page or ""):
                    if b.chrome:
                        continue
                    if runs and runs[-1]["branch"] == b.branch:
                        runs[-1]["text"] += "\n" + b.text
                        runs[-1]["layout"] += 1
                    else:
                        runs.append({"branch": b.branch, "article": b.article, "first": int(b.branch not in seen),
                                     "layout": 1, "text": b.text})
                        seen.add(b.branch)
                rows.append(runs)
            kind = pa.list_(pa.struct([("branch", pa.string()), ("article", pa.string()), ("first", pa.int32()), ("layout", pa.int64()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(rows, kind)], names=["page_id", "url", "runs"])

    kept = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    kind = "array<struct<branch: string, article: string, first: int, layout: long, text: string>>"
    page_id = kept.schema["page_id"].dataType.simpleString()
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    return kept.mapInArrow(parse, f"page_id {page_id}, url string, runs {kind}").withColumn("host", host)


def branch_importance(parsed: DataFrame) -> DataFrame:
    """``host, article, branch, importance`` from the merged pages of each host.

    Importance combines the entropy of a branch's layout and that of its content over the pages,
    each divided by its greatest possible value. Pages that are alike in all their runs count once.
    """
    looks = F.transform("runs", lambda r: F.struct(
        r["article"].alias("article"), r["branch"].alias("branch"), r["first"].alias("first"),
        r["layout"].alias("layout"), F.xxhash64(r["text"]).alias("content")))
    runs = parsed.select("host", looks.alias("runs")).distinct().select("host", F.explode("runs").alias("r")).select(
        "host", "r.*")
    entropies = []
    for view in ("layout", "content"):
        # Equal looks are counted first, so a host with a third of all pages is reduced early.
        looks = runs.groupBy("host", "article", "branch", view).agg(
            F.count(F.lit(1)).alias("n"), F.sum("first").alias("pages"))
        n, total = F.col("n"), F.sum("n")
        entropy = (F.log(total) - F.sum(n * F.log(n)) / total) / F.log(total)
        entropies.append(looks.groupBy("host", "article", "branch").agg(
            F.when(F.sum("pages") >= LEAST_PAGES, entropy).otherwise(1.0).alias(view)))
    both = entropies[0].join(entropies[1], ["host", "article", "branch"])
    return both.select("host", "article", "branch", (1 - (1 - F.col("layout")) * (1 - F.col("content"))).alias("importance"))


def extract_main_text(pages: DataFrame, least: float = LEAST_IMPORTANCE) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``, one row per input row.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Blocks follow each
    other in page order, one to a line. Branches of at least the given importance stay, inside and
    outside of article and main elements, and with them the rest of their article. Null or empty pages and
    pages of nothing but chrome give an empty text. Pages whose url is null or has no host are merged
    as one site.
    """
    parsed = staged(_parsed(pages), "page-branches")
    importance = staged(branch_importance(parsed), "branch-importance")
    articles = importance.where((F.col("importance") >= least) & (F.col("article") != "")).select("host", "article").distinct()
    low = importance.where(F.col("importance") < least).join(articles, ["host", "article"], "left_anti")
    # Written, its size is known, so that Spark spares the texts a shuffle while it is small.
    removed = staged(low.groupBy("host").agg(F.collect_set("branch").alias("removed")), "removed-branches")
    important = F.filter("runs", lambda r: ~F.coalesce(F.array_contains("removed", r["branch"]), F.lit(False)))
    text = F.array_join(F.transform(important, lambda r: r["text"]), "\n")
    return parsed.join(removed, "host", "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
