"""Main text of web pages, with the help of templates deduced from the pages of each host.

Pages of one host come from a few templates. A page is a sequence of tokens: elements, named by
their path, and the texts that stand in them. How often a token occurs on each page of its host is
its occurrence vector. Tokens that a template makes together share a vector and so fall into one
equivalence class; a class is valid if enough pages hold it and its texts nest in an element of the
same class. Texts of valid classes belong to the template. What the other texts fill are its slots.

The template's frame is made of the classes whose elements stand once on each of their pages. The
innermost frame element that holds most of the text on nearly all of its pages is the article's slot:
menus, adverts and footers lie outside, whatever their elements are called. The names of elements
decide inside that slot, and on hosts with too few pages for a template.

Vectors are never built: each is summed up in a hash that adds up over pages in any order, so that
a host with a very large part of all pages is aggregated before the shuffle.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestframe.llm.common import stored

#: Pages that must share a class of tokens before it counts as a template's.
MIN_PAGES = 5
#: The article's slot holds so much of a page's text on at least so many of its pages.
SLOT_TEXT_PERCENT = 75
SLOT_PAGES_PERCENT = 80

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b"
    r"[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that another of the same group closes when their end tag is left out.
SELF_CLOSING = {**dict.fromkeys(("p",), ("p",)), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"),
                "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
                "option": ("option",)}
#: Elements that end a paragraph whose end tag is left out.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form "
                           "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements that can hold a whole article.
CONTAINERS = frozenset("article div main section td".split())
SCOPES = frozenset("article aside body div footer form header html li main nav section table td th "
                   "ul ol".split())

#: Elements that hold no article text.
CHROME = frozenset("nav aside footer form button select menu dialog head".split())
ARTICLE = frozenset(("article", "main"))
#: Words in class, id and role that mark parts around the article.
CHROME_WORDS = (
    r"(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo(?:tion)?"
    r"|nav(?:bar|igation)?|menu|breadcrumbs?|pagination|pager|side-?bar|widget|footer|masthead"
    r"|(?:site|page|top)-?header|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter"
    r"|subscribe|subscription|sign-?up|log-?in|search|share|sharing|social|related|recommended"
    r"|comments?|comment-?list|disqus|replies|respond|contentinfo|complementary|copyright|toolbar"
    r"|skip-?link)")
CHROME_NAMES = re.compile(rf"(?:^|[\s_-]){CHROME_WORDS}(?:$|[\s_-])", re.IGNORECASE)
#: Inside an article, a name must say nothing else: "related-links" does, "related-work" doesn't.
CHROME_NAMES_INSIDE = re.compile(
    r"(?:^|\s)(?:(?:post|article|page|site|user|reader)[_-])?"
    rf"{CHROME_WORDS}(?:[_-]{CHROME_WORDS})*(?:[_-](?:area|articles?|bar|block|box|buttons?|container|form"
    r"|links?|list|panel|posts?|section|wrapper))?(?:$|\s)", re.IGNORECASE)

Block = tuple[str, str, bool, bool]


def blocks(page: str) -> tuple[list[Block], Counter]:
    """The page's blocks of text in order, and how often each element path occurs.

    A block has its element's path, its text with references decoded and white space made single,
    whether it stands outside the article's surroundings, and whether it is inside an article.
    """
    out: list[Block] = []
    paths: Counter = Counter()
    stack: list[tuple[str, str, bool, bool]] = []  # tag, path, is surroundings, is article
    parts: list[str] = []
    at = ("", "", False, False)

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((at[1], text, not at[2], at[3]))

    def close(to: int) -> None:
        nonlocal at
        if any(x[0] not in INLINE for x in stack[to:]):
            flush()
        del stack[to:]
        block = next((x for x in reversed(stack) if x[0] not in INLINE), None)
        if not parts:
            at = block or ("", "", False, False)

    position = 0
    for m in MARKUP.finditer(page):
        parts.append(page[position:m.start()])
        position = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if m["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    close(i)
                    break
                if stack[i][0] in SCOPES and tag not in SCOPES:
                    break
            continue
        if tag in VOID:
            if tag == "br":
                parts.append(" ")
            elif tag == "hr":
                flush()
            continue
        closed = SELF_CLOSING.get(tag, ()) + (("p",) if tag in ENDS_PARAGRAPH else ())
        for i in range(len(stack) - 1, -1, -1) if closed else ():
            if stack[i][0] in closed:
                close(i)
                break
            if stack[i][0] in SCOPES:
                break
        if tag not in INLINE:
            flush()
        names = " ".join(x.strip("\"'") for x in NAMES.findall(m["attributes"]))
        _, path, around, article = stack[-1] if stack else ("", "", False, False)
        path = f"{path}/{tag}" + (f"[{names.replace('/', '|')}]" if names else "")
        # A header in an article carries its title; a page's own header is a menu bar.
        marks = CHROME_NAMES_INSIDE if article else CHROME_NAMES
        around = (around or tag in CHROME or tag == "header" and not article
                  or tag not in ("html", "body") and bool(names and marks.search(names))
                  or bool(HIDDEN.search(m["attributes"])))
        stack.append((tag, path, around, article or tag in ARTICLE))
        paths[path] += 1
        if tag not in INLINE:
            at = stack[-1]
        elif around and not at[2]:
            flush()
            at = stack[-1]
    parts.append(page[position:])
    flush()
    return out, paths


def token_id(path: str, text: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{path}\0{text}".encode("utf-8", "surrogatepass")) - 2**63


def inside(path: str, element: str) -> bool:
    """Whether ``path`` leads to ``element`` or to something in it."""
    return path.startswith(element) and path[len(element):len(element) + 1] in ("", "/")


def heavy_containers(found: list[Block], paths: Counter) -> set[str]:
    """The elements that could be the article's slot: single, unmarked and with most of the text.

    Parts of an ``article`` or ``main`` element are never taken for the whole.
    """
    held: Counter = Counter()
    for path, text, free, _ in found:
        end = len(path) if free else 0
        while end > 0:
            held[path[:end]] += len(text)
            end = path.rfind("/", 0, end)
    total = sum(len(b[1]) for b in found)
    tags = {path: [step.partition("[")[0] for step in path.split("/")]
            for path, chars in held.items() if 100 * chars >= SLOT_TEXT_PERCENT * total and paths[path] == 1}
    return {path for path, steps in tags.items()
            if steps[-1] in CONTAINERS and not ARTICLE.intersection(steps[:-1])}


def main_text(page: str | None, template: frozenset[int] | set[int] = frozenset(),
              slots: Sequence[str] = ()) -> str:
    """The article's blocks, joined by blanks, without the texts of the template.

    ``slots`` are the elements that hold the article in the host's templates; the innermost one
    that the page has counts, with headings, paragraphs and lists that stand beside it. On a page with none of them,
    the article element counts, or else every block outside menus and the like. A template whose
    texts would take most of an article is not believed: its pages are copies of each other.
    """
    found, paths = blocks(page or "")
    free = [b for b in found if b[2]]
    slot = max((s for s in slots if s in paths), key=len, default=None)
    article = [b for b in free if inside(b[0], slot) or _beside(b[0], slot)] if slot else []
    article = article or [b for b in free if b[3]] or free
    own = [b[1] for b in article if token_id(b[0], b[1]) not in template] if template else []
    if 2 * sum(map(len, own)) < sum(len(b[1]) for b in article):
        own = [b[1] for b in article]
    return " ".join(own)


def _beside(path: str, slot: str) -> bool:
    """Whether ``path`` is text of the container around ``slot``, not of another container in it.

    Of what stands in the page's body itself, only a main heading counts.
    """
    steps, around = path.split("/"), slot.split("/")
    shared = next((i for i, (a, b) in enumerate(zip(steps, around)) if a != b), min(len(steps), len(around)))
    tags = [step.partition("[")[0] for step in steps]
    if tags[shared - 1] in CONTAINERS:
        return not CONTAINERS.intersection(tags[shared:])
    return tags[shared:] == ["h1"]


def host(url: str = "url") -> Column:
    found = F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z]+://([^/?#]*)", 1)
    return F.regexp_replace(found, r"^www\.", "")


def deduce_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """The templates of each ``host``: ``texts``, an array of token ids, and the article's ``slots``."""
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, page_id, page in zip(batch["host"], batch["page"], batch["html"], strict=True):
                found, paths = blocks(page or "")
                heavy = heavy_containers(found, paths)
                rows += [(name, page_id, p, 0, n, int(p in heavy)) for p, n in paths.items()]
                texts = Counter((b[0], token_id(b[0], b[1])) for b in found)
                rows += [(name, page_id, *t, n, 0) for t, n in texts.items()]
            yield pd.DataFrame(rows, columns=["host", "page", "path", "text", "n", "heavy"])

    content = pages.select(host().alias("host"), F.xxhash64("html").alias("page"), "html")
    found = content.mapInPandas(
        tokens, "host string, page long, path string, text long, n long, heavy long")
    seen = F.xxhash64("page", "n")
    vectors = stored(found.groupBy("host", "path", "text").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(seen.bitwiseAND(F.lit(2**31 - 1))).alias("low"),
        F.sum(F.shiftrightunsigned(seen, 33)).alias("high"), F.max("n").alias("most"),
        F.sum("heavy").alias("heavy")).where(F.col("pages") >= min_pages), "page-tokens")
    elements = vectors.where("text = 0").select("host", F.col("path").alias("element"),
                                                "pages", "low", "high")
    nested = F.col("path").startswith(F.col("element"))
    texts = vectors.where("text != 0").join(elements, ["host", "pages", "low", "high"]) \
        .where(nested).select("host", "text", F.lit(None).cast("string").alias("slot"))
    slots = vectors.where((F.col("text") == 0) & (F.col("most") == 1)
                          & (100 * F.col("heavy") >= SLOT_PAGES_PERCENT * F.col("pages"))) \
        .select("host", F.lit(None).cast("long").alias("text"), F.col("path").alias("slot"))
    return texts.union(slots).groupBy("host").agg(
        F.collect_set("text").alias("texts"), F.collect_set("slot").alias("slots"))


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with its main text in the column ``text``; ``html`` is left out.

    A null, empty or markup-only page has an empty text. A null url is a host of its own. Repeated
    rows get equal texts, and other columns pass through. Pages of any length are read whole.
    """
    templates = stored(deduce_templates(pages, min_pages), "templates")
    own = [c for c in pages.columns if c not in ("html", "text")]
    joined = pages.select(*own, "html", host().alias("_host")).join(
        templates.select(F.col("host").alias("_host"), F.col("texts").alias("_texts"),
                         F.col("slots").alias("_slots")), "_host", "left")

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for html_, texts, slots in batches:
            yield pd.Series([main_text(page, frozenset(t) if t is not None else frozenset(),
                                       s if s is not None else ())
                             for page, t, s in zip(html_, texts, slots, strict=True)], dtype=object)

    return joined.select(*own, text("html", "_texts", "_slots").alias("text"))
