"""The main text of web pages: flat text blocks, classified by a decision tree.

A page becomes a flat list of text blocks.  A block is judged by its own word
count and link density, by those of its neighbours, and by two marks of where it
stands: in an element made for something else than the article, and inside an
article element.  The tree is trained on the small labelled table below.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "aside", "article")
#: Blocks labelled by hand: the features in order, then 1 for main text.
#: ``links`` are shares of words inside links.
LABELLED = np.array([
    # text of an article element, with short and long neighbours
    (9, 0, 0, 0, 60, 0, 0, 1, 1), (60, 0, 9, 0, 45, .05, 0, 1, 1), (45, .05, 60, 0, 1, 0, 0, 1, 1),
    (1, 0, 45, 0, 80, 0, 0, 1, 1), (3, 0, 2, 1, 2, 1, 0, 1, 1), (12, .5, 40, 0, 30, 0, 0, 1, 1),
    (2, 0, 0, 0, 0, 0, 0, 1, 1), (6, 1, 50, 0, 40, 0, 0, 1, 1), (500, 0, 1, 0, 5, .4, 0, 1, 1), (4, 0, 7, .9, 0, 0, 0, 1, 1),
    # menus, notices, adverts, forms and comments in elements of their own
    (1, 1, 1, 1, 1, 1, 1, 0, 0), (14, 0, 1, 1, 9, 0, 1, 0, 0), (30, .1, 60, 0, 25, 0, 1, 0, 0), (45, 0, 80, 0, 50, 0, 1, 1, 0),
    (8, 0, 40, 0, 0, 0, 1, 0, 0), (3, 0, 90, 0, 70, 0, 1, 1, 0), (120, 0, 40, 0, 30, 0, 1, 0, 0), (2, 1, 60, 0, 3, 1, 1, 1, 0),
    (70, 0, 0, 0, 0, 0, 1, 0, 0), (5, .2, 4, 0, 6, 0, 1, 1, 0),
    # pages without an article element: running text
    (60, 0, 5, 0, 70, 0, 0, 0, 1), (35, .1, 60, 0, 40, 0, 0, 0, 1), (90, .05, 2, 1, 30, 0, 0, 0, 1), (25, 0, 80, 0, 2, 1, 0, 0, 1),
    (18, 0, 30, 0, 45, 0, 0, 0, 1), (12, 0, 40, 0, 35, .1, 0, 0, 1), (6, 0, 2, 1, 70, 0, 0, 0, 1), (4, 0, 50, 0, 60, 0, 0, 0, 1),
    (15, 0, 0, 0, 0, 0, 0, 0, 1), (40, .2, 0, 0, 3, 1, 0, 0, 1), (11, 0, 13, 0, 12, 0, 0, 0, 1), (7, 0, 0, 0, 25, 0, 0, 0, 1),
    # pages without an article element: link lists and stray lines
    (2, 1, 1, 1, 2, 1, 0, 0, 0), (1, 1, 0, 0, 2, 1, 0, 0, 0), (6, .9, 40, 0, 5, 1, 0, 0, 0), (9, .7, 3, 1, 50, 0, 0, 0, 0),
    (3, 0, 2, 1, 2, 1, 0, 0, 0), (4, 0, 3, 1, 1, 1, 0, 0, 0), (20, .8, 15, .9, 22, .8, 0, 0, 0), (2, 1, 70, 0, 60, 0, 0, 0, 0),
    (5, .6, 60, 0, 0, 0, 0, 0, 0), (12, 1, 90, 0, 11, 1, 0, 0, 0)], dtype=float)

#: What is never shown as text, up to the end of the page if it is not closed; a title without an end stops at the next tag.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<![^>]*>|<\?[^>]*>|"
                    r"<title(?=[\s/>])[^>]*>(?:(?:(?!</?(?:title|head|body|p|div)\b).)*</title\s*>|[^<]*)", re.S | re.I)
#: Elements that are hidden only if they are closed: without an end tag, what follows is the page.
CLOSED = re.compile(r"<(/?)(noscript|template|svg|textarea|select|iframe)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>", re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[/a-zA-Z][^<>]*\Z")
INLINE = set("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
#: Elements that end where another of their kind begins, inside the same list or table; a paragraph ends at any block.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}
LISTS = set("ul ol menu dl table".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = set("nav footer aside form header button dialog menu".split())
#: Names in class, id or role of elements that hold something else than the article.
PURPOSE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|promoted|related|replies|responses|share|sharing|"
    r"sidebar|signup|site-header|social|sponsor|sponsored|subscribe|toolbar|widget|contentinfo|complementary|search|alert)(?:$|[\s_-])", re.I)
#: What names of such elements may say besides.  Inside an article, "search-box" tells a purpose, "search-engine" a subject.
PLACE = set("a all area bar block body bottom box btn button buttons card container content count entry float form group has header "
            "icon icons inline inner is item items label left link links list main module number of outer page panel post posts right row "
            "section site slot small stories story text the title top unit us user wide wrap wrapper".split())
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def tells_purpose(attributes: str, inside: bool) -> bool:
    """Whether class, id or role name something else than the article; ``inside`` one, only if they say nothing else."""
    names = ["".join(m) for m in NAMED.findall(attributes)] if "=" in attributes else []
    if not inside:
        return any(PURPOSE.search(n) for n in names)
    return any(PURPOSE.search(word) and all(part in PLACE or part.isdigit() or PURPOSE.fullmatch(part) for part in re.split("[_-]+", word.lower()) if part)
               for n in names for word in n.split())


def end_open(stack: list[tuple[str, int, bool]], name: str) -> None:
    """Drops the elements that HTML ends where the block element ``name`` begins."""
    for k in range(len(stack) - 1, -1, -1):
        if stack[k][0] == "p":
            del stack[k:]
            break
    for k in range(len(stack) - 1, -1, -1):
        if stack[k][0] in LISTS:
            break
        if stack[k][0] in ENDED_BY.get(name, ()):
            del stack[k:]


def shown(page: str) -> str:
    """The page without hidden elements."""
    page = HIDDEN.sub(" ", page.replace("\x00", ""))
    opened: dict[str, list[int]] = {}
    spans: list[tuple[int, int]] = []
    for tag in CLOSED.finditer(page):
        starts = opened.setdefault(tag[2].lower(), [])
        if not tag[1]:
            if not (tag[2].lower() == "svg" and tag[0].endswith("/>")):
                starts.append(tag.start())
        elif starts:
            spans.append((starts.pop(), tag.end()))
    kept, end = [], 0
    for start, stop in sorted(spans):
        if start >= end:
            kept.append(page[end:start])
        end = max(end, stop)
    return " ".join([*kept, page[end:]])


def wrappers(found: list[list]) -> set[int]:
    """The elements marked as aside that hold the article.

    Forms and elements with a telling name may stand around a whole page.  Of the
    texts inside them, the article is the one in the fewest (comments on it are in
    one more), and next to nothing is outside; without an article element, no
    running text at all.
    """
    sizes: dict[tuple, int] = {}
    articles, running = set(), set()
    for _, words, linked, asides, article in found:
        sizes[asides] = sizes.get(asides, 0) + words - linked
        if article:
            articles.add(asides)
        if words - linked >= 10 and 2 * linked < words:
            running.add(asides)
    for places, least in ((articles, 4 * sizes.get((), 0)), (running, 50)):
        around = max((a for a in places if a and min(a) > 0), key=lambda a: (-len(a), sizes[a]), default=())
        if () not in places and around and sizes[around] >= least:
            return set(around)
    return set()


def blocks(page: str) -> list[list]:
    """The page's text blocks in order: text, words, words in links, aside, article."""
    page = shown(page)
    found: list[list] = []
    text: list[str] = []
    state = {"words": 0, "linked": 0}
    #: Name, mark as aside (0: none, below 0: never around an article), and whether it is an article.
    stack: list[tuple[str, int, bool]] = []
    links = position = 0

    def add(raw: str) -> None:
        if raw:
            raw = html.unescape(raw)
            text.append(raw)
            count = len(raw.split())
            state["words"] += count
            state["linked"] += count if links else 0

    def close() -> None:
        joined = " ".join("".join(text).split())
        if joined:
            found.append([joined, state["words"], state["linked"], tuple(a for _, a, _ in stack if a), any(m for _, _, m in stack)])
        text.clear()
        state.update(words=0, linked=0)

    for tag in TAG.finditer(page):
        add(page[position:tag.start()])
        position = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in INLINE:
            if name == "a":
                links = 0 if tag[1] else 1
            elif name == "br":
                text.append(" ")
            if name in VOID or not tag[3] and name != "span":
                continue
        else:
            close()
        if tag[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in VOID and not tag[3].endswith("/"):
            if name not in INLINE:
                end_open(stack, name)
            inside = any(m for _, _, m in stack)
            purpose = tells_purpose(tag[3], inside)
            aside = name in ASIDE and not (name == "header" and inside) or purpose and name not in ("html", "body", "article", "main")
            if aside or name in ("article", "main") or name not in INLINE and name not in ("p", "li"):
                mark = 0 if not aside else -1 if name in ASIDE and name != "form" else position
                stack.append((name, mark, name in ("article", "main")))
    add(page[position:])
    close()
    around = wrappers(found)
    for block in found:
        block[3] = not around.issuperset(block[3])
    return found


def features(found: list[list]) -> np.ndarray:
    """One row of ``FEATURES`` for each block."""
    own = np.array([(b[1], b[2] / max(1, b[1])) for b in found])
    none = np.zeros((1, 2))
    marks = np.array([(b[3], b[4]) for b in found], dtype=float)
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none]), marks])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A binary tree of (feature, limit, below, above), or a label at its leaves, split by Gini impurity."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < limit
            impurity = sum(len(p) * p.mean() * (1 - p.mean()) for p in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, limit, below)
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, limit, below = best
    return feature, limit, grow_tree(rows[below], labels[below], depth - 1), grow_tree(rows[~below], labels[~below], depth - 1)


@cache
def trained_tree():
    return grow_tree(LABELLED[:, :-1], LABELLED[:, -1])


def classify(tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, limit, below, above = tree
    low = rows[:, feature] < limit
    out = np.empty(len(rows), dtype=bool)
    out[low], out[~low] = classify(below, rows[low]), classify(above, rows[~low])
    return out


def main_text(page: str | None) -> str:
    """The article's text: its blocks with an empty line between them, or an empty string."""
    found = blocks(page or "")
    if not found:
        return ""
    return "\n\n".join(b[0] for b, main in zip(found, classify(trained_tree(), features(found))) if main)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its code points.

    All other columns stay (own columns of those two names are replaced).  A
    null, empty or text-free page gives an empty text.  Character references are
    decoded, white space in a block becomes one space.
    """
    keep = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    @F.pandas_udf("string")
    def extract(column):
        return column.map(main_text)

    return (pages.select(*keep, extract(F.coalesce("html", F.lit(""))).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
