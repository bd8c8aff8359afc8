"""Main text of web pages by a maximum-scoring subsequence.

Words and tags score by how often their like is main text in labelled pages: words by how much of
their block is linked, tags by name.  Words below an element that the labels show to be furniture
(adverts, comments) count against the region.  A compound name such as ``ad-container`` is weaker
evidence: it counts only if nothing in it says otherwise and the page's title is not inside.  One linear scan finds the run of blocks with the
highest total; furniture inside it is left out.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.page_layouts import PAGES
from ridelens.llm.text import WHITE_RUN, WORD, read_corpus

TAG = re.compile(
    r"<!--(?:-?>|(?P<comment>.*?)(?:--!?>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)
SPACES = re.compile(WHITE_RUN)
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])|_+|-{2,}")
# Parts of names that tell the shape, place or owner of a box, but not what it holds.
BOX_WORDS = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "col", "column", "container", "desktop", "group", "holder", "inner",
    "item", "items", "left", "links", "list", "mobile", "module", "outer", "page", "panel", "primary", "region", "right", "row", "secondary",
    "section", "site", "slot", "sticky", "top", "unit", "user", "widget", "wrap", "wrapper", "zone",
}
# Elements whose content holds no tags; without an end tag they run to the end of the page.
RAW = {"script", "style", "textarea", "title", "iframe", "noframes"}
# Elements left out whole if they are closed; without an end tag only the tag itself is.
SKIPPED = {"template", "noscript", "svg", "math", "object", "select", "button", "audio", "video", "canvas", "head"}
XML = ("svg", "math")
RAW_END = {name: re.compile(rf"</{name}[\s/>]", re.IGNORECASE) for name in RAW}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
NO_TEXT = RAW | SKIPPED | VOID
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that stand in main text and furniture alike; only their class, id and role tell.
NEUTRAL = INLINE | {"div", "section", "p", "ul", "ol", "li", "h1", "h2", "h3", "h4", "h5", "h6"}
TITLES = {"h1", "h2"}
# Elements that an opening tag of the same group closes.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def features(name: str, attributes: str, in_article: bool) -> list[str]:
    """What is known of an element: its tag name, each class, id and role, and whether it is hidden.

    Names are lower-cased and joined by hyphens: ``siteInfo`` and ``site_info`` are ``site-info``.  The header of an article holds its
    title, so it is told apart from the header of a page.
    """
    if name in ("html", "body"):
        return []
    tag = [] if name in NEUTRAL else [f"article {name}" if in_article and name == "header" else name]
    if "=" not in attributes and "hidden" not in attributes.lower():
        return tag
    marks = set()
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key in ("class", "id", "role"):
            marks.update(f".{CAMEL.sub('-', w).lower()}" for w in value.split())
        elif key == "hidden" or key == "style" and NOT_SHOWN.search(value):
            marks.add("hidden")
    return tag + [f"article {m}" if in_article and (m == ".header" or m.endswith("-header")) else m for m in sorted(marks)]


def find_tags(page: str) -> list[tuple[re.Match, int, int]]:
    """Every tag outside raw text, with the position in the page and the tag number to go on from."""
    tags, at = [], 0
    unclosed = {name: [] for name in SKIPPED}
    while tag := TAG.search(page, at):
        at, name = tag.end(), (tag["name"] or "").lower()
        # Drawings and formulas follow XML, where any element can close itself.
        empty = tag["name"] and tag["attributes"].endswith("/") and (name in XML or any(unclosed[x] for x in XML))
        if name in RAW and not tag["end"] and not empty:
            end = RAW_END[name].search(page, at)
            at = end.start() if end else len(page)
        elif name in SKIPPED and tag["end"] and unclosed[name]:
            opened = unclosed[name].pop()
            tags[opened] = tags[opened][0], tag.start(), len(tags)
        elif name in SKIPPED and not tag["end"] and not empty:
            unclosed[name].append(len(tags))
        tags.append((tag, at, len(tags) + 1))
    return tags


def parse(page: str, labels: bool = False) -> Iterator[tuple[str, object]]:
    """The page as events: ("text", raw text), ("open", (name, is a link, features)), ("close", depth), ("break", None).

    ``close`` gives the number of elements still open.  With ``labels``, the comments that mark
    main text come as ("label", True or False).
    """
    stack, articles, at, place = [], 0, 0, 0
    tags = find_tags(page)
    while place < len(tags):
        tag, after, place = tags[place]
        if tag.start() > at:
            yield "text", page[at : tag.start()]
        at, name = after, (tag["name"] or "").lower()
        if not name:
            if labels and tag["comment"] in ("text", "/text"):
                yield "label", tag["comment"] == "text"
            continue
        if name not in INLINE:
            yield "break", None
        elif name == "br":
            yield "text", " "
        if tag["end"]:
            if name in stack:
                while stack.pop() != name:
                    pass
                yield "close", len(stack)
        elif name not in NO_TEXT:
            if name in SIBLINGS and stack and stack[-1] in SIBLINGS[name]:
                stack.pop()
                yield "close", len(stack)
            stack.append(name)
            articles = stack.count("article") + stack.count("main")
            link = name == "a" and "href" in tag["attributes"].lower()
            yield "open", (name, link, features(name, tag["attributes"], articles > 0))
    if at < len(page):
        yield "text", page[at:]


@cache
def learned_weights() -> dict[str, float]:
    """Log odds, from the labelled pages, that words below an element with a feature are main text."""
    inside, outside = Counter(), Counter()
    for page in PAGES:
        stack, main = [], False
        for kind, value in parse(page, labels=True):
            if kind == "label":
                main = value
            elif kind == "open":
                stack.append(value[2])
            elif kind == "close":
                del stack[value:]
            elif kind == "text":
                n = len(WORD.findall(value))
                for f in {f for known in stack for f in known}:
                    (inside if main else outside)[f] += n
    return {f: math.log((inside[f] + 0.5) / (outside[f] + 0.5)) for f in inside | outside}


@cache
def compound_odds(mark: str) -> float:
    """Log odds of a class, id or role that no labelled page has, from the parts of its name.

    The weakest telling part counts, and only if the labels show all of them to be furniture:
    ``ad-container`` is an advert, but ``ad-free`` and ``margin-top`` say nothing.
    """
    if "-" not in mark or not mark.startswith("."):
        return 0.0
    telling = [part for part in mark[1:].split("-") if part and part not in BOX_WORDS and not part.isdigit()]
    weights = learned_weights()
    odds = max((weights.get(f".{part}", 0.0) for part in telling), default=0.0)
    return odds if odds < -1 else 0.0


@dataclass(slots=True)
class Block:
    """Text between two tags that break lines, and what stands before it."""

    # Names of the tags outside known content and furniture, and the score of furniture words.
    tags: list[str] = field(default_factory=list)
    furniture: float = 0.0
    text: list[str] = field(default_factory=list)
    words: int = 0
    linked: int = 0
    title: bool = False
    # Log odds of the known content around the block; 0 outside.
    content: float = 0.0
    main: bool = False

    def kind(self) -> tuple[bool, int]:
        """Whether the block is a title, and its share of linked words in thirds."""
        return self.title, min(3 * self.linked // self.words, 2)


def score(odds: float) -> float:
    """Probability of main text less one half."""
    return math.tanh(odds / 2) / 2


def read_blocks(page: str, labels: bool = False) -> Iterator[Block]:
    """The blocks of a page in order; with ``labels``, ``main`` tells which are main text."""
    weights = learned_weights()
    # Log odds of the furniture and of the content that each open element belongs to.
    furniture, content = [0.0], [0.0]
    # Open elements that are furniture only by a compound name; the first of them is what counts.
    weak, titled = None, False
    block, link, main = Block(), None, False
    for kind, value in parse(page, labels):
        if kind == "text":
            n = len(WORD.findall(value))
            if furniture[-1]:
                block.furniture += 0 if content[-1] else n * score(furniture[-1])
            else:
                block.text.append(value)
                block.words += n
                block.linked += 0 if link is None else n
                block.content, block.main = content[-1], main
        elif kind == "open":
            name, is_link, known = value
            if name in ("h1", "main") and not titled:
                titled = True
                if weak is not None:
                    # The page's title stands in main text, whatever the boxes around it are called.
                    furniture[weak:] = [0.0] * (len(furniture) - weak)
                    weak = None
            odds = [weights.get(f, 0.0) for f in known]
            low, high = min(odds, default=0.0), max(odds, default=0.0)
            if low >= -1 and high < 1 and not furniture[-1]:
                low = min(map(compound_odds, (f for f in known if f not in weights)), default=0.0)
                weak = len(furniture) if low < -1 else weak
            furniture.append(furniture[-1] or (low if low < -1 and high < 1 else 0.0))
            # Nothing inside an article ends it: its later paragraphs follow after an advert.
            content.append(max(content[-1], high if high >= 1 and not furniture[-1] else 0.0))
            if name == "a":
                link = len(content) - 1 if is_link else None
            elif name not in INLINE:
                block.title = name in TITLES
                if labels or not content[-1] and not furniture[-1]:
                    block.tags.append(name)
        elif kind == "close":
            del furniture[value + 1 :], content[value + 1 :]
            weak = None if weak is not None and weak > value else weak
            link = None if link is not None and link > value else link
        elif kind == "label":
            main = value
        elif block.text:
            yield block
            block = Block()
    yield block


@cache
def learned_scores() -> tuple[dict[tuple[bool, int], float], dict[str, float]]:
    """Log odds, from the labelled pages, of words by the kind of their block and of tags by name.

    Words below known furniture do not count, as other weights tell them.
    """
    inside, outside = Counter(), Counter()
    for page in PAGES:
        for block in read_blocks(page, labels=True):
            counts = inside if block.main else outside
            counts.update(block.tags)
            if block.words:
                counts[block.kind()] += block.words
    odds = {f: math.log((inside[f] + 0.5) / (outside[f] + 0.5)) for f in inside | outside}
    return {f: v for f, v in odds.items() if isinstance(f, tuple)}, {f: v for f, v in odds.items() if isinstance(f, str)}


def main_text(page: str | None) -> str:
    """Main text of one page, one line per block; empty for a null page or one without text."""
    if not page:
        return ""
    kinds, tags = learned_scores()
    blocks = list(read_blocks(page))
    total = lowest = best = 0.0
    start, region = 0, (0, 0)
    for place, block in enumerate(blocks):
        total += block.furniture + sum(score(tags.get(t, 0.0)) for t in block.tags)
        if total < lowest:
            lowest, start = total, place
        if block.words:
            # In known content a list of links is text too.
            total += block.words * score(block.content or kinds.get(block.kind(), 0.0))
            if total - lowest > best:
                best, region = total - lowest, (start, place + 1)
            if total < lowest:
                lowest, start = total, place + 1
    texts = ("".join(map(entities.unescape, b.text)) for b in blocks[slice(*region)])
    lines = (SPACES.sub(" ", text).strip(" ") for text in texts)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` (main text of ``html``, empty if there is none) and ``n_chars``.

    Pages are independent: repeated rows give repeated results.  Other columns pass through;
    ``text`` and ``n_chars`` replace columns of the same name.
    """

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h if isinstance(h, str) else None) for h in html], dtype=object)

    return pages.withColumn("text", extracted("html")).withColumn("n_chars", F.length("text").cast("long"))


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page under ``root``."""
    pages = read_corpus(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
