"""Main text of web pages by the distribution of text over their lines.

A page is stripped to lines, one for each block of text.  Text lengths are
summed over a sliding window of lines; the article lies between the line where
these sums surge and the one where they dive.  The element that holds these
lines is kept whole, with its short lines.  Parts that are marked as page
furniture (navigation, sidebars, adverts, forms, comments and so on) are dropped
with the markup, unless they hold the article itself.  Text inside links does not
count towards the sums, so lists of links stay flat.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tastebud.session import table_path

WINDOW = 3
# A window with so many characters outside links belongs to the article; on a
# page with less text, a window with half of the largest sum.
SURGE = 120

# Comments, declarations, and the beginning of a tag.
_MARK = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][\w:-]*))")
# Attributes up to the end of a tag: a quote opens a value only after "=".
_ATTRIBUTES = re.compile(r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+")
_ATTRIBUTE = re.compile(r"([^\s=\"'>/]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]++))?+")
_NAMING = frozenset(("class", "id", "role", "itemprop", "aria-label"))
_TELLING = re.compile(r"hidden|style|class|id|role|itemprop|aria-label", re.I)

_SENTENCE = re.compile(r"^[^©]*[.!?…:][\"'”’»)]*$")

# Elements whose content is no markup or no part of the page.
RAW_TAGS = frozenset("script style noscript template textarea title iframe".split())
# Elements that never hold article text.
FURNITURE_TAGS = frozenset("nav footer aside menu button select dialog svg object canvas head".split())
# Words in class, id or role names of elements that hold page furniture.
FURNITURE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar
    sidebar aside widget rail footer masthead topbar
    cookie cookies consent gdpr notice notices alert popup modal overlay paywall
    comment comments commentlist disqus discussion replies respond
    share sharing social follow newsletter subscribe subscription signup login search
    related recommended recommendations trending popular copyright legal disclaimer
    complementary contentinfo dialog""".split())
# Words that only say where an element is or what it is made of.  A name is that of
# furniture if it has no other words than these and the ones above.
LAYOUT_WORDS = frozenset("""
    top bottom left right main inner outer upper lower primary secondary site page global sticky fixed floating
    wrapper wrap container box block section area region panel module group holder content body inline
    list lists item items entry entries link links bar row column col grid card cards tile header heading title
    button buttons btn icon icons form field input text image images slot unit zone feed post posts article articles
    story stories news more us here count latest""".split())
# Elements that are dropped for their names; headings and paragraphs never are.
NAMED_TAGS = frozenset("div section ul ol dl table figure fieldset details span td center".split())
BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead
    tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = frozenset(["article", "main"])
# Elements that can hold a whole article, not just a block of it.
CONTAINER_TAGS = frozenset("html body div section article main form fieldset center td".split())


def _tags(source: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start and end of each piece of markup, with the slash, name and attributes of a
    tag.  Markup that never ends reaches to the end of the page, as in browsers; if an
    open quote is to blame, quotes no longer count from there on."""
    at, quotes = 0, True
    while m := _MARK.search(source, at):
        end = m.end()
        if m[1]:
            stop = source.find("-->", end)
            at = len(source) if stop < 0 else stop + 3
            yield m.start(), at, "", "", ""
            continue
        stop = -1
        if quotes and m[4]:
            stop = _ATTRIBUTES.match(source, end).end()
            quotes = stop < len(source)
        if not quotes or m[2]:
            stop = source.find(">", end)
        if stop < 0:
            yield m.start(), len(source), "", "", ""
            return
        at = stop + 1
        tag = (m[4] or "").lower()
        if tag in RAW_TAGS and not m[3]:
            close = re.compile(rf"</{tag}\s*+>", re.I).search(source, at)
            at = close.end() if close else len(source)
            tag = ""
        yield m.start(), at, m[3] or "", tag, source[end:stop] if tag else ""


def _events(source: str) -> Iterator[tuple[str, str, str]]:
    """Pieces of text, bounds of blocks, and elements as they open and close."""
    stack: list[str] = []
    open_tags: Counter[str] = Counter()
    at = 0
    for start, end, slash, tag, attributes in _tags(source):
        if start > at:
            yield "text", source[at:start], ""
        at = end
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            yield "block", "", ""
        elif tag == "br":
            yield "text", " ", ""
        if slash:
            while open_tags[tag]:
                closed = stack.pop()
                open_tags[closed] -= 1
                yield "close", "", ""
                if closed == tag:
                    break
            continue
        if tag in VOID_TAGS or attributes.endswith("/") and tag not in BLOCK_TAGS:
            continue
        # Paragraphs and list items end where the next one begins.
        if tag in BLOCK_TAGS and stack and (stack[-1] == "p" or stack[-1] == tag in ("li", "option", "dt", "dd")):
            open_tags[stack.pop()] -= 1
            yield "close", "", ""
        stack.append(tag)
        open_tags[tag] += 1
        yield "open", tag, attributes
    yield "text", source[at:], ""


def _attributes(text: str) -> dict[str, str]:
    """Attributes that can tell furniture, by lower-case name."""
    if not _TELLING.search(text):
        return {}
    return {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (attributes.get("hidden", "false").lower() != "false" or attributes.get("aria-hidden", "").lower() == "true"
            or "display:none" in re.sub(r"\s", "", attributes.get("style", "")).lower())


def _is_furniture(tag: str, attributes: str, in_article: bool, in_form: bool) -> bool:
    """Whether an element is furniture whatever it holds."""
    return (tag in FURNITURE_TAGS or tag == "header" and not in_article or tag in ("label", "legend") and in_form
            or tag not in ("body", "html", *ARTICLE_TAGS) and _is_hidden(_attributes(attributes)))


def _names_furniture(name: str) -> bool:
    """Whether a class, id or role is made of furniture and layout words alone."""
    words = {w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) if w}
    return not words.isdisjoint(FURNITURE_NAMES) and words <= FURNITURE_NAMES | LAYOUT_WORDS


def _may_be_furniture(tag: str, attributes: str) -> bool:
    """Whether an element is furniture unless it holds the article."""
    if tag == "form":
        return True
    return tag in NAMED_TAGS and any(_names_furniture(name) for kind, value in _attributes(attributes).items()
                                     if kind in _NAMING for name in value.split())


class _Outline:
    """Elements of a page by number, in page order; 0 is the page itself."""

    def __init__(self, events: list[tuple[str, str, str]]) -> None:
        self.tags, self.parents = ["html"], [0]
        self.furniture = [False]
        sizes, maybe = [0], []
        here = links = dropped = articles = forms = 0
        for kind, value, attributes in events:
            if kind == "text":
                if not links and not dropped:
                    sizes[here] += len(value.strip())
            elif kind in ("open", "close"):
                step = 1 if kind == "open" else -1
                if kind == "open":
                    self.furniture.append(_is_furniture(value, attributes, articles > 0, forms > 0))
                    self.tags.append(value)
                    self.parents.append(here)
                    sizes.append(0)
                    here = len(sizes) - 1
                    if not self.furniture[here] and _may_be_furniture(value, attributes):
                        maybe.append(here)
                tag = self.tags[here]
                dropped += step * self.furniture[here]
                links += step * (tag == "a")
                articles += step * (tag in ARTICLE_TAGS)
                forms += step * (tag == "form")
                if kind == "close":
                    here = self.parents[here]
        self.lasts = list(range(len(sizes)))  # the last element inside each
        for i in range(len(sizes) - 1, 0, -1):
            parent = self.parents[i]
            sizes[parent] += sizes[i]
            self.lasts[parent] = max(self.lasts[parent], self.lasts[i])
        # The article: the longest article element, else the longest main element, else the page.
        found = ([i for i, tag in enumerate(self.tags) if tag == wanted and sizes[i]] for wanted in ("article", "main"))
        heart = max(next(filter(None, found), [0]), key=sizes.__getitem__)
        for i in maybe:
            most = self.holds(heart, i) and 2 * sizes[i] > sizes[heart]
            self.furniture[i] = not (self.holds(i, heart) or most)

    def holds(self, outer: int, element: int) -> bool:
        return outer <= element <= self.lasts[outer]

    def container(self, first: int, last: int) -> int:
        """The innermost element that holds both elements, and so all between
        them, and can hold an article of several blocks."""
        while first and not (self.holds(first, last) and self.tags[first] in CONTAINER_TAGS):
            first = self.parents[first]
        return first


def _lines(events: list[tuple[str, str, str]], outline: _Outline) -> list[tuple[str, int, int, int]]:
    """Blocks of text outside page furniture, in page order: the text with
    single spaces, its characters outside links, the number of the outermost
    article element that holds it (0: none), and that of its own element."""
    lines: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    inside: list[int] = []  # open article elements
    here = element = opened = furniture = links = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            outside = len(text) - len(" ".join(html.unescape("".join(linked)).split()))
            lines.append((text, max(outside, 0), inside[0] if inside else 0, element))
        parts.clear()
        linked.clear()

    for kind, value, _ in events:
        if kind == "open":
            opened += 1
            here = opened
            furniture += outline.furniture[here]
            links += value == "a"
            if value in ARTICLE_TAGS and not furniture:
                inside.append(here)
        elif kind == "close":
            furniture -= outline.furniture[here]
            links -= outline.tags[here] == "a"
            if inside and inside[-1] == here:
                inside.pop()
            here = outline.parents[here]
        elif furniture:
            continue
        elif kind == "block":
            flush()
        else:
            if not parts and not value.strip():
                continue
            if not parts:
                element = here
            parts.append(value)
            if links:
                linked.append(value)
    flush()
    return lines


def main_text(source: str | None) -> str:
    """The article of a page, its blocks joined by line feeds.

    The lines between the first surge and the last dive of the window sums show
    where the article is.  If article elements hold most of them, all lines of
    those elements are kept and no others; else all lines of the innermost
    container that holds them.  Where that is the whole page, lines of links
    before and after the text are left out.  Null, empty and text-free pages,
    and pages of links only, give an empty string."""
    events = list(_events(source or ""))
    outline = _Outline(events)
    lines = _lines(events, outline)
    sizes = [size for _, size, _, _ in lines]
    sums = [sum(sizes[i:i + WINDOW]) for i in range(len(lines))]
    if not any(sums):
        return ""
    bar = min(SURGE, max(sums) / 2)
    high = [i for i, total in enumerate(sums) if total >= bar]
    surge, dive = high[0], high[-1]
    # The window looks ahead: skip the flat lines before the surge, and add the
    # sentences that follow the last long line.
    while surge < dive and not sizes[surge]:
        surge += 1
    while dive + 1 < min(high[-1] + WINDOW, len(lines)) and sizes[dive + 1] and _SENTENCE.search(lines[dive + 1][0]):
        dive += 1
    core = lines[surge:dive + 1]
    articles = {article for _, _, article, _ in core if article}
    if 2 * sum(size for _, size, article, _ in core if article) >= sum(sizes[surge:dive + 1]):
        return "\n".join(text for text, _, article, _ in lines if article in articles)
    elements = [element for *_, element in lines]
    holder = outline.container(min(elements[surge:dive + 1]), max(elements[surge:dive + 1]))
    # A container of one block is that block; the article is what stands around it.
    while holder and sum(outline.holds(holder, element) for element in elements) == 1:
        holder = outline.container(outline.parents[holder], outline.parents[holder])
    held = [i for i, element in enumerate(elements) if outline.holds(holder, element)]
    if outline.tags[holder] in ("html", "body", "form"):
        worded = [i for i in held if sizes[i]]
        held = range(worded[0], worded[-1] + 1)
    return "\n".join(lines[i][0] for i in held)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: main text of every page from its whole
    ``html``, and its length in code points.  Other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(x) for x in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    return (pages.select("page_id", "url", "html")
            .mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``extract_main_text`` of ``pages``."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
