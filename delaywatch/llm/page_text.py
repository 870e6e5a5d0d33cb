"""Main text of web pages by scoring the element tree.

Paragraphs pass points for their length and commas to the elements above
them; an element's points are discounted by the share of its text that is
links. The best container is kept with those siblings that also hold text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from delaywatch.session import ship_package

#: A comment, a declaration or a tag. Only a value that begins with a quote may hold ">"; what is never closed reaches to
#: the page's end, so that every match moves on and the page is read once.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)""", re.S | re.X)
#: An attribute's name, and its value in double, single or no quotes.
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?+""")
_INVISIBLE = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.I)

#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of the main text.
_ASIDE = frozenset("nav header footer aside button select option dialog template svg canvas object audio video "
                   "menu datalist fieldset head script style textarea title noscript iframe xmp noembed noframes".split())
#: Elements that begin and end a block of text.
_BLOCK = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
_HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end another one that is still open: the ended tags, and the tags beyond which none is sought.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
#: Names of a class, id or role that mark menus, notices, adverts, comments and other surroundings.
_SURROUNDING = frozenset(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies consent disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification overlay pagination pager popup promo promotion promoted recommended related replies reply respond search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar widget".split())
#: Those that mark reader comments.
_REPLIES = frozenset("comment comments disqus replies reply respond".split())
#: Words that such a name may also have, as in "comment-list"; any other word, as in "has-sidebar", gives it another meaning.
_PLACES = frozenset("area bar block bottom box container inner item items left link links list main page primary right secondary "
                    "section site top wrap wrapper".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that no name marks as surroundings.
_MAIN = frozenset("html body article main".split())
#: Characters from which on text outside p and pre counts as a paragraph.
_PARAGRAPH = 80
#: Elements nested deeper than this are siblings, as in browsers, which bounds every walk up the tree.
_DEPTH = 256


class _Element:
    __slots__ = ("tag", "parent", "depth", "links", "skipped", "named", "replies", "points", "length", "linked")

    def __init__(self, tag: str, parent: _Element | None, skipped: bool, named: int = 0, replies: bool = False):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.depth = parent.depth + 1 if parent else 0
        self.links = parent.links + (tag == "a") if parent and tag not in _BLOCK else 0  # around text here, within its block
        self.named = named  # where the element's content starts, if it is marked as surroundings
        self.replies = replies or bool(parent and parent.replies)
        self.points, self.length, self.linked = 0.0, 0, 0


def _marks(attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element's attributes hide it, and whether a whole name among them marks it as surroundings or as comments."""
    hidden = named = replies = False
    for attribute, *values in _ATTRIBUTE.findall(attributes):
        attribute, value = attribute.lower(), "".join(values)
        if attribute == "style":
            hidden = hidden or bool(_INVISIBLE.search(value))
        elif attribute == "hidden" or attribute == "aria-hidden" and value.lower() == "true":
            hidden = True
        elif attribute in ("class", "id", "role"):
            for name in value.split():
                words = {w.lower() for w in _NAME_WORDS.findall(name)}
                if words & _SURROUNDING and words <= _SURROUNDING | _PLACES:
                    named, replies = True, replies or bool(words & _REPLIES)
    return hidden, named, replies


def _wrappers(page: str) -> set[int]:
    """Where elements start that are marked as surroundings but hold most of the page's paragraph text.

    Comments don't count, however long, unless the page has no other paragraph.
    """
    held = {False: Counter(), True: Counter()}  # by whether the text is a comment; 0 is the whole page
    for element, text, linked in _blocks(page, None):
        while element.parent and element.tag not in _BLOCK:
            element = element.parent
        if element.tag in ("p", "pre") or len(text) >= _PARAGRAPH:
            sums = held[element.replies]
            sums[0] += len(text) - linked
            while element:
                if element.named:
                    sums[element.named] += len(text) - linked
                element = element.parent
    sums = held[not held[False][0]]
    return {at for at, n in sums.items() if 2 * n > sums[0]}


def _blocks(page: str, wrappers: Container[int] | None) -> Iterator[tuple[_Element, str, int]]:
    """The page's blocks of text outside its surroundings: innermost element, text, characters in links.

    Elements marked as surroundings by a name, and forms, are left out unless they start at one of
    ``wrappers``; with None, all of them stay.
    """
    root = here = _Element("", None, False)
    texts: list[str] = []
    linked = at = 0
    owner = root

    def close() -> Iterator[tuple[_Element, str, int]]:
        nonlocal linked
        if texts and (text := " ".join("".join(texts).split())):
            yield owner, text, min(linked, len(text))
        texts.clear()
        linked = 0

    while at < len(page):
        found = _MARKUP.search(page, at)
        end = found.start() if found else len(page)
        if end > at and not here.skipped:
            text = unescape(page[at:end])
            if not texts:
                owner = here
            texts.append(text)
            if here.links:
                linked += len(text.strip())
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK:
            yield from close()
        elif tag == "br":
            texts.append(" ")
        if closing:
            element = here
            while element.parent and element.tag != tag:
                # An end tag of inline markup reaches no further than its block.
                element = root if tag not in _BLOCK and element.tag in _BLOCK else element.parent
            if element.parent:
                here = element.parent
        else:
            ended, within = ({"p"}, {"td", "th", "table", "button"}) if tag in _BLOCK else (set(), set())
            more, beyond = _ENDS.get(tag, (set(), set()))
            for tags, stop in ((ended, within), (more, beyond)):
                element = here
                while tags and element.parent and element.tag not in tags and element.tag not in stop:
                    element = element.parent
                if element.tag in tags:
                    here = element.parent
            if tag in _VOID:
                continue
            hidden, named, replies = _marks(attributes) if attributes else (False, False, False)
            named = (named or tag == "form") and tag not in _MAIN
            skipped = (here.skipped or tag in _ASIDE or hidden and tag not in ("html", "body")
                       or named and wrappers is not None and at not in wrappers)
            if tag in _RAW:
                stop = re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.I).search(page, at)
                at = stop.end() if stop else len(page)
                continue
            if not attributes.endswith("/") or tag in _BLOCK or tag == "a":
                here = _Element(tag, here if here.depth < _DEPTH else here.parent, skipped, at if named else 0, replies and named)
    yield from close()


def main_text(page: str | None) -> str:
    """The main text of one page: its blocks in page order, joined by a space; empty if there is none."""
    blocks = []
    page = page or ""
    for element, text, linked in _blocks(page, _wrappers(page)):
        while element.parent and element.tag not in _BLOCK:
            element = element.parent
        blocks.append((element, text, linked))
        points = 0.2 if element.tag in _HEADING else 1 + text.count(",") + min(len(text) / 100, 3)
        points *= 1 - linked / len(text)
        above, share = element if element.tag not in ("p", "pre", *_HEADING) else element.parent or element, 1.0
        while above:
            above.points += points * share
            share /= 2
            above = above.parent
        while element:
            element.length += len(text)
            element.linked += linked
            element = element.parent

    def score(element: _Element) -> float:
        return element.points * (1 - element.linked / max(element.length, 1))

    seen: dict[int, _Element] = {}
    for element, _, _ in blocks:
        while element and id(element) not in seen:
            seen[id(element)] = element
            element = element.parent
    if not seen:
        return ""
    best = max((e for e in seen.values() if e.tag not in ("p", "pre", *_HEADING)), key=score)
    above = best
    while above:  # an article in sections is one text
        if above.tag == "article":
            best = above
        above = above.parent
    least = 0.2 * score(best)

    def kept(element: _Element) -> bool:
        """Whether the element lies in the best container or in a sibling that also holds text."""
        while element:
            if element is best:
                return True
            if element.parent is best.parent and best.tag != "article":
                few_links = element.linked <= 0.25 * element.length
                return few_links and (element.tag in ("p", "pre", *_HEADING) or score(element) >= least)
            element = element.parent
        return False

    return " ".join(text for element, text, _ in blocks if kept(element))


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every page with ``text``, its main text, and ``n_chars``, the text's characters.

    The whole page is read. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments are left out;
    character references are decoded and white space within a block is one
    space. A null, empty or textless page has an empty text.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(*keep, html_column)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema[:-1])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*keep, "text", "n_chars"])

    return pages.mapInArrow(extract, f"{schema}, text string, n_chars long")
