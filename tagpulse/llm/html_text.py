"""Main text of web pages by two-pass block rules."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column

from tagpulse.llm.common import arrow_column

#: Frequent short words of English, German, French and Spanish; running text is full of them, menus are not.
STOP_WORDS = frozenset("""
the of and to in is that for it as was with be by on not he his but at are this have from or had an they which one you
were all her she there would their we him been has when who will no more if out so what up said its about than into them
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie
nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch
de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son aux
el que y los se del las por con una su para como más pero sus lo al este ya entre cuando muy sin sobre también
""".split())

#: What they hold is never shown as text.
HIDDEN_TAGS = frozenset("""script style noscript template title textarea select iframe object svg math canvas audio
video""".split())
TAG_NAME = re.compile(r"(/?)([a-z][a-z0-9:-]*)", re.I)
TAG_STOP = re.compile(r"""[>"']""")
#: A tag with more quoted values than this is one whose quotes don't match.
QUOTED_VALUES = 1000
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot
th thead tr ul""".split())
#: Elements whose nesting is followed; others may be left open without harm.
NESTED_TAGS = frozenset("""article aside blockquote details dialog div dl fieldset figure footer form header main menu nav ol
section table ul""".split())
SIDE_TAGS = frozenset("nav footer aside menu dialog fieldset".split())
#: Blocks that hold no others: the next block ends them.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Words in class, id or role that name what is not the article.
SIDE_NAMES = frozenset("""ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice
notices alert popup modal overlay newsletter subscribe signup login comment comments disqus replies respond sidebar
complementary menu nav navbar navigation breadcrumb breadcrumbs footer contentinfo masthead related recommended share
sharing social widget search toolbar pagination pager""".split())
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: A slash after a name or quoted value; one within an unquoted value belongs to the address.
SELF_CLOSED = re.compile(r"""(?:["'\s]|^)/\s*$""")
UNDISPLAYED = re.compile(r"display\s*:\s*none", re.I)

SHORT_BYTES = 70
LINK_DENSITY = 0.5
FEW_LINKS = 0.2
STOP_DENSITY = 0.2


#: Those of them that also name whole pages or their frames.
FRAME_NAMES = SIDE_NAMES - frozenset("""ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent notice
notices alert newsletter subscribe signup login comment comments disqus replies respond related recommended""".split())


@dataclass(eq=False)
class Wrapper:
    """A form or an element named like a side part, which it is unless it holds the page's article."""

    outer: Wrapper | None
    depth: int
    #: Whether it could be the frame of a whole page.
    frame: bool
    side: bool = True

    def clear(self) -> list[Wrapper]:
        """Mark this element and those around it as no side parts; returns those that were."""
        cleared, wrapper = [], self
        while wrapper and wrapper.side:
            wrapper.side = False
            cleared.append(wrapper)
            wrapper = wrapper.outer
        return cleared


@dataclass(eq=False)
class Region:
    """A part of the page whose short blocks belong together."""

    side: bool = False
    article: bool = False
    #: Whether an article element is around, and whether this is an outermost one.
    in_article: bool = False
    outermost: bool = False
    wrapper: Wrapper | None = None
    #: For a wrapper's own region: the one that its text belongs to if it is no side part.
    around: Region | None = None


@dataclass
class Block:
    text: str
    linked: int
    region: Region
    good: bool | None = None

    @property
    def unlinked(self) -> int:
        return len(self.text) - self.linked

    @property
    def long(self) -> bool:
        """Counted in bytes, as scripts that need more of them say more with a letter."""
        return len(self.text) >= SHORT_BYTES or len(self.text.encode()) >= SHORT_BYTES

    @property
    def reads(self) -> bool:
        """Whether this is running text: long, and with few links or many stop words.

        Few links are enough, as the stop words of most languages aren't known here.
        """
        if not self.long or self.linked > LINK_DENSITY * len(self.text):
            return False
        words = self.text.lower().split()
        return (self.linked <= FEW_LINKS * len(self.text)
                or sum(word.strip(".,;:!?") in STOP_WORDS for word in words) >= STOP_DENSITY * len(words))


def _attributes(text: str) -> dict[str, str]:
    """Values by name in lower case; the first of equal names counts."""
    return {name.lower(): a or b or c for name, a, b, c in reversed(ATTRIBUTE.findall(text))}


def _is_side(tag: str, attributes: dict[str, str], region: Region) -> bool:
    return (tag in SIDE_TAGS or tag == "header" and not region.article or "hidden" in attributes
            or attributes.get("aria-hidden", "").strip().lower() == "true"
            or UNDISPLAYED.search(attributes.get("style", "")) is not None)


def _enter(tag: str, attributes: dict[str, str], region: Region) -> Region:
    """The region of an element that begins in ``region``."""
    if region.side:
        return region
    if _is_side(tag, attributes, region):
        return Region(side=True)
    wrapper = region.wrapper
    if tag == "main":
        if wrapper and not region.in_article:
            wrapper.clear()
        return Region(article=True, in_article=region.in_article, wrapper=wrapper)
    names = set(re.split(r"[^a-z]+", " ".join(attributes.get(name, "") for name in ("class", "id", "role")).lower()))
    if tag == "article":
        # readers' comments are often articles too
        outermost = not region.in_article and "comment" not in names
        return Region(article=True, in_article=True, outermost=outermost, wrapper=wrapper)
    if tag != "form" and SIDE_NAMES.isdisjoint(names):
        return region
    return Region(article=region.article, in_article=region.in_article, around=region,
                  wrapper=Wrapper(wrapper, wrapper.depth + 1 if wrapper else 0, SIDE_NAMES & names <= FRAME_NAMES))


def _aside(region: Region) -> bool:
    return region.side or region.wrapper is not None and region.wrapper.side


def _settle(page: list[Block]) -> None:
    """Give blocks within wrappers their final regions.

    Wrappers around ``main`` are no side parts, nor are those whose outermost
    articles have more text outside links than all that is in no side part. If
    nothing outside wrappers reads like an article, the page itself is in one:
    in that with the most such text, and around it.
    """
    text, articles, running = Counter(), Counter(), Counter()
    for block in page:
        if not block.region.side:
            text[block.region.wrapper] += block.unlinked
            running[block.region.wrapper] += block.unlinked if block.reads else 0
            if block.region.outermost and _aside(block.region):
                articles[block.region.wrapper] += block.unlinked
    elsewhere = sum(chars for wrapper, chars in text.items() if not wrapper or not wrapper.side)
    for _, level in groupby(sorted(articles, key=lambda wrapper: wrapper.depth), lambda wrapper: wrapper.depth):
        larger = [wrapper for wrapper in level if articles[wrapper] > elsewhere]
        elsewhere += sum(text[cleared] for wrapper in larger for cleared in wrapper.clear())
    if not any(chars for wrapper, chars in running.items() if not wrapper or not wrapper.side):
        frames = [wrapper for wrapper, chars in running.items() if chars and wrapper.frame]
        if frames:
            max(frames, key=running.__getitem__).clear()
    for block in page:
        block.region = _home(block.region)
        block.region.side = _aside(block.region)


def _home(region: Region) -> Region:
    """The region that text of ``region`` belongs to, now that it is known which wrappers are side parts."""
    passed = []
    while region.around and not _aside(region):
        passed.append(region)
        region = region.around
    for inner in passed:
        inner.around = region
    return region


def _tag_end(html: str, at: int) -> tuple[int, int]:
    """Where the tag that began before ``at`` ends, and up to where its quotes were found not to match.

    It ends at the next ``>`` outside quotes, or at any if quotes don't match.
    """
    place = at
    for _ in range(QUOTED_VALUES):
        stop = TAG_STOP.search(html, place)
        if stop and stop[0] == ">":
            return stop.end(), 0
        place = html.find(stop[0], stop.end()) + 1 if stop else 0
        if not place:
            return html.find(">", at) + 1, 0
    return html.find(">", at) + 1, place


def _tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Begin, end, slash of an end tag, name and attributes of all markup in order.

    Comments, declarations and hidden elements have no name. Every search goes
    on from where the last one ended, and a ``<`` that nothing closes is text.
    """
    last, at, unmatched = html.rfind(">"), 0, 0
    while 0 <= (begin := html.find("<", at)):
        if html.startswith("<!--", begin):
            at = html.find("-->", begin + 4) + 3
            at = at if at > 2 else len(html)
            yield begin, at, "", "", ""
            continue
        name = TAG_NAME.match(html, begin + 1)
        if begin > last:
            return
        if not name:
            declared = html[begin + 1:begin + 2] in ("!", "?", "/")
            at = html.find(">", begin) + 1 if declared else begin + 1
            if declared:
                yield begin, at, "", "", ""
            continue
        if begin < unmatched:
            at = html.find(">", begin) + 1
        else:
            at, unmatched = _tag_end(html, name.end())
        tag = name[2].lower()
        if tag in HIDDEN_TAGS and not name[1]:
            closed = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = closed.end() if closed else len(html)
            yield begin, at, "", "", ""
        else:
            yield begin, at, name[1], tag, html[name.end():at - 1]


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with white space as one space and references decoded.

    A link can hold blocks, but one left open ends with the element it is in.
    """
    found, parts, linked, in_link, at = [], [], 0, False, 0
    # the block that began last if it is still open, the one that the link is in, and how many nested ones are around the link
    inside, link_inside, link_depth = "", "", 0
    open_tags: list[tuple[str, Region]] = [("", Region())]
    still_open: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal parts, linked
        if text := " ".join(unescape("".join(parts)).split()):
            found.append(Block(text, linked, open_tags[-1][1]))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    for begin, after, end, tag, attributes in _tags(html):
        add(html[at:begin])
        at = after
        if tag == "a":
            in_link = not end and "href" in _attributes(attributes) and not SELF_CLOSED.search(attributes)
            link_inside, link_depth = inside, len(open_tags)
        elif tag == "br":
            add(" ")
        if tag not in BLOCK_TAGS:
            continue
        close_block()
        if link_inside in TEXT_TAGS or tag == link_inside and tag not in NESTED_TAGS:
            in_link = False
        inside = "" if end else tag
        if tag not in NESTED_TAGS:
            continue
        if not end:
            open_tags.append((tag, _enter(tag, _attributes(attributes), open_tags[-1][1])))
            still_open[tag] += 1
        elif still_open[tag]:
            closed = ""
            while closed != tag:
                closed = open_tags.pop()[0]
                still_open[closed] -= 1
            in_link = in_link and len(open_tags) >= link_depth
    add(html[at:])
    close_block()
    _settle(found)
    return found


def classify(page: list[Block]) -> None:
    """Mark every block good or not.

    First each block alone: parts that are not the article and blocks of links
    are bad, running text is good, and the rest stays open. Then open blocks
    take the label of the nearest decided block of their region, the good one if
    two are as near. An article without a decided block is good; elsewhere the
    nearest decided block of the page counts, and a page without any is good.
    """
    decided: dict[Region | None, list[int]] = {None: []}
    for i, block in enumerate(page):
        if block.region.side or block.linked > LINK_DENSITY * len(block.text):
            block.good = False
        elif block.reads:
            block.good = True
        if block.good is not None:
            decided[None].append(i)
            decided.setdefault(block.region, []).append(i)
    labels = [block.good for block in page]
    for i, block in enumerate(page):
        if block.good is None:
            near = decided.get(block.region) or ([] if block.region.article else decided[None])
            after = bisect(near, i)
            sides = near[max(after - 1, 0):after + 1]
            nearest = min((abs(at - i) for at in sides), default=0)
            block.good = not sides or any(labels[at] for at in sides if abs(at - i) == nearest)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page = blocks(html or "")
    classify(page)
    return "\n".join(block.text for block in page if block.good)


def extracted(html: Column) -> Column:
    """Main text of the pages in ``html``. Null and empty pages give an empty text."""
    @arrow_column("string")
    def page_text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())
    return page_text(html)
