"""Main text of web pages by two passes over their blocks.

The first pass weighs what speaks for and against each block of text: prose has a certain
length, few links and many stop words; markup that names its purpose (an article, menus,
adverts, forms) adds to that or outweighs it. Markup around the article is layout, whatever
it is called ("no-sidebar"). Where nothing tells, as for short blocks outside an article,
the block stays open; the second pass gives it the label of its nearest decided neighbour,
first among those in the same container.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from feedwatch.llm.batches import text_slices, texts_of

SHORT, LINKED, WORDY = 70, 0.4, 0.15  # characters, share of them in links, share of stop words
KNOWN = 0.1  # share of stop words in a page's longer blocks from which its language has them

# Frequent words without meaning of their own in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their there they this to was we were which will with would you "
    "als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich im ist mit nach nicht noch nur oder sich sie sind so über um und von vor war wie wird zu zum zur "
    "au aux avec ce ces cette dans de du elle en est et eux il ils je la le les leur lui mais ne nous on ou où par pas plus pour qu que qui sa se ses son sont sur un une vous "
    "al como con cual del desde donde el ella entre era es esta este fue ha hay las lo los más me mi muy no nos o para pero por porque se sin sobre su sus también todo y ya".split()
)

# Elements without main text: those that hold plain characters, and those that hold markup.
RAW = "script|style|textarea|title|iframe"
HIDDEN = frozenset("noscript template select svg object canvas audio video button".split())
# A tag's attributes; a quote that is never closed counts as a character.
ATTRIBUTES = r"""(?>[^>"']+|"[^"]*"|'[^']*'|["'])*+"""
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b(?:{ATTRIBUTES}(?<=/)>|{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z))|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<names>{ATTRIBUTES})>|<[!?][^>]*>", re.S | re.I)

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article main section div nav header footer aside form menu dialog ul ol dl table figure body fieldset".split())
ASIDES = frozenset("nav footer aside form menu dialog fieldset".split())
# Names in class, id or role attributes of parts beside the article. Other words may stand
# before such a name or say what kind of box it is ("post-comments-list"); where it describes
# another word ("related-work") or tells of the page's layout ("no-sidebar"), it means nothing.
BESIDE = "ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|pagination|popup|promos?|promotion|recommended|related|replies|reply|respond|search|share|sharing|sidebar|signup|skip|social|sponsor|sponsored|subscribe|subscription|toolbar|widget"
BOX = "area|articles?|bar|block|body|bottom|box|buttons?|container|content|form|group|header|inner|items?|left|links?|list|main|message|outer|panel|popup|posts?|right|row|section|slot|stories|thread|title|top|unit|wrap|wrapper|[0-9]+"
ASIDE_NAMES = re.compile(
    rf"(?:class|id|role|aria-label)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?<!no[-_])(?<!has[-_])(?<!with[-_])(?:{BESIDE})(?:[-_]*(?:{BOX}))*(?![a-z0-9_-])", re.I)

WORD = re.compile(r"[^\W\d_]+")


class Block(NamedTuple):
    """A piece of text between block-level tags. ``part`` is the page's part around it:
    1 for its article, -1 for a part beside it, 0 for neither; ``container`` numbers the
    container around it."""

    text: str
    linked: int
    part: int
    container: int


class Container(NamedTuple):
    """A container's tag, the number of the container around it, and whether its tag or
    names tell of a part beside the article."""

    tag: str
    around: int
    aside: bool


def parts_of(containers: list[Container], layout: set[int]) -> list[int]:
    """The part, as in :class:`Block`, of each container. The names of those in ``layout``
    tell nothing."""
    parts = [0]
    for number, (tag, around, aside) in enumerate(containers[1:], 1):
        outer = parts[around]
        aside = number not in layout and (aside or (tag == "header" and outer <= 0))
        parts.append(-1 if aside or outer < 0 else 1 if tag in ("article", "main") else outer)
    return parts


def within(containers: list[Container], first: int) -> set[int]:
    """The numbers of a container and of all inside it."""
    inside = {first}
    for number in range(first + 1, len(containers)):
        if containers[number].around in inside:
            inside.add(number)
    return inside


def placed(found: list[tuple[str, int, int]], containers: list[Container]) -> list[Block]:
    """Blocks from texts, their linked characters and the numbers of their containers.

    When each ``main``, or each ``article`` in it, is in a part that passes for one beside
    the article, the one in the fewest such parts is the page's own and what is around it
    is layout. But comments and teasers are articles too, so an ``article`` must be longer
    than the main text found without it.
    """
    parts, layout, page = parts_of(containers, set()), set(), {*range(len(containers))}
    blocks = [Block(text, linked, parts[number], number) for text, linked, number in found]
    depths = [0]
    for container in containers[1:]:
        depths.append(depths[container.around] + container.aside)
    for tag in ("main", "article"):
        own = [number for number in sorted(page) if containers[number].tag == tag]
        if not own:
            continue
        first = min(own, key=lambda number: (parts[number] < 0, depths[number]))
        inside = within(containers, first)
        page = inside if tag == "main" else page
        if parts[first] > 0:
            continue
        if tag == "article" and sum(len(text) - linked for text, linked, number in found if number in inside) <= sum(len(block.text) for block, label in zip(blocks, first_labels(blocks), strict=True) if label > 0):
            continue
        while first:
            layout.add(first)
            first = containers[first].around
        parts = parts_of(containers, layout)
        blocks = [Block(text, linked, parts[number], number) for text, linked, number in found]
    return blocks


def blocks_of(page: str) -> list[Block]:
    """The page's blocks in order, with character references decoded and white space
    joined."""
    found, own, linked, in_link = [], [], 0, False
    containers, around = [Container("", 0, False)], [0]  # all, and the numbers of the open ones
    hidden, depth, unclosed = "", 0, set()

    def is_closed(tag: str, at: int) -> bool:
        """Whether an element that begins before ``at`` has an end of its own."""
        if tag not in unclosed:
            found = re.compile(rf"<(/?){tag}\b", re.I).search(page, at)
            if found and (found[1] or tag not in ("button", "select")):
                return True
            if not found:
                unclosed.add(tag)
        return False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(own)).split())
        if text:
            found.append((text, linked, around[-1]))
        own.clear()
        linked = 0

    at = 0
    for match in MARKUP.finditer(page):
        piece = page[at : match.start()]
        at = match.end()
        tag = match["tag"] and match["tag"].lower()
        if hidden:
            if tag == hidden and not match["names"].endswith("/"):
                depth += -1 if match["end"] else 1
                hidden = hidden if depth else ""
            continue
        if piece:
            own.append(piece)
            linked += len(piece) if in_link else 0
        if not tag:
            continue
        if tag in HIDDEN:
            if not match["end"] and not match["names"].endswith("/") and is_closed(tag, at):
                hidden, depth = tag, 1
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not match["end"]
            elif tag == "br":
                own.append(" ")
            continue
        close()
        if tag not in CONTAINERS:
            continue
        if match["end"]:
            names = [containers[number].tag for number in around]
            if tag in names:
                del around[len(names) - 1 - names[::-1].index(tag) :]
            continue
        aside = tag in ASIDES or bool(tag != "body" and match["names"] and ASIDE_NAMES.search(match["names"]))
        containers.append(Container(tag, around[-1], aside))
        around.append(len(containers) - 1)
    own.append("" if hidden else page[at:])
    close()
    return placed(found, containers)


def stop_words_of(text: str) -> float:
    """The share of stop words among the text's words."""
    words = WORD.findall(text.lower())
    return sum(word in STOP_WORDS for word in words) / max(1, len(words))


def first_labels(blocks: list[Block]) -> list[int]:
    """For each block 1 for main text, -1 for the rest, 0 if nothing tells."""
    prose = {i: stop_words_of(block.text) for i, block in enumerate(blocks) if len(block.text) >= SHORT and block.linked <= LINKED * len(block.text)}
    # Texts in a language without a list of stop words are judged by length and links.
    known = sum(share * len(blocks[i].text) for i, share in prose.items()) >= KNOWN * sum(len(blocks[i].text) for i in prose)
    labels = []
    for i, block in enumerate(blocks):
        if block.linked > LINKED * len(block.text):
            weight = -2
        elif i in prose:
            weight = 1 if prose[i] >= WORDY or not known else -1
        else:
            weight = 0
        weight += 2 * block.part if block.part < 0 else block.part
        labels.append((weight > 0) - (weight < 0))
    return labels


def with_main_part(blocks: list[Block], labels: list[int]) -> list[int]:
    """The labels; if none is main text, the open blocks of the container that has most text
    in them are, unless that is a single short line."""
    if max(labels, default=1) > 0:
        return labels
    lengths = Counter()
    for block, label in zip(blocks, labels, strict=True):
        lengths[block.container] += 0 if label else len(block.text)
    container, length = max(lengths.items(), key=lambda item: item[1])
    return [label or int(length >= SHORT and block.container == container) for block, label in zip(blocks, labels, strict=True)]


def final_labels(blocks: list[Block], labels: list[int]) -> list[int]:
    """The labels, with those of the nearest decided neighbours for open blocks. A neighbour
    in the same container counts before nearer ones elsewhere; of two as near, main text
    counts, as for its headings."""
    found = {i: [] for i, label in enumerate(labels) if not label}
    for places in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last, last_in = None, {}
        for i in places:
            container = blocks[i].container
            if labels[i]:
                last = last_in[container] = i
            else:
                found[i] += [(True, -abs(i - last_in[container]), labels[last_in[container]])] if container in last_in else []
                found[i] += [(False, -abs(i - last), labels[last])] if last is not None else []
    return [label or max(found[i], default=(False, 0, 0))[2] for i, label in enumerate(labels)]


def main_text(page: str) -> str:
    """The main text of a page, its blocks separated by an empty line."""
    blocks = blocks_of(page)
    labels = final_labels(blocks, with_main_part(blocks, first_labels(blocks)))
    return "\n\n".join(block.text for block, label in zip(blocks, labels, strict=True) if label > 0)


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, one row
    per row of ``pages``. A null page, or one without main text, has the empty text; ids
    and addresses are kept as they are, null or repeated. Other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [main_text(page) for page in texts_of(part, "html")]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(pages[id_column].cast("long").alias("page_id"), pages[url_column].cast("string").alias("url"), pages[html_column].alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
