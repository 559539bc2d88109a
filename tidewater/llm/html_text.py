"""The main text of web pages, by rules on blocks in two passes.

A page is cut into blocks at block-level tags.  The first pass looks at each
block alone: where it stands (menus, footers, adverts and the like are named by
their tags and classes), its length, its share of stop words and the share of
its characters inside links.  Blocks that don't tell stay open.  The second pass
gives them the label of decided blocks beside them: first those in the same
section of the page, then the nearest ones.  Lists made of links alone are left
out, in articles too.  Where no block tells, the section with the most text is
the main one.  On a page in a language without known stop words, every
paragraph outside menus and the like is main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ship_package

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their there
they this to was we were which with you
aber als auch auf aus bei das dem den der des die ein eine einen einer er es für hat ich im ist mit nach nicht noch
sich sie sind so und vom von war wie wir zu zum zur
au aux avec ce ces cette dans des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour
que qui sa se ses son sur un une vous
al como con de del el ella ellos era esta este las lo los más me mi muy no nos o para pero por se sin sobre son su
sus también y ya
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
CONTAINERS = BLOCK_TAGS - frozenset("p hr li dt dd h1 h2 h3 h4 h5 h6 tr td th".split())
#: Containers that belong to the text around them.
PARTS_OF_TEXT = frozenset("blockquote center dl figure figcaption ol pre table tbody tfoot thead ul".split())
OUTSIDE_TAGS = frozenset("nav aside footer form menu dialog button select label".split())
SKIPPED = "script|style|noscript|template|svg|iframe|textarea|title|object|canvas|math"

#: Words in a class, id or role that name what surrounds an article.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|"
    r"widget|footer|masthead|header|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|"
    r"signup|login|share|sharing|social|related|recommended|comments?|disqus|replies|respond|contentinfo|search|"
    r"complementary|toolbar|pagination|pager|hidden)(?:$|[\s_-])", re.IGNORECASE)
#: Those that also hold articles of their own, which are not the page's article.
OTHER_ARTICLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|widget|related|recommended|comments?|disqus|replies|respond)"
    r"(?:$|[\s_-])", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?!(?:svg|math)\b[^<>]*+(?<=/)>)(?P<skipped>{SKIPPED})\b[^<>]*+>.*?(?:</(?P=skipped)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*+)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^<>]*+>""",
    re.IGNORECASE | re.DOTALL)
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """Text between two block-level tags, and what is known about its place."""

    outside: bool
    article: bool
    heading: bool
    section: int = 0
    group: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())

    @property
    def links(self) -> float:
        """The share of characters inside links."""
        return self.linked / max(1, sum(map(len, self.parts)))

    @property
    def link(self) -> bool:
        """Whether the block is little more than a link."""
        return self.links > 0.5 and len(self.text) < 200

    @property
    def paragraph(self) -> bool:
        return not self.outside and len(self.text) >= 70 and self.links < 0.3


def page_blocks(html: str, outside_names: re.Pattern = OUTSIDE_NAMES) -> list[Block]:
    """Non-empty blocks in page order; unclosed and stray tags are tolerated.

    An article inside a wrapper whose name only tells of the layout is no part of the surroundings.
    """
    blocks: list[Block] = []
    open_tags: list[tuple[str, bool, bool, bool, int, int]] = []
    links, at, numbers = 0, 0, count(1)

    def start(heading: bool = False) -> Block:
        _, outside, article, _, section, group = open_tags[-1] if open_tags else ("", False, False, False, 0, 0)
        blocks.append(Block(outside, article, heading, section, group))
        return blocks[-1]

    block = start()
    for match in MARKUP.finditer(html):
        piece = html[at:match.start()]
        at = match.end()
        if piece:
            block.parts.append(piece)
            block.linked += len(piece) if links else 0
        tag = (match["tag"] or "").lower()
        if tag == "a":
            links = 0 if match["close"] else 1
        elif tag == "br":
            block.parts.append(" ")
        elif tag in BLOCK_TAGS or tag in OUTSIDE_TAGS:
            links = 0
            if tag in CONTAINERS or tag in OUTSIDE_TAGS:
                if not match["close"]:
                    outside, article, barred, section, _ = open_tags[-1][1:] if open_tags else (False, False, False, 0, 0)
                    names = " ".join("".join(a) for a in ATTRIBUTE.findall(match["attributes"]))
                    main = tag in ("article", "main")
                    named = not main and tag != "body"
                    by_tag = tag in OUTSIDE_TAGS or tag == "header" and not article
                    barred |= by_tag or named and bool(OTHER_ARTICLES.search(names))
                    outside = barred if main and not article else outside or by_tag or named and bool(outside_names.search(names))
                    group = next(numbers)
                    open_tags.append((tag, outside, article or main, barred, section if tag in PARTS_OF_TEXT else group, group))
                elif any(t == tag for t, *_ in open_tags):
                    while open_tags.pop()[0] != tag:
                        pass
            elif not match["close"] and outside_names.search(" ".join("".join(a) for a in ATTRIBUTE.findall(
                    match["attributes"]))):
                block = start()
                block.outside = True
                continue
            block = start(tag[0] == "h" and tag[1:].isdigit() and not match["close"])
    if html[at:]:
        block.parts.append(html[at:])
    return [b for b in blocks if b.text]


def stop_share(text: str) -> float:
    words = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def first_label(block: Block) -> bool | None:
    """True for main text, False for surroundings, None where the block alone can't tell."""
    if block.outside:
        return False
    if block.link:
        return None if block.article else False
    return True if block.paragraph and (len(block.text) >= 300 or stop_share(block.text) >= 0.1) else None


def main_text(html: str | None) -> str:
    """Main blocks of one page, joined by a blank line.

    A page whose whole text stands inside wrappers named like surroundings is read again without those names.
    """
    return joined_blocks(page_blocks(html or "")) or joined_blocks(page_blocks(html or "", OTHER_ARTICLES))


def joined_blocks(blocks: list[Block]) -> str:
    """The blocks that belong to the main text, joined by a blank line."""
    labels = [first_label(b) for b in blocks]
    unsure = [k for k, label in enumerate(labels) if label is None and blocks[k].paragraph]
    if unsure and stop_share(" ".join(b.text for b in blocks if b.paragraph)) < 0.1:
        for k in unsure:
            labels[k] = True
    groups: dict[int, list[bool]] = {}
    for block in blocks:
        groups.setdefault(block.group, []).append(block.link and not block.heading)
    for k, block in enumerate(blocks):
        if labels[k] is None and len(groups[block.group]) > 1 and all(groups[block.group]):
            labels[k] = False
    main_sections = {b.section for b, label in zip(blocks, labels, strict=True) if label}
    if not main_sections:
        sizes: dict[int, int] = {}
        for block, label in zip(blocks, labels, strict=True):
            if label is None:
                sizes[block.section] = sizes.get(block.section, 0) + len(block.text)
        main_sections = {max(sizes, key=sizes.get)} if sizes else set()
    decided = [k for k, label in enumerate(labels) if label is not None]
    kept, following = [], 0
    for k, block in enumerate(blocks):
        while following < len(decided) and decided[following] < k:
            following += 1
        label = labels[k]
        if label is None:
            after = decided[following] if following < len(decided) else None
            before = decided[following - 1] if following else None
            if block.heading and after is not None and blocks[after].section == block.section:
                label = labels[after]
            elif block.article or block.section in main_sections:
                label = True
            elif block.heading and after is not None:
                label = labels[after]
            elif before is None or after is None:
                label = labels[after if before is None else before] if decided else False
            else:
                nearer = before if k - before <= after - k else after
                label = labels[nearer]
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a blank line.  A null or empty page, or one
    without main text, gives an empty text.  A column named like the new one is
    replaced.  Repeated rows are extracted one by one.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            yield pd.Series([main_text(page) for page in series], dtype=object)

    return pages.withColumn(text, extract(F.col(html)))
