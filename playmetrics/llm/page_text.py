"""Blocks of text of an HTML page, with the page regions that hold no article text left out.

Works on damaged pages too: unclosed paragraphs and list items end where the next one begins,
end tags without a start are ignored and open elements end with the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Container
from dataclasses import dataclass

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|iframe|svg|textarea|title|select|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.S | re.I)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An open element of the first kind ends where one of the others begins.
ENDED_BY_ITSELF = frozenset("li dt dd tr td th option".split())

# Elements and names of elements that hold menus, adverts, notices and other page furniture.
DROPPED_TAGS = frozenset("nav footer aside form button dialog head".split())
DROPPED_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice alert menu nav navbar navigation breadcrumb breadcrumbs sidebar footer contentinfo "
    "complementary masthead comment comments disqus replies respond share sharing social newsletter subscribe "
    "subscription related recommended popup modal overlay login signup search toolbar widget".split())
COMMENT_NAMES = frozenset("comment comments reply replies".split())
HEADINGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption".split())
# These belong to the article when they stand inside it.
DROPPED_OUTSIDE = frozenset(["header"])


@dataclass
class Block:
    text: str
    region: int  # 2 in an article, 1 in the main part, 0 elsewhere


@dataclass
class Open:
    tag: str
    token: int
    dropped: bool
    region: int


def subtree_hash(parts: list[str]) -> int:
    """64-bit signed hash of an element's tags and words; comments and attributes don't count."""
    import xxhash

    return xxhash.xxh3_64_intdigest("\x1f".join(parts).encode("utf-8", "surrogatepass")) - (1 << 63)


def _dropped(tag: str, attributes: str, region: int) -> bool:
    if tag in DROPPED_TAGS or tag in DROPPED_OUTSIDE and region < 2:
        return True
    if "=" not in attributes and "hidden" not in attributes or tag in ("html", "body", "main"):
        return False
    names = [(name.lower(), (a or b or c).lower()) for name, a, b, c in _NAMES.findall(attributes)]
    classes = {word for name, value in names if name != "id" for word in value.split()}
    if tag == "article":
        return not COMMENT_NAMES.isdisjoint(classes)
    if _HIDDEN.search(attributes):
        return True
    if tag in INLINE:
        return False
    if tag in HEADINGS:  # their classes are taken at their word, and their ids are link targets
        return not DROPPED_NAMES.isdisjoint(classes)
    # Inside an article an id is a link target, too.
    words = {word for name, value in names if name != "id" or region < 2 for word in re.split(r"[\s_-]+", value)}
    return not DROPPED_NAMES.isdisjoint(words) or region < 2 and "header" in words


def read_page(page: str, templates: Container[int] = ()) -> tuple[list[Block], set[int]]:
    """The page's blocks, and the hashes of its elements that could be part of a site's template.

    Elements whose hash is in ``templates`` are left out. Paragraphs, headings and other plain
    blocks have no hash: an article may repeat them.
    """
    blocks: list[Block] = []
    first_block: list[int] = []
    opened: list[Open] = []
    parts: list[str] = []
    hashes: set[int] = set()
    text: list[str] = []

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append(Block(words, opened[-1].region if opened else 0))
        text.clear()

    def close() -> None:
        flush()
        element = opened.pop()
        start = first_block.pop()
        if element.dropped or element.tag not in ("div", "section", "ul", "ol", "table", "header"):
            return
        if len(blocks) > start:
            key = subtree_hash(parts[element.token:])
            hashes.add(key)
            if key in templates:
                del blocks[start:]

    skip = 0  # open elements up to the outermost dropped one
    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at and not skip:
            words = page[at:token.start()]
            text.append(words)
            parts.append(words.strip())
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if not token[2]:
            inline = tag in INLINE
            if tag in VOID:
                text.append("" if tag == "wbr" else " ")
                if tag == "hr" and not skip:
                    flush()
                continue
            if opened and not inline and (opened[-1].tag == "p" or opened[-1].tag == tag and tag in ENDED_BY_ITSELF):
                close()
                skip = 0 if skip > len(opened) else skip
            region = opened[-1].region if opened else 0
            dropped = not skip and _dropped(tag, token[4], region)
            if inline and not dropped and not (skip and tag == opened[skip - 1].tag):
                continue
            if not skip:
                if not inline:
                    flush()
                parts.append(tag)
            region = 2 if tag == "article" else max(region, 1) if tag == "main" else region
            if dropped:
                flush()
            opened.append(Open(tag, len(parts) - 1, dropped, region))
            first_block.append(len(blocks))
            if dropped:
                skip = len(opened)
        elif any(x.tag == tag for x in opened):
            while True:
                last = opened[-1].tag
                if skip and len(opened) <= skip:
                    text.clear()
                    skip = 0
                close()
                if last == tag:
                    break
        elif tag not in INLINE and not skip:
            flush()
    if at < len(page) and not skip:
        text.append(page[at:])
    if skip:
        text.clear()
    while opened:
        close()
    flush()
    return blocks, hashes


def main_text(blocks: list[Block]) -> str:
    """Blocks of the article; without one those of the main part, else all.

    Where the main part has more text outside its articles than in them, these are teasers.
    """
    sizes = [sum(len(b.text) for b in blocks if b.region == region) for region in range(3)]
    best = 2 if sizes[2] and sizes[2] >= sizes[1] else 1 if sizes[1] else 0
    return "\n\n".join(b.text for b in blocks if b.region == best)
