"""Parse the visible text of a web page into blocks annotated with markup metadata."""

import enum
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
UNRENDERED_TAGS = (
    "script style title noscript template textarea iframe noembed noframes".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set(
    "address article aside center details dialog div fieldset footer form header main menu "
    "nav section td th".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        "blockquote body caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary "
        "table tbody tfoot thead tr ul".split()
    )
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id words that commonly mark the boilerplate around an article.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "topbar".split()
)
# A class such as `has-sidebar` describes the page layout, so it doesn't indicate boilerplate.
LAYOUT_WORDS = set("category has is layout no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|({'|'.join(UNRENDERED_TAGS)})(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Zone(enum.IntEnum):
    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Container(NamedTuple):
    """An element that groups blocks.

    Attributes:
        shape: A checksum of its tag and class path, shared by structurally equivalent containers.
        depth: Its nesting depth, counted in containers.
    """

    number: int
    shape: int
    depth: int


WHOLE_PAGE = Container(0, 0, 0)


class Block(NamedTuple):
    """A block of text, such as a paragraph, heading or list item.

    Attributes:
        shared_depth: The number of containers that have stayed open since the previous
            non-boilerplate block.
    """

    text: str
    tag: str
    zone: Zone
    is_links: bool
    shared_depth: int
    container: Container


def parse_blocks(page: str) -> Iterator[Block]:
    """Yield non-empty blocks in order, with character references decoded and whitespace collapsed.

    Tolerates malformed HTML like a browser: elements may be unclosed, and unmatched end tags are
    ignored.
    """
    stack = [("", Zone.UNMARKED, WHOLE_PAGE)]
    open_counts = Counter()
    parts = []
    link_length = 0
    in_link = False
    shared_depth = 0

    def pop_element() -> str:
        open_counts[closed_tag := stack.pop()[0]] -= 1
        return closed_tag

    # Append a sentinel `<hr>` to flush the last block.
    tokens = batched([*_MARKUP.split(page), None, "", "hr", ""], _MARKUP.groups + 1)
    for element_id, (text, _, closing, tag, attributes) in enumerate(tokens, start=1):
        parent_tag, zone, container = stack[-1]
        if text and (zone != Zone.FURNITURE or parent_tag in BLOCK_TAGS):
            parts.append(_unescape(text))
            link_length += len(text.strip()) if in_link else 0
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            shared_depth = min(shared_depth, container.depth)
            if parts and (block_text := " ".join("".join(parts).split())):
                is_links = 2 * link_length > len(block_text)
                yield Block(
                    block_text, parent_tag, zone, is_links, shared_depth, container
                )
                shared_depth = (
                    shared_depth if zone == Zone.FURNITURE else container.depth
                )
            parts, link_length, in_link = [], 0, False
            while not closing and (
                stack[-1][0] == "p" or stack[-1][0] in IMPLIED_END_TAGS.get(tag, ())
            ):
                pop_element()
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")

        if closing:
            while open_counts.get(tag) and pop_element() != tag:
                pass
        elif tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or not attributes.endswith("/")
        ):
            _, zone, container = stack[-1]
            child_zone, container = _enter_element(
                tag, attributes, element_id, zone, container
            )
            if tag in BLOCK_TAGS or child_zone != zone or open_counts.get(tag):
                stack.append((tag, child_zone, container))
                open_counts[tag] += 1


def _unescape(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references: Python refuses to parse integers with thousands of digits, and
    # they aren't valid code points anyway.
    return html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))


def _enter_element(
    tag: str, attributes: str, element_id: int, zone: Zone, container: Container
) -> tuple[Zone, Container]:
    """Return the zone and container that apply inside an element.

    `<main>` is never boilerplate, regardless of its ancestors.
    """
    if zone == Zone.FURNITURE and tag != "main":
        return zone, container
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if tag in CONTAINER_TAGS:
        path_hash = zlib.crc32(
            f"/{tag}.{attrs.get('class', '')}".encode(), container.shape
        )
        container = Container(element_id, path_hash, container.depth + 1)
    return (
        max(zone, Zone.MAIN) if tag == "main" else _classify_zone(tag, attrs, zone)
    ), container


def _classify_zone(tag: str, attrs: dict[str, str], parent_zone: Zone) -> Zone:
    boilerplate_hints = {tag} & BOILERPLATE_TAGS
    if attrs and tag not in ("html", "body"):
        for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
            words = re.findall("[a-z]+", name)
            if words and words[0] not in LAYOUT_WORDS:
                boilerplate_hints |= {words[0], words[-1]} & BOILERPLATE_WORDS
        boilerplate_hints |= {attrs.get("role")} & BOILERPLATE_ROLES
        if "hidden" in attrs or re.search(
            r"display\s*:\s*none", attrs.get("style", "")
        ):
            return Zone.FURNITURE
    # Keep a header inside an article, since it contains the title.
    if boilerplate_hints and (
        parent_zone != Zone.ARTICLE or boilerplate_hints != {"header"}
    ):
        return Zone.FURNITURE
    if "article" in (tag, attrs.get("role")) or attrs.get("itemprop") == "articlebody":
        return Zone.ARTICLE
    return max(parent_zone, Zone.MAIN) if attrs.get("role") == "main" else parent_zone
