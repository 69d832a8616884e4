"""Parse a web page into a tree of block elements with subtree hashes, and the text runs between them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CONTAINER_TAGS = frozenset(
    """address article caption center details div fieldset figcaption figure form header hgroup hr main section summary
    table tbody td tfoot th thead tr""".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IGNORED_TAGS = frozenset(
    "area base body br col embed head html img input link meta source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}

# ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu nav navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)

# Class names that describe an element's content or layout, such as `has-sidebar` and `tag-social`.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_TRUNCATED_MARKUP = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Block:
    """A block-level HTML element. Parents precede their children in a page's block list.

    `digest` hashes the tag path from the root and the subtree's tags and text. It is None if there is no text.
    """

    tag: str
    parent: int
    path: bytes = b""
    is_furniture: bool = False
    is_content: bool = False
    digest: int | None = None
    parts: list[str] = field(default_factory=list)


class TextRun(NamedTuple):
    """Contiguous text in the block at index `block`. `linked` is the number of characters inside links."""

    block: int
    text: str
    linked: int


def parse_page(html: str) -> tuple[list[Block], list[TextRun]]:
    """Parse any string as HTML into blocks and visible text runs, in document order. Block 0 is the root."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks, parser.runs


class _OpenElement(NamedTuple):
    tag: str
    block: int
    starts_block: bool
    unseen: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks, self.runs = [Block("", 0)], []
        self._open = [_OpenElement("", 0, True, False)]
        self._open_tags = Counter()
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        attributes = {name: (value or "").lower() for name, value in attrs}
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            bool(attributes) and _is_marked_boilerplate(attributes)
        )
        is_hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag in _BLOCK_TAGS:
            self._start_block(tag, is_boilerplate, _is_marked_content(tag, attributes))
        block_index = (
            len(self.blocks) - 1 if tag in _BLOCK_TAGS else self._open[-1].block
        )
        is_hidden = (
            is_hidden
            or self._open[-1].unseen
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        self._open.append(_OpenElement(tag, block_index, tag in _BLOCK_TAGS, is_hidden))
        self._open_tags[tag] += 1
        if tag == "hr":
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        """Close open elements up to `tag`. An inline end tag doesn't close a block opened inside it."""
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS or not self._is_in_container()
        ):
            if self._end_innermost() == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._text.append(data)
            self._linked += len(data) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat `<![...]>` as a comment regardless of its content, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            super().close()
        while self._open:
            self._end_innermost()

    def _is_in_container(self) -> bool:
        return self._open[-1].starts_block and self._open[-1].tag != "p"

    def _start_block(self, tag: str, is_boilerplate: bool, is_content: bool) -> None:
        while (
            enclosing_tag := self.blocks[self._open[-1].block].tag
        ) == "p" or enclosing_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self.handle_endtag(enclosing_tag)
        self._end_run()
        parent = self._open[-1].block
        path = blake2b(self.blocks[parent].path + tag.encode(), digest_size=8).digest()
        self.blocks.append(Block(tag, parent, path, is_boilerplate, is_content))

    def _end_innermost(self) -> str:
        if self._open[-1].starts_block:
            self._end_run()
            block = self.blocks[self._open[-1].block]
            if block.parts:
                subtree_hash = blake2b(
                    block.path + "\n".join(block.parts).encode(), digest_size=8
                )
                block.digest, block.parts = (
                    int.from_bytes(subtree_hash.digest(), signed=True),
                    [],
                )
                self.blocks[block.parent].parts.append(subtree_hash.hexdigest())
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.runs.append(
                TextRun(self._open[-1].block, text, min(self._linked, len(text)))
            )
            self.blocks[self._open[-1].block].parts.append(text)
        self._text, self._linked = [], 0


def _is_marked_boilerplate(attributes: dict[str, str]) -> bool:
    class_and_id = _DESCRIPTIVE_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return attributes.get(
        "role"
    ) in _BOILERPLATE_ROLES or not _BOILERPLATE_KEYWORDS.isdisjoint(
        re.findall("[a-z]+", class_and_id)
    )


def _is_marked_content(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in ("article", "main")
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articlebody"
    )
