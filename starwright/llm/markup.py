"""Parse possibly malformed HTML into a well-nested tree of block elements and text blocks."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Element roles inferred from markup: article, main content, header, or boilerplate (FURNITURE).
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block tags start and end a text block; break tags only end the current one.
_BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup legend li main menu nav ol p pre section summary table td th tr
    ul
    """.split())
_BREAK_TAGS = frozenset("body br hr".split())
_NO_CONTENT_TAGS = frozenset(
    "area base col embed head html img input link meta param source track wbr".split()
)

# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_AUTO_CLOSED_TAGS = HEADING_TAGS | {"p"}

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("""
    aside audio button canvas dialog footer form iframe label menu nav noscript object select svg
    template video
    """.split())
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog discussion
    foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond responses search share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())

# Elements beyond this depth still split the text into blocks, but are not nested further.
_MAX_DEPTH = 48

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Label(NamedTuple):
    """Comparison key for a start tag: its tag name, first class or id word, and role."""

    tag: str
    name: str = ""
    role: str = ""


class TextBlock(NamedTuple):
    """Unescaped, whitespace-normalized text; ``number`` is the block's index in the page."""

    number: int
    text: str
    link_chars: int


class Element(NamedTuple):
    """A block element that contains text."""

    label: Label
    content: list[Element | TextBlock]


def parse_page(html: str) -> tuple[Element, list[TextBlock]]:
    """Return the element tree and ordered text blocks, skipping scripts, styles and comments."""
    builder = _PageBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.add_text(parts[0])
    tags = zip(parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True)
    for closing_slash, tag, attribute_text, text in tags:
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attribute_text)
        if text:
            builder.add_text(text)
    builder.close_to(1)
    return builder.open[0], builder.blocks


class _PageBuilder:
    def __init__(self) -> None:
        self.open = [Element(Label("html"), [])]
        self.blocks: list[TextBlock] = []
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # Stack of open inline boilerplate elements, as (tag, depth of the enclosing block element).
        self._muting: list[tuple[str, int]] = []

    def add_text(self, text: str) -> None:
        if not self._muting:
            self._texts.append(unescape(text))
            self._link_chars += self._in_link and len(self._texts[-1])

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            depth = len(self.open)
            while (
                open_tag := self.open[depth - 1].label.tag
            ) in _AUTO_CLOSED_TAGS or open_tag in tags_to_close:
                depth -= 1
            self.close_to(min(depth, _MAX_DEPTH))
            self.open.append(Element(_parse_label(tag, attribute_text), []))
        elif tag == "a":
            self._in_link = "href" in attribute_text.lower()
        elif tag in _BREAK_TAGS:
            self.close_to(len(self.open))
        elif tag not in _NO_CONTENT_TAGS and not attribute_text.endswith("/"):
            is_nested = self._muting and self._muting[-1][0] == tag
            if is_nested or (
                _parse_label(tag, attribute_text).role == FURNITURE
                and not self._in_code()
            ):
                self._muting.append((tag, len(self.open)))

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = HEADING_TAGS if tag in HEADING_TAGS else (tag,)
            open_depths = range(len(self.open) - 1, 0, -1)
            matching_depths = (
                depth
                for depth in open_depths
                if self.open[depth].label.tag in tags_to_close
            )
            self.close_to(next(matching_depths, len(self.open)))
            self._in_link = False
        elif tag == "a":
            self._in_link = False
        elif self._muting and self._muting[-1][0] == tag:
            self._muting.pop()

    def close_to(self, depth: int) -> None:
        """Flush the current text block and close elements until at most ``depth`` remain open."""
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    TextBlock(len(self.blocks), text, min(self._link_chars, len(text)))
                )
                self.open[-1].content.append(self.blocks[-1])
            self._texts, self._link_chars = [], 0
        while len(self.open) > depth:
            if (element := self.open.pop()).content:
                self.open[-1].content.append(element)
        while self._muting and self._muting[-1][1] > depth:
            self._muting.pop()

    def _in_code(self) -> bool:
        """Return True inside ``pre``, where a class like "comment" is just syntax highlighting."""
        return self.open[-1].label.tag == "pre"


@lru_cache(maxsize=4096)
def _parse_label(tag: str, attribute_text: str) -> Label:
    attributes = {
        k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    declared_roles = (tag, attributes.get("role"))
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    ):
        role = FURNITURE
    elif tag == HEADER or HEADER in words:
        role = HEADER
    else:
        role = next(
            (candidate for candidate in (ARTICLE, MAIN) if candidate in declared_roles),
            "",
        )
    return Label(tag, "".join(words[:1]), role)
