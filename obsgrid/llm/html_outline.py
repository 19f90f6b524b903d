"""Parse an HTML page into a tree of block elements and a list of text blocks, flagging boilerplate.

Markup is parsed in a single pass that tolerates the same errors as browsers: unclosed tags, unmatched end
tags and truncated pages.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements that can contain a whole article, followed by the others that start a new text block.
CONTAINER_TAGS = {"article", "body", "center", "div", "form", "main", "section", "td"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header "
        "hgroup li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
_BREAK_TAGS = {"br", "hr"}
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_SELF_CONTAINED_TAGS = ("button", "object", "svg", "template")
# Open elements that a start tag implicitly closes, in addition to <p>, unless inside a self-contained element.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)

# Boilerplate is detected by tag, or by a keyword in the element's class, id or role.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas datalist dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Modifier classes such as 'has-sidebar' or 'tag-social' do not describe the element's own role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>])"
    r"""(?:(?:[^<>]*[\s"'])?/>|.*?(?:</\1(?![^\s/>])[^>]*+>?|\Z))"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<[!?/][^>]*+>?"
    r"|(<?[^<]++|<)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ANCHOR_PATTERN = re.compile(r"<(/?)a[\s/>]", re.IGNORECASE)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class BlockElement:
    """A block-level element. Its counts include its descendants."""

    tag: str
    parent: int
    names: tuple[str, ...] = ()
    is_furniture: bool = False
    sounds_like_content: bool = False
    in_article: bool = False
    has_headline: bool = False
    has_unlinked_paragraph: bool = False
    plain_chars: int = 0
    link_chars: int = 0
    links: int = 0


class Outline:
    """The block structure of a parsed page.

    `boxes` holds the block elements in document order, starting with the body. `blocks` holds the text
    blocks as (element index, text, non-link character count).
    """

    def __init__(self, html: str) -> None:
        self.boxes = [BlockElement("body", -1)]
        self.blocks = []
        # Stack of open elements as (tag, index of the block element that holds its text, text is suppressed).
        self._open = [("body", 0, False)]
        self._depths = Counter()
        self._pieces, self._link_chars = [], 0
        self._in_link = self._link_has_end = False
        for token in _MARKUP_PATTERN.finditer(html.removeprefix("\ufeff")):
            _, closing_slash, tag, attributes, text = token.groups()
            if text:
                self._add_text(text)
            elif tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if tag == "a":
                    self._meet_anchor(token)
                elif tag in _BREAK_TAGS:
                    self._end_block()
                elif closing_slash:
                    self._close(tag)
                elif tag in _BLOCK_TAGS or not attributes.endswith("/"):
                    self._start(tag, attributes)
        self._end_block()
        self._settle_furniture()

    def _meet_anchor(self, token: re.Match) -> None:
        """Handle an anchor tag. Anchors do not nest, and an unclosed link ends with its text block."""
        _, closing_slash, _, attributes, _ = token.groups()
        self._close("a")
        self._in_link = not closing_slash and "href" in attributes.lower()
        if self._in_link:
            next_anchor = _ANCHOR_PATTERN.search(token.string, token.end())
            self._link_has_end = bool(next_anchor and next_anchor[1])
            self.boxes[self._open[-1][1]].links += 1
        if not closing_slash:
            self._start("a", attributes)

    def _add_text(self, text: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(text := _decode_entities(text))
            self._link_chars += len(text) if self._in_link else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            index = self._open[-1][1]
            plain_chars = max(0, len(text) - self._link_chars)
            self.blocks.append((index, text, plain_chars))
            element = self.boxes[index]
            element.plain_chars += plain_chars
            element.link_chars += len(text) - plain_chars
            element.has_unlinked_paragraph |= (
                element.tag == "p" and not self._link_chars
            )
        self._pieces, self._link_chars = [], 0
        self._in_link &= self._link_has_end

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = (
                ()
                if any(map(self._depths.get, _SELF_CONTAINED_TAGS))
                else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while (open_tag := self.boxes[self._open[-1][1]].tag) in tags_to_close:
                self._close(open_tag)
        _, index, is_suppressed = self._open[-1]
        parent = self.boxes[index]
        names, keywords, is_hidden = _parse_element_attributes(tag, attributes)
        boilerplate_markers = _BOILERPLATE_WORDS & keywords | _BOILERPLATE_TAGS & {tag}
        in_article = parent.in_article or parent.tag == "article"
        if in_article or parent.sounds_like_content:
            # A header inside content holds the article's title, so it is not boilerplate.
            boilerplate_markers.discard("header")
        if tag in _BLOCK_TAGS:
            is_content = tag in _CONTENT_WORDS or not keywords.isdisjoint(
                _CONTENT_WORDS
            )
            is_headline = tag in ("h1", "main")
            self.boxes.append(
                BlockElement(
                    tag,
                    index,
                    names,
                    bool(boilerplate_markers),
                    is_content,
                    in_article,
                    is_headline,
                )
            )
            index = len(self.boxes) - 1
        else:
            is_suppressed |= bool(boilerplate_markers) and not (
                self._depths["pre"] or self._depths["code"]
            )
        self._open.append((tag, index, is_suppressed or is_hidden))
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a visible block element."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._depths[tag]:
            open_tag, _, is_suppressed = self._open[-1]
            if open_tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS and not is_suppressed:
                break
            self._open.pop()
            self._depths[open_tag] -= 1
            if open_tag == tag:
                break

    def _settle_furniture(self) -> None:
        """Roll counts up the tree, then finalise the boilerplate flags and propagate them to descendants.

        Lists of bare links are also flagged, as menus. A flagged element with most of the page's text is
        treated as a layout wrapper instead if it contains the headline, is a form around nearly all the
        text, or has a content keyword on a page that would otherwise be all boilerplate.
        """
        boilerplate_chars = [0] * len(self.boxes)
        for index in range(len(self.boxes) - 1, 0, -1):
            parent = self.boxes[(element := self.boxes[index]).parent]
            parent.plain_chars += element.plain_chars
            parent.has_headline |= element.has_headline
            boilerplate_chars[element.parent] += (
                element.plain_chars
                if element.is_furniture
                else boilerplate_chars[index]
            )
            if not element.is_furniture:
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.has_unlinked_paragraph |= element.has_unlinked_paragraph
        is_all_boilerplate = boilerplate_chars[0] == self.boxes[0].plain_chars
        for element in self.boxes[1:]:
            text_ratio = element.plain_chars / max(1, self.boxes[0].plain_chars)
            is_wrapper = text_ratio > 0.5 and (
                element.has_headline
                or (element.sounds_like_content and is_all_boilerplate)
            )
            is_wrapper |= text_ratio > 0.9 and element.tag == "form"
            is_menu = element.links >= 3 and element.link_chars > 9 * max(
                0, element.plain_chars - 3 * element.links
            )
            is_menu &= not (element.has_headline or element.has_unlinked_paragraph)
            is_boilerplate = is_menu or (element.is_furniture and not is_wrapper)
            element.is_furniture = (
                is_boilerplate or self.boxes[element.parent].is_furniture
            )


def _parse_element_attributes(
    tag: str, attributes: str
) -> tuple[tuple[str, ...], set[str], bool]:
    """Return an element's classes (falling back to its id), its role keywords and whether it is hidden."""
    if not attributes:
        return (), set(), False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in _HEADING_TAGS:
        # A heading's id is a slug of its text, so it says nothing about its role.
        values.pop("id", None)
    labels = " ".join(
        values.get(name, "") for name in ("class", "id", "itemprop", "role")
    ).split()
    keywords = _WORD_PATTERN.findall(
        " ".join(label for label in labels if not label.startswith(_MODIFIER_PREFIXES))
    )
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    is_hidden |= bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "")))
    names = values.get("class", "").split() or values.get("id", "").split()
    return tuple(names), set(map(str.lower, keywords)), is_hidden


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Python rejects integers with thousands of digits. Truncate to eight, already an invalid code point.
        text = re.sub(r"(?<=&#)0*([0-9]{1,8})[0-9]*+", r"\1", text)
    return unescape(text)
