"""Parse an HTML page into tokens: element path nodes and text blocks.

A path node identifies elements by their path from the root, using the tag, class and id at each step,
so the same tag yields different tokens in a menu and in an article. Like a browser, the parser tolerates
malformed markup such as unclosed paragraphs and unmatched end tags. It runs in linear time.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML element categories that affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup svg time tt u var wbr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "option": {"option"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
}

# Signals that an element is boilerplate: its tag, ARIA role, hidden state, or class and id names.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select template svg object audio video".split()
)
_BOILERPLATE_ARIA_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_BOILERPLATE_NAMES = frozenset(
    """ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs crumbs pagination pager masthead topbar toolbar footer foot sidebar side
    aside rail widget related recommended cookie cookies consent gdpr notice popup modal newsletter subscribe signup
    login share sharing social comment comments commentlist reply replies respond discussion disqus copyright legal
    overlay teaser menubar topnav subnav sidenav""".split()
)
# Stems also match inside longer words. Ambiguous names may appear in an id only because it was derived from a heading.
_BOILERPLATE_STEMS = re.compile(
    "sidebar|footer|cookie|advert|breadcrumb|newsletter|(?:main|top|left|right)(?:nav|menu)"
)
_AMBIGUOUS_NAMES = frozenset("foot side rail social legal".split())
_PAGE_HEADER = re.compile(r"(?!.* (?:article|entry|post|story)\b).*\bheader\b")
# Class names such as "has-sidebar" or "tag-cookies" describe an element's content or state, not its purpose.
_QUALIFIER = re.compile(
    r"(?:has|is|no|with|without|tag|category)[-_]|.*[-_]with[-_]|(?:active|current|odd|even)$"
)

# Matches a start or end tag with its attributes, a comment, or a declaration. Each may be truncated at end of input.
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{99,};?")


class BoilerplateLevel(IntEnum):
    """How strongly markup signals boilerplate. Names and forms are only hints, as they may wrap a whole page."""

    NO = 0
    HINTED = 1
    DECLARED = 2


@dataclass(eq=False, slots=True)
class PathNode:
    """All elements of a page that share a path. ``furniture`` is the boilerplate level of their own markup.

    ``kind`` is the tag, unless an attribute overrides it with ``main`` or ``article``. ``titled`` holds
    the block index range of each element that contains a headline (``h1``).
    """

    token: int
    tag: str
    kind: str
    parent: PathNode | None
    furniture: BoilerplateLevel = BoilerplateLevel.NO
    count: int = 0
    titled: list[range] = field(default_factory=list)
    children: dict[str, PathNode] = field(default_factory=dict)


class Block(NamedTuple):
    """Text between two block boundaries. ``role`` is its path node and ``prose`` its non-link character count."""

    token: int
    role: PathNode
    text: str
    prose: int


class Page:
    """A parsed page: path nodes (``roles``) in order of first occurrence, root first, and ``blocks`` in document order."""

    def __init__(self, source: str) -> None:
        self.roles = [PathNode(0, "body", "body", None, count=1)]
        self.blocks: list[Block] = []
        self._open = [self.roles[0]]
        self._depths = Counter()
        # Index of each open element's first block, and of the most recent headline block.
        self._first_blocks, self._headline = [0], -1
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        # Stack depth of the inline boilerplate element (e.g. a button) whose text is being skipped, or 0 if none.
        self._muted_at = 0

        offset = int(source.startswith("\N{BYTE ORDER MARK}"))
        while markup := _MARKUP.search(source, offset):
            if markup.start() > offset:
                self._text(source[offset : markup.start()])
            offset = markup.end()
            closing, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if closing:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not _is_self_closing(attributes):
                offset = _RAW_TEXT_END[tag].search(source, offset).end()
        self._text(source[offset:])
        while self._muted_at:
            self._leave()
        self._end_block()
        while len(self._open) > 1:
            self._leave()

    def _text(self, text: str) -> None:
        if not self._muted_at:
            self._pieces.append(
                html.unescape(_OVERLONG_REFERENCE.sub("&#xfffd;", text))
                if "&" in text
                else text
            )
            self._linked += len(text) if self._in_link else 0

    def _end_block(self) -> None:
        if self._pieces and not self._muted_at:
            if text := " ".join("".join(self._pieces).split()):
                node = self._open[-1]
                self._headline = (
                    len(self.blocks) if node.tag == "h1" else self._headline
                )
                self.blocks.append(
                    Block(
                        _hash_token(node, f" {text}"),
                        node,
                        text,
                        max(len(text) - self._linked, 0),
                    )
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        name, kind, boilerplate_level = (
            _classify_element(tag, attributes)
            if attributes
            else (tag, tag, _boilerplate_level_for_tag(tag))
        )
        is_empty = tag in _VOID_TAGS or _is_self_closing(attributes) and tag != "a"
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a"
            is_syntax_highlighting = (
                boilerplate_level == BoilerplateLevel.HINTED and self._depths["pre"]
            )
            if not is_empty and (
                boilerplate_level and not is_syntax_highlighting or self._muted_at
            ):
                self._muted_at = self._muted_at or len(self._open)
                self._enter(tag, name, tag, BoilerplateLevel.DECLARED)
            return

        self._end_block()
        if tag != "br":
            tags_to_close = (
                HEADING_TAGS if tag in HEADING_TAGS else _IMPLIED_END_TAGS.get(tag, ())
            )
            while self._open[-1].tag == "p" or self._open[-1].tag in tags_to_close:
                self._leave()
        if not is_empty:
            in_content = self._depths["article"] or self._depths["main"]
            is_page_header = not in_content and _PAGE_HEADER.match(name)
            self._enter(
                tag,
                name,
                kind,
                BoilerplateLevel.DECLARED if is_page_header else boilerplate_level,
            )

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag not in _INLINE_TAGS:
            while self._muted_at and self._depths[tag] and self._open[-1].tag != tag:
                self._leave()
            self._end_block()
        while self._depths[tag] and self._leave() != tag:
            pass

    def _enter(
        self, tag: str, name: str, kind: str, boilerplate_level: BoilerplateLevel
    ) -> None:
        parent = self._open[-1]
        name = f"{name}!" if boilerplate_level else name
        if name not in parent.children:
            parent.children[name] = PathNode(
                _hash_token(parent, name), tag, kind, parent, boilerplate_level
            )
            self.roles.append(parent.children[name])
        parent.children[name].count += 1
        self._open.append(parent.children[name])
        self._first_blocks.append(len(self.blocks))
        self._depths[tag] += 1

    def _leave(self) -> str:
        node = self._open.pop()
        first_block = self._first_blocks.pop()
        if self._headline >= first_block:
            node.titled.append(range(first_block, len(self.blocks)))
        self._depths[node.tag] -= 1
        if len(self._open) <= self._muted_at:
            self._muted_at = 0
        return node.tag


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes[-1:] == "/" and attributes[-2:-1] in " \t\r\n\"'"


def _classify_element(tag: str, attributes: str) -> tuple[str, str, BoilerplateLevel]:
    """Return an element's path segment (without the digits that vary between pages), kind and boilerplate level."""
    values = {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            attributes
        )
    }
    aria_role = values.get("role")
    id_words = [] if tag in HEADING_TAGS else _words(values.get("id", ""))
    words = _words(values.get("class", ""))
    words += [
        word for word in id_words if len(id_words) == 1 or word not in _AMBIGUOUS_NAMES
    ]
    kind = (
        "main"
        if aria_role == "main"
        else "article" if values.get("itemprop") == "articleBody" else tag
    )
    name = " ".join([tag if kind == tag else f"{tag}:{kind}", *words])

    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    if is_hidden or aria_role in _BOILERPLATE_ARIA_ROLES:
        return name, kind, BoilerplateLevel.DECLARED
    has_boilerplate_name = words and (
        not _BOILERPLATE_NAMES.isdisjoint(words) or _BOILERPLATE_STEMS.search(name)
    )
    return (
        name,
        kind,
        max(
            _boilerplate_level_for_tag(tag),
            BoilerplateLevel.HINTED if has_boilerplate_name else BoilerplateLevel.NO,
        ),
    )


def _words(attribute_value: str) -> list[str]:
    labels = (label for label in attribute_value.split() if not _QUALIFIER.match(label))
    return [
        word.lower()
        for label in labels
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)
    ]


def _boilerplate_level_for_tag(tag: str) -> BoilerplateLevel:
    return (
        BoilerplateLevel.DECLARED
        if tag in _BOILERPLATE_TAGS
        else BoilerplateLevel.HINTED if tag == "form" else BoilerplateLevel.NO
    )


def _hash_token(parent: PathNode, name: str) -> int:
    return xxh3_64_intdigest(name, parent.token) >> 1
