"""Parse a web page into text blocks, each tagged with its role in the page.

A role is a DOM path of block elements from the root, including their classes and ids. Elements on
different pages of a site share a role if they occupy the same position in the site's layout.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

from xxhash import xxh64_intdigest

ROOT_TAG = "#top"

HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())

_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_INDEXED_TAGS = frozenset(["div", "table", "tr", "td"])
_TABLE_PARTS = frozenset(["table", "tr", "td", "th"])

# Elements that a start tag implicitly closes: the innermost block or the innermost table part.
_IMPLIED_BLOCK_END_TAGS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt")}
_IMPLIED_TABLE_END_TAGS = {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comentario comentarios comment commentaire commentaires commentlist comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer header
    kommentare masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo publicidad publicite recommended related replies reply search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar werbung widget""".split()
)

# Words that only describe position or layout. A boilerplate word combined with any other word,
# as in ``binary-search``, is ambiguous because it may describe the topic of the content.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box button buttons container content entry form icons
    inline inner item items left link links list main page panel post posts reader right section
    site slot stories top unit user wrap wrapper""".split()
)

# Elements that title a part of the article, so a "header" label does not imply boilerplate.
_CAPTIONS = frozenset("caption dt h2 h3 h4 h5 h6 th thead tr".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:(script|style|title|textarea|noscript|iframe)(?=[\s/>])(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_RELEVANT_ATTRIBUTE = re.compile(
    r"class|id\s*=|role|itemprop|hidden|style", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|is|no|with|tag|category)[-_]\S*")

# Keep generated names such as ``c9ad41`` intact, since splitting would yield the word ``ad``.
_LABEL_WORD = re.compile(
    r"(?<![^\W_])[A-Za-z]*+\d++[A-Za-z][^\W_]*|[A-Z]?[a-z]+|[A-Z]+"
)


class BoilerplateLevel(IntEnum):
    """How strongly the markup indicates that an element is boilerplate, such as a menu or ad."""

    NO = 0
    HINTED = 1
    DECLARED = 2


class _Label(NamedTuple):
    """An element's label words. ``anchor`` holds the id's words if they set the boilerplate level."""

    words: tuple[str, ...] = ()
    furniture: BoilerplateLevel = BoilerplateLevel.NO
    anchor: frozenset[str] = frozenset()
    is_hidden: bool = False


@dataclass(slots=True)
class Role:
    """A DOM path shared by ``count`` elements of a page, first seen at ``position``."""

    parent: int | None
    tag: str
    furniture: BoilerplateLevel
    position: int
    count: int = 0
    anchor: frozenset[str] = frozenset()


class Block(NamedTuple):
    role: int
    text: str
    unlinked_chars: int
    position: int


@dataclass
class Page:
    """A parsed page: roles keyed by hash (parents first) and blocks in document order."""

    roles: dict[int, Role] = field(default_factory=dict)
    blocks: list[Block] = field(default_factory=list)
    title: str = ""


class _Element(NamedTuple):
    """An open element. Inline elements share the role and child counts of their enclosing block."""

    tag: str
    role: int
    children: dict[str, int]
    table_part: str = ""
    in_link: bool = False
    is_hidden: bool = False
    is_aside: bool = False


def parse_page(markup: str, site: int = 0) -> Page:
    """Parse ``markup`` into blocks in linear time, tolerating malformed HTML.

    Character references are decoded and whitespace is collapsed. Scripts, styles, comments,
    controls and hidden elements are skipped. Inline elements declared as boilerplate are dropped
    unless their block also contains other text. Role hashes are scoped to ``site``.
    """
    parser, offset = _PageParser(site), 0
    for match in _MARKUP.finditer(markup):
        start, end = match.span()
        if start > offset:
            parser.add_text(markup[offset:start], offset)
        offset = end
        raw_tag, raw_text, closing_slash, tag, attributes = match.groups()
        if raw_tag and raw_tag.lower() == "title" and not parser.page.title:
            parser.page.title = " ".join(
                _decode_char_references(raw_text.partition(">")[2]).split()
            )
        elif tag and (tag := tag.lower()) not in _IGNORED_TAGS:
            if tag in ("br", "hr"):
                parser.end_block()
            elif closing_slash:
                parser.close(tag)
            else:
                parser.open(tag, attributes, start)
    parser.add_text(markup[offset:], offset)
    parser.end_block()
    return parser.page


def hash_token(role: int, text: str) -> int:
    """Hash ``text``, seeded with ``role``, to a value that fits a signed 64-bit integer."""
    return xxh64_intdigest(text.encode(), role) >> 1


def _decode_char_references(text: str) -> str:
    """Decode HTML character references, replacing overlong numeric ones with U+FFFD.

    Python refuses to parse integers with thousands of digits, which are not valid code points.
    """
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("&#xFFFD;", text))
        if "&" in text
        else text
    )


class _PageParser:
    def __init__(self, site: int):
        root = hash_token(0, str(site))
        self.page = Page({root: Role(None, ROOT_TAG, BoilerplateLevel.NO, -1, 1)})
        self._open = [_Element(ROOT_TAG, root, {})]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0
        self._position = 0
        self._has_own_text = False

    def add_text(self, text: str, position: int) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            text = _decode_char_references(text)
            self._parts.append(text)
            self._linked += len(text) * element.in_link
            self._position = position
            self._has_own_text = self._has_own_text or not (
                element.is_aside or text.isspace()
            )

    def end_block(self) -> None:
        if self._parts:
            if self._has_own_text and (text := " ".join("".join(self._parts).split())):
                unlinked = max(0, len(text) - self._linked)
                self.page.blocks.append(
                    Block(self._open[-1].role, text, unlinked, self._position)
                )
                self._note_anchor(self.page.roles[self._open[-1].role], text)
            self._parts, self._linked, self._has_own_text = [], 0, False

    def open(self, tag: str, attributes: str, position: int) -> None:
        label = (
            _parse_label(tag, attributes)
            if _RELEVANT_ATTRIBUTE.search(attributes)
            else _Label()
        )
        is_hidden, is_aside = label.is_hidden, False
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.close("p")
            while (
                inner_tag := self.page.roles[self._open[-1].role].tag
            ) in _IMPLIED_BLOCK_END_TAGS.get(tag, ()):
                self.close(inner_tag)
            while (
                inner_tag := self._open[-1].table_part
            ) in _IMPLIED_TABLE_END_TAGS.get(tag, ()):
                self.close(inner_tag)
            role = self._role(tag, label, position)
            child_counts = {}
        elif attributes.endswith("/") and tag != "a":
            return
        else:
            role = self._open[-1].role
            child_counts = self._open[-1].children
            if not (self._open_tags["pre"] or self._open_tags["code"]):
                is_hidden |= tag in _BOILERPLATE_TAGS
                in_layout = self.page.roles[role].tag in (
                    ROOT_TAG,
                    "article",
                    "div",
                    "main",
                    "section",
                )
                is_aside = in_layout and label.furniture == BoilerplateLevel.DECLARED
        parent = self._open[-1]
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        table_part = tag if tag in _TABLE_PARTS else parent.table_part
        skip_flags = parent.is_hidden or is_hidden, parent.is_aside or is_aside
        self._open.append(
            _Element(tag, role, child_counts, table_part, in_link, *skip_flags)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Inline tags never close a block."""
        if not self._open_tags.get(tag):
            return
        if is_block := tag in _BLOCK_TAGS:
            self.end_block()
        while is_block or self._open[-1].tag not in _BLOCK_TAGS:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _role(self, tag: str, label: _Label, position: int) -> int:
        """Register and return an element's role, using a sibling index for unlabelled layout tags."""
        parent = self._open[-1]
        path_segment = " ".join(("<", tag, *label.words))
        if not label.words and tag in _INDEXED_TAGS:
            parent.children[tag] = sibling_index = parent.children.get(tag, 0) + 1
            path_segment += f" {sibling_index}"
        role = hash_token(parent.role, path_segment)
        if role not in self.page.roles:
            level = (
                BoilerplateLevel.DECLARED
                if tag in _BOILERPLATE_TAGS
                else label.furniture
            )
            self.page.roles[role] = Role(
                parent.role, tag, level, position, 0, label.anchor
            )
        self.page.roles[role].count += 1
        return role

    def _note_anchor(self, role: Role, text: str) -> None:
        """Downgrade a section to HINTED if its id matches its heading, as it may be a link anchor."""
        if role.tag in HEADINGS and (section := self.page.roles[role.parent]).anchor:
            if section.tag in CONTAINERS and section.anchor == _split_label_words(text):
                section.furniture = BoilerplateLevel.HINTED


def _parse_label(tag: str, attributes: str) -> _Label:
    """Parse attributes into a label, ignoring heading and paragraph ids, which are link anchors."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    type_attrs = " ".join(attrs.get(name, "") for name in ("class", "role", "itemprop"))
    names = list(map(_split_label_words, _STATE_CLASS.sub("", type_attrs).split()))
    id_words = _split_label_words(
        "" if tag in HEADINGS or tag == "p" else attrs.get("id", "")
    )
    type_level = max(
        (_classify_boilerplate(tag, name) for name in names),
        default=BoilerplateLevel.NO,
    )
    level = max(type_level, _classify_boilerplate(tag, id_words))

    # Keep short numbers in classes, which identify columns. Long numbers and those in ids are
    # page-specific.
    words = id_words.union(
        *names, re.findall(r"(?<=[A-Za-z])\d{1,2}(?!\d)", attrs.get("class", ""))
    )
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    anchor = id_words if level > type_level else frozenset()
    return _Label(tuple(sorted(words)), level, anchor, is_hidden)


def _classify_boilerplate(tag: str, name: frozenset[str]) -> BoilerplateLevel:
    relevant_words = name - {"header"} if tag in _CAPTIONS else name
    if _BOILERPLATE_WORDS.isdisjoint(relevant_words):
        return BoilerplateLevel.NO
    return (
        BoilerplateLevel.HINTED
        if name - _BOILERPLATE_WORDS - _LAYOUT_WORDS
        else BoilerplateLevel.DECLARED
    )


def _split_label_words(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, _LABEL_WORD.findall(name)))
