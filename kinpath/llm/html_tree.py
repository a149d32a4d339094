"""Parse HTML into text blocks and their elements, tolerating malformed or deeply nested markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

import xxhash

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist label noscript object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsense adslot advert advertisement advertising adverts alertdialog banner "
    "breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie "
    "cookies disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter pager "
    "pagination popup promo sidebar signup sponsor sponsored subscribe toolbar topbar".split()
)
# Words that may indicate boilerplate, but can also name a section topic or part of a table.
_AMBIGUOUS_WORDS = frozenset(
    "announcement aside copyright dialog discussion foot header login notice notices notification "
    "rail related replies reply search share sharing side social widget".split()
)
# Words that only describe an element's position or structure.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons col column container form global icons inner left "
    "links list main outer page panel post posts primary reader right secondary section site slot "
    "stories top user wrap wrapper".split()
)
_TABLE_PARTS = frozenset("caption tbody td tfoot th thead tr".split())
# Classes with these prefixes describe the article itself, its layout or its topic.
_DESCRIPTIVE_PREFIXES = tuple(
    "has- with- no- tag- category- article-header entry-header post-header".split()
)

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    |<(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    |<[!?/][^>]*>?
    |([^<]+|<)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class BoilerplateLabel(IntEnum):
    """How strongly an element's attributes mark it as hidden or boilerplate (menus, ads, etc.)."""

    NONE = 0
    DOUBTFUL = 1
    CLUTTER = 2


class Block(NamedTuple):
    """The text between two block boundaries, with the length of each span of link text."""

    text: str
    links: list[int]
    element: Element


class Element:
    """An HTML element spanning the blocks from ``first`` to ``stop`` (exclusive).

    ``landmarks`` records which of article, main and h1 occur in its subtree, including itself.
    """

    def __init__(
        self, tag: str, raw_attrs: str, parent: Element | None, first: int
    ) -> None:
        attrs = _parse_attributes(raw_attrs) if raw_attrs else {}
        self.tag = tag
        self.role = attrs["role"] if attrs.get("role") in ("article", "main") else tag
        self.first = self.stop = first
        self.landmarks = {self.role} & {"article", "main", "h1"}
        self.hasher = xxhash.xxh3_64(f"<{tag}>")
        self.is_block = parent is None or tag in _BLOCK_TAGS
        self.outer_block = parent and (
            parent if parent.is_block else parent.outer_block
        )
        self.within: frozenset[str] = parent.inside if parent else frozenset()
        is_in_content = "article" in self.within or "main" in self.within
        self.label = (
            _classify_element(tag, attrs, is_in_content)
            if attrs
            else BoilerplateLabel.NONE
        )
        # Inline boilerplate has no blocks of its own, so its text is dropped during parsing.
        skip_text = tag in _NON_PROSE_TAGS or (
            self.label and not self.is_block and not self.within & {"pre", "code"}
        )
        context = "muted" if skip_text else self.role
        is_tracked = context in (
            "muted",
            "a",
            "article",
            "code",
            "header",
            "main",
            "pre",
        )
        self.inside = self.within | {context} if is_tracked else self.within

    @property
    def digest(self) -> int:
        """A hash of the subtree's block elements and their text, excluding attributes."""
        return self.hasher.intdigest()


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }


def _classify_element(
    tag: str, attrs: dict[str, str], is_in_content: bool
) -> BoilerplateLabel:
    if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
        return BoilerplateLabel.CLUTTER
    names = f"{attrs.get('class', '')} {attrs.get('role', '')}".split()
    word_sets = [
        _tokenize_name(name)
        for name in names
        if not name.startswith(_DESCRIPTIVE_PREFIXES)
    ]
    # Ids are often generated from headings, so use the id only if none of its words is a topic.
    id_words = set() if tag in HEADINGS else _tokenize_name(attrs.get("id", ""))
    is_topic = bool(id_words - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS)
    may_be_topic = (
        is_in_content or tag == "section"
    ) and not id_words & _BOILERPLATE_WORDS
    if not (is_topic or may_be_topic):
        word_sets.append(id_words)
    if any(words & _BOILERPLATE_WORDS for words in word_sets):
        return BoilerplateLabel.CLUTTER
    is_ambiguous = any(words and words <= _AMBIGUOUS_WORDS for words in word_sets)
    is_content_tag = tag in HEADINGS or tag in _TABLE_PARTS
    return (
        BoilerplateLabel.DOUBTFUL
        if is_ambiguous and not is_content_tag
        else BoilerplateLabel.NONE
    )


def _tokenize_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)} - _LAYOUT_WORDS


class Page:
    """A parsed page: ``blocks`` in document order and non-empty block ``elements`` in post-order."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [Element("body", "", None, 0)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._links: list[int] = []
        for _, closing, tag, raw_attrs, text in _TOKEN.findall(
            html.removeprefix("\ufeff")
        ):
            if text:
                self._read(text)
            elif (tag := tag.lower()) in _BREAK_TAGS:
                self._end_block()
            elif tag and tag not in _IGNORED_TAGS:
                self._close(tag) if closing else self._start(tag, raw_attrs)
        while self._open:
            self._pop()

    @property
    def _block(self) -> Element:
        """The innermost open block element."""
        top = self._open[-1]
        return top if top.is_block else top.outer_block

    def _read(self, text: str) -> None:
        contexts = self._open[-1].inside
        if "muted" not in contexts:
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            if "a" in contexts:
                self._links.append(len(text.strip()))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close(self._block.tag)
        elif raw_attrs.endswith("/") and tag != "a":
            return
        self._open.append(Element(tag, raw_attrs, self._open[-1], len(self.blocks)))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``. An inline end tag does not close block elements."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if (
                self._open[-1].is_block
                and tag not in _BLOCK_TAGS
                and tag not in _NON_PROSE_TAGS
            ):
                break
            self._pop()

    def _pop(self) -> None:
        element = self._open[-1]
        if element.is_block:
            self._end_block()
            element.stop = len(self.blocks)
        self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.stop > element.first:
            self.elements.append(element)
            if parent_block := element.outer_block:
                parent_block.hasher.update(element.hasher.digest())
                parent_block.landmarks |= element.landmarks

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(text, self._links, self._block))
                self._block.hasher.update(f"{text}\n")
            self._parts, self._links = [], []
