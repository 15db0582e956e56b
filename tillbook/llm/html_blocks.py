"""Parse an HTML page into leaf text blocks, each with a reference to its enclosing elements."""

import re
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

# Standard HTML elements, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt"
    " ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe math noscript object script select style svg template textarea title"
    " video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, roles and class name tokens that mark an element as content or boilerplate.
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs button comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer"
    " form header login masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies reply search share side sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)

# Maps an open tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_PAGE_TAGS = frozenset({"html", "head", "body"})
_NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop"})
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementRole(IntEnum):
    """The role of an element, as indicated by its markup."""

    UNDECLARED = 0
    CONTENT = 1
    BOILERPLATE = 2


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element.

    `part` is the effective role, either `declared` by the element or inherited. `prose` is the
    number of non-link characters in the element and its direct children.
    """

    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = field(default=None, repr=False)
    declared: ElementRole = ElementRole.UNDECLARED
    part: ElementRole = ElementRole.UNDECLARED
    in_article: bool = False
    unseen: bool = False
    prose: int = 0


@dataclass(slots=True)
class Block:
    """A contiguous span of text with no block-level tag inside it."""

    text: str
    element: Element
    link_share: float


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return all visible text blocks of a page in document order, tolerating malformed markup.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.element = Element("body")
        self.open_tags: dict[str, int] = {}
        self.pieces: list[str] = []
        self.in_link = False
        self.linked_chars = 0

    def handle_starttag(self, tag, attrs):
        self.in_link = self.in_link or tag == "a"
        is_hidden = tag in NON_TEXT_TAGS or any(map(_is_hiding_attribute, attrs))
        is_inline = tag in INLINE_TAGS or tag in NON_TEXT_TAGS
        if not (is_inline or self.element.unseen):
            self.end_block()
        if tag in VOID_TAGS or tag in _PAGE_TAGS or (is_inline and not is_hidden):
            return
        while not is_inline and _is_implicitly_closed_by(self.element.tag, tag):
            self._leave()
        parent = self.element
        if tag == "h1":
            _mark_article_as_content(parent)
        names, declared_role = _classify_element(tag, tuple(attrs), parent.in_article)
        role = ElementRole.CONTENT if tag == "main" else max(declared_role, parent.part)
        in_article = parent.in_article or tag == "article"
        is_invisible = parent.unseen or is_hidden
        self.element = Element(
            tag, names, parent, declared_role, role, in_article, is_invisible
        )
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def handle_endtag(self, tag):
        self.in_link = (
            self.in_link and tag != "a" and (tag in INLINE_TAGS or tag in NON_TEXT_TAGS)
        )
        if self.open_tags.get(tag):
            closed_tag = None
            while closed_tag != tag:
                if not self.element.unseen:
                    self.end_block()
                closed_tag = self._leave()

    def handle_data(self, data):
        if not self.element.unseen:
            self.pieces.append(data)
            self.linked_chars += len(data) if self.in_link else 0

    def parse_marked_section(self, i, report=1):
        """Parse <![...]> as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i, j):
        """Skip line number tracking, which is expensive and not needed."""
        return j

    def end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            link_chars = min(self.linked_chars, len(text))
            self.blocks.append(Block(text, self.element, link_chars / len(text)))
            self.element.prose += len(text) - link_chars
            if self.element.parent:
                self.element.parent.prose += len(text) - link_chars
        self.pieces, self.linked_chars = [], 0

    def _leave(self) -> str:
        tag, self.element = self.element.tag, self.element.parent
        self.open_tags[tag] -= 1
        return tag


def _mark_article_as_content(element: Element) -> None:
    """Mark the article enclosing an <h1> as content, even inside a form or "sidebar" wrapper."""
    path = []
    while element.in_article and element.part == ElementRole.BOILERPLATE:
        path.append(element)
        if element.tag == "article":
            for node in path:
                node.part = ElementRole.CONTENT
        elif element.declared == ElementRole.BOILERPLATE:
            return
        else:
            element = element.parent


def _is_implicitly_closed_by(open_tag: str, new_tag: str) -> bool:
    return open_tag == "p" or new_tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ())


def _is_hiding_attribute(attribute: tuple[str, str | None]) -> bool:
    name, value = attribute
    return name == "hidden" or (
        name == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value or ""))
    )


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attrs: tuple, in_article: bool
) -> tuple[tuple[str, ...], ElementRole]:
    """Return an element's name tokens and the role declared by its tag and those tokens."""
    attr_text = " ".join(
        value or "" for name, value in attrs if name in _NAMING_ATTRIBUTES
    )
    names = tuple(
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            _STATE_CLASS_PATTERN.sub("", attr_text)
        )
    )
    # A header inside an article contains the headline, so it is not boilerplate.
    tokens = {tag, *names} - ({"header"} if in_article else set())
    role = ElementRole.CONTENT if tokens & CONTENT_NAMES else ElementRole.UNDECLARED
    return names, ElementRole.BOILERPLATE if tokens & BOILERPLATE_NAMES else role
