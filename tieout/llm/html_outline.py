"""Parse HTML into a tree of block elements with text and hashes, tolerating malformed markup."""

import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tag categories.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BREAK_TAGS = {"br", "hr"}
VOID_TAGS = (
    set("area base col embed img input link meta param source track wbr".split())
    | BREAK_TAGS
)
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)
CONTAINER_TAGS = set(
    "article aside blockquote dl footer form header main nav ol section table ul".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        "address caption center dd details dialog div dt fieldset figcaption figure hgroup li menu p "
        "pre summary td th tr".split()
    )
)
# Open elements that each start tag implicitly closes, unless one of CONTAINER_TAGS lies between.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)

# Every alternative can terminate at end of input, so no position is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>/]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
           | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
# Modifier classes like `has-sidebar` or `category-social` don't describe the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|category|tag)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WHITE_SPACE = re.compile(r"[\t-\r][\t-\r ]*| [\t-\r ]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. `parts` holds its text blocks and child elements in document order.

    `slot` is a hash of the tags and classes on the path from the root to this element. `subtree` is
    a hash of all tags and text in its subtree.
    """

    tag: str
    parent: "Element | None" = None
    slot: int = 0
    is_furniture: bool = False
    is_main: bool = False
    in_article: bool = False
    parts: list["str | Element"] = field(default_factory=list)
    subtree: int = 0
    chars: int = 0
    has_title: bool = False

    def seal(self) -> None:
        """Finalize the subtree hash, text length and title flag. Children must be sealed first."""
        content = [
            part if type(part) is str else f"<{part.subtree}" for part in self.parts
        ]
        self.subtree = hash_strings(self.tag, *content)
        self.chars = sum(
            len(part) if type(part) is str else part.chars for part in self.parts
        )
        self.has_title |= self.tag == "h1"
        if self.parent:
            self.parent.has_title |= self.has_title

    def walk(self, excluded: Container["Element"] = ()) -> Iterator["str | Element"]:
        """Yield descendant text and elements in document order, skipping `excluded` subtrees."""
        stack = self.parts[::-1]
        while stack:
            part = stack.pop()
            if type(part) is str:
                yield part
            elif part not in excluded:
                yield part
                stack += part.parts[::-1]


def hash_strings(*texts: str) -> int:
    """Return a hash that fits in a signed long. The low bit is set so that it is never 0."""
    return xxh3_64_intdigest("\n".join(texts).encode()) >> 1 | 1


def outline(html: str) -> Element:
    """Parse a page and return its root element, dropping scripts, styles, comments and <title>."""
    builder, offset = _OutlineBuilder(), 0
    for markup in _MARKUP.finditer(html):
        start, end = markup.span()
        if start > offset:
            builder.text.append(html[offset:start])
        offset = end
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text.append(html[offset:])
    return builder.finish()


class _OutlineBuilder:
    """Tree builder that tracks the stack of open elements and each tag's depths in that stack."""

    def __init__(self):
        self.text: list[str] = []
        self._open = [Element("")]
        self._depths: dict[str, list[int]] = {}
        self._container_depths = [0]
        # Inline boilerplate being skipped: (tag, nesting depth, start index in the text buffer).
        self._skipped: tuple[str, int, int] | None = None

    def start(self, tag: str, attributes: str) -> None:
        if tag in BREAK_TAGS:
            self._end_block()
        elif tag in BLOCK_TAGS:
            self._end_block()
            self._close_implied(tag)
            self._push(tag, attributes)
        elif tag in VOID_TAGS or tag in ("html", "body") or attributes.endswith("/"):
            return
        elif self._skipped:
            self._nest_skipped(tag, 1)
        elif _classify_element(tag, attributes)[1]:
            self._skipped = (tag, 1, len(self.text))

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if depths := self._depths.get(tag):
                self._close_from(depths[-1])
        elif self._skipped:
            self._nest_skipped(tag, -1)

    def finish(self) -> Element:
        self._end_block()
        self._close_from(1)
        self._open[0].seal()
        return self._open[0]

    def _nest_skipped(self, tag: str, delta: int) -> None:
        skipped_tag, depth, text_start = self._skipped
        if tag == skipped_tag:
            del self.text[text_start:]
            self._skipped = (tag, depth + delta, text_start) if depth + delta else None

    def _end_block(self) -> None:
        if self._skipped:
            del self.text[self._skipped[2] :]
            self._skipped = None
        if self.text:
            decoded = (
                unescape(_OVERLONG_REFERENCE.sub("�", text)) for text in self.text
            )
            block = _WHITE_SPACE.sub(" ", "".join(decoded)).strip()
            self.text.clear()
            if block:
                self._open[-1].parts.append(block)

    def _close_implied(self, tag: str) -> None:
        open_tag = self._open[-1].tag
        if open_tag == "p" or (
            open_tag in HEADING_TAGS and (tag == "p" or tag in HEADING_TAGS)
        ):
            self._close_from(len(self._open) - 1)
        for end_tag in IMPLIED_END_TAGS.get(tag, ()):
            depths = self._depths.get(end_tag)
            if depths and depths[-1] > self._container_depths[-1]:
                self._close_from(depths[-1])

    def _push(self, tag: str, attributes: str) -> None:
        parent = self._open[-1]
        classes, is_boilerplate, is_main = _classify_element(tag, attributes)
        path_hash = _slot_hash(parent.slot, tag, classes)
        in_article = parent.in_article or is_main
        element = Element(tag, parent, path_hash, is_boilerplate, is_main, in_article)
        parent.parts.append(element)
        self._depths.setdefault(tag, []).append(len(self._open))
        if tag in CONTAINER_TAGS:
            self._container_depths.append(len(self._open))
        self._open.append(element)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.seal()
            self._depths[element.tag].pop()
            if element.tag in CONTAINER_TAGS:
                self._container_depths.pop()


@lru_cache(maxsize=4096)
def _slot_hash(parent: int, tag: str, classes: str) -> int:
    return hash_strings(str(parent), tag, classes)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return (classes, is_boilerplate, is_main) based on an element's tag and attributes."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    classes = attrs.get("class", "")
    role = attrs.get("role", "")
    words = re.findall(
        "[a-z]+", _MODIFIER_CLASS.sub("", f"{classes} {attrs.get('id', '')} {role}")
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    has_boilerplate_keyword = tag in BLOCK_TAGS and not BOILERPLATE_KEYWORDS.isdisjoint(
        words
    )
    is_main = tag in ("article", "main") or role == "main"
    return (
        classes,
        tag in BOILERPLATE_TAGS or is_hidden or has_boilerplate_keyword,
        is_main,
    )
