"""Parse possibly malformed HTML into a tree of containers and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Tags grouped by role. All other tags are inline and do not end a text block.
_CONTAINER_TAGS = set(
    "article aside details dialog div dl fieldset figure footer form header main menu nav ol "
    "section table td ul".split()
)
_BLOCK_TAGS = set(
    "address blockquote caption center dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary "
    "th tr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_LANDMARK_TAGS = {"article", "h1", "main"}

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe".split()
)

# Start tags that implicitly close an element with an optional end tag. Any block also closes <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr", "td", "th"),
}
_LIST_SCOPE_TAGS = ("dl", "menu", "ol", "table", "ul")

# Every alternative can match to the end of the input, so unclosed markup is never rescanned.
_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)
      | (<?[^<]*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """A container element. ``path`` hashes its tree position and is stable across a site's pages.

    ``article`` is the path of the innermost enclosing article, which may be the node itself.
    """

    path: int
    parent: "Node | None" = None
    is_furniture: bool = False
    article: int | None = None
    holds_landmark: bool = False
    holds_title: bool = False
    layout: list[str] = field(default_factory=list)

    @property
    def in_article(self) -> bool:
        """Whether the node is an article or part of one."""
        return self.article is not None


class TextBlock(NamedTuple):
    """A paragraph-level block of text with its containing node and link density."""

    node: Node
    text: str
    link_share: float


class PageOutline(NamedTuple):
    """A page's nodes (root first, parents before children) and text blocks in document order."""

    nodes: list[Node]
    blocks: list[TextBlock]


def parse_outline(site: str, html: str) -> PageOutline:
    """Parse a page into an outline, skipping scripts, styles, comments and other hidden content."""
    builder = _OutlineBuilder(Node(xxh3_64_intdigest(site.encode()) >> 1))
    for _, slash, tag, attributes, text in (
        token.groups() for token in _TOKEN_PATTERN.finditer(html)
    ):
        if text:
            builder.add_text(text)
        elif slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.end_block()
    return PageOutline(builder.nodes, builder.blocks)


class _Element(NamedTuple):
    tag: str
    node: Node
    is_unseen: bool


class _OutlineBuilder:
    def __init__(self, root: Node):
        self.nodes, self.blocks = [root], []
        self._stack = [_Element("", root, False)]
        self._depths: dict[str, list[int]] = {}
        self._siblings: Counter[tuple[Node, str]] = Counter()
        self._unmet_landmarks = set(_LANDMARK_TAGS)
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_unseen:
            self._parts.append(text := _unescape(text))
            self._link_chars += self._in_link * len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        if tag not in _CONTAINER_TAGS and tag not in _BLOCK_TAGS:
            self._open_inline(tag, attributes)
            return
        self.end_block()
        self._close_implied(tag)
        words, is_hidden = _parse_attributes(attributes)
        _, node, in_hidden_subtree = self._stack[-1]
        if not (in_hidden_subtree := in_hidden_subtree or is_hidden):
            node.layout.append(label := ".".join([tag, *words]))
            if words or tag in _CONTAINER_TAGS:
                node = self._add_node(node, tag, label, words)
            node.holds_title |= tag == "h1"
            if tag in self._unmet_landmarks:
                self._unmet_landmarks.remove(tag)
                node.holds_landmark = True
        self._push(_Element(tag, node, in_hidden_subtree))

    def close(self, tag: str) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _BLOCK_TAGS
        self._in_link &= not is_block and tag != "a"
        if is_block:
            self.end_block()
        if depths := self._depths.get(tag):
            for _ in range(len(self._stack) - depths[-1]):
                self._depths[self._stack.pop().tag].pop()

    def end_block(self) -> None:
        if not self._parts:
            return
        # bytes.split() splits only on ASCII whitespace, matching HTML's definition.
        text = b" ".join("".join(self._parts).encode().split()).decode()
        if text.strip():
            link_density = min(self._link_chars / len(text), 1)
            self.blocks.append(TextBlock(self._stack[-1].node, text, link_density))
        self._parts, self._link_chars = [], 0

    def _open_inline(self, tag: str, attributes: str) -> None:
        """Track an inline element only if it hides text, so unclosed inline tags are harmless."""
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        _, node, in_hidden_subtree = self._stack[-1]
        may_hide = "hidden" in attributes or "none" in attributes
        is_hidden = (
            may_hide
            and tag not in ("html", "body")
            and _parse_attributes(attributes)[1]
        )
        if (
            in_hidden_subtree or is_hidden or tag in _NON_TEXT_TAGS
        ) and not attributes.endswith("/"):
            self._push(_Element(tag, node, True))

    def _add_node(self, parent: Node, tag: str, label: str, words: list[str]) -> Node:
        self._siblings[parent, label] += 1
        path_segment = f"{label} {self._siblings[parent, label]}".encode()
        path = xxh3_64_intdigest(path_segment, parent.path) >> 1
        markers = _BOILERPLATE_KEYWORDS.intersection(words) | (
            _BOILERPLATE_TAGS & {tag}
        )
        node = Node(
            path=path,
            parent=parent,
            # A header inside an article contains its title, so it is not boilerplate.
            is_furniture=bool(markers - {"header"} if parent.in_article else markers),
            article=path if tag == "article" else parent.article,
        )
        self.nodes.append(node)
        return node

    def _close_implied(self, tag: str) -> None:
        if self._depths.get("p"):
            self.close("p")
        for end_tag in _IMPLIED_END_TAGS.get(tag, ()):
            if self._innermost(end_tag) > max(map(self._innermost, _LIST_SCOPE_TAGS)):
                self.close(end_tag)

    def _innermost(self, tag: str) -> int:
        return (self._depths.get(tag) or [0])[-1]

    def _push(self, element: _Element) -> None:
        self._depths.setdefault(element.tag, []).append(len(self._stack))
        self._stack.append(element)


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role words (without digits) and whether it is hidden."""
    if not attributes:
        return [], False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (
        sorted({word.lower() for word in _NAME_WORD_PATTERN.findall(names)}),
        is_hidden,
    )


def _unescape(text: str) -> str:
    # Truncate numeric character references to stay within Python's integer parsing limit.
    # Every valid code point has fewer than eight digits.
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )
