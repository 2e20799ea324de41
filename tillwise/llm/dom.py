"""Parse HTML into a tree of block elements, with visible text blocks as leaves."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
LABEL_ATTRIBUTE = "data-content"
CONTENT_NAME, FURNITURE_NAME = 1, 2

# HTML tags, grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr output"
    " picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_INLINE_CONTAINER_TAGS = frozenset("ins small span".split())
_TEXT_BLOCK_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p pre".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps each start tag to the open elements it implicitly closes. Any block element closes a <p>.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Common class, id and role keywords that indicate main content or boilerplate.
_CONTENT_PATTERN = re.compile(
    r"\b(article|blog|body|content|entry|main|post|prose|story|text)"
)
_BOILERPLATE_PATTERN = re.compile(
    r"\b(ads?\b|adv|adsby|alert|banner|bottom|breadcrumb|comment|complementary|consent|contentinfo"
    r"|cookie|copyright|discussion|disqus|foot(er|\b)|gdpr|legal|login|masthead|menu|modal|nav"
    r"|newsletter|notice|pagina|popup|promo|rail\b|recommend|related|repl(y|ies)|respon(d|ses)"
    r"|search|shar(e|ing)|side|signup|social|sponsor|subscri|tags|toolbar|topbar|trending|widget)"
)


class Node(NamedTuple):
    """A DOM node. ``hints`` holds class/id/role flags; ``label`` is the nearest annotation."""

    parent: int
    depth: int
    tag: str
    label: bool
    hints: int = 0
    text: str = ""
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order. The first is the root, which is its own parent."""
    builder = _TreeBuilder()
    # Browsers treat a marked section as a comment, whereas HTMLParser rejects unknown ones.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(0, 0, "body", False)]
        self._open = [0]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._unseen_tag, self._unseen_depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _VOID_TAGS
            and tag not in _DOCUMENT_TAGS
        )
        tags_to_close = (
            _IMPLIED_END_TAGS.get(tag, ("p",))
            if is_block and tag not in _IGNORED_TAGS
            else ()
        )
        if self._unseen_depth and self._unseen_tag not in tags_to_close:
            self._unseen_depth += tag == self._unseen_tag
            return
        self._unseen_depth = 0
        if tags_to_close:
            self.end_block()
            while self.nodes[self._open[-1]].tag in tags_to_close:
                self._close_innermost()

        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if tag in _IGNORED_TAGS or (
            is_hidden and tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS
        ):
            self._unseen_tag, self._unseen_depth = tag, 1
        elif is_block or self._is_box(tag, attributes):
            self.end_block()
            self._open_element(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag == "body" and attributes.get(LABEL_ATTRIBUTE) == "1":
            self.nodes[0] = self.nodes[0]._replace(label=True)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_depth and tag == self._unseen_tag:
            self._unseen_depth -= 1
        elif self._unseen_depth and self._unseen_tag not in ("p", *_IMPLIED_END_TAGS):
            return
        elif tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            self._unseen_depth = 0
            self.end_block()
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._pieces.append(data)
            self._link_chars += self._in_link * len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            label = self.nodes[parent].label
            self.nodes.append(
                Node(parent, len(self._open), TEXT, label, 0, text, link_chars)
            )
            # Prevent an unclosed <a> from marking the rest of the page as link text.
            self._in_link = False
        self._pieces, self._link_chars = [], 0

    def _is_box(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether to treat an inline element, such as an ad's <ins>, as a block."""
        if (
            tag not in _INLINE_CONTAINER_TAGS
            or self.nodes[self._open[-1]].tag in _TEXT_BLOCK_TAGS
        ):
            return False
        return self._n_open[tag] > 0 or _get_hint_flags(attributes) == FURNITURE_NAME

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        annotation = attributes.get(LABEL_ATTRIBUTE)
        label = self.nodes[parent].label if annotation is None else annotation == "1"
        self.nodes.append(
            Node(parent, len(self._open), tag, label, _get_hint_flags(attributes))
        )
        self._open.append(len(self.nodes) - 1)
        self._n_open[tag] += 1

    def _close_innermost(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._n_open[tag] -= 1
        return tag


def _get_hint_flags(attributes: dict[str, str]) -> int:
    names = " ".join(
        [attributes[key] for key in ("class", "id", "role") if key in attributes]
    )
    if not names:
        return 0
    words = " ".join(re.findall(r"[A-Z]*[a-z]+|[A-Z]+", names)).lower()
    is_content = _CONTENT_PATTERN.search(words)
    is_boilerplate = _BOILERPLATE_PATTERN.search(words)
    return CONTENT_NAME * bool(is_content) | FURNITURE_NAME * bool(is_boilerplate)
