"""Parse an HTML page into a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories, following the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys((*HEADINGS, "p"), HEADINGS)
# Class, id or role tokens that identify an advert.
ADVERT_LABELS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)

TEXT_NODE_TAG = "#text"
_LABEL_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Used to truncate decimal character references, since Python rejects integers with thousands of digits.
# Values with eight or more digits are invalid code points anyway.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Node:
    """A block element or text node. Counts initially cover its own text and are later aggregated over its subtree."""

    tag: str
    parent: "Node | None" = field(default=None, repr=False)
    labels: frozenset[str] = frozenset()
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    tags: int = 0


class _OpenElement(NamedTuple):
    """An unclosed element and the parser state that applies to text directly inside it."""

    tag: str
    block: Node
    muted: bool
    linked: bool


def parse_page(html: str) -> list[Node]:
    """Return the nodes in document order (pre-order), starting with the body. Accepts any string, even invalid HTML."""
    builder = _TreeBuilder()
    builder.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html))
    builder.close()
    builder.end_run()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    """Builds the node tree, ignoring inline formatting so it neither splits a block nor lowers its text density."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node("body")]
        self._open = [_OpenElement("body", self.nodes[0], False, False)]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._link_texts: list[str] = []
        self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._open[-1].muted:
                self.end_run()
            return
        attributes = {name: value or "" for name, value in attrs}
        labels, hidden = (
            (_labels(tag, attributes), _is_hidden(attributes))
            if attrs
            else (frozenset(), False)
        )
        if tag in BLOCK_TAGS:
            self._start_block(tag, labels, hidden)
            return
        if tag == "a":
            self.handle_endtag("a")
        parent = self._open[-1]
        skip_text = (
            parent.muted
            or hidden
            or tag in NON_CONTENT_TAGS
            or bool(labels & ADVERT_LABELS)
        )
        is_link = tag == "a" and "href" in attributes
        if skip_text or is_link:
            self._links += is_link and not skip_text
            self._push(
                _OpenElement(tag, parent.block, skip_text, parent.linked or is_link)
            )

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.handle_starttag(tag, attrs)
        elif tag in BLOCK_TAGS:
            self.end_run()

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self.end_run()

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.muted:
            self._texts.append(data)
            if current.linked:
                self._link_texts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The standard parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_run(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            link_chars = min(
                len(" ".join(" ".join(self._link_texts).split())), len(text)
            )
            n_links = max(self._links, link_chars > 0)
            self.nodes.append(
                Node(
                    TEXT_NODE_TAG,
                    self._open[-1].block,
                    frozenset(),
                    text,
                    len(text),
                    link_chars,
                    n_links,
                    n_links,
                )
            )
        self._texts, self._link_texts, self._links = [], [], 0

    def _start_block(self, tag: str, labels: frozenset[str], hidden: bool) -> None:
        if not self._open[-1].muted or self._open[-1].tag in BLOCK_TAGS:
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        self.end_run()
        parent = self._open[-1]
        block = Node(tag, parent.block, labels)
        if not (parent.muted or hidden):
            self.nodes.append(block)
        self._push(_OpenElement(tag, block, parent.muted or hidden, parent.linked))

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        tag = self._open[-1].tag
        if tag in BLOCK_TAGS:
            self.end_run()
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag


def _labels(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Tokenize an element's class, role and id. Heading ids are skipped because they only repeat the heading text."""
    attr_names = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
    return frozenset(
        word.lower()
        for name in attr_names
        for word in _LABEL_WORD.findall(attributes.get(name, ""))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or _INVISIBLE.search(attributes.get("style", "")) is not None
    )
