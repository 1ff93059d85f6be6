"""Parse HTML into leaf blocks: runs of text uninterrupted by block-level tags."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# Tags grouped by their role in the HTML standard's parsing and rendering rules.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
# The open blocks that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NAMING_ATTRIBUTES = ("class", "role", "itemprop")
# Classes that describe an element's topic or state rather than its role in the page.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:cat|category|has|is|no|tag|topic|with)[-_]\S*")
_EMPTY_ATTRIBUTES = frozenset(), frozenset(), False


@dataclass(eq=False)
class Element:
    """An HTML element with its class and role tokens, id tokens and enclosing block."""

    tag: str
    names: frozenset[str]
    ids: frozenset[str]
    parent: "Element | None"
    depth: int = 0
    hidden: bool = False
    in_link: bool = False
    outer_block: "Element | None" = None

    @property
    def block(self) -> "Element":
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self if self.tag in BLOCK_TAGS else self.outer_block


@dataclass
class Block:
    """A leaf block's text, link density, tag and containing element."""

    text: str
    link_share: float
    tag: str
    element: Element


def extract_leaf_blocks(html: str | None) -> tuple[list[Block], list[Element]]:
    """Return a page's visible blocks and all its elements, both in document order.

    Character references are decoded, and whitespace and line breaks collapse to single spaces.
    Missing end tags are inferred, unmatched ones are ignored, and input may be truncated anywhere.
    """
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokenize(
        (html or "").removeprefix("\N{BOM}")
    ):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.close(tag)
        elif tag:
            builder.open(tag, attributes)
    builder.end_block()
    return builder.blocks, builder.elements


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text, skipping comments and raw text such as scripts."""
    position = 0
    while match := _MARKUP.search(html, position):
        closing_slash, tag, attributes = match.groups("")
        text = html[position : match.start()]
        tag = tag.lower()
        position = match.end()
        if tag in RAW_TEXT_TAGS and not closing_slash:
            tag, position = "", _RAW_TEXT_ENDS[tag].search(html, position).start()
        yield text, bool(closing_slash), tag, attributes
    yield html[position:], False, "", ""


class _TreeBuilder:
    def __init__(self) -> None:
        self.current = Element("body", frozenset(), frozenset(), None)
        self.elements, self.blocks = [self.current], []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []

    def add_text(self, text: str) -> None:
        if not self.current.hidden:
            self._pieces.append((unescape(text), self.current))

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self.current.block.tag
            ) == "p" or open_tag in tags_to_close:
                self.close(open_tag)
        elif tag == "a":
            self.close(tag)
        elif tag == "br":
            self.add_text(" ")
        if tag in VOID_TAGS or (tag in SKIPPED_TAGS and attributes.endswith("/")):
            return
        parent = self.current
        *token_sets, hidden = (
            _parse_attributes(attributes) if attributes else _EMPTY_ATTRIBUTES
        )
        hidden = hidden or parent.hidden or tag in SKIPPED_TAGS
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        self.current = Element(
            tag, *token_sets, parent, parent.depth + 1, hidden, in_link, parent.block
        )
        self.elements.append(self.current)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "p" or (tag in BLOCK_TAGS and self._open_tags[tag]):
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, self.current = self.current.tag, self.current.parent
            self._open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join([fragment for fragment, _ in fragments]).split()):
            link_chars = sum(
                [
                    len(fragment.strip())
                    for fragment, parent in fragments
                    if parent.in_link
                ]
            )
            parents = [parent for fragment, parent in fragments if fragment.strip()]
            outermost = min(parents, key=lambda parent: parent.depth)
            container = outermost if parents[0] is parents[-1] else outermost.block
            self.blocks.append(
                Block(
                    text, min(link_chars / len(text), 1), container.block.tag, container
                )
            )


def _parse_attributes(attributes: str) -> tuple[frozenset[str], frozenset[str], bool]:
    """Return an element's class/role/itemprop tokens, its id tokens and whether it is hidden."""
    name_tokens, id_tokens, hidden = [], [], False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in _NAMING_ATTRIBUTES:
            name_tokens += _NAME_WORD.findall(_MODIFIER_CLASS.sub("", value))
        elif name == "id":
            id_tokens += _NAME_WORD.findall(value)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            hidden = True
    return (
        frozenset(map(str.lower, name_tokens)),
        frozenset(map(str.lower, id_tokens)),
        hidden,
    )
