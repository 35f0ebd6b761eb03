"""Parse a web page into a tree of layout elements whose leaves group consecutive text blocks of the same type.

All visible text is kept, including menus and ads; an element's classification is only recorded as its `mark`.
Nodes are numbered in document order, so each subtree is a contiguous range of ids and no code that builds or
traverses these trees needs recursion, regardless of page depth. Unclosed and unmatched tags are tolerated.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable
from functools import cached_property
from html import unescape
from itertools import accumulate, starmap
from typing import NamedTuple

from xxhash import xxh64_intdigest

# HTML elements grouped by how they affect text extraction.
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol section "
    "table td th tr ul".split()
)
HEADING_LEVELS = {"h1": 1, "h2": 2, "h3": 3, "h4": 4, "h5": 5, "h6": 6}
BLOCK_TAGS = LAYOUT_TAGS.union(
    HEADING_LEVELS,
    "address blockquote br caption dd dt figcaption hr legend li p pre summary".split(),
)
EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = "iframe noscript script style svg template textarea title".split()
# Form controls, and media elements whose text is only fallback content.
IGNORED_TEXT_TAGS = ("audio", "button", "canvas", "datalist", "select", "video")
# Elements in which a footer is an attribution rather than boilerplate.
QUOTE_TAGS = ("blockquote", "figure")
# Elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and ARIA roles that HTML defines as outside a page's main content.
BOILERPLATE_KINDS = frozenset(
    "aside dialog footer form menu nav alertdialog banner complementary contentinfo navigation search".split()
)
# Class and id words that commonly indicate boilerplate, and generic words that only describe structure or position.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment commentlist comments consent cookie "
    "cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing sidebar signup sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTAINER_WORDS = frozenset(
    "area articles bar block bottom box buttons container inner item left links list panel posts right section slot "
    "thread top unit wrap wrapper".split()
)
# Boilerplate words that themes also use for whole-page wrappers, as in "right-sidebar" or "sticky-footer".
FRAME_WORDS = frozenset("footer menu nav navbar navigation sidebar".split())

# Node marks. `FURNITURE` is boilerplate by HTML semantics; `NAMED` is boilerplate only by class or id.
PLAIN = "-"
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
NAMED = "named"
# The class or id is ambiguous: it could be boilerplate or a wrapper around the article.
FRAME = "frame"
# Block ranks other than heading levels: a heading that matches the page title, and body text.
TITLED, BODY = 0, 7
LEAF = "#"

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(NON_RENDERED_TAGS)})(?=[\s>])[^>]*+(?<!/)>(.*?)(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>=]++|=)*+)>?"""
    r"|<[!?][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier names such as "has-sidebar" and "tag-cookies" do not describe the element itself.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_PART_OF_COMMENT = re.compile(
    r"(?<=comment)[-_]*(?:author|body|content|meta|text)\b", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HIDDEN_HINT = re.compile("hidden|none", re.IGNORECASE)
_MEANINGFUL_TEXT = re.compile(r"[^\W_]|[.!?]\s*\Z")
_BLOCK_STRUCT_FORMAT = "<iqiib"


class Block(NamedTuple):
    """A paragraph-level text block in the leaf `node`. Its digest is always odd.

    `prose` is the length of its body text outside links. `links` is the link count for a block that contains
    only links and separators, and 0 otherwise.
    """

    node: int
    digest: int
    prose: int
    links: int
    rank: int


class Shape:
    """A tree's structure without its text, serialized as one line per node: parent, label and mark."""

    def __init__(self, serialized: str) -> None:
        self.written = serialized
        parents, self.labels, self.marks = zip(*map(str.split, serialized.split("\n")))
        self.parents = list(map(int, parents))
        self.tags = [label.partition(".")[0] for label in self.labels]
        self.children = [[] for _ in parents]
        self.ends = list(range(1, len(parents) + 1))
        for node in range(1, len(parents)):
            self.children[self.parents[node]].append(node)
        for node in reversed(range(len(parents))):
            if self.children[node]:
                self.ends[node] = self.ends[self.children[node][-1]]

    @cached_property
    def paths(self) -> list[int]:
        """Sorted hashes of the distinct root-to-node label paths."""
        digests = [0]
        for parent, label in zip(self.parents[1:], self.labels[1:]):
            digests.append(zlib.crc32(f"/{label}".encode(), digests[parent]))
        return sorted(set(digests[1:]))

    @cached_property
    def outline(self) -> int:
        """A fingerprint of the set of paths, ignoring how often each occurs."""
        return _digest(str(self.paths))


class Page:
    def __init__(self, shape: Shape, blocks: list[Block]) -> None:
        self.shape, self.blocks = shape, blocks

    @staticmethod
    def unpack(shape: Shape, packed_blocks: bytes) -> Page:
        return Page(
            shape,
            list(
                starmap(Block, struct.iter_unpack(_BLOCK_STRUCT_FORMAT, packed_blocks))
            ),
        )

    def packed_blocks(self) -> bytes:
        return b"".join(
            [struct.pack(_BLOCK_STRUCT_FORMAT, *block) for block in self.blocks]
        )

    @cached_property
    def spans(self) -> list[slice]:
        """The slice of `blocks` covered by each node's subtree."""
        counts = [0] * (len(self.shape.ends) + 1)
        for block in self.blocks:
            counts[block.node + 1] += 1
        offsets = list(accumulate(counts))
        return [
            slice(start, offsets[end]) for start, end in zip(offsets, self.shape.ends)
        ]


def parse_page(
    html: str, shape_factory: Callable[[str], Shape] = Shape
) -> tuple[Page, list[str]]:
    """Parse HTML into a page tree and the text of each block, omitting elements without text."""
    builder, position, title = _TreeBuilder(), 0, ""
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        non_rendered_tag, content, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        elif non_rendered_tag and non_rendered_tag.lower() == "title":
            title = title or " ".join(unescape(content).split())
    builder.text(html[position:])
    builder.end_block()
    blocks = [
        (
            block._replace(rank=TITLED)
            if block.rank != BODY and text in title and 2 * len(text) > len(title)
            else block
        )
        for block, text in zip(builder.blocks, builder.texts)
    ]
    return Page(shape_factory("\n".join(builder.nodes)), blocks), builder.texts


def _digest(text: str) -> int:
    return xxh64_intdigest(text.encode()) >> 1 | 1


class _OpenElement(NamedTuple):
    """Parser state for an open element: its layout depth, and the stack index, leaf and rank of its block."""

    tag: str
    depth: int
    block: int
    leaf: str
    rank: int
    within: frozenset[str]


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [f"-1 page {PLAIN}"]
        self.blocks = []
        self.texts = []
        self._open = [_OpenElement("", 1, 0, f"{LEAF} {PLAIN}", BODY, frozenset())]
        self._places = defaultdict(list)
        # The open layout elements, and the node ids of those that already contain text.
        self._layout, self._numbers = [""], [0]
        self._pieces = []
        self._unlinked = []
        self._links = 0

    def text(self, text: str) -> None:
        context = self._open[-1].within
        if "muted" not in context:
            self._pieces.append(text := unescape(text))
            if "link" not in context:
                self._unlinked.append(text)

    def start(self, tag: str, attributes: str) -> None:
        if is_block := tag in BLOCK_TAGS:
            self.end_block()
            while tag != "br" and self._open[self._open[-1].block].tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._open[-1].block)
        if (
            tag in EMPTY_TAGS
            or attributes.endswith("/")
            and not _ends_in_unquoted_value(attributes)
        ):
            return
        _, depth, block_index, leaf, rank, context = self._open[-1]
        if tag in IGNORED_TEXT_TAGS or attributes and _is_hidden(attributes):
            context |= {"muted"}
        if is_block:
            label, mark = _classify_element(tag, attributes, context)
            block_index = len(self._open)
            rank = HEADING_LEVELS.get(tag, BODY)
            leaf = f"{LEAF}{label} {mark}"
            if tag in LAYOUT_TAGS:
                self._layout.append(f"{label} {mark}")
                depth, leaf = depth + 1, f"{LEAF} {PLAIN}"
            if mark in (ARTICLE, MAIN):
                context |= {mark}
            elif tag in QUOTE_TAGS:
                context |= {"quotation"}
        elif tag == "a" and "href" in attributes.lower():
            context |= {"link"}
            self._links += 1
        self._places[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, depth, block_index, leaf, rank, context))

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        indices = self._places[tag]
        # A formatting-only end tag does not close blocks opened after its start tag.
        if indices and (
            tag in BLOCK_TAGS
            or indices[-1] > self._open[-1].block
            or self._changes_reading(indices[-1])
        ):
            self._close(indices[-1])

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            rank = self._open[-1].rank
            link_count = 0
            unlinked_text = text
            if len(self._unlinked) < len(self._pieces):
                unlinked_text = " ".join("".join(self._unlinked).split())
                link_count = (
                    0 if _MEANINGFUL_TEXT.search(unlinked_text) else max(self._links, 1)
                )
            prose_length = len(unlinked_text) if rank == BODY and not link_count else 0
            self.blocks.append(
                Block(self._leaf(), _digest(text), prose_length, link_count, rank)
            )
            self.texts.append(text)
        self._pieces, self._unlinked, self._links = [], [], 0

    def _leaf(self) -> int:
        """Return the leaf node id for the next block. Nodes are created lazily so that empty elements are omitted."""
        for element in self._layout[len(self._numbers) :]:
            self.nodes.append(f"{self._numbers[-1]} {element}")
            self._numbers.append(len(self.nodes) - 1)
        if (leaf := f"{self._numbers[-1]} {self._open[-1].leaf}") != self.nodes[-1]:
            self.nodes.append(leaf)
        return len(self.nodes) - 1

    def _changes_reading(self, stack_index: int) -> bool:
        return self._open[stack_index].within != self._open[stack_index - 1].within

    def _close(self, stack_index: int) -> None:
        if (depth := self._open[stack_index - 1].depth) < len(self._layout):
            self.end_block()
            del self._layout[depth:], self._numbers[depth:]
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _ends_in_unquoted_value(attributes: str) -> bool:
    """Return whether a trailing slash is part of an unquoted value (`href=/news/`) rather than a self-closing tag."""
    last_token = attributes.rsplit(maxsplit=1)[-1]
    return "=" in last_token and last_token[-2] not in "\"'"


def _is_hidden(attributes: str) -> bool:
    values = _parse_attributes(attributes) if _HIDDEN_HINT.search(attributes) else {}
    return (
        "hidden" in values
        or "style" in values
        and bool(_HIDDEN_STYLE.search(values["style"]))
    )


def _classify_element(
    tag: str, attributes: str, context: frozenset[str]
) -> tuple[str, str]:
    """Return an element's label, used for tree matching, and its mark."""
    label, role, names = tag, None, ""
    if attributes:
        values = _parse_attributes(attributes)
        # Section and heading ids are anchors derived from the text, so they do not describe the layout.
        id_is_anchor = tag == "section" or tag not in LAYOUT_TAGS
        role = values.get("role")
        names = f"{values.get('class', '')} {values.get('id', '')}"
        if label_names := (values.get("class", "") if id_is_anchor else names).split():
            # Drop digits, which usually identify the page rather than the element.
            label = f"{tag}.{''.join(_NAME_WORD.findall(label_names[0]))}"
    if ARTICLE in (tag, role):
        # Treat a nested article as a comment on the outer one.
        return ARTICLE, FURNITURE if ARTICLE in context else ARTICLE
    if MAIN in (tag, role):
        return MAIN, MAIN
    if tag == "footer" and "quotation" in context:
        return label, PLAIN
    if tag in BOILERPLATE_KINDS or role in BOILERPLATE_KINDS:
        return label, FURNITURE
    if tag == HEADER:
        return label, HEADER if context.isdisjoint((ARTICLE, MAIN)) else PLAIN
    return label, (
        _classify_by_names(names) if names and tag not in HEADING_LEVELS else PLAIN
    )


def _classify_by_names(names: str) -> str:
    """Classify class and id names by their last non-generic word: "user-comments" is boilerplate, "ad-hoc" is not."""
    mark = PLAIN
    for name in _PART_OF_COMMENT.sub("", _QUALIFIER.sub("", names)).split():
        words = list(map(str.lower, _NAME_WORD.findall(name)))
        keyword = next(
            (word for word in reversed(words) if word not in CONTAINER_WORDS), None
        )
        if keyword == "widget" or keyword in FRAME_WORDS and keyword != words[0]:
            mark = FRAME
        elif keyword in BOILERPLATE_WORDS:
            return NAMED
    return mark
