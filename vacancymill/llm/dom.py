"""Parse HTML, including malformed markup, into a tree of containers and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tags grouped by layout role: containers hold other blocks, other block tags only end a text
# block, and void tags cannot have content.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | _HEADING_TAGS).union(
    "address blockquote br caption dd dt figcaption hgroup hr legend li p pre summary tbody tfoot "
    "th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_AUTO_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
_IMPLIED_TAGS = frozenset(("html", "head", "body"))

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright disqus foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_STATE_WORDS = frozenset("category has is no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DECIMAL_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{0,8})[0-9]*")


@dataclass(slots=True)
class ContainerNode:
    """An element that groups blocks. ``label`` combines its tag with its digit-free classes and id.

    ``is_side`` means the markup explicitly marks it as boilerplate. ``looks_side`` means its class,
    id or tag only suggests boilerplate, which is also true of some full-page wrappers.
    """

    parent: int
    tag: str
    label: str
    is_side: bool = False
    looks_side: bool = False
    has_title: bool = False
    children: list[str] = field(default_factory=list)


class TextBlock(NamedTuple):
    """A whitespace-normalized paragraph, heading or similar block, with its link text length."""

    box: int
    text: str
    link_chars: int


class ParsedPage:
    """A page's containers (``boxes``, root first, in document order) and non-empty ``blocks``."""

    def __init__(self, html: str) -> None:
        self.title = ""
        self.boxes = [ContainerNode(-1, "", "")]
        self.blocks: list[TextBlock] = []
        self._open = [("", 0)]
        self._depths: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = 0

        position = int(html.startswith("\ufeff"))
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            raw_text_tag, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_text_tag and raw_text_tag.lower() == "title":
                self.title += match[0]
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_DECIMAL_CHARREF_PATTERN.sub(_truncate_charref, text))
        self._pending.append(text)
        if self._depths["a"] and not self._depths["h1"]:
            self._link_chars += len(text)

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    TextBlock(self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pending, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br" and self._depths["p"]:
                self._close("p")
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        if tag in _AUTO_CLOSED_TAGS and self._open[-1][0] == tag:
            self._close(tag)

        node_id = self._open[-1][1]
        node = self._box_for(node_id, tag, attributes)
        if node or tag in _BLOCK_TAGS:
            self.boxes[node_id].children.append(node.label if node else tag)
        if node:
            self._end_block()
            node_id = len(self.boxes)
            self.boxes.append(node)
        if tag == "h1":
            self.boxes[node_id].has_title = True
        self._open.append((tag, node_id))
        self._depths[tag] += 1

    def _box_for(self, parent: int, tag: str, attributes: str) -> ContainerNode | None:
        if (
            not attributes
            and tag not in _CONTAINER_TAGS
            and tag not in _BOILERPLATE_TAGS
        ):
            return None
        attr_map = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = f"{attr_map.get('class', '')} {attr_map.get('id', '')}".split()
        names = [
            [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            for name in names
        ]
        words = {
            word for name in names if _STATE_WORDS.isdisjoint(name) for word in name
        }
        role = attr_map.get("role", "").lower()
        is_page_level = not self._depths["article"] and not self._depths["main"]

        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or (tag == "header" and is_page_level)
            or role in _BOILERPLATE_ROLES
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
        )
        # Heading ids mirror the heading text, and syntax highlighters add their own classes.
        ignore_names = (
            tag in _HEADING_TAGS or self._depths["pre"] or self._depths["code"]
        )
        has_boilerplate_name = not _BOILERPLATE_WORDS.isdisjoint(words) or (
            "header" in words and is_page_level
        )
        is_likely_boilerplate = tag == "form" or (
            has_boilerplate_name and not ignore_names
        )
        if (
            is_boilerplate
            or is_likely_boilerplate
            or tag in _CONTAINER_TAGS
            or (tag == "p" and "class" in attr_map)
        ):
            label = ".".join([tag, *sorted("-".join(name) for name in names)])
            effective_tag = role if role in ("main", "article") else tag
            return ContainerNode(
                parent, effective_tag, label, is_boilerplate, is_likely_boilerplate
            )
        return None

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._depths[tag]:
            current_tag, node_id = self._open[-1]
            # An inline element's end tag does not close block elements opened inside it.
            if (
                current_tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _BOILERPLATE_TAGS
            ):
                return
            if node_id != self._open[-2][1]:
                self._end_block()
            self._open.pop()
            self._depths[current_tag] -= 1
            if current_tag == tag:
                return

    def content_blocks(self) -> list[TextBlock]:
        """Return the text blocks that the markup does not identify as boilerplate.

        Excludes boilerplate containers and nested articles, which are treated as comments. If the
        page declares an article or main element, everything outside it is also excluded.
        """
        nodes = self.boxes
        char_counts = [0] * len(nodes)
        has_title = [node.has_title for node in nodes]
        has_main = [node.tag == "main" for node in nodes]
        for block in self.blocks:
            char_counts[block.box] += len(block.text)
        for node_id in range(len(nodes) - 1, 0, -1):
            node = nodes[node_id]
            has_main[node_id] |= node.tag == "article" and has_title[node_id]
            if not node.is_side:
                char_counts[node.parent] += char_counts[node_id]
                has_title[node.parent] |= has_title[node_id]
                has_main[node.parent] |= has_main[node_id]

        is_excluded = [False] * len(nodes)
        in_article = [False] * len(nodes)
        for node_id, node in enumerate(nodes[1:], 1):
            wraps_page = has_main[node_id] or (
                has_title[node_id] and 2 * char_counts[node_id] > char_counts[0]
            )
            is_comment = node.tag == "article" and in_article[node.parent]
            is_likely_boilerplate = (node.looks_side or is_comment) and not wraps_page
            is_excluded[node_id] = (
                is_excluded[node.parent] or node.is_side or is_likely_boilerplate
            )
            in_article[node_id] = in_article[node.parent] or node.tag == "article"

        def find_node_ids(tag: str) -> list[int]:
            return [
                i
                for i, node in enumerate(nodes)
                if node.tag == tag and not is_excluded[i]
            ]

        articles = find_node_ids("article")
        use_single_article = len(articles) == 1 and not (
            has_title[0] and 2 * char_counts[articles[0]] < char_counts[0]
        )
        roots = (
            [i for i in articles if has_title[i]]
            or find_node_ids("main")
            or articles[:use_single_article]
            or [0]
        )
        content_ids = set(roots)
        for node_id, node in enumerate(nodes):
            if node.parent in content_ids:
                content_ids.add(node_id)
        return [
            block
            for block in self.blocks
            if block.box in content_ids and not is_excluded[block.box]
        ]


def _truncate_charref(reference: re.Match) -> str:
    """Truncate a decimal character reference to the digits that can affect decoding."""
    return reference[0] if len(reference[0]) < 12 else f"&#{reference[1] or 0}"
