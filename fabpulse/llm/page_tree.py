"""Parse HTML into a tree of blocks with the counts needed to compute text density."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_RUN_TAG = "#run"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, void elements, and elements skipped because their content is not prose.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe label noscript object script select style svg template
    textarea title video""".split()
)
# Maps a start tag to the open blocks it implicitly closes, in addition to any open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS)

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner comment complementary contentinfo dialog form menu menubar
    navigation search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright discussion foot footer gdpr login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popular popup promo
    recommended related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar trending""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not mark a block as boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:\S*[-_])?(?:category|has|no|tag|with)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{20,}")


@dataclass(eq=False, repr=False)
class Node:
    """A block element, or a run of text between blocks. Inline elements count toward their run."""

    tag: str
    parent: Node | None = None
    classes: str = ""
    is_furniture: bool = False
    article: Node | None = None
    in_main: bool = False
    children: list[Node] = field(default_factory=list)
    text: str = ""
    # The remaining fields are aggregated over the node's subtree.
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    has_title: bool = False
    has_main: bool = False


def parse_page(html: str) -> list[Node]:
    """Return all nodes in document order, body first. Malformed HTML is parsed best-effort."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("&#65533", html))
    builder.close()
    for node in reversed(builder.nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + (node.tag != TEXT_RUN_TAG)
        parent.links += node.links
        parent.has_title |= node.has_title and not node.is_furniture
        parent.has_main |= node.has_main
    return builder.nodes


@dataclass
class _OpenElement:
    """An unclosed element and the parser state that applies to its text."""

    tag: str
    block: Node
    unread: bool = False
    in_link: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body")]
        self._open = [_OpenElement("body", self.nodes[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run, self._parts = Node(TEXT_RUN_TAG), []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        if not self._open[-1].unread and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            self._end_run()
            self._end_implied_by(tag)
        parent = self._open[-1]
        block = parent.block
        is_skipped = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        is_link = tag == "a" and "href" in attributes
        if not is_skipped and tag in _BLOCK_TAGS:
            block = self._add_block(tag, attributes)
        elif not is_skipped:
            self._run.tags += 1
            self._run.links += is_link
            is_code = self._depths["pre"] or self._depths["code"]
            is_skipped = not (is_code or is_link) and _is_boilerplate(
                tag, attributes, block
            )
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(
                _OpenElement(tag, block, is_skipped, parent.in_link or is_link)
            )

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS or self._open[depth].block is self._open[-1].block:
            self._end_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            self._run.link_chars += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if not self.rawdata.startswith("<"):
            super().close()
        self._end_run()

    def _add_block(self, tag: str, attributes: dict[str, str]) -> Node:
        parent = self._open[-1].block
        role = attributes.get("role")
        node = Node(tag, parent, attributes.get("class", ""))
        node.is_furniture = _is_boilerplate(tag, attributes, parent)
        node.article = node if "article" in (tag, role) else parent.article
        node.has_title, node.has_main = tag == "h1", "main" in (tag, role)
        node.in_main = parent.in_main or node.has_main
        parent.children.append(node)
        self.nodes.append(node)
        return node

    def _end_implied_by(self, tag: str) -> None:
        tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())} if tag != "br" else ()
        while (open_tag := self._open[-1].block.tag) in tags_to_close:
            self._end_from(self._depths[open_tag][-1])

    def _end_from(self, depth: int) -> None:
        if self._open[depth - 1].block is not self._open[-1].block:
            self._end_run()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end_run(self) -> None:
        run, block = self._run, self._open[-1].block
        run.text, self._parts = " ".join("".join(self._parts).split()), []
        if run.text or run.tags:
            run.parent, run.chars = block, len(run.text)
            run.link_chars = min(run.link_chars, run.chars)
            block.children.append(run)
            self.nodes.append(run)
            self._run = Node(TEXT_RUN_TAG)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], parent: Node) -> bool:
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if tag in HEADING_TAGS or not (attributes or tag == "header"):
        return False
    words = {
        tag,
        *_tokenize_names(f"{attributes.get('class', '')} {attributes.get('id', '')}"),
    }
    if words & _BOILERPLATE_WORDS:
        return True
    if "header" not in words or parent.article or parent.in_main:
        return False
    return _ARTICLE_WORDS.isdisjoint([*words, *_tokenize_names(parent.classes)])


def _tokenize_names(names: str) -> list[str]:
    return [
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    ]
