"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Prose has many
characters per tag and little link text. The node with the highest sum of child densities is the
core of the article, and the minimum density on its path from the body is the selection threshold.

Density cannot distinguish a long notice or comment from prose, so nodes that the markup identifies
as boilerplate count toward their ancestors' densities but are never selected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column

from fabpulse.llm.columns import apply_text_udf
from fabpulse.llm.page_tree import HEADING_TAGS, TEXT_RUN_TAG, Node, parse_page

# Elements that hold text content rather than define a layout region.
_PARAGRAPH_TAGS = HEADING_TAGS | {TEXT_RUN_TAG, "blockquote", "p", "pre"}
_CONTENT_TAGS = _PARAGRAPH_TAGS | {
    "dd",
    "dl",
    "dt",
    "figure",
    "li",
    "ol",
    "table",
    "ul",
}
# Density sum multiplier for nodes in an article or main element, or with an h1 child.
_DECLARED_WEIGHT = 4
# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(comments?|kommentare?|commentaires?|comentarios?)[\W\d]*", re.I
)


def main_text(html: Column | str) -> Column:
    """Extract the article text from each full HTML page, one block per line.

    Returns an empty string if the page is null or has no article. Character references are decoded
    and whitespace within a block is collapsed. Each row is processed independently, with no shuffle.
    """
    return apply_text_udf(_extract_batch, html, "string")


def _extract_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_main_text(html) for html in pages.to_pylist()], pa.string()
    )


def extract_main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = parse_page(html)
    body = nodes[0]
    density = {body: composite_density(body, body)}
    for node in nodes[1:]:
        if node.chars and node.parent in density and not _is_boilerplate(node, body):
            density[node] = composite_density(node, body)

    def weighted_density_sum(node: Node) -> float:
        children = [child for child in node.children if child in density]
        num_content_hints = bool(node.article or node.in_main) + any(
            c.tag == "h1" for c in children
        )
        return (
            sum(density[child] for child in children)
            * _DECLARED_WEIGHT**num_content_hints
        )

    core = max(
        (node for node in reversed(density) if node.tag != TEXT_RUN_TAG),
        key=weighted_density_sum,
    )
    threshold = min(density[node] for node in _path_to_body(core))
    roots = (
        {core.article}
        if core.article
        else _expand_content_nodes(core, density, threshold)
    )

    selected = set()
    for node in density:
        is_noise = density[node] < threshold and _is_link_list(node)
        if node in roots or (node.parent in selected and not is_noise):
            selected.add(node)
    runs = [node for node in density if node.tag == TEXT_RUN_TAG and node in selected]
    return "" if all(map(_is_link_heavy, runs)) else "\n".join(run.text for run in runs)


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, weighted to favor nodes with few links."""
    if not node.chars:
        return 0.0
    num_tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    expected_link_chars = node.chars * body.link_chars / body.chars
    log_base = math.log(
        node.chars * node.link_chars / non_link_chars + expected_link_chars + math.e + 1
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * num_tags / max(node.links, 1)
    )
    return node.chars / num_tags * math.log(inverse_link_ratio, log_base)


def _is_boilerplate(node: Node, body: Node) -> bool:
    """Detect boilerplate and comments, exempting forms or mislabeled wrappers around the article."""
    if node.is_furniture:
        wraps_article = node.tag == "article" or _contains_most_text(node, body)
        return not (node.has_main or (node.has_title and wraps_article))
    if node.has_title or not node.children or node.children[0].tag not in HEADING_TAGS:
        return False
    return any(
        _COMMENTS_HEADING_PATTERN.fullmatch(run.text)
        for run in node.children[0].children
    )


def _contains_most_text(node: Node, body: Node) -> bool:
    return 3 * (node.chars - node.link_chars) > 2 * (body.chars - body.link_chars)


def _is_link_heavy(node: Node) -> bool:
    return 2 * node.link_chars > node.chars


def _is_link_list(node: Node) -> bool:
    return node.tag in ("div", "ol", "section", "table", "ul") and _is_link_heavy(node)


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _expand_content_nodes(
    core: Node, density: dict[Node, float], threshold: float
) -> set[Node]:
    """Collect the core node and related siblings along its ancestor path, up to the title's level."""
    roots = {core}
    for node in _path_to_body(core):
        if node.parent is None or (node.has_title and node.tag not in _CONTENT_TAGS):
            break
        siblings = [child for child in node.parent.children if child in density]
        node_idx = siblings.index(node)
        title_idx = max(
            (i for i in range(node_idx) if siblings[i].has_title), default=node_idx
        )
        for i, sibling in enumerate(siblings):
            has_same_markup = (sibling.tag, sibling.classes) == (node.tag, node.classes)
            is_section = has_same_markup and (
                node.tag == "section" or bool(node.classes)
            )
            is_dense = density[sibling] >= threshold
            is_content = sibling.tag in _CONTENT_TAGS and (
                is_dense or title_idx < min(i, node_idx)
            )
            should_include = (
                title_idx <= i < node_idx or is_content or (is_section and is_dense)
            )
            if should_include and not _is_link_heavy(sibling):
                roots.add(sibling)
    return roots
