"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

A host's pages are merged into one tree, in which boxes with the same position and labels share a
node. A node with the same layout and content on many pages is part of the site template. Both are
measured by entropy: that of the node's layouts across pages, and that of each of its text blocks.
Low-importance subtrees are then pruned from every page.

The tree is a table with one row per node, built by aggregation, so no host has to fit into a task.
Entropy cannot detect comments or adverts that differ on every page, or any boilerplate on a
single-page host. Markup-based rules are applied first to cover those cases; see ``dom``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.llm.batches import map_texts
from vacancymill.llm.dom import TextBlock, ParsedPage
from vacancymill.operators.frames import first_per_key
from vacancymill.operators.staging import materialize

# For a node with l layouts, the weight of content in its importance is this factor to the power l.
_ATTENUATION = 0.9
_DIGITS = re.compile("[0-9]+")
# Blocks up to this length match if they differ only in numbers, as bylines and dates do.
_SHORT_BLOCK_CHARS = 120

_NODE_TYPE = pa.struct(
    [
        ("path", pa.int64()),
        ("parent", pa.int32()),
        ("style", pa.int64()),
        ("link_chars", pa.int32()),
        ("blocks", pa.list_(pa.struct([("block", pa.int64()), ("chars", pa.int32())]))),
    ]
)
_OUTLINE_TYPE = pa.struct(
    [("story", pa.int64()), ("layout", pa.int64()), ("nodes", pa.list_(_NODE_TYPE))]
)
_OUTLINE_DDL = (
    "story long, layout long, nodes array<struct<path: long, parent: int, style: long, "
    "link_chars: int, blocks: array<struct<block: long, chars: int>>>>"
)
_INDEXED_BLOCK_TYPE = pa.struct([("place", pa.int32()), ("text", pa.string())])
_PAGE_BLOCKS_TYPE = pa.struct(
    [("layout", pa.int64()), ("blocks", pa.list_(_INDEXED_BLOCK_TYPE))]
)


def extract_host(url_column: str) -> Column:
    """Return the URL's lowercase host without the port or leading ``www.``; empty if missing."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return F.regexp_extract(
        F.lower(F.trim(F.coalesce(url_column, F.lit("")))), pattern, 1
    )


def _hash(value: object) -> int:
    return xxhash.xxh3_64_intdigest(str(value)) >> 1


def _index_content_nodes(
    page: ParsedPage, blocks: list[TextBlock]
) -> tuple[dict[int, int], list[int]]:
    """Return a box-to-node index mapping and the site tree paths of boxes that contain content.

    Siblings with the same label are distinguished by their order.
    """
    content_boxes = {0, *(block.box for block in blocks)}
    for box_index in range(len(page.boxes) - 1, 0, -1):
        if box_index in content_boxes:
            content_boxes.add(page.boxes[box_index].parent)
    paths, sibling_counts = {0: 0}, Counter()
    for box_index, box in enumerate(page.boxes[1:], 1):
        sibling_counts[box.parent, box.label] += 1
        if box_index in content_boxes:
            ordinal = sibling_counts[box.parent, box.label]
            paths[box_index] = _hash((paths[box.parent], box.label, ordinal))
    return {box_index: node_index for node_index, box_index in enumerate(paths)}, list(
        paths.values()
    )


def _parse_outline(html: str) -> tuple:
    """Parse a page into ``(story, layout, nodes)``. Pages sharing a ``story`` are duplicates."""
    page = ParsedPage(html)
    blocks = page.content_blocks()
    box_to_node, paths = _index_content_nodes(page, blocks)
    block_lengths = [{} for _ in paths]
    link_chars = [0] * len(paths)
    for box_index, text, block_link_chars in blocks:
        normalized = _DIGITS.sub("0", text) if len(text) <= _SHORT_BLOCK_CHARS else text
        block_lengths[box_to_node[box_index]][_hash(normalized)] = len(text)
        link_chars[box_to_node[box_index]] += block_link_chars
    nodes = [
        (
            paths[node_index],
            box_to_node.get(page.boxes[box_index].parent, -1),
            _hash([label for label, _ in groupby(page.boxes[box_index].children)]),
            link_chars[node_index],
            list(block_lengths[node_index].items()),
        )
        for box_index, node_index in box_to_node.items()
    ]
    longest_node_blocks = max(block_lengths, key=lambda lengths: sum(lengths.values()))
    return _hash((page.title, list(longest_node_blocks))), _hash(paths), nodes


def _extract_indexed_blocks(html: str) -> tuple:
    page = ParsedPage(html)
    blocks = page.content_blocks()
    box_to_node, paths = _index_content_nodes(page, blocks)
    return _hash(paths), [(box_to_node[block.box], block.text) for block in blocks]


def _build_outlines(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    def parse_outlines(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_outline(html) for html in htmls.to_pylist()], _OUTLINE_TYPE
        )

    outlines = pages.select(
        extract_host(url_column).alias("host"),
        map_texts(html_column, parse_outlines, _OUTLINE_DDL).alias("page"),
    )
    return materialize(outlines.select("host", "page.*"))


def _aggregate_outlines(outlines: DataFrame) -> DataFrame:
    """Aggregate outlines into style trees, scoring each node from its style and block counts."""
    unique_pages = first_per_key(
        outlines.where("host != ''"), ["host", "story"], [F.xxhash64("nodes")]
    )
    occurrences = unique_pages.select("host", F.inline("nodes")).selectExpr(
        "host",
        "path",
        "link_chars",
        "posexplode(array_prepend(blocks, struct(style AS block, 0 AS chars))) AS (place, seen)",
    )
    counts = occurrences.groupBy(
        "host", "path", F.expr("place = 0 AS is_style"), "seen.block"
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(seen.chars) AS chars"),
        F.expr("sum(if(place = 0, link_chars, 0)) AS link_chars"),
    )
    nodes = counts.groupBy("host", "path").agg(
        F.expr("sum(if(is_style, n, 0)) AS pages"),
        F.expr("count_if(is_style) AS styles"),
        F.expr("sum(if(is_style, n * ln(n), 0)) AS style_sameness"),
        F.expr("sum(chars * ln(n)) AS block_entropy"),
        F.expr("sum(chars) AS chars"),
        F.expr("sum(link_chars) AS link_chars"),
    )
    # Both entropies use the node's page count as the log base, so they lie between 0 and 1.
    nodes = nodes.selectExpr(
        *("host", "path", "pages", "styles", "chars / pages AS mean_chars"),
        "least(1, nvl(try_divide(link_chars, chars), 0)) AS link_share",
        "nvl(1 - try_divide(style_sameness, pages * ln(pages)), 1) AS presentation",
        "nvl(1 - try_divide(block_entropy, chars * ln(pages)), 1) AS content",
    )
    content_weight = F.pow(F.lit(_ATTENUATION), "styles")
    weighted_score = (1 - content_weight) * F.col(
        "presentation"
    ) + content_weight * F.col("content")
    # Varied layouts can raise importance, but a uniform layout must not penalize unique content.
    return nodes.withColumn("importance", F.greatest(weighted_score, "content"))


def build_site_style_trees(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return one row per ``host`` and node ``path``, with an ``importance`` score from 0 to 1.

    The score combines ``presentation``, the entropy of the node's ``styles`` across its ``pages``,
    with ``content``, one minus the mean entropy of its blocks. Duplicate pages count once.
    """
    return _aggregate_outlines(_build_outlines(pages, url_column, html_column))


def find_boilerplate_nodes(nodes: Sequence[dict], min_importance: float) -> list[int]:
    """Return the indices of the nodes in a page layout whose text should be removed.

    A subtree's importance is the mean over its nodes, weighted by text length, with link text
    discounted. Subtrees below ``min_importance`` are pruned entirely; individual nodes below it
    lose only their own text. The node with the highest length-weighted importance is treated as
    the article: its text is always kept, and subtrees containing it are never pruned.
    """
    node_scores = [node["importance"] * (1 - node["link_share"] ** 2) for node in nodes]
    chars = [node["mean_chars"] for node in nodes]
    weighted_scores = [
        importance * size for importance, size in zip(node_scores, chars, strict=True)
    ]
    article_index = weighted_scores.index(max(weighted_scores))
    article_path = {article_index}
    for index in range(len(nodes) - 1, 0, -1):
        parent = nodes[index]["parent"]
        weighted_scores[parent] += weighted_scores[index]
        chars[parent] += chars[index]
        if index in article_path:
            article_path.add(parent)
    pruned: set[int] = set()
    for index, node in enumerate(nodes):
        is_below_threshold = weighted_scores[index] < min_importance * chars[index]
        if node["parent"] in pruned or (
            is_below_threshold and index not in article_path
        ):
            pruned.add(index)
    return [
        i
        for i in range(len(nodes))
        if i != article_index and (i in pruned or node_scores[i] < min_importance)
    ]


def _find_boilerplate_by_layout(
    outlines: DataFrame, min_importance: float
) -> DataFrame:
    """Find boilerplate nodes once per host and layout, omitting layouts that have none."""

    def detect_boilerplate(layouts: pa.Array) -> pa.Array:
        node_indices = [
            find_boilerplate_nodes(nodes.as_py(), min_importance) for nodes in layouts
        ]
        return pa.array(node_indices, pa.list_(pa.int32()))

    layout_nodes = outlines.selectExpr(
        "host", "layout", "posexplode(nodes) AS (place, node)"
    )
    layout_nodes = layout_nodes.select(
        "host", "layout", "place", "node.path", "node.parent"
    ).distinct()
    scored_nodes = layout_nodes.join(
        materialize(_aggregate_outlines(outlines)), ["host", "path"], "left"
    )
    scored_nodes = scored_nodes.fillna(
        {"importance": 1.0, "mean_chars": 0.0, "link_share": 0.0}
    )
    node = F.struct("place", "parent", "importance", "mean_chars", "link_share")
    layouts = scored_nodes.groupBy("host", "layout").agg(
        F.sort_array(F.collect_list(node)).alias("nodes")
    )
    boilerplate = layouts.withColumn(
        "noise", F.arrow_udf(detect_boilerplate, "array<int>")("nodes")
    ).drop("nodes")
    return materialize(boilerplate.where("size(noise) > 0"))


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each input row's id, URL and ``text``: its non-boilerplate blocks, space-separated.

    Character references are decoded and whitespace is collapsed. Null or empty HTML yields empty
    text. Pages without a host are filtered by their markup alone. Duplicate rows get the same text
    and count once in the tree. Other columns are ignored, and empty input returns no rows.
    """

    def extract_blocks(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_indexed_blocks(html) for html in htmls.to_pylist()],
            _PAGE_BLOCKS_TYPE,
        )

    boilerplate = _find_boilerplate_by_layout(
        _build_outlines(pages, url_column, html_column), min_importance
    )
    return_schema = "layout long, blocks array<struct<place: int, text: string>>"
    parsed = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).alias("url"),
        extract_host(url_column).alias("host"),
        map_texts(html_column, extract_blocks, return_schema).alias("page"),
    )
    annotated = parsed.select("id", "url", "host", "page.*").join(
        boilerplate, ["host", "layout"], "left"
    )
    content_sql = "filter(blocks, block -> NOT nvl(array_contains(noise, block.place), false)).text"
    return annotated.selectExpr("id", "url", f"array_join({content_sql}, ' ')").toDF(
        id_column, url_column, "text"
    )
