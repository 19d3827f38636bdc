"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

A host's pages are merged into one tree, where each node represents the container at the same path
across pages. A node's importance depends on how much its layout (presentation) and its text
(content) vary between pages. Both are measured as entropies.

The tree is a DataFrame with one row per node, built by aggregation so that no task has to collect
an entire host. Each page is then joined to its nodes' statistics, which are used to prune it.
"""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wattmill.llm.compression import compress_text, decompress_in_batches
from wattmill.llm.corpus import KEY_TYPE, row_key, text_or_empty, join_document_results
from wattmill.llm.html_outline import Node, PageOutline, parse_outline
from wattmill.llm.runtime import prepare_executors, store
from wattmill.llm.url_filter import url_host
from wattmill.operators.salting import salted_join

_BATCH_BYTES = 2 << 20
# Each additional layout of a node multiplies the weight of its content score by this factor.
_ATTENUATION = 0.9


class StyleNode(NamedTuple):
    """Site-wide statistics for one node. The defaults describe a node found on a single page."""

    n_pages: int = 1
    layout_entropy: float = 0.0
    content_entropy: float = 0.0


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.5, trust_markup: bool = True
) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``, the content blocks joined by spaces.

    A subtree is pruned if its importance is less than ``min_importance`` times that of the page's
    most important content. Ads and user comments vary as much as articles do, so ``trust_markup``
    also excludes nodes whose tag or class marks them as boilerplate, and nodes outside the article
    containing the page title. For a host with a single page, markup and link density are the only
    available signals.

    Null or empty HTML produces an empty string; long or deeply nested HTML is parsed in full. A
    page whose URL is null or has no host is treated as its own site. Rows with the same id, host
    and HTML count as one page but are all preserved; ids may be null or duplicated. Other columns
    pass through, except that an existing ``text`` is overwritten. Empty input gives an empty
    result.
    """
    prepare_executors(pages.sparkSession)
    html = F.make_valid_utf8(text_or_empty("html"))
    host = url_host()
    key = row_key("page_id", host, html)
    keyed_pages = pages.select(key.alias("doc"), host.alias("host"), html.alias("html"))
    schema = f"doc {KEY_TYPE}, path bigint, layout bigint, blocks map<bigint, int>"
    raw_nodes = keyed_pages.filter("host != ''").mapInArrow(_extract_nodes, schema)
    nodes = store(raw_nodes.dropDuplicates(["doc", "path"]))

    tree = store(build_style_tree(nodes))
    sizes = tree.withColumnRenamed("n_pages", "group_size")
    node_styles = salted_join(
        nodes.select("doc", "path"), tree, ["path"], "doc", sizes=sizes
    )
    styles = F.collect_list(F.struct("path", *StyleNode._fields)).alias("styles")
    page_styles = store(node_styles.groupBy("doc").agg(styles))

    @F.arrow_udf("string")
    def extract_text_udf(
        hosts: pa.Array, frames: pa.Array, trees: pa.Array
    ) -> pa.Array:
        texts = []
        for rows, sources in decompress_in_batches(frames, _BATCH_BYTES):
            for site, source, records in zip(
                hosts[rows].tolist(), sources, trees[rows].tolist()
            ):
                page = parse_outline(site, source.decode())
                styles_by_path = {
                    style.pop("path"): StyleNode(**style) for style in records or []
                }
                selected = select_content_nodes(
                    page, styles_by_path, min_importance, trust_markup
                )
                texts.append(
                    " ".join(
                        block.text for block in page.blocks if block.node in selected
                    )
                )
        return pa.array(texts, pa.string())

    def derive_columns(result: Column) -> dict[str, Column]:
        return {"text": extract_text_udf(host, "html", result["styles"])}

    return join_document_results(
        pages, key, page_styles, derive_columns, {"html": compress_text(html)}
    ).drop("html")


def build_style_tree(nodes: DataFrame) -> DataFrame:
    """Compute the ``StyleNode`` fields for each ``path`` that occurs on multiple pages.

    ``layout_entropy`` is the entropy of the node's layouts across pages. A block that appears in
    the node on n pages has entropy log n; ``content_entropy`` is the mean of these block entropies,
    weighted by character count.
    """
    count = F.col("count")
    layouts = nodes.groupBy("path", "layout").count().groupBy("path")
    layout_entropy = F.log(F.sum(count)) - F.sum(count * F.log(count)) / F.sum(count)
    layout_stats = layouts.agg(
        F.sum(count).alias("n_pages"), layout_entropy.alias("layout_entropy")
    )

    blocks = nodes.select("path", F.explode("blocks").alias("block", "chars"))
    block_stats = blocks.groupBy("path", "block").agg(
        F.count("*").alias("count"), F.sum("chars").alias("chars")
    )
    content_entropy = F.sum(F.col("chars") * F.log(count)) / F.sum("chars")
    content_stats = block_stats.groupBy("path").agg(
        content_entropy.alias("content_entropy")
    )
    return (
        layout_stats.filter("n_pages > 1")
        .join(content_stats, "path", "left")
        .fillna(0.0)
    )


def select_content_nodes(
    page: PageOutline,
    styles: dict[int, StyleNode],
    min_importance: float,
    trust_markup: bool,
) -> set[Node]:
    """Return the nodes whose direct text is part of the page's main content."""
    chars, link_chars = Counter(), Counter()
    for node, text, link_density in page.blocks:
        chars[node] += len(text)
        if not (trust_markup and node.in_article):
            link_chars[node] += len(text) * link_density
    boilerplate = _find_boilerplate_nodes(page, chars) if trust_markup else set()
    chars = Counter(
        {node: count for node, count in chars.items() if node not in boilerplate}
    )
    if not chars:
        return set()

    stats = {node: styles.get(node.path, StyleNode()) for node in page.nodes}
    n_site_pages = stats[page.nodes[0]].n_pages
    base_scores = {
        node: _content_diversity(stats[node], n_site_pages)
        * (1 - link_chars[node] / count)
        for node, count in chars.items()
    }
    scores = {
        node: _adjust_for_layout_entropy(score, stats[node])
        for node, score in base_scores.items()
    }

    # Score subtrees bottom-up, using the mean importance weighted by character count.
    weights = chars.copy()
    weighted_sums = Counter({node: base_scores[node] * chars[node] for node in chars})
    subtree_scores = {}
    for node in reversed(page.nodes):
        if weights[node]:
            subtree_scores[node] = _adjust_for_layout_entropy(
                weighted_sums[node] / weights[node], stats[node]
            )
            weights[node.parent] += weights[node]
            weighted_sums[node.parent] += weights[node] * subtree_scores[node]

    threshold = min_importance * max(scores.values())
    for node in scores:
        # Keep an article's direct text even if most of the site's pages duplicate it.
        if trust_markup and node.in_article and not node.parent.in_article:
            scores[node] = subtree_scores[node] = 1
    # Never prune the main content node or its ancestors, however much boilerplate surrounds it.
    node = max(
        (node for node in scores if scores[node] >= threshold),
        key=lambda n: scores[n] * chars[n],
    )
    while node:
        subtree_scores[node], node = math.inf, node.parent
    unpruned = {None}
    for node in page.nodes:
        if node.parent in unpruned and subtree_scores.get(node, -1) >= threshold:
            unpruned.add(node)
    content_nodes = {
        node for node in scores if node in unpruned and scores[node] >= threshold
    }
    return (
        _restrict_to_titled_articles(content_nodes) if trust_markup else content_nodes
    )


def _restrict_to_titled_articles(nodes: set[Node]) -> set[Node]:
    """Keep only nodes in titled articles, provided titles exist and all are inside articles."""
    titled_articles = {node.article for node in nodes if node.holds_title}
    if not titled_articles or None in titled_articles:
        return nodes
    return {node for node in nodes if node.article in titled_articles}


def _content_diversity(style: StyleNode, n_site_pages: int) -> float:
    """Score a node's content from 0 (identical on all pages) to 1 (different on every page).

    A rare node that matches on two or three pages of a large site indicates duplicate pages rather
    than a template, so the entropy is normalized by at least eight pages if the site has that many.
    """
    max_entropy = math.log(max(style.n_pages, min(n_site_pages, 8)))
    return (
        max(round(1 - style.content_entropy / max_entropy, 9), 0) if max_entropy else 1
    )


def _adjust_for_layout_entropy(score: float, style: StyleNode) -> float:
    """Boost a node's importance score according to how much its layout varies across pages."""
    n_layouts = math.exp(round(style.layout_entropy, 9))
    content_weight = _ATTENUATION ** (n_layouts - 1)
    return max(
        score, content_weight * score + (1 - content_weight) * (1 - 1 / n_layouts)
    )


def _find_boilerplate_nodes(page: PageOutline, chars: Counter) -> set[Node]:
    """Return nodes marked as boilerplate and their descendants, except main content wrappers."""
    subtree_chars = chars.copy()
    landmarks = {node for node in page.nodes if node.holds_landmark}
    for node in reversed(page.nodes):
        subtree_chars[node.parent] += subtree_chars[node]
        if node in landmarks:
            landmarks.add(node.parent)
    boilerplate = set()
    for node in page.nodes:
        is_wrapper = node in landmarks and 2 * subtree_chars[node] > subtree_chars[None]
        if node.parent in boilerplate or (node.is_furniture and not is_wrapper):
            boilerplate.add(node)
    return boilerplate


def _extract_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices = []
        paths = []
        layouts = []
        blocks = []
        for i, (host, html) in enumerate(
            zip(batch["host"].tolist(), batch["html"].tolist())
        ):
            page = parse_outline(host, html)
            node_blocks = {node: {} for node in page.nodes}
            for node, text, _ in page.blocks:
                # Strip digits so that lines such as "Updated 3 days ago" match across pages.
                node_blocks[node][
                    _hash(text.encode().translate(None, b"0123456789"))
                ] = len(text)
            row_indices += [i] * len(node_blocks)
            paths += [node.path for node in node_blocks]
            layouts += [_hash(" ".join(node.layout).encode()) for node in node_blocks]
            blocks += node_blocks.values()
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices),
                "path": pa.array(paths, pa.int64()),
                "layout": pa.array(layouts, pa.int64()),
                "blocks": pa.array(blocks, pa.map_(pa.int64(), pa.int32())),
            }
        )


def _hash(data: bytes) -> int:
    return xxh3_64_intdigest(data) >> 1
