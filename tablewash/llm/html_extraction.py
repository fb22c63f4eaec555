"""Extract the main text of web pages using per-host wrapper induction.

Each host's pages are grouped into cohorts of bounded size, which spreads a large host across many
tasks without sampling. The DOM trees within a cohort are aligned: text that is constant in its slot
is treated as template, and slots that vary are treated as content.

Comments, ads and teasers also vary, and a host may have only one page, so markup and text position
heuristics narrow the varying slots down to the article.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.dom import HEADING_TAGS, PROSE_TAGS, Node, parse_page
from tablewash.llm.frames import to_valid_utf8
from tablewash.llm.url_filter import extract_host
from tablewash.llm.wrappers import find_constant_blocks
from tablewash.operators.group_lookup import GROUP_ROWS, GroupLookup

# Minimum pages that prose must repeat on to count as template. A few may share a headline or sentence by chance.
_MIN_PAGES_FOR_PROSE = 5

# Containers above this link density are treated as navigation.
_MAX_LINK_SHARE = 0.7

# Layout container elements.
_WRAPPER_TAGS = frozenset("main article section div center form table tr td".split())
_NON_BODY_TAGS = _WRAPPER_TAGS | HEADING_TAGS


class _SubtreeStats(NamedTuple):
    """Text statistics for a node and its descendants."""

    chars: int
    link_chars: int
    varying_chars: int
    n_blocks: int
    n_titles: int


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = 32,
    cohort_bytes: int = 8 << 20,
    min_share: float = 0.75,
) -> DataFrame:
    """Parse the full `html` of each row in `pages` and return `page_id`, `url`, `text` and `n_chars`.

    Article blocks have their whitespace collapsed and are joined with two newlines. The text is
    empty if `html` is null or contains no article. Pages whose URL is null or has no host are grouped
    as one host. Duplicate rows are preserved but count as one page. Other columns are ignored, and
    empty input produces empty output.

    Args:
        cohort_pages, cohort_bytes: Approximate limits on the page count and HTML size of a cohort.
        min_share: Minimum fraction of the pages with a slot that must share its text for it to be template.
    """
    pages_with_host = pages.select(
        "page_id",
        "url",
        to_valid_utf8("html").alias("html"),
        extract_host(to_valid_utf8("url")).alias("host"),
    )
    n_cohorts = F.ceil(
        F.greatest(
            F.count("*") / cohort_pages, F.sum(F.octet_length("html")) / cohort_bytes
        )
    )
    host_stats = pages_with_host.groupBy("host").agg(
        F.count("*").alias(GROUP_ROWS), n_cohorts.alias("n_cohorts")
    )
    with_cohort_counts = GroupLookup.measure(
        host_stats.where(F.col("n_cohorts") > 1), ["host"]
    ).join(pages_with_host, "left")
    cohort = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("n_cohorts", F.lit(1))
    )

    # Each cohort arrives as a single batch, unless a heavily duplicated row pushes it over the batch limit.
    def extract_cohort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = extract_host_texts(
                batch["html"].fill_null("").to_pylist(), min_share
            )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    schema = pages_with_host.select(
        "page_id", "url", F.col("html").alias("text")
    ).schema.toNullable()
    extracted = (
        with_cohort_counts.withColumn("cohort", cohort)
        .groupBy("host", "cohort")
        .applyInArrow(extract_cohort, schema)
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_host_texts(htmls: list[str], min_share: float = 0.75) -> list[str]:
    """Return the main text of each page in a small batch from the same host."""
    trees = {html: parse_page(html) for html in sorted(set(htmls))}
    constant_blocks = find_constant_blocks(list(trees.values()), min_share)
    articles = {
        html: _extract_article(tree, constant_blocks) for html, tree in trees.items()
    }
    template_blocks = _find_template_blocks(list(articles.values()), constant_blocks)
    texts = {
        html: "\n\n".join(
            node.text
            for node in article.walk()
            if node.text and node not in template_blocks
        )
        for html, article in articles.items()
    }
    return [texts[html] for html in htmls]


def _extract_article(page: Node, constant_blocks: dict[Node, int]) -> Node:
    """Remove boilerplate from `page` in place and return the subtree containing the article."""
    stats = _compute_subtree_stats(page, constant_blocks)
    _remove_boilerplate(page, stats, stats[page].chars - stats[page].link_chars)
    stats = _compute_subtree_stats(page, constant_blocks)

    article_nodes = [
        node for node in stats if node.tag == "article" and stats[node].chars
    ]
    region = max(
        article_nodes,
        key=lambda node: (stats[node].n_titles > 0, stats[node].chars),
        default=page,
    )
    if (
        not stats[region].n_titles
        and 4 * stats[region].varying_chars < stats[page].varying_chars
    ):
        region = page
    if region is not page:
        return region
    region = next(
        (node for node in stats if node.tag == "main" and stats[node].chars), page
    )
    weights = {
        node: (
            node_stats.varying_chars
            if stats[region].varying_chars
            else node_stats.chars
        )
        for node, node_stats in stats.items()
    }
    return _narrow_to_body(region, weights)


def _narrow_to_body(region: Node, weights: dict[Node, int]) -> Node:
    """Narrow a non-`<article>` region to the span from the title through the longest run of paragraphs.

    This excludes comments and teasers, since each has its own wrapper element.
    """
    nodes = list(region.walk())
    parents = {child: node for node in nodes for child in node.children}
    body_scores = {
        node: sum(
            weights[child] for child in node.children if child.tag not in _NON_BODY_TAGS
        )
        for node in nodes
        if node is region or node.tag in _WRAPPER_TAGS
    }
    body = max(body_scores, key=body_scores.get)
    leading_nodes = nodes[: nodes.index(body)] + body.children[:2]
    headings = [
        node for node in leading_nodes if node.tag in ("h1", "h2") and weights[node]
    ]
    siblings = parents[body].children if body in parents else [body]
    similar_siblings = [
        node
        for node in siblings
        if (node.tag, node.name) == (body.tag, body.name) and body_scores[node]
    ] or [body]
    title = min(
        reversed(headings), key=lambda node: node.tag, default=similar_siblings[0]
    )

    # Prefer a shorter run if it is next to the title, or if the longest run is one item of a later list.
    body_candidates = [
        parents.get(title),
        *(nodes[nodes.index(title) :] if len(similar_siblings) > 2 else ()),
    ]
    body = next(
        (
            node
            for node in body_candidates
            if 4 * body_scores.get(node, 0) >= body_scores[body] > 0
        ),
        body,
    )

    def get_path(node: Node) -> list[Node]:
        return [*get_path(parents[node]), node] if node in parents else [node]

    title_path = get_path(title)
    body_path = get_path(body)
    ancestor = next(node for node in reversed(body_path) if node in title_path)
    if ancestor.tag == "section" and ancestor in parents:
        ancestor = parents[ancestor]
    content_indices = [
        index
        for index, child in enumerate(ancestor.children)
        if child in title_path or child in body_path
    ]
    if ancestor is body:
        content_indices += [
            index
            for index, child in enumerate(body.children)
            if child not in body_scores
        ]
    first = min(content_indices, default=0)
    last = max(content_indices, default=len(ancestor.children))
    trailing_nodes = [
        child
        for child in ancestor.children[last + 1 :]
        if child.tag == "table" or body_scores.get(child, 1)
    ]
    return Node(
        ancestor.tag, children=ancestor.children[first : last + 1] + trailing_nodes
    )


def _compute_subtree_stats(
    page: Node, constant_blocks: dict[Node, int]
) -> dict[Node, _SubtreeStats]:
    stats = {}
    for node in reversed(list(page.walk())):
        if node.text:
            stats[node] = _SubtreeStats(
                len(node.text),
                node.link_chars,
                len(node.text) * (node not in constant_blocks),
                1,
                0,
            )
        elif len(node.children) == 1 and node.tag != "h1":
            stats[node] = stats[node.children[0]]
        else:
            stats[node] = _SubtreeStats(
                *map(
                    sum,
                    zip((0, 0, 0, 0, node.tag == "h1"), *map(stats.get, node.children)),
                )
            )
    return stats


def _remove_boilerplate(
    parent: Node,
    stats: dict[Node, _SubtreeStats],
    page_chars: int,
    is_in_article: bool = False,
) -> None:
    retained_children = []
    for node in parent.children:
        node_stats = stats[node]
        is_prose = node.tag in PROSE_TAGS or node.text and parent.tag in PROSE_TAGS
        if (
            not is_prose
            and not node_stats.n_titles
            and node_stats.link_chars > _MAX_LINK_SHARE * node_stats.chars
        ):
            continue
        # Some sites wrap everything in a form, or name the whole layout after its sidebar.
        contains_article = (
            node_stats.n_titles
            and node_stats.n_blocks > 2
            and 2 * (node_stats.chars - node_stats.link_chars) > page_chars
        )
        if contains_article or node.tag == "main" or not node.is_furniture:
            _remove_boilerplate(
                node,
                stats,
                page_chars,
                is_in_article or node.tag in ("article", "main"),
            )
            retained_children.append(node)
        elif is_in_article:
            retained_children += [title for title in node.walk() if title.tag == "h1"][
                :1
            ]
    parent.children = retained_children


def _find_template_blocks(
    articles: list[Node], constant_blocks: dict[Node, int]
) -> set[Node]:
    """Return the constant blocks, excluding those that are more likely to be article content."""
    prose_groups = [
        group
        for article in articles
        for node in article.walk()
        if (group := _find_prose_blocks(node))
    ]
    prose_blocks = set().union(*prose_groups)
    if 2 * sum(
        len(block.text) for block in prose_blocks & constant_blocks.keys()
    ) > sum(len(block.text) for block in prose_blocks):
        # Most of the prose is constant, so the pages are versions of the same article.
        return constant_blocks.keys() - prose_blocks
    content_candidates = (
        block
        for group in prose_groups
        if group.difference(constant_blocks)
        for block in group & constant_blocks.keys()
    )
    return constant_blocks.keys() - {
        block
        for block in content_candidates
        if constant_blocks[block] < _MIN_PAGES_FOR_PROSE
    }


def _find_prose_blocks(parent: Node) -> set[Node]:
    """Return the text blocks of headings, unnamed paragraphs and unnamed list items directly under `parent`."""
    prose_nodes = (
        node
        for node in parent.children
        if node.tag in PROSE_TAGS and (not node.name or node.tag in HEADING_TAGS)
    )
    return {block for node in prose_nodes for block in node.children if block.text}
