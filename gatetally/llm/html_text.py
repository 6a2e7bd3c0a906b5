"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Prose has many characters per tag
and few links, so the node with the largest sum of child densities is taken as the article. Density cannot distinguish
an article from a long reader comment, so elements whose markup identifies them as boilerplate are pruned first.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gatetally.llm.columns import utf8
from gatetally.llm.page_tree import (
    ADVERT_LABELS,
    HEADINGS,
    TEXT_NODE_TAG,
    Node,
    parse_page,
)
from gatetally.llm.transfer import limit_arrow_batch_size

# Tags and labels (words in a class, id or role attribute) that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_LABELS = ADVERT_LABELS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup recommended related replies reply respond share sidebar signup social subscribe toolbar widget".split()
)
# Labels that identify a header as part of the article.
CONTENT_LABELS = frozenset("article entry post story".split())
# Tags that represent a single passage, never the container of an article.
PASSAGE_TAGS = HEADINGS | frozenset("blockquote dd dl figure li ol p pre ul".split())

# Density sum multiplier for an <article>, or for an element with both a headline and paragraphs as children.
_ARTICLE_WEIGHT = 3
# Additional subtrees must reach this fraction of the best density sum, so an isolated dense line is not selected.
_SIDE_SHARE = 0.5
_MENU_LINK_SHARE = 0.8
# A line with a link and at most this many characters may be a comment's author, date or reply button.
_BYLINE_CHARS = 60


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column by applying :func:`main_text` to each row's full ``html``.

    All rows and other columns are preserved. Null HTML or a page without content yields an empty string.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py().decode(errors="replace")) for page in html],
            pa.string(),
        )

    return limit_arrow_batch_size(pages).withColumn("text", extract(utf8("html")))


def main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, with entities decoded and whitespace collapsed."""
    nodes = _remove_comment_threads(_remove_boilerplate(parse_page(html)))
    content_roots = _select_content_nodes(nodes, *measure_densities(nodes))
    content_nodes = _select_with_descendants(nodes, content_roots.__contains__)
    menu_nodes = _select_with_descendants(
        nodes, lambda node: node in content_nodes and _is_menu(node)
    )
    return "\n".join(
        node.text
        for node in nodes
        if node.text and node in content_nodes and node not in menu_nodes
    )


def measure_densities(nodes: list[Node]) -> tuple[dict[Node, float], dict[Node, float]]:
    """Roll up subtree counts in place, then return each node's composite density and sum of child densities."""
    for node in reversed(nodes[1:]):
        parent = node.parent
        # A text node counts as a tag only when a break separates it from other content in its block.
        parent.tags += node.tags + (node.tag != TEXT_NODE_TAG or parent.chars > 0)
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.links += node.links
    page_link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    density = {node: _composite_density(node, page_link_ratio) for node in nodes}
    density_sum = dict.fromkeys(nodes, 0.0)
    for node in nodes[1:]:
        density_sum[node.parent] += density[node]
    return density, density_sum


def _composite_density(node: Node, page_link_ratio: float) -> float:
    """Compute characters per tag, scaled by a log factor that falls to zero as links dominate the text and tags."""
    if node.chars == 0:
        return 0.0
    tags = max(node.tags, 1)
    links = max(node.links, 1)
    link_chars = max(node.link_chars, 1)
    noise = (
        node.chars / max(node.chars - node.link_chars, 1) * link_chars
        + page_link_ratio * node.chars
    )
    return (
        node.chars
        / tags
        * math.log(node.chars / link_chars * tags / links, math.log(noise + math.e))
    )


def _select_content_nodes(
    nodes: list[Node], density: dict[Node, float], density_sum: dict[Node, float]
) -> set[Node]:
    """Select the subtree with the highest weighted density sum, plus the best subtree of each dense branch.

    The density threshold is the minimum density on the path from the top-scoring subtree to the body.
    """
    titled = {node.parent for node in nodes if _is_headline(node)} & {
        node.parent for node in nodes if node.tag == "p"
    }
    boosted = {node for node in nodes[1:] if node.tag == "article" or node in titled}
    scores = {
        node: density_sum[node] * (_ARTICLE_WEIGHT if node in boosted else 1)
        for node in nodes
    }
    best_in_subtree = {node: node for node in nodes}
    for node in reversed(nodes[1:]):
        if scores[best_in_subtree[node]] > scores[best_in_subtree[node.parent]]:
            best_in_subtree[node.parent] = best_in_subtree[node]
    best = best_in_subtree[nodes[0]]
    path = list(_iter_path_to_root(best))
    threshold = min(density[node] for node in path)

    # Keep an article's sections together, and limit the search to the enclosing <article> or <main> element.
    scope = next((node for node in path if node.tag in ("article", "main")), nodes[0])
    if scope.tag == "article":
        return {scope} | _find_adjacent_headline(nodes, scope)
    selected, dense_nodes = {best}, {scope}
    for node in nodes:
        if node.parent in dense_nodes and density[node] >= threshold:
            dense_nodes.add(node)
            candidate = best_in_subtree[node]
            if (
                candidate.tags - candidate.links > 1
                and density_sum[candidate] >= _SIDE_SHARE * density_sum[best]
            ):
                selected.add(candidate)
    return (
        selected
        | _find_related_siblings(nodes, path)
        | _find_content_after_headline(nodes, path[: path.index(scope) + 1])
    )


def _find_related_siblings(nodes: list[Node], path: list[Node]) -> set[Node]:
    """Find siblings similar to the best subtree: other passages, or sections with the same tag and labels."""
    best = path[0]
    if best.tag in PASSAGE_TAGS:
        container = next(node for node in path if node.tag not in PASSAGE_TAGS)
        content_tags = PASSAGE_TAGS | {"table", TEXT_NODE_TAG}
        return {
            node
            for node in nodes
            if node.parent is container and node.tag in content_tags
        }
    if best.labels or best.tag == "section":
        return {
            node
            for node in nodes
            if (node.parent, node.tag, node.labels)
            == (best.parent, best.tag, best.labels)
        }
    return set()


def _find_preceding_headline(nodes: list[Node], subtree: Node) -> Node | None:
    """Return the last headline before ``subtree``, or None if there is none or the subtree has its own ``h1``."""
    if subtree in _select_with_ancestors(nodes, lambda node: node.tag == "h1"):
        return None
    return next(
        (
            node
            for node in reversed(nodes[: nodes.index(subtree)])
            if _is_headline(node)
        ),
        None,
    )


def _find_adjacent_headline(nodes: list[Node], subtree: Node) -> set[Node]:
    headline = _find_preceding_headline(nodes, subtree)
    return {headline} if subtree.parent in _iter_path_to_root(headline) else set()


def _find_content_after_headline(nodes: list[Node], path: list[Node]) -> set[Node]:
    """Find the rest of an article whose headline precedes the best subtree, within the topmost node of ``path``.

    The content runs from the headline to the end of the element it opens, or to the first branch containing a menu.
    A menu between the headline and the subtree suggests that the headline is the site title. In that case, return only
    the headline, and only if it is adjacent to the subtree.
    """
    best, best_idx = path[0], nodes.index(path[0])
    headline = _find_preceding_headline(nodes, best)
    headline_path = set(_iter_path_to_root(headline))
    container = next((node for node in path if node in headline_path), None)
    if container is None:
        return set()
    intro_nodes = nodes[nodes.index(headline) : best_idx]
    if any(_is_menu(node) for node in intro_nodes):
        return _find_adjacent_headline(nodes, best)
    selected = {node for node in intro_nodes if node.text}
    if container.parent and not any(
        node.text for node in nodes[nodes.index(container) : nodes.index(headline)]
    ):
        ancestors = set(path[1 : path.index(container) + 1])
        contains_menu = _select_with_ancestors(nodes, _is_menu)
        branches = (
            node
            for node in nodes[best_idx:]
            if node.parent in ancestors and node is not best
        )
        selected.update(takewhile(lambda branch: branch not in contains_menu, branches))
    return selected


def _remove_comment_threads(nodes: list[Node]) -> list[Node]:
    """Remove unlabeled reader comments, detected as similar siblings that each have a linked byline and longer text.

    To avoid removing the article itself, only consider nodes after an element with both a headline and paragraphs.
    """
    contains_prose = {
        node.parent.parent
        for node in nodes
        if node.chars > _BYLINE_CHARS and node.parent.tag == "p"
    }
    article = next(
        (
            node.parent
            for node in reversed(nodes)
            if node.tag == "h1" and node.parent in contains_prose
        ),
        None,
    )
    if article is None:
        return nodes
    article = next(
        (node for node in _iter_path_to_root(article) if node.tag == "article"), article
    )
    in_article = _select_with_descendants(nodes, {article}.__contains__)
    trailing = [
        node for node in nodes[nodes.index(article) :] if node not in in_article
    ]
    contains_byline = _select_with_ancestors(
        trailing,
        lambda n: n.links and n.chars <= _BYLINE_CHARS and n.parent.tag not in HEADINGS,
    )
    posts = contains_byline & _select_with_ancestors(
        trailing, lambda n: n.chars - n.link_chars > _BYLINE_CHARS
    )
    counts = Counter(
        (post.parent, post.tag, post.labels) for post in posts if post.tag != "p"
    )
    threads = {
        parent for (parent, _, _), count in counts.items() if count > 1
    }.difference(_iter_path_to_root(article))
    comment_nodes = _select_with_descendants(trailing, threads.__contains__)
    return [node for node in nodes if node not in comment_nodes]


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    char_counts = dict.fromkeys(nodes, 0)
    for node in reversed(nodes[1:]):
        char_counts[node.parent] += char_counts[node] + node.chars
    contains_main = _select_with_ancestors(nodes, lambda node: node.tag == "main")
    contains_h1 = _select_with_ancestors(nodes, lambda node: node.tag == "h1")
    in_article = _select_with_descendants(
        nodes, lambda node: node.tag in ("article", "main")
    )
    in_titled_article = _select_with_descendants(
        nodes, lambda node: node.tag == "article" and node in contains_h1
    )

    def is_boilerplate(node: Node) -> bool:
        markers = (node.labels & BOILERPLATE_LABELS) | ({node.tag} & BOILERPLATE_TAGS)
        # Per the HTML standard, an <article> nested in the one with the headline is a comment on it.
        if (
            node.tag == "article"
            and node.parent in in_titled_article
            and node not in contains_h1
        ):
            return True
        if not markers or node in contains_main:
            return False
        if (
            markers == {"header"}
            and node in contains_h1
            and (node in in_article or node.labels & CONTENT_LABELS)
        ):
            return False
        # Forms and elements with layout classes such as "with-sidebar" may wrap the whole page.
        may_wrap = node.tag in ("article", "div", "form", "section") and not markers & {
            "header",
            "masthead",
            "banner",
        }
        return not (
            may_wrap
            and node in contains_h1
            and 2 * char_counts[node] >= char_counts[nodes[0]]
        )

    boilerplate_nodes = _select_with_descendants(nodes, is_boilerplate)
    return [node for node in nodes if node not in boilerplate_nodes]


def _is_headline(node: Node) -> bool:
    return node.tag == "h1" and not node.links


def _is_menu(node: Node) -> bool:
    """Return whether a node has multiple links and consists mostly of link text."""
    return node.links > 1 and node.link_chars >= _MENU_LINK_SHARE * node.chars


def _select_with_descendants(
    nodes: list[Node], predicate: Callable[[Node], bool]
) -> set[Node]:
    """Return the nodes that match ``predicate``, along with all their descendants."""
    selected = set()
    for node in nodes:
        if node.parent in selected or predicate(node):
            selected.add(node)
    return selected


def _select_with_ancestors(
    nodes: list[Node], predicate: Callable[[Node], bool]
) -> set[Node]:
    """Return the nodes that match ``predicate``, along with their ancestors in ``nodes``."""
    selected, parents = set(), set()
    for node in reversed(nodes):
        if node in parents or predicate(node):
            selected.add(node)
            parents.add(node.parent)
    return selected


def _iter_path_to_root(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
