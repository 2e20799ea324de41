"""Extract the main content of web pages with a tree-structured model over DOM nodes.

Short paragraphs carry little signal, and user comments look like article text. Linking each node
to its parent lets the container's features classify both. The model is trained on a bounded
sample of labelled pages; extraction is a single pass over whole pages, with no shuffle.
"""

from collections.abc import Sequence
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import dom
from tillwise.llm.batches import (
    to_list_array,
    map_chunks,
    counts_to_offsets,
    counts_to_run_ids,
)
from tillwise.llm.documents import hash_sample, text_or_empty
from tillwise.llm.tree_model import Forest, TreeModel

MAX_PAGES = 2500

# Tags with the same role share model weights. Unlisted tags are treated as <div>.
_TAG_KINDS = {
    "container": "div",
    "text": dom.TEXT,
    "root": "body",
    "main": "article main",
    "side": "nav aside footer form dialog menu button label",
    "header": "header",
    "title": "h1",
    "heading": "h2",
    "subheading": "h3 h4 h5 h6",
    "paragraph": "p",
    "inset": "blockquote pre figure figcaption",
    "list": "ul ol dl table",
    "item": "li dt dd tr td th thead tbody caption",
}
_KIND = {name: kind for kind, name in enumerate(_TAG_KINDS)}
_FLOW_KINDS = [
    _KIND[name] for name in ("paragraph", "heading", "subheading", "item", "inset")
]
_HEADING_KINDS = [_KIND[name] for name in ("title", "heading", "subheading")]
_KIND_OF_TAG = {
    tag: _KIND[name] for name, tags in _TAG_KINDS.items() for tag in tags.split()
}
# Tag-based bit flags that extend a node's class/id/role hints.
_CONTENT_TAG, _FURNITURE_TAG = 4, 8
_QUANTILES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.999)
# Every feature is categorical, with cardinality below this limit.
_VALUES_PER_FEATURE = 64


class ParsedPages:
    """A batch of pages parsed into a single forest, with per-node features."""

    def __init__(self, htmls: Sequence[str]):
        trees = [dom.parse(html) for html in htmls]
        self.sizes = np.array([len(tree) for tree in trees])
        self.nodes = dom.Node(*zip(*chain.from_iterable(trees), strict=True))
        self._starts, self._pages = counts_to_offsets(self.sizes)[
            :-1
        ], counts_to_run_ids(self.sizes)
        parents = self._starts[self._pages] + self.nodes.parent
        self.forest = Forest(parents, np.array(self.nodes.depth))

    def features(self) -> np.ndarray:
        forest, parents = self.forest, self.forest.parents
        kinds = np.array([_KIND_OF_TAG.get(tag, 0) for tag in self.nodes.tag])
        hints = np.array(self.nodes.hints)
        flags = hints | _CONTENT_TAG * (kinds == _KIND["main"])
        flags |= _FURNITURE_TAG * (kinds == _KIND["side"])

        node_chars = np.array([len(text) for text in self.nodes.text])
        chars = forest.subtree_sums(node_chars)
        n_blocks = forest.subtree_sums(node_chars > 0)
        link_density = forest.subtree_sums(
            np.array(self.nodes.link_chars)
        ) / np.maximum(chars, 1)

        # A <form> or a class such as "has-sidebar" may wrap the article rather than be boilerplate.
        is_h1 = kinds == _KIND["title"]
        is_wrapper = (forest.subtree_sums(is_h1) > 0) & (
            2 * chars > self._page_max(chars)
        )
        flags[is_wrapper] &= dom.CONTENT_NAME | _CONTENT_TAG
        hints &= flags
        ancestor_flags = forest.inherited_flags(flags)
        is_boilerplate = (flags & _FURNITURE_TAG > 0) | (hints == dom.FURNITURE_NAME)
        is_candidate = ~is_boilerplate & ~forest.inherited_flags(is_boilerplate)
        has_content_hint = (flags | ancestor_flags) & (
            dom.CONTENT_NAME | _CONTENT_TAG
        ) > 0

        node_score = (node_chars - self.nodes.link_chars) * np.where(
            is_candidate, 1000, 1
        )
        subtree_score = forest.subtree_sums(node_score)
        paragraph_score = np.bincount(
            parents, subtree_score * (n_blocks == 1), len(parents)
        )

        preceding_score = np.cumsum(node_score) - node_score
        preceding_score -= preceding_score[self._starts][self._pages]
        relative_pos = preceding_score / self._page_max(subtree_score + 1e-9)
        title_relation, container_relation = self._around_title(
            kinds, is_candidate & (link_density < 0.5), relative_pos <= 0.5
        )

        is_leaf = np.bincount(parents, forest.depths > 0, len(parents)) == 0
        first_child_kinds = np.where(is_leaf, _KIND["root"], np.roll(kinds, -1))
        is_flow = np.isin(kinds, _FLOW_KINDS)
        node_type = np.select(
            [kinds == _KIND["text"], is_flow, n_blocks <= 1], [0, 1, 2], 3
        )
        base_features = [
            hints,
            ancestor_flags,
            forest.nearest_set(flags),
            2 * self._page_max(has_content_hint & is_candidate) + has_content_hint,
            title_relation,
            container_relation,
            first_child_kinds,
            kinds[parents],
            np.digitize(relative_pos, _QUANTILES),
            np.digitize(link_density, _QUANTILES),
            np.digitize(
                subtree_score / self._page_max(subtree_score + 1e-9), _QUANTILES
            ),
            np.digitize(
                paragraph_score / self._page_max(paragraph_score + 1e-9), _QUANTILES
            ),
            np.digitize(chars, (1, 20, 60, 150, 400, 1000)),
        ]
        # Boilerplate differs from its parent's label far more often than other nodes of its kind.
        edge_kinds = np.where(is_boilerplate, _KIND["side"], kinds)
        columns = np.column_stack(
            [edge_kinds, *[4 * values + node_type for values in base_features]]
        )
        return columns + _VALUES_PER_FEATURE * np.arange(columns.shape[1])

    def texts(self, is_content: np.ndarray) -> list[str]:
        """Return each page's selected text blocks, joined by spaces."""
        return [
            " ".join(
                filter(
                    None, compress(self.nodes.text[start:end], is_content[start:end])
                )
            )
            for start, end in pairwise(counts_to_offsets(self.sizes))
        ]

    def _around_title(
        self, kinds: np.ndarray, is_prose: np.ndarray, in_first_half: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each node's position relative to the title and its container as two features.

        The title is the last <h1> in the first half of the prose, falling back to the first <h1>,
        then to the first <h2> in the first half. Its container is its nearest ancestor that also
        contains body text.
        """
        forest = self.forest
        parents = self.forest.parents
        node_ids = np.arange(len(kinds))
        is_h1, is_h2 = (
            is_prose & (kinds == _KIND[name]) for name in ("title", "heading")
        )
        title = self._page_max(node_ids * (is_h1 & in_first_half))
        title = np.where(title > 0, title, self._page_first(is_h1))
        title_is_h1 = title > 0
        title = np.where(title_is_h1, title, self._page_first(is_h2 & in_first_half))
        has_title = forest.subtree_sums((node_ids == title) & (title > 0)) > 0
        title_relation = np.select(
            [title == 0, has_title, node_ids < title], [0, 1, 2], 3
        )

        in_heading = forest.inherited_flags(np.isin(kinds, _HEADING_KINDS))
        has_body = (
            forest.subtree_sums(is_prose & (kinds == _KIND["text"]) & ~in_heading) > 0
        )
        container = self._page_max(
            node_ids * (has_title & has_body | (forest.depths == 0))
        )
        is_container = has_title & (node_ids == container)
        conditions = [
            title == 0,
            is_container,
            is_container[parents],
            forest.inherited_flags(is_container),
        ]
        container_relation = np.select(
            conditions, range(len(conditions)), len(conditions) + title_relation
        )
        return (
            8 * title_is_h1 + 2 * title_relation + has_title[parents],
            8 * title_is_h1 + container_relation,
        )

    def _page_max(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self._starts)[self._pages]

    def _page_first(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of the first matching node on each node's page, or 0 if none match."""
        end = len(mask)
        return -self._page_max(-np.where(mask, np.arange(end), end)) % end


def train(labelled: DataFrame, max_pages: int = MAX_PAGES) -> TreeModel:
    """Fit the model on a hash-based sample of at most ``max_pages`` rows of ``html``.

    Elements with ``data-content="1"`` are main content and those with ``data-content="0"`` are not.
    Others inherit their parent's label; an unannotated <body> is not content. Null pages are
    treated as empty and duplicates count once. A model trained on no pages extracts nothing.
    """
    n_features = ParsedPages([""]).features().shape[1]

    def featurize_chunk(chunk: pa.RecordBatch) -> list:
        pages = ParsedPages(chunk["html"].to_pylist())
        nodes = pages.nodes
        matrix = np.column_stack(
            [nodes.parent, nodes.depth, nodes.label, pages.features()]
        )
        return [
            chunk["order"],
            to_list_array(matrix.ravel(), pages.sizes * matrix.shape[1]),
        ]

    sample = hash_sample(
        labelled.select(text_or_empty("html").alias("html")), "html", max_pages
    )
    feature_table = map_chunks(
        sample, featurize_chunk, "order bigint, nodes array<int>"
    ).toArrow()
    page_arrays = feature_table.sort_by("order")["nodes"].combine_chunks()
    matrix = (
        page_arrays.flatten().to_numpy().reshape(-1, 3 + n_features).astype(np.int64)
    )
    parents, depths, labels = matrix[:, :3].T
    page_starts = np.flatnonzero(depths == 0)[np.cumsum(depths == 0) - 1]
    forest = Forest(page_starts + parents, depths)
    return TreeModel.fit(
        forest, matrix[:, 3:], labels, n_features * _VALUES_PER_FEATURE, len(_KIND)
    )


def extract(pages: DataFrame, model: TreeModel, threshold: float = 0.5) -> DataFrame:
    """Extract main content as ``(page_id, url, text)`` from each ``(page_id, url, html)`` row.

    Blocks whose marginal probability of being main content exceeds the threshold are joined in
    document order. Character references are decoded and whitespace is collapsed. Null and empty
    pages produce empty text, malformed HTML is parsed on a best-effort basis, and there is no limit
    on page length or depth. Rows are processed independently, so duplicates and null ids or URLs
    pass through. Other columns are ignored, and empty input returns an empty result.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> list:
        parsed = ParsedPages(chunk["html"].to_pylist())
        is_content = model.marginals(parsed.forest, parsed.features()) > threshold
        return [chunk["page_id"], chunk["url"], parsed.texts(is_content)]

    typed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    return map_chunks(
        typed_pages, extract_chunk, "page_id bigint, url string, text string"
    )
