"""Main content extraction from web pages using tag-path ratios.

The paragraphs of an article share a root-to-leaf tag path, which has more text and punctuation, in
total and per block, than the paths of menus and notices (Wu et al., *Web news extraction via path
ratios*, 2013). Each page is scored independently, so no shuffle is needed.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from emberloom.functions.evaluation import once
from emberloom.llm.frames import sanitize_utf8
from emberloom.llm.markup import HEADING_TAGS, Page, TagPath
from emberloom.llm.tasks import map_texts

THRESHOLD = 0.5

# Sentence and clause punctuation of the Latin, East Asian, Arabic and Indic scripts.
_PUNCTUATION = ".,;:!?。，、；！？،؟।"
# Layout elements. Paths in the same container pool their ratios.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LANDMARK_TAGS = frozenset({"article", "main"})
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Smoothing weights: the fraction of a container's ratio propagated to its parent, and the boosts
# for paths in an article or main element and for paths in the headline's container.
_PARENT_WEIGHT = 0.2
_LANDMARK_WEIGHT = 8.0
_HEADLINE_WEIGHT = 4.0


@dataclass
class _PathTotals:
    """Aggregate counts for the text blocks of one tag path."""

    blocks: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0

    def ratio(self, total: float) -> float:
        """Return the geometric mean of ``total`` and its per-block average."""
        return total / math.sqrt(self.blocks)


def _path_totals(page: Page) -> dict[TagPath, _PathTotals]:
    totals = defaultdict(_PathTotals)
    for block in page.blocks:
        total = totals[block.path]
        total.blocks += 1
        total.length += len(block.text)
        total.linked += block.linked
        total.punctuation += sum(map(block.text.count, _PUNCTUATION))
    return dict(totals)


def _with_descendants(page: Page, paths: set[TagPath]) -> set[TagPath]:
    for path in page.paths:
        if path.parent in paths:
            paths.add(path)
    return paths


def _with_ancestors(page: Page, paths: set[TagPath]) -> set[TagPath]:
    for path in reversed(page.paths[1:]):
        if path in paths:
            paths.add(path.parent)
    return paths


def _find_boilerplate_paths(
    page: Page, totals: dict[TagPath, _PathTotals], landmark_paths: set[TagPath]
) -> set:
    """Return the paths that the page's markup identifies as boilerplate.

    Forms and elements with names such as ``with-sidebar`` are exempt when they wrap the article.
    """
    subtree_length = Counter({path: total.length for path, total in totals.items()})
    for path in reversed(page.paths[1:]):
        subtree_length[path.parent] += subtree_length[path]
    headlines = {path for path in totals if path.tag == "h1"}
    main_paths = {path for path in page.paths if path.tag == "main"}
    wrappers = _with_ancestors(page, main_paths | headlines & landmark_paths)
    half_length = subtree_length[page.paths[0]] / 2
    wrappers |= {
        path
        for path in _with_ancestors(page, headlines)
        if subtree_length[path] > half_length
    }

    def is_boilerplate(path: TagPath) -> bool:
        is_page_header = (
            "header" in (path.tag, *path.names) and path not in landmark_paths
        )
        has_hint = (
            is_page_header
            or path.tag == "form"
            or bool(path.names & _BOILERPLATE_NAMES)
        )
        return path.tag in _BOILERPLATE_TAGS or has_hint and path not in wrappers

    return _with_descendants(page, set(filter(is_boilerplate, page.paths)))


def _assign_containers(page: Page) -> dict[TagPath, TagPath]:
    """Map each path to the container that its direct text belongs to.

    An article is a single container. Containers repeated under a parent are treated as paragraphs.
    """
    root, *descendants = page.paths
    enclosing, containers = {root: root}, {root: root}
    for path in descendants:
        outer = enclosing[path.parent]
        enclosing[path] = (
            path if path.tag in _CONTAINER_TAGS and outer.tag != "article" else outer
        )
        containers[path] = (
            outer if path.elements > path.parent.elements else enclosing[path]
        )
    return containers


def _smooth_ratios(
    page: Page, containers: dict[TagPath, TagPath], ratios: dict[TagPath, float]
) -> dict:
    """Sum ratios by container, then propagate them up the tree with decay and down in full."""
    pooled = Counter()
    for path, ratio in ratios.items():
        pooled[containers[path]] += ratio
    for path in reversed(page.paths[1:]):
        decay = _PARENT_WEIGHT if path.tag in _CONTAINER_TAGS else 1.0
        pooled[path.parent] = max(pooled[path.parent], decay * pooled[path])
    for path in page.paths[1:]:
        pooled[path] = max(pooled[path], pooled[path.parent])
    return {path: pooled[containers[path]] for path in ratios}


def score_paths(page: Page) -> dict[TagPath, float]:
    """Return a content score from 0 to 1 for each path with text, excluding boilerplate paths."""
    totals = _path_totals(page)
    containers = _assign_containers(page)
    landmark_paths = _with_descendants(
        page, {path for path in page.paths if path.tag in _LANDMARK_TAGS}
    )
    for path in _find_boilerplate_paths(page, totals, landmark_paths):
        totals.pop(path, None)
    headline_scope = _with_descendants(
        page, {containers[path] for path in totals if path.tag == "h1"}
    )

    text_ratios, punct_ratios, non_link_ratios = {}, {}, {}
    for path, total in totals.items():
        non_link_ratios[path] = 1 - total.linked / total.length
        weight = non_link_ratios[path] / math.sqrt(containers[path].elements)
        weight *= _LANDMARK_WEIGHT if path in landmark_paths else 1.0
        weight *= _HEADLINE_WEIGHT if path in headline_scope else 1.0
        text_ratios[path] = weight * total.ratio(total.length)
        punct_ratios[path] = weight * total.ratio(total.punctuation + 1)
    text_ratios, punct_ratios = _smooth_ratios(
        page, containers, text_ratios
    ), _smooth_ratios(page, containers, punct_ratios)
    scores = {
        path: math.sqrt(text_ratios[path] * punct_ratios[path]) for path in totals
    }
    max_score = max(scores.values(), default=0.0) or 1.0
    return {
        path: non_link_ratios[path] * score / max_score
        for path, score in scores.items()
    }


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the blocks whose paths score at least ``threshold``, with the preceding headings."""
    page = Page(html)
    scores = score_paths(page)
    content_blocks, include_heading = [], False
    for path, text, _ in reversed(page.blocks):
        if path in scores:
            is_content = (
                scores[path] >= threshold
                or include_heading
                and path.tag in HEADING_TAGS
            )
            include_heading = is_content and path.tag != "h1"
            if is_content:
                content_blocks.append(text)
    return "\n\n".join(reversed(content_blocks))


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, stripped of boilerplate.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. A path is content if it scores at least ``threshold``
    times the page's best score, so tied paths are all kept. Null, empty and article-less pages
    give an empty string. Each row, including duplicates, is processed independently and without
    truncation. Empty input gives empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = [main_text(html, threshold) for html in html_batch.to_pylist()]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", once(map_texts(sanitize_utf8("html"), extract_batch, "string"))
    )
