"""Extract the main text of web pages using line-based text density.

After stripping the markup, line lengths are summed over a sliding window. The resulting density curve rises sharply
where prose begins and drops to zero where it ends, and the text between those points is the article. This is the
line-block distribution function of Chen (2010); it needs no template and no second page from the same site.

Comments and sidebars are also dense, so the highest-scoring segment is selected first, and others are included only if
they are in the same or a related container. Headlines are too short to reach the density threshold, so they are
recovered from the lines just above the text.
"""

from collections import Counter
from collections.abc import Container
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from overpaint.llm.html_lines import (
    HEADING_TAGS,
    Element,
    Page,
    is_container,
    is_only_header,
    may_wrap_page,
    parse_page,
)
from overpaint.llm.texts import decoded, map_texts, runs


@dataclass(frozen=True)
class LineBlockSettings:
    """Settings for computing the density curve and scoring its segments."""

    # Number of lines summed into one block. This many consecutive blank lines end a segment.
    window: int = 3
    # Density threshold, in non-whitespace characters per block. A page that never reaches it uses its peak instead.
    surge: int = 80
    # Maximum link density. Lines above it are classified as menu entries and treated as blank.
    max_link_share: float = 0.6
    # Score multiplier applied for each article signal: the segment contains the headline, it contains the headline
    # and two full paragraphs, or the page marks it up as its content.
    emphasis: float = 4.0


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    settings: LineBlockSettings = LineBlockSettings(),
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, in page order and joined by a single space.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only pages produce an
    empty string. If two segments tie, the first is selected. Pages are never truncated. Each input row, including
    duplicates, produces one output row without a shuffle. An existing ``text`` column is replaced.
    """

    def extract_batch(batch: list[bytes]) -> list[str]:
        return [extract_page_text(html, settings) for html in decoded(batch)]

    return pages.withColumn("text", map_texts(extract_batch, "string", html_col))


def extract_page_text(
    html: str, settings: LineBlockSettings = LineBlockSettings()
) -> str:
    """Extract the article text from a single page."""
    page = parse_page(html)
    in_article = _element_mask(
        page, [element for element in page.elements if element.is_article]
    )
    lengths, in_menu, in_boilerplate = _text_lengths(page, in_article, settings)
    if not lengths.any():
        return ""
    containers = _find_containers(page, lengths)
    positions = _rows(containers, lengths, in_article, settings.window)
    density = np.convolve(np.bincount(positions, lengths), np.ones(settings.window))

    # A segment is a run of nonzero density and covers the lines in [first, last).
    segment_starts, segment_ends = runs(density > 0)
    first = np.searchsorted(positions, segment_starts)
    last = np.searchsorted(positions, segment_ends - settings.window, "right")

    def segments_contain(mask: np.ndarray, min_lines: int = 1) -> np.ndarray:
        return _range_sums(mask & (lengths > 0), first, last) >= min_lines

    has_headline = segments_contain(_tag_mask(page, {"h1"}))
    has_content_markup = segments_contain(
        in_article
        | _element_mask(page, [element for element in page.elements if element.is_main])
    )
    signals = np.sum(
        [
            has_headline,
            has_headline & segments_contain(lengths >= settings.surge, 2),
            has_content_markup,
        ],
        axis=0,
    )
    best_segment = np.argmax(
        _range_sums(lengths, first, last) * settings.emphasis**signals
    )
    peaks = np.maximum.reduceat(density, segment_starts)
    is_candidate = (peaks >= min(settings.surge, peaks[best_segment])) | has_headline

    longest_line = first[best_segment] + np.argmax(
        lengths[first[best_segment] : last[best_segment]]
    )
    selected = np.flatnonzero(
        is_candidate
        & segments_contain(
            _same_container_mask(page, containers, in_menu, longest_line)
        )
    )
    body_lines = [
        index
        for index in range(first[selected[0]], last[selected[-1]])
        if lengths[index]
    ]
    headline = _find_headline_above(page, body_lines, in_boilerplate, settings.window)
    return " ".join(page.lines[index].text for index in (*headline, *body_lines))


def _find_headline_above(
    page: Page, body_lines: list[int], in_boilerplate: np.ndarray, window: int
) -> range:
    """If the body has no headline, return the line range of one just above it, in a header, link or own container."""
    start = body_lines[0]
    is_headline = _tag_mask(page, {"h1"}) & ~in_boilerplate
    candidates = [
        index for index in range(max(start - window, 0), start) if is_headline[index]
    ]
    if (
        not candidates
        or is_headline[body_lines].any()
        or page.lines[start].element.tag in HEADING_TAGS
    ):
        return range(0)
    line = page.lines[candidates[-1]]
    ancestor = line.element
    while ancestor.last <= start:
        ancestor = ancestor.parent
    # A site name is marked up like a headline, but its only common ancestor with the body is the page wrapper.
    is_inner = ancestor.is_main or any(
        previous.linked for previous in page.lines[: ancestor.first]
    )
    is_unlinked_child = line.element.parent is ancestor and not line.linked
    return (
        range(line.element.first, candidates[-1] + 1)
        if is_inner or is_unlinked_child
        else range(0)
    )


def _tag_mask(page: Page, tags: Container[str]) -> np.ndarray:
    return np.array([line.element.tag in tags for line in page.lines], bool)


def _element_mask(page: Page, elements: list[Element]) -> np.ndarray:
    """Return a mask of the lines inside any of the given elements."""
    depth = np.zeros(len(page.lines) + 1, int)
    for element in elements:
        depth[element.first] += 1
        depth[element.last] -= 1
    return depth.cumsum()[:-1] > 0


def _range_sums(
    values: np.ndarray, starts: np.ndarray | list[int], ends: np.ndarray | list[int]
) -> np.ndarray:
    prefix_sums = np.concatenate([[0], values.cumsum()])
    return prefix_sums[ends] - prefix_sums[starts]


def _sum_per_element(values: np.ndarray, elements: list[Element]) -> np.ndarray:
    return _range_sums(
        values,
        [element.first for element in elements],
        [element.last for element in elements],
    )


def _text_lengths(
    page: Page, in_article: np.ndarray, settings: LineBlockSettings
) -> tuple[np.ndarray, ...]:
    """Return each line's non-whitespace character count, or 0 for boilerplate and menu entries.

    Also returns two masks: menu entries outside non-header boilerplate, and lines inside non-header boilerplate.
    """
    lengths = np.array(
        [len(line.text) - line.text.count(" ") for line in page.lines], int
    )
    link_lengths = np.array([line.linked for line in page.lines], int)
    is_heading = _tag_mask(page, HEADING_TAGS)
    in_menu = (link_lengths > settings.max_link_share * lengths) & ~(
        in_article & (is_heading | _tag_mask(page, {"p"}))
    )

    boilerplate = _find_boilerplate(
        page, np.where(in_menu | is_heading, 0, lengths), is_heading, settings.surge
    )
    in_header = _element_mask(
        page, [element for element in boilerplate if is_only_header(element)]
    )
    in_boilerplate = _element_mask(
        page, [element for element in boilerplate if not is_only_header(element)]
    )
    is_excluded = in_menu | in_boilerplate | (in_header & ~(in_article & is_heading))
    return np.where(is_excluded, 0, lengths), in_menu & ~in_boilerplate, in_boilerplate


def _find_boilerplate(
    page: Page, prose_lengths: np.ndarray, is_heading: np.ndarray, min_length: int
) -> list[Element]:
    """Return the boilerplate elements, excluding wrappers such as "sidebar-layout" or a form around the body.

    A wrapper contains most of the prose and the headline. If all prose is inside flagged elements, any heading plus two
    full paragraphs is enough for element types known to wrap whole pages.
    """
    flagged = [element for element in page.elements if element.furniture]
    has_most_prose = (
        2 * _sum_per_element(prose_lengths, flagged) > prose_lengths.sum()
    ) & (_sum_per_element(prose_lengths > 0, flagged) > 1)
    may_wrap = np.zeros(len(flagged), bool)
    if has_most_prose.any():
        is_masthead = np.array(
            [
                is_only_header(element) and element.last < len(prose_lengths)
                for element in flagged
            ]
        )
        may_wrap = (
            _sum_per_element(_tag_mask(page, {"h1"}), flagged) > 0
        ) & ~is_masthead
        if (
            not (may_wrap & has_most_prose).any()
            and not prose_lengths[~_element_mask(page, flagged)].any()
        ):
            has_article = (_sum_per_element(is_heading, flagged) > 0) & (
                _sum_per_element(prose_lengths >= min_length, flagged) > 1
            )
            may_wrap = has_article & np.array(list(map(may_wrap_page, flagged)))
    return [
        element
        for element, is_wrapper in zip(flagged, may_wrap & has_most_prose)
        if not is_wrapper
    ] + page.threads


def _find_containers(page: Page, lengths: np.ndarray) -> list[Element]:
    """Return the elements that delimit segments: articles, main elements and multi-line containers outside articles."""

    def is_boundary(element: Element, line_count: int) -> bool:
        if element.is_article or element.is_main:
            return line_count > 0
        return line_count > 1 and is_container(element) and not element.in_article

    line_counts = _sum_per_element(lengths > 0, page.elements)
    return [
        element
        for element, line_count in zip(page.elements, line_counts)
        if is_boundary(element, line_count)
    ]


def _rows(
    containers: list[Element], lengths: np.ndarray, in_article: np.ndarray, gap: int
) -> np.ndarray:
    """Return each line's position after inserting ``gap`` blank lines at container boundaries.

    Lines removed from inside an article leave no gap, since the text continues after them.
    """
    steps = np.append((lengths > 0) | ~in_article, 0).astype(int)
    steps[
        [
            boundary
            for container in containers
            for boundary in (container.first, container.last)
        ]
    ] += gap
    return steps.cumsum()[:-1]


def _same_container_mask(
    page: Page, containers: list[Element], in_menu: np.ndarray, line_index: int
) -> np.ndarray:
    """Return a mask of the lines in the given line's container, in its continuations, or directly alongside them."""
    container_of = {container: container for container in containers}
    for element in page.elements:
        container_of.setdefault(element, container_of.get(element.parent, element))
    line_element = page.lines[line_index].element
    primary = container_of[line_element]
    if primary.is_article:
        return np.array([container_of[line.element] is primary for line in page.lines])

    # The container's parent is also part of the article, unless it wraps the whole page.
    parent = primary.parent if primary.parent and primary.parent.first else None
    paragraph_counts = Counter(
        line.element.parent
        for line in page.lines
        if line.element.tag == line_element.tag
    )

    def is_continuation(other: Element) -> bool:
        same_kind = (other.parent, other.tag, other.classes) == (
            primary.parent,
            primary.tag,
            primary.classes,
        )
        is_prose = paragraph_counts[other] >= (1 if other.tag == "section" else 2)
        return (same_kind and bool(other.classes or other.tag == "section")) or (
            is_prose and other.parent in (primary, parent)
        )

    selected = {
        primary,
        *(
            other
            for other, links in zip(containers, _sum_per_element(in_menu, containers))
            if links < 2 and is_continuation(other)
        ),
    }
    is_sibling = np.array(
        [parent is not None and line.element.parent is parent for line in page.lines]
    )
    return np.array([container_of[line.element] in selected for line in page.lines]) | (
        is_sibling & _tag_mask(page, {"p", *HEADING_TAGS})
    )
