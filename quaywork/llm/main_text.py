"""Extract the main text of web pages using composite text density.

Implements Sun, Song and Liao, "DOM based content extraction via text density" (2011).
An element's density is its characters per tag, penalized by its link ratio. The element whose
children have the highest density sum holds the content, and the lowest density on its path to the
body is the threshold for additional content.

Density cannot distinguish an article from other plain prose, such as notices and reader comments,
so elements that the page's markup identifies as boilerplate are excluded before scoring.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from quaywork.llm.corpus import Batches, slices, spread, sanitize_text
from quaywork.llm.furniture import MIN_ARTICLE_CHARS, detect_boilerplate
from quaywork.llm.html_tree import INLINE, Element, Page

_SLICE_BYTES = 1 << 20

# An extra region is included if it is a similar sibling of the best region. If the best region has
# no headline, one with at least this fraction of its density sum is also included.
_EXTRA_REGION_MIN_RATIO = 0.5

# Tags that occur within a text and therefore cannot be its containing region.
_PROSE_TAGS = INLINE.union(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre th".split()
)
_CONTENT_TAGS = _PROSE_TAGS.union("dl figure ol table tbody thead tr ul".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space in
    document order. Null or empty html, or a page without content, yields an empty text.
    Null and duplicate ids and URLs are passed through; other columns are ignored.
    """
    html_df = spread(
        pages.select("page_id", "url", sanitize_text("html").alias("text"))
    )

    def extract(batches: Batches) -> Batches:
        for batch in slices(batches, _SLICE_BYTES):
            texts = [main_text(html) for html in batch["text"].to_pylist()]
            yield batch.set_column(2, "text", pa.array(texts, pa.string()))

    return html_df.mapInArrow(extract, html_df.schema.toNullable())


def main_text(html: str) -> str:
    """Extract the main text of one page. Ties in density sum go to the first region."""
    page = Page(html)
    is_content = _Densities(page.elements, detect_boilerplate(page)).content()
    parts = (
        text if element and is_content[element.number] else " "
        for element, text in page.runs
    )
    return " ".join("".join(parts).split())


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute the paper's composite text density, treating zero counts in divisors as one."""
    if not chars:
        return 0.0
    plain_chars = max(chars - link_chars, 1)
    link_chars = max(link_chars, 1)
    tags, link_tags = max(tags, 1), max(link_tags, 1)
    base = math.log(chars / plain_chars * link_chars + page_link_ratio * chars + math.e)
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


class _Densities:
    """Density and density sum of every element in a page, as lists indexed by element number."""

    def __init__(self, elements: list[Element], is_boilerplate: list[bool]):
        self.elements = elements
        self.furniture = is_boilerplate
        page_chars = sum(element.chars for element in elements)
        link_ratio = sum(e.chars for e in elements if e.in_link) / max(page_chars, 1)

        direct_chars = [
            0 if excluded else e.chars for e, excluded in zip(elements, is_boilerplate)
        ]
        self.chars = direct_chars.copy()
        self.link_chars = [
            chars * e.in_link for e, chars in zip(elements, direct_chars)
        ]
        self.density = [0.0] * len(elements)
        self.density_sum = [0.0] * len(elements)
        self.has_headline = [False] * len(elements)
        # For each element, the region with the highest density sum in its subtree.
        self.best: list[Element | None] = [None] * len(elements)

        tags = [0] * len(elements)
        link_tags = [0] * len(elements)
        for element in reversed(elements):
            if is_boilerplate[n := element.number]:
                continue
            self.density[n] = composite_density(
                self.chars[n], tags[n], self.link_chars[n], link_tags[n], link_ratio
            )
            has_prose = self.chars[n] > self.link_chars[n]
            self.has_headline[n] |= has_prose and element.tag == "h1"
            if element.tag not in _CONTENT_TAGS:
                # Treat text directly inside a region as one additional child.
                direct_counts = direct_chars[n], 0, direct_chars[n] * element.in_link, 0
                self.density_sum[n] += composite_density(*direct_counts, link_ratio)
                if has_prose and self._sum(element) > self._sum(self.best[n]):
                    self.best[n] = element
            if element.parent:
                parent_idx = element.parent.number
                self.chars[parent_idx] += self.chars[n]
                self.link_chars[parent_idx] += self.link_chars[n]
                self.has_headline[parent_idx] |= self.has_headline[n]
                tags[parent_idx] += tags[n] + 1
                link_tags[parent_idx] += link_tags[n] + (element.tag == "a")
                self.density_sum[parent_idx] += self.density[n]
                if self._sum(self.best[n]) >= self._sum(self.best[parent_idx]):
                    self.best[parent_idx] = self.best[n]

    def content(self) -> list[bool]:
        """Return a mask of the elements whose direct text is part of the main text."""
        mask = [False] * len(self.elements)
        if not self.best[0]:
            return mask
        best_region = self._outline(self._densest())
        path = _path_to_body(best_region)
        threshold = min(self.density[element.number] for element in path)
        regions = {best_region}
        if best_region.tag not in ("article", "main"):
            regions |= self._further_regions(best_region, threshold) | self._headline(
                path
            )

        for element in self.elements:
            n, parent = element.number, element.parent
            in_content = bool(parent and mask[parent.number]) and not self.furniture[n]
            mask[n] = element in regions or (
                in_content and not self._is_links(element, threshold)
            )
        return mask

    def _sum(self, element: Element | None) -> float:
        return self.density_sum[element.number] if element else -math.inf

    def _plain_chars(self, element: Element) -> int:
        return self.chars[element.number] - self.link_chars[element.number]

    def _has_story(self, element: Element) -> bool:
        return (
            self.has_headline[element.number]
            and self._plain_chars(element) >= MIN_ARTICLE_CHARS
        )

    def _densest(self) -> Element:
        """Return the region with the highest density sum, within a headlined article if any."""
        for tag in ("article", "main"):
            articles = [e for e in self.elements if e.tag == tag and self._has_story(e)]
            if articles:
                return max(
                    (self.best[article.number] for article in articles), key=self._sum
                )
        return self.best[0]

    def _outline(self, region: Element) -> Element:
        """Return the enclosing ``article``, else an article the region wraps, else the region.

        A wrapper can outscore a short article because it sums over all the containers of a page.
        """
        if enclosing := [
            element for element in _path_to_body(region) if element.tag == "article"
        ]:
            return enclosing[0]
        plain = [chars - links for chars, links in zip(self.chars, self.link_chars)]
        descendants = _subtree(self.elements, region)[1:]
        has_prose = any(
            e.parent is region and e.tag == "p" and plain[e.number] for e in descendants
        )

        def is_article(element: Element) -> bool:
            text_ratio = plain[element.number] / plain[region.number]
            if element.tag in ("article", "main"):
                return text_ratio > 1 / 2 or self.has_headline[element.number]
            if has_prose or element.tag in _CONTENT_TAGS:
                return False
            is_body_child = element.parent is self.elements[0]
            return text_ratio > 1 / 2 and (
                self.has_headline[element.number] or is_body_child
            )

        return next(filter(is_article, reversed(descendants)), region)

    def _further_regions(self, best_region: Element, threshold: float) -> set[Element]:
        """Find extra regions under elements whose entire path to the body meets the threshold."""
        reachable = set()
        for element in self.elements:
            if self.density[element.number] >= threshold:
                if element.parent is None or element.parent in reachable:
                    reachable.add(element)
        regions = {self.best[element.number] for element in reachable}
        regions -= {None, *_path_to_body(best_region)}
        has_headline = self.has_headline[best_region.number]
        min_sum = (
            math.inf
            if has_headline
            else _EXTRA_REGION_MIN_RATIO * self._sum(best_region)
        )
        return {
            r
            for r in regions
            if self._sum(r) >= min_sum or _are_similar_siblings(r, best_region)
        }

    def _headline(self, path: list[Element]) -> set[Element]:
        """Find the nearest ``h1`` that precedes the region within the region's parent.

        If the article begins in the heading's own container, include that whole container.
        """
        if len(path) < 2 or self.has_headline[path[0].number]:
            return set()
        preceding = self.elements[path[1].number : path[0].number]
        headings = [
            e for e in preceding if e.tag == "h1" and self.has_headline[e.number]
        ][-1:]
        containers = {heading.parent for heading in headings} - {path[1]}
        return {*headings, *filter(self._has_story, containers)}

    def _is_links(self, element: Element, threshold: float) -> bool:
        """Return whether a block inside the content is a low-density list of links."""
        n = element.number
        is_link_heavy = (
            self.density[n] < threshold and 2 * self.link_chars[n] > self.chars[n]
        )
        return is_link_heavy and element.tag not in _PROSE_TAGS and element.tag != "td"


def _path_to_body(element: Element) -> list[Element]:
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _subtree(elements: list[Element], root: Element) -> list[Element]:
    end = root.number + 1
    while end < len(elements) and elements[end].parent.number >= root.number:
        end += 1
    return elements[root.number : end]


def _are_similar_siblings(left: Element, right: Element) -> bool:
    """Check for siblings with the same tag and class. Only ``section`` tags may omit the class."""
    classes = left.attributes.get("class"), right.attributes.get("class")
    is_match = (
        left.parent is right.parent
        and left.tag == right.tag
        and classes[0] == classes[1]
    )
    return is_match and bool(classes[0] or left.tag == "section")
