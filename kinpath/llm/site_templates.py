"""Extract the main text of web pages by removing per-host templates and other boilerplate."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, count_distinct

from kinpath.llm.columns import url_host
from kinpath.llm.html_tree import HEADINGS, Block, Element, BoilerplateLabel, Page
from kinpath.llm.words import as_bytes, slice_by_bytes, use_small_batches
from kinpath.operators.joins import skew_join, join_lookup_table
from kinpath.storage.scratch import keeps_only_result, materialize

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_PROSE_TAGS = HEADINGS | set("blockquote dd dt li p pre td th".split())
_MAX_LINK_DENSITY = 0.6
_MAX_LABEL_CHARS = 80

# Sentinel added to each page's subtrees to count pages per host. Real hashes are never negative.
_ANY_PAGE = -1


@dataclass(frozen=True)
class TemplateRule:
    """Frequency thresholds for treating a subtree as part of a host's template.

    A subtree must appear on at least ``min_pages`` pages and ``min_share`` of the host's pages.
    Real content can repeat too, so prose and anything inside an article use ``min_prose_share``.
    """

    min_pages: int = 4
    min_share: float = 0.3
    min_prose_share: float = 0.9


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return ``page_id, url, text, n_chars, n_template_blocks`` for every input row.

    The host's template subtrees are removed first. Boilerplate that varies between pages (such as
    ads and comments) or comes from a host with few pages is then detected from the markup: its tag,
    keywords in its class, id or role, high link density, or a position outside the article. The
    remaining blocks are joined with newlines, with character references decoded and whitespace
    collapsed.

    Null or empty HTML yields empty text. A page whose URL has no host has no template. Pages with
    the same main text count once, so duplicates do not turn that text into a template. Template
    removal skips a marked article if it would drop most of it. Page ids do not affect extraction.
    """

    @arrow_udf("text STRING, n_template_blocks BIGINT")
    def extract_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for htmls, templates in batches:
            for chunk in slice_by_bytes(htmls):
                extracted = map(
                    _extract_page_text,
                    _parse_pages(htmls[chunk]),
                    templates[chunk].to_pylist(),
                )
                yield pa.array(
                    [{"text": text, "n_template_blocks": n} for text, n in extracted]
                )

    pages_with_host = pages.select(
        "page_id", "url", "html", url_host("url").alias("host")
    )
    joined = join_lookup_table(
        pages_with_host, site_templates(pages, rule), "host", "left"
    )
    return joined.withColumn("found", extract_text("html", "subtrees")).selectExpr(
        "page_id",
        "url",
        "found.text",
        "bigint(length(found.text)) AS n_chars",
        "found.n_template_blocks",
    )


@keeps_only_result
def site_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return ``host, subtrees`` with the hashes of each host's recurring subtrees.

    The number of hashes per host is bounded by its average subtree count per page divided by the
    smaller of the two share thresholds.
    """

    @arrow_udf("content BIGINT, subtrees ARRAY<BIGINT>")
    def fingerprint_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch)
        ):
            yield pa.array([_fingerprint_page(page) for page in _parse_pages(htmls)])

    use_small_batches(pages)
    pages_with_host = pages.select(url_host("url").alias("host"), "html").where(
        "host != ''"
    )
    subtree_counts = materialize(
        pages_with_host.withColumn("page", fingerprint_pages("html"))
        .selectExpr("host", "page.content", "explode_outer(page.subtrees) AS subtree")
        .groupBy("host", "subtree")
        .agg(count_distinct("content").alias("pages"))
        .where(col("pages") >= rule.min_pages)
    )
    host_totals = subtree_counts.where(f"subtree = {_ANY_PAGE}").selectExpr(
        "host", "pages AS host_pages"
    )
    min_share_expr = f"IF(subtree % 2 = 1, {rule.min_prose_share}, {rule.min_share})"
    return (
        skew_join(subtree_counts.where(f"subtree != {_ANY_PAGE}"), host_totals, "host")
        .where(f"pages >= {min_share_expr} * host_pages")
        .groupBy("host")
        .agg(collect_list("subtree").alias("subtrees"))
    )


def _parse_pages(htmls: pa.Array) -> Iterator[Page]:
    return (Page(raw.decode(errors="replace")) for raw in as_bytes(htmls))


def _subtree_hash(element: Element) -> int:
    """Return a 63-bit subtree hash whose lowest bit is set for prose."""
    is_prose = element.tag in _PROSE_TAGS or "article" in element.inside
    return element.digest >> 2 << 1 | is_prose


def _fingerprint_page(page: Page) -> dict:
    return {
        "content": xxhash.xxh3_64_intdigest(_main_text(page, [])) >> 1,
        "subtrees": [_ANY_PAGE, *set(map(_subtree_hash, page.elements))],
    }


def _extract_page_text(page: Page, subtrees: list[int] | None) -> tuple[str, int]:
    template_hashes = set(subtrees or ())
    template = [
        element
        for element in page.elements
        if _subtree_hash(element) in template_hashes
    ]
    article_chars = [len(b.text) * ("article" in b.element.inside) for b in page.blocks]
    if 2 * sum(
        n * removed for n, removed in zip(article_chars, _coverage_mask(page, template))
    ) > sum(article_chars):
        # The host's pages are mostly near-duplicates of this article, so keep the article intact.
        template = [e for e in template if "article" not in e.inside | e.landmarks]
    return _main_text(page, template), sum(_coverage_mask(page, template))


def _coverage_mask(page: Page, elements: Iterable[Element]) -> list[bool]:
    """Return a mask of the blocks contained in any of ``elements``."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


class _ElementSizes:
    """Character counts per element, excluding the blocks flagged as removed in ``gone``."""

    def __init__(self, page: Page, gone: list[bool]) -> None:
        self.of = [
            0 if removed else len(block.text)
            for block, removed in zip(page.blocks, gone)
        ]
        self._before = [0, *accumulate(self.of)]
        self.total = self._before[-1]

    def __call__(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.first]


def _main_text(page: Page, template: list[Element]) -> str:
    sizes = _ElementSizes(page, _coverage_mask(page, template))
    boilerplate = [
        e for e in page.elements if _is_boilerplate(e) and not _wraps_content(e, sizes)
    ]
    covered_mask = _coverage_mask(page, template + boilerplate)
    drop_mask = [
        covered or _is_boilerplate_block(block)
        for block, covered in zip(page.blocks, covered_mask)
    ]
    main_mask = _coverage_mask(
        page, _find_main_elements(page, _ElementSizes(page, drop_mask))
    )
    return "\n".join(
        b.text
        for b, in_main, drop in zip(page.blocks, main_mask, drop_mask)
        if in_main and not drop
    )


def _is_boilerplate(element: Element) -> bool:
    if "article" in element.within and element.label != BoilerplateLabel.CLUTTER:
        # An article's header contains its title; a nested article is treated as a comment.
        if element.tag == "header" or "h1" in element.landmarks:
            return False
        if element.role == "article":
            return True
    elif "main" in element.within and element.tag == "header":
        return element.label == BoilerplateLabel.CLUTTER
    return element.tag in _BOILERPLATE_TAGS or element.label != BoilerplateLabel.NONE


def _wraps_content(element: Element, sizes: _ElementSizes) -> bool:
    """Return whether apparent boilerplate wraps the main content, e.g. a layout or unclosed tag."""
    if "main" in element.landmarks:
        return True
    if "article" in element.within:
        return False
    may_wrap = "article" in element.landmarks or (
        element.tag in ("div", "form", "section") and element.stop - element.first > 1
    )
    return may_wrap and "h1" in element.landmarks and 2 * sizes(element) > sizes.total


def _is_boilerplate_block(block: Block) -> bool:
    """Return whether a block is a byline in an article header, or link-dense outside an article."""
    if "article" in block.element.inside:
        return "header" in block.element.inside and not _is_prose(block)
    is_single_link = len(block.links) == 1 and block.element.tag in {*HEADINGS, "p"}
    return sum(block.links) > _MAX_LINK_DENSITY * len(block.text) and not is_single_link


def _is_prose(block: Block) -> bool:
    """Return whether a block has a prose tag or is too long to be a label or caption."""
    return block.element.tag in _PROSE_TAGS or len(block.text) > _MAX_LABEL_CHARS


def _find_main_elements(page: Page, sizes: _ElementSizes) -> list[Element]:
    """Return the elements that contain the main content.

    Prefer marked articles, limited to those that share a parent block with a titled article if
    there is one. Otherwise infer the content from the main elements or the page root.
    """
    non_empty = [element for element in page.elements if sizes(element)]
    if articles := [element for element in non_empty if element.role == "article"]:
        parents = {
            article.outer_block for article in articles if "h1" in article.landmarks
        }
        return [
            article
            for article in articles
            if not parents or article.outer_block in parents
        ]
    containers = [e for e in non_empty if e.role == "main" and "main" not in e.within]
    return [
        _find_titled_section(page, container, sizes)
        for container in containers or non_empty[-1:]
    ]


def _find_titled_section(
    page: Page, container: Element, sizes: _ElementSizes
) -> Element:
    """Return the smallest subtree of ``container`` with all its prose from the main title onward.

    Locating the article requires both a heading and body text. If either is missing, return
    ``container`` itself.
    """
    block_indices = range(container.first, container.stop)
    prose_indices = [
        i for i in block_indices if sizes.of[i] and _is_prose(page.blocks[i])
    ]
    tags = [page.blocks[i].element.tag for i in prose_indices]
    if HEADINGS.isdisjoint(tags) or HEADINGS.issuperset(tags):
        return container
    section = page.blocks[
        prose_indices[tags.index("h1") if "h1" in tags else 0]
    ].element
    while section.stop <= prose_indices[-1] or (
        section.tag in HEADINGS and section is not container
    ):
        section = section.outer_block
    return section
