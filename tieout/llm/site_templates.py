"""Extract the main text of web pages by removing each site's template.

Every block element is hashed together with its contents, and Spark counts the hashes per host. A
template consists of subtrees that recur on most pages containing their slot, and of slots filled
from a pool of recurring subtrees, such as rotating menus and ads. Both are removed. Recurrence
cannot detect content that differs on every page, such as reader comments, and does not work for
hosts with only one or two pages, so elements marked up as boilerplate are removed as well.

A page's *layout* is the set of its slots, excluding those inside a marked article. Each host has
one template per layout. Only hashes are shuffled to learn the templates. Pages are reparsed to look
up and apply their template, which is cheaper than storing the parsed trees.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import Columns, map_slices
from tieout.llm.documents import sanitize_text
from tieout.llm.html_outline import HEADING_TAGS, Element, hash_strings, outline
from tieout.llm.urls import page_id, url_host
from tieout.operators.joins import lookup_join
from tieout.operators.sizes import can_broadcast, materialize_if_needed
from tieout.sources.scratch import materialize, stores_only_result

# Sentinel for any subtree in a slot. Also used as the slot of the page root.
WHOLE_PAGE = 0
# Elements that may wrap an entire page, regardless of their class attribute.
WRAPPER_TAGS = {"article", "div", "form", "section"}

_OCCURRENCES_SCHEMA = """
    host long, content long, layout long, page_chars long,
    seen array<struct<
        slot: long, subtree: long, frame: long, in_article: boolean, wrapper: boolean, chars: long
    >>
"""
_SIZE_COLUMNS = ("chars", "page_chars")
_FEATURE_COLUMNS = ("frame", "in_article", "wrapper")
_PAGE_LAYOUT_SCHEMA = "page_id long, url string, html string, host long, layout long"
_EXTRACTED_TEXT_SCHEMA = (
    "page_id long, url string, text string, n_chars long, template_chars long"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum thresholds for template detection. Pages with identical main text are counted once.

    A subtree is recurring if it appears in the same slot on `min_pages` pages of a host. It belongs
    to the template if those make up `page_share` of the host's pages with that slot. Inside a
    marked article, where repeated lines are usually authored content, it must appear on
    `article_min_pages` pages and on `article_share` of the pages with that article's slot. A slot
    outside the article belongs to the template if it holds less than half the text of its pages and
    `stock_share` of its text is recurring.

    A quotation, list or table on fewer than `article_min_pages` pages may belong to an unmarked
    article, as may a subtree holding most of those pages' text. These must appear on `page_share`
    of all the host's pages.
    """

    min_pages: int = 3
    page_share: float = 0.5
    stock_share: float = 0.8
    article_share: float = 0.9
    article_min_pages: int = 10


@stores_only_result
def site_templates(
    pages: DataFrame, recurrence: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the `template` hashes for each hashed `host` and `layout` that has a template.

    Each hash must appear on a fixed share of the pages with one of the layout's slots, so a
    template stays about the size of a page regardless of host size. Pages with no host are ignored.
    """
    html_df = pages.filter(url_host() != "").select(
        F.xxhash64(url_host()), sanitize_text("html")
    )
    occurrences_df = materialize(
        map_slices(html_df, _collect_occurrences, _OCCURRENCES_SCHEMA)
    )
    counts_df = materialize(
        occurrences_df.groupBy("content", "host", "layout")
        .agg(F.min(F.struct("seen", "page_chars")).alias("page"))
        .select("host", "content", "page.page_chars", F.inline("page.seen"))
        .groupBy("host", "slot", "subtree", "content")
        .agg(*(F.max(name).alias(name) for name in (*_SIZE_COLUMNS, *_FEATURE_COLUMNS)))
        .groupBy("host", "slot", "subtree")
        .agg(
            F.count("*").alias("pages"),
            *(F.sum(name).alias(name) for name in _SIZE_COLUMNS),
            *(F.max(name).alias(name) for name in _FEATURE_COLUMNS),
        )
        .filter(F.col("pages") >= recurrence.min_pages)
    )
    is_slot_total = F.col("subtree") == WHOLE_PAGE
    host_counts_df = counts_df.filter(F.col("slot") == WHOLE_PAGE).select(
        "host", F.col("pages").alias("host_pages")
    )
    frame_counts_df = counts_df.filter(is_slot_total).select(
        "host", F.col("slot").alias("frame"), F.col("pages").alias("frame_pages")
    )
    frame_share, host_share = (
        F.col("pages") / F.col(name) for name in ("frame_pages", "host_pages")
    )
    is_frequent = F.col("pages") >= recurrence.article_min_pages
    is_under_half_page = 2 * F.col("chars") < F.col("page_chars")
    use_frame_share = is_frequent | (F.col("wrapper") & is_under_half_page)
    is_template = F.when(
        F.col("in_article"), is_frequent & (frame_share >= recurrence.article_share)
    ).otherwise(
        F.when(use_frame_share, frame_share).otherwise(host_share)
        >= recurrence.page_share
    )

    recurring_slots_df = (
        counts_df.groupBy("host", "slot")
        .agg(
            F.lit(WHOLE_PAGE).alias("subtree"),
            *(
                F.max(name).alias(name)
                for name in ("pages", *_SIZE_COLUMNS, *_FEATURE_COLUMNS)
            ),
            F.sum(F.when(~is_slot_total, F.col("chars"))).alias("stock_chars"),
        )
        .filter(F.col("stock_chars") >= recurrence.stock_share * F.col("chars"))
        .filter(~F.col("in_article") & is_under_half_page)
    )
    candidates_df = counts_df.filter(~is_slot_total).unionByName(
        recurring_slots_df.drop("stock_chars")
    )
    page_totals_df = materialize(
        lookup_join(frame_counts_df, host_counts_df, ["host"], "inner")
    )
    frame_hashes_df = materialize(
        lookup_join(candidates_df, page_totals_df, ["host", "frame"], "inner")
        .filter(is_template)
        .groupBy("host", "frame")
        .agg(F.collect_list(F.col("slot").bitwiseXOR(F.col("subtree"))).alias("hashes"))
    )
    frame_col = F.explode(F.array_distinct("seen.frame")).alias("frame")
    layouts_df = materialize(
        occurrences_df.select("host", "layout", frame_col).distinct()
    )
    return (
        lookup_join(layouts_df, frame_hashes_df, ["host", "frame"], "inner")
        .groupBy("host", "layout")
        .agg(F.flatten(F.collect_list("hashes")).alias("template"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract each page's main text, returning `page_id`, `url`, `text` and its length `n_chars`.

    `template_chars` counts the characters removed by the host's template. `templates` is the output
    of `site_templates`, computed from `pages` by default. Character references are decoded, ASCII
    whitespace within a block collapses to one space, and blocks are trimmed and joined by newlines.

    Null html produces an empty string, and pages with a null url are cleaned using markup alone.
    There is no limit on page length or depth. Duplicate rows and rows with a null id each produce
    an output row and count once towards a template. Articles of equal length are all kept. Empty
    input returns an empty DataFrame.
    """
    templates = site_templates(pages) if templates is None else templates
    host_col = F.xxhash64(url_host()).alias("host")
    html_df = pages.select(
        page_id(), F.col("url").cast("string"), sanitize_text("html"), host_col
    )
    with_layout_df = map_slices(html_df, _add_layout_hash, _PAGE_LAYOUT_SCHEMA)
    # A non-broadcast join first scans for hot keys, so materialize to avoid reparsing the pages.
    with_layout_df = (
        with_layout_df
        if can_broadcast(templates)
        else materialize_if_needed(with_layout_df)
    )
    return map_slices(
        lookup_join(with_layout_df, templates, ["host", "layout"]),
        _extract_text_batch,
        _EXTRACTED_TEXT_SCHEMA,
    )


def main_text(root: Element, excluded: Sequence[Element] = ()) -> str:
    """Return the text without `excluded` subtrees or boilerplate, preferring marked articles."""
    skipped = {*excluded, *_find_boilerplate(root)}
    main_elements = [
        node for node in root.walk(skipped) if type(node) is Element and node.is_main
    ]
    articles = [element for element in main_elements if element.tag == "article"]

    def get_text(element: Element) -> str:
        return "\n".join(node for node in element.walk(skipped) if type(node) is str)

    full_text = get_text(root)
    for candidates in (articles, main_elements):
        texts = {
            element: get_text(element)
            for element in _filter_outermost(root, candidates)
        }
        max_length = max(map(len, texts.values()), default=0)
        # Treat untitled articles as teasers if much shorter than the longest article or the page.
        selected = [
            element
            for element, text in texts.items()
            if element.has_title or 4 * len(text) >= max_length
        ]
        text = "\n".join(filter(None, map(texts.get, selected)))
        if 4 * len(text) >= len(full_text) or any(
            element.has_title for element in selected
        ):
            return text
    return full_text


def _find_boilerplate(root: Element) -> set[Element]:
    """Find elements marked up as boilerplate, except those containing the article or its title."""
    elements = [node for node in root.walk() if type(node) is Element]
    candidates = {element for element in elements if element.is_furniture}
    boilerplate = set()
    ancestor = next((element for element in elements if element.tag == "main"), None)
    while ancestor:
        candidates.discard(ancestor)
        ancestor = ancestor.parent
    for element in candidates:
        if (
            element.has_title
            and element.tag in WRAPPER_TAGS
            and 2 * element.chars > root.chars
        ):
            continue
        if element.in_article and (element.has_title or element.tag == "header"):
            children = (node for node in element.parts if type(node) is Element)
            boilerplate.update(
                child
                for child in children
                if not (child.has_title or child.tag in HEADING_TAGS)
            )
        else:
            boilerplate.add(element)
    return boilerplate


def _filter_outermost(root: Element, elements: Sequence[Element]) -> list[Element]:
    """Return the `elements` that are not nested inside any of the others."""
    outer_nodes = {root, *root.walk(set(elements))} if len(elements) > 1 else None
    return [
        element
        for element in elements
        if outer_nodes is None or element.parent in outer_nodes
    ]


def _get_layout_slots(root: Element) -> dict[Element, int]:
    """Map each element with text to its layout slot: its own or its enclosing article's."""
    layout_slots = {}
    for node in root.walk():
        if type(node) is Element and node.chars:
            layout_slots[node] = (
                layout_slots[node.parent] if node.parent.in_article else node.slot
            )
    return layout_slots


def _layout_hash(layout_slots: Iterable[int]) -> int:
    return hash_strings(*map(str, sorted(set(layout_slots))))


def _collect_occurrences(batch: pa.RecordBatch) -> Columns:
    rows = []
    for html in batch["html"].to_pylist():
        root = outline(html)
        layout_slots, char_counts = _get_layout_slots(root), Counter(
            {(WHOLE_PAGE, WHOLE_PAGE, WHOLE_PAGE, False, False): root.chars}
        )
        for element, layout_slot in layout_slots.items():
            features = layout_slot, element.in_article, element.tag in WRAPPER_TAGS
            char_counts[element.slot, element.subtree, *features] += element.chars
            char_counts[element.slot, WHOLE_PAGE, *features] += element.chars
        occurrences = [(*key, count) for key, count in char_counts.items()]
        rows.append(
            (
                hash_strings(main_text(root)),
                _layout_hash(layout_slots.values()),
                root.chars,
                occurrences,
            )
        )
    return batch.column(0), *map(list, zip(*rows))


def _add_layout_hash(batch: pa.RecordBatch) -> Columns:
    roots = map(outline, batch["html"].to_pylist())
    return *batch.columns, [
        _layout_hash(_get_layout_slots(root).values()) for root in roots
    ]


def _extract_text_batch(batch: pa.RecordBatch) -> Columns:
    texts, template_chars = [], []
    for html, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist()):
        root, template = outline(html), set(template or ())
        excluded = [
            node
            for node in root.walk()
            if type(node) is Element
            and (node.slot in template or node.slot ^ node.subtree in template)
        ]
        texts.append(main_text(root, excluded))
        template_chars.append(
            sum(element.chars for element in _filter_outermost(root, excluded))
        )
    return batch["page_id"], batch["url"], texts, list(map(len, texts)), template_chars
