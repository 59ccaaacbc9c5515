"""Extract the main text of web pages by removing each site's template.

Every subtree of every page is hashed together with its host, and Spark counts the pages that contain each digest.
Recurring subtrees are treated as template regardless of markup (Bar-Yossef and Rajagopalan, "Template Detection via
Data Mining", 2002).

Page counts cannot detect a menu on a single-page host or a user comment, so the remaining content is checked against
the page's markup. Not all recurring content is template either, because articles quote and copy each other. Duplicate
pages are therefore counted once, and a subtree inside the article is removed only if most of the host's pages contain
it. If no element delimits the article, it is found by trimming the leading and trailing menus and notices.
An element's name alone never overrides the counts: an element that contains the article, or most of the page's unique
content, is not boilerplate.
"""

import zlib
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate, compress
from operator import mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import map_slices
from quotemill.llm.html_outline import (
    HEADING_TAGS,
    BoilerplateSignal,
    Outline,
    Subtree,
    compute_digest,
    parse_outline,
)
from quotemill.runtime import checkpoint

_CONTAINER_TAGS = frozenset("center div form main section td".split())
# These hold labels such as "Ingredients" or "Yes", which recur across a site's articles but are not template.
_LABEL_TAGS = HEADING_TAGS | frozenset("dt td th thead tr".split())


@dataclass(frozen=True)
class TemplateThresholds:
    """Page frequency thresholds for classifying a subtree as template.

    Outside the article, a subtree must appear on at least `min_pages` distinct pages of its host. Inside, it must also
    appear on a `site_share` fraction of them and, to override an `<article>` tag, on `min_pages_in_article` pages.
    """

    min_pages: int = 3
    site_share: float = 0.6
    min_pages_in_article: int = 10


def extract_main_text(
    pages_df: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` of each page's full `html`, and `n_template_blocks` removed from it.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    a newline. No task collects a whole host: digests are counted before the shuffle and joined back to their pages.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty `html` gives an
    empty text. Pages whose `url` is null or has no host are classified by markup alone. Articles that tie on length
    are all kept. Other columns are ignored; empty input gives empty output.
    """
    pages_df = pages_df.select(
        "page_id", "url", "html", extract_host(F.col("url")).alias("host")
    )
    # Counts are looked up by digest, so two pages with a key collision would still get the correct counts.
    pages_df = pages_df.withColumn("page_key", F.xxhash64("page_id", "url", "html"))
    passthrough_ddl = pages_df.select("page_id", "url").schema.toDDL()

    def compress_html(batch: pa.RecordBatch) -> dict:
        compressed_html = [zlib.compress(page) for page in _get_html_bytes(batch)]
        return {**dict(zip(batch.column_names, batch.columns)), "html": compressed_html}

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts, removed_counts = [], []
        for compressed_html, host, counts in zip(
            *(batch[name].to_pylist() for name in ("html", "host", "counts"))
        ):
            page_counts = {entry["digest"]: entry["pages"] for entry in counts or ()}
            outline = parse_outline(
                zlib.decompress(compressed_html).decode(errors="replace"), host
            )
            text, num_template_blocks = extract_page_text(
                outline,
                page_counts,
                page_counts.get(compute_digest(host), 0),
                thresholds,
            )
            texts.append(text)
            removed_counts.append(num_template_blocks)
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_template_blocks": removed_counts,
        }

    # Compress the HTML because it accounts for most of the shuffled data.
    compressed_df = map_slices(
        pages_df,
        "html",
        compress_html,
        f"{passthrough_ddl}, host string, page_key long, html binary",
    )
    joined_df = compressed_df.join(
        _count_recurring_subtrees(pages_df, thresholds.min_pages), "page_key", "left"
    )
    return map_slices(
        joined_df,
        "html",
        extract_batch,
        f"{passthrough_ddl}, text string, n_template_blocks long",
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or an empty string if there is none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1
    )
    return F.coalesce(F.lower(host), F.lit(""))


def extract_page_text(
    outline: Outline,
    page_counts: Mapping[int, int],
    host_page_count: int,
    thresholds: TemplateThresholds = TemplateThresholds(),
) -> tuple[str, int]:
    """Return one page's main text and template block count, given the page counts of its digests and its host."""
    recurring = [
        subtree
        for subtree in outline.subtrees
        if page_counts.get(subtree.digest, 0) >= thresholds.min_pages
    ]
    site_wide = [
        subtree
        for subtree in recurring
        if page_counts[subtree.digest] >= thresholds.site_share * host_page_count
    ]
    block_page_counts = [1] * len(outline.blocks)
    for subtree in recurring:
        block_page_counts[subtree.first : subtree.end] = [
            page_counts[subtree.digest]
        ] * (subtree.end - subtree.first)

    tagged_articles, boilerplate_mask = _find_articles_and_boilerplate(
        outline, block_page_counts, page_counts
    )
    if tagged_articles:
        site_wide = [
            subtree
            for subtree in site_wide
            if page_counts[subtree.digest] >= thresholds.min_pages_in_article
        ]
    site_wide_mask = _coverage_mask(
        outline, (subtree for subtree in site_wide if subtree.tag not in _LABEL_TAGS)
    )
    articles = tagged_articles or [
        _infer_article_container(
            outline,
            boilerplate_mask,
            site_wide_mask,
            recurring,
            page_counts,
            block_page_counts,
        )
    ]
    in_article = _coverage_mask(outline, articles)
    recurring_mask = _coverage_mask(outline, recurring)
    template_mask = [
        is_site_wide if is_article else is_recurring
        for is_article, is_site_wide, is_recurring in zip(
            in_article, site_wide_mask, recurring_mask
        )
    ]

    in_main = _coverage_mask(
        outline,
        [subtree for subtree in outline.subtrees if subtree.tag == "main"]
        or [_root_subtree(outline)],
    )
    in_header = _coverage_mask(
        outline, (subtree for subtree in outline.subtrees if subtree.is_header)
    )

    def should_keep(block_idx: int) -> bool:
        if template_mask[block_idx] or boilerplate_mask[block_idx]:
            return False
        is_link_heavy = _is_link_heavy(outline, block_idx)
        return in_article[block_idx] or (
            not tagged_articles
            and in_main[block_idx]
            and not in_header[block_idx]
            and not is_link_heavy
        )

    return "\n".join(
        compress(outline.blocks, map(should_keep, range(len(outline.blocks))))
    ), sum(template_mask)


def _count_recurring_subtrees(pages_df: DataFrame, min_pages: int) -> DataFrame:
    """Return the page `counts` of each page's recurring digests. The host-only digest gives the host's page count."""

    def hash_pages(batch: pa.RecordBatch) -> dict:
        content_hashes, digests = [], []
        for html, host in zip(_get_html_bytes(batch), batch["host"].to_pylist()):
            outline = parse_outline(html.decode(errors="replace"), host)
            content_hashes.append(
                compute_digest(host, extract_page_text(outline, {}, 0)[0])
            )
            digests.append(
                [
                    *{
                        compute_digest(host),
                        *(subtree.digest for subtree in _candidate_subtrees(outline)),
                    }
                ]
            )
        return {
            "page_key": batch["page_key"],
            "identity": content_hashes,
            "digests": digests,
        }

    with_host_df = pages_df.filter(F.col("host") != "").select(
        "page_key", "host", "html"
    )
    hashed_df = checkpoint(
        map_slices(
            with_host_df,
            "html",
            hash_pages,
            "page_key long, identity long, digests array<long>",
        )
    )
    deduplicated_df = hashed_df.groupBy("identity").agg(
        F.min_by("digests", "page_key").alias("digests")
    )
    counts_df = (
        deduplicated_df.select(F.explode("digests").alias("digest"))
        .groupBy("digest")
        .agg(F.count("*").alias("pages"))
    )
    # Joining to a checkpoint, rather than directly to the aggregation, lets Spark split a large host's skewed digests.
    recurring_df = checkpoint(counts_df.filter(F.col("pages") >= min_pages))
    matches_df = hashed_df.select(
        "page_key", F.explode("digests").alias("digest")
    ).join(recurring_df, "digest")
    return matches_df.groupBy("page_key").agg(
        F.collect_set(F.struct("digest", "pages")).alias("counts")
    )


def _candidate_subtrees(outline: Outline) -> list[Subtree]:
    """Return all subtrees except unmarked parts of boilerplate, which are removed with it regardless of frequency."""
    boilerplate_mask = _coverage_mask(outline, _find_boilerplate_candidates(outline)[0])
    count_content_blocks = _make_subtree_scorer(
        not is_boilerplate for is_boilerplate in boilerplate_mask
    )
    return [
        subtree
        for subtree in outline.subtrees
        if subtree.marking or count_content_blocks(subtree)
    ]


def _get_html_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["html"].cast(pa.binary()).fill_null(b"").to_pylist()


def _root_subtree(outline: Outline) -> Subtree:
    return Subtree("", 0, len(outline.blocks))


def _coverage_mask(outline: Outline, subtrees: Iterable[Subtree]) -> list[bool]:
    """Return a mask of the blocks contained in any of `subtrees`."""
    deltas = [0] * (len(outline.blocks) + 1)
    for subtree in subtrees:
        deltas[subtree.first] += 1
        deltas[subtree.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def _make_subtree_scorer(block_weights: Iterable[float]):
    prefix_sums = [0, *accumulate(block_weights)]
    return lambda subtree: prefix_sums[subtree.end] - prefix_sums[subtree.first]


def _make_tag_block_counter(outline: Outline, tags: Collection[str]):
    """Return a function that counts how many of a subtree's blocks are inside an element with one of `tags`."""
    return _make_subtree_scorer(
        _coverage_mask(
            outline, (subtree for subtree in outline.subtrees if subtree.tag in tags)
        )
    )


def _content_weights(
    outline: Outline, block_page_counts: list[int], boilerplate_mask: list[bool]
) -> list[float]:
    """Return each block's non-link character count divided by its page count, or 0 for boilerplate."""
    block_stats = zip(
        outline.blocks, outline.link_chars, block_page_counts, boilerplate_mask
    )
    return [
        0 if is_boilerplate else (len(block) - link_chars) / count
        for block, link_chars, count, is_boilerplate in block_stats
    ]


def _find_boilerplate_candidates(
    outline: Outline,
) -> tuple[list[Subtree], list[Subtree]]:
    """Return the elements whose markup marks them as definite boilerplate, and those for which it is ambiguous.

    Regardless of its name, an element with most of the text may be a page wrapper. If it also contains an `<h1>`,
    it is treated as a wrapper and skipped.
    """
    count_chars = _make_subtree_scorer(map(len, outline.blocks))
    definite = []
    ambiguous = []
    half_page_chars = count_chars(_root_subtree(outline)) / 2
    count_h1_blocks = _make_tag_block_counter(outline, ("h1",))
    count_structural_blocks = _make_tag_block_counter(
        outline, HEADING_TAGS | {"article", "main"}
    )
    for candidate in (subtree for subtree in outline.subtrees if subtree.marking):
        if count_chars(candidate) > half_page_chars and count_h1_blocks(candidate):
            continue
        may_be_wrapper = (
            candidate.marking == BoilerplateSignal.PLAIN_NAME
            and count_chars(candidate) > half_page_chars
            and count_structural_blocks(candidate)
        )
        (
            ambiguous
            if candidate.marking <= BoilerplateSignal.FORM or may_be_wrapper
            else definite
        ).append(candidate)
    return definite, ambiguous


def _find_articles_and_boilerplate(
    outline: Outline, block_page_counts: list[int], page_counts: Mapping[int, int]
) -> tuple[list[Subtree], list[bool]]:
    """Return the page's `<article>` elements, excluding teasers, and a per-block boilerplate mask."""
    boilerplate, ambiguous = _find_boilerplate_candidates(outline)
    boilerplate_mask = _coverage_mask(outline, boilerplate)
    weights, articles = _content_weights(
        outline, block_page_counts, boilerplate_mask
    ), _find_tagged_articles(outline, boilerplate_mask, page_counts)
    if body := _find_body_outside_articles(outline, articles, weights, ambiguous):
        boilerplate, articles = boilerplate + articles * (body.tag == "main"), []
    if not ambiguous:
        return articles, _coverage_mask(outline, boilerplate)

    score_content = _make_subtree_scorer(weights)
    count_chars = _make_subtree_scorer(map(len, outline.blocks))
    count_article_blocks = _make_subtree_scorer(_coverage_mask(outline, articles))
    score_threshold = (
        sum(map(score_content, articles)) or score_content(_root_subtree(outline))
    ) / 2

    def is_content(subtree: Subtree) -> bool:
        if articles and not count_article_blocks(subtree):
            return False
        is_wrapper = (
            score_content(subtree) > score_threshold
            or 0 < count_article_blocks(subtree) < subtree.end - subtree.first
        )
        if subtree.marking != BoilerplateSignal.HINT:
            return is_wrapper and subtree.end - subtree.first > 1
        return is_wrapper or (
            2 * score_content(subtree) > count_chars(subtree)
            and (bool(articles) or subtree.tag == "section")
        )

    return articles, _coverage_mask(
        outline,
        [*boilerplate, *(subtree for subtree in ambiguous if not is_content(subtree))],
    )


def _find_body_outside_articles(
    outline: Outline,
    articles: list[Subtree],
    weights: list[float],
    ambiguous: list[Subtree],
) -> Subtree | None:
    """Return `<main>`, or else the root, if its content outside `articles` has a heading and outscores each article."""
    if not articles or any(map(_make_tag_block_counter(outline, ("h1",)), articles)):
        return None
    body = next(
        (subtree for subtree in outline.subtrees if subtree.tag == "main"),
        _root_subtree(outline),
    )
    count_article_blocks = _make_subtree_scorer(_coverage_mask(outline, articles))
    excluded_mask = _coverage_mask(
        outline,
        [
            *articles,
            *(subtree for subtree in ambiguous if not count_article_blocks(subtree)),
        ],
    )
    in_heading = _coverage_mask(
        outline,
        (subtree for subtree in outline.subtrees if subtree.tag in HEADING_TAGS),
    )
    outside_weights = [
        0 if is_excluded else weight
        for weight, is_excluded in zip(weights, excluded_mask)
    ]
    has_heading = _make_subtree_scorer(map(mul, outside_weights, in_heading))(body)
    return (
        body
        if has_heading
        and _make_subtree_scorer(outside_weights)(body)
        > max(map(_make_subtree_scorer(weights), articles))
        else None
    )


def _find_tagged_articles(
    outline: Outline, boilerplate_mask: list[bool], page_counts: Mapping[int, int]
) -> list[Subtree]:
    """Return the `<article>` elements except teasers: those lacking an `<h1>` when another has one, or scoring far lower."""
    count_chars = _make_subtree_scorer(
        0 if is_boilerplate else len(block)
        for block, is_boilerplate in zip(outline.blocks, boilerplate_mask)
    )
    articles = [
        subtree
        for subtree in outline.subtrees
        if subtree.tag == "article" and count_chars(subtree)
    ]
    count_h1_blocks = _make_subtree_scorer(
        _coverage_mask(
            outline, (subtree for subtree in outline.subtrees if subtree.tag == "h1")
        )
    )
    articles = [*filter(count_h1_blocks, articles)] or articles
    weights = [
        count_chars(article) / page_counts.get(article.digest, 1)
        for article in articles
    ]
    min_weight = max(weights, default=0) / 3
    return [
        article for article, weight in zip(articles, weights) if weight >= min_weight
    ]


def _is_link_heavy(outline: Outline, block_idx: int) -> bool:
    return 2 * outline.link_chars[block_idx] > len(outline.blocks[block_idx])


def _infer_article_container(
    outline: Outline,
    boilerplate_mask: list[bool],
    site_wide_mask: list[bool],
    recurring: list[Subtree],
    page_counts: Mapping[int, int],
    block_page_counts: list[int],
) -> Subtree:
    """Return the innermost container with most of the page's content, weighting text by inverse page count.

    If that is just the root or a page wrapper, trim recurring, link-heavy and site header blocks from both ends.
    """
    weights = _content_weights(outline, block_page_counts, boilerplate_mask)
    score_content = _make_subtree_scorer(weights)
    score_threshold = 0.7 * score_content(_root_subtree(outline))
    container = [
        _root_subtree(outline),
        *(
            subtree
            for subtree in outline.subtrees
            if subtree.tag in _CONTAINER_TAGS
            and score_content(subtree) > score_threshold
        ),
    ][-1]

    in_header = _coverage_mask(
        outline, (subtree for subtree in outline.subtrees if subtree.is_header)
    )
    outside_indices = [
        *range(container.first),
        *range(container.end, len(outline.blocks)),
    ]
    if not all(
        boilerplate_mask[block_idx] or site_wide_mask[block_idx] or in_header[block_idx]
        for block_idx in outside_indices
    ):
        return container

    # Near-duplicate pages share paragraphs, so a subtree's page count must exceed the content-weighted median.
    sorted_count_weights = sorted(zip(block_page_counts, weights))
    cumulative_weights = accumulate(weight for _, weight in sorted_count_weights)
    median_page_count = next(
        (
            count
            for (count, _), weight in zip(sorted_count_weights, cumulative_weights)
            if 2 * weight >= score_content(container)
        ),
        1,
    )
    frequent = [
        subtree
        for subtree in recurring
        if page_counts[subtree.digest] > median_page_count
    ]
    frequent_mask = _coverage_mask(outline, frequent)
    template_mask = _coverage_mask(
        outline, (subtree for subtree in frequent if subtree.tag not in _LABEL_TAGS)
    )
    in_heading = _coverage_mask(
        outline,
        (subtree for subtree in outline.subtrees if subtree.tag in HEADING_TAGS),
    )

    def count_blocks_to_trim(block_indices: Iterable[int]) -> int:
        trim_count = 0
        for num_scanned, block_idx in enumerate(block_indices, 1):
            if template_mask[block_idx] or (
                not in_heading[block_idx]
                and (in_header[block_idx] or _is_link_heavy(outline, block_idx))
            ):
                trim_count = num_scanned
            elif not (boilerplate_mask[block_idx] or frequent_mask[block_idx]):
                return trim_count
        return 0

    inside_indices = range(container.first, container.end)
    return Subtree(
        container.tag,
        container.first + count_blocks_to_trim(inside_indices),
        container.end - count_blocks_to_trim(reversed(inside_indices)),
    )
