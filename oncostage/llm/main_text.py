"""Extract a page's main text, based on which of its subtrees recur across its host.

Recurring subtrees are removed as site template, with one exception: a site may repeat a story or a stock
sentence on many pages, so article paragraphs are removed only if they are site-wide. Frequency counts
can't detect reader comments or the template of a host with few pages, so elements that the markup
identifies as boilerplate are removed too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from enum import IntEnum

from oncostage.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, Block, TextRun

# Outside the article's own paragraphs, text above this link density is treated as navigation.
MAX_LINK_DENSITY = 0.5

# Among blocks with at least this fraction of the top prose score, the one nearest the headline is the article.
MIN_CORE_RATIO = 1 / 3


class Recurrence(IntEnum):
    """How widely a subtree recurs among the pages of its host."""

    RARE = 0
    RECURRING = 1
    SITE_WIDE = 2


def extract_article_text(
    blocks: Sequence[Block], runs: Sequence[TextRun], recurrences: Sequence[int]
) -> tuple[str, int]:
    """Return the article's text runs joined by newlines, and the number of template characters removed."""
    body, headline = _find_article(blocks, runs, recurrences)
    body_ancestors = _self_and_ancestors(blocks, body)
    headline_ancestors = _self_and_ancestors(blocks, headline)
    ancestors = body_ancestors | headline_ancestors
    content_blocks = [index for index in body_ancestors if blocks[index].is_content]
    article_blocks = [
        index for index in content_blocks if blocks[index].tag == "article"
    ]
    content_root = max(
        article_blocks
        or [min(content_blocks, default=0), *(body_ancestors & headline_ancestors)]
    )
    in_content_root = _propagate_to_descendants(
        blocks, lambda index: index == content_root
    )
    in_article = (
        in_content_root
        if article_blocks
        else _propagate_to_descendants(
            blocks, lambda index: index in (body, headline or body)
        )
    )

    def is_template(index: int) -> bool:
        is_embedded_div = blocks[index].tag == "div" and not recurrences[body]
        is_article_content = index in ancestors or (
            in_article[index] and not is_embedded_div
        )
        return recurrences[index] >= (
            Recurrence.SITE_WIDE if is_article_content else Recurrence.RECURRING
        )

    def is_boilerplate(index: int) -> bool:
        return index not in ancestors and (
            blocks[index].is_furniture or blocks[index].tag in ("form", "header")
        )

    def is_navigation(run: TextRun) -> bool:
        is_article_content = in_article[run.block] and blocks[run.block].tag in (
            "p",
            *HEADING_TAGS,
        )
        return not is_article_content and _is_mostly_links(run)

    in_template = _propagate_to_descendants(blocks, is_template)
    in_boilerplate = _propagate_to_descendants(blocks, is_boilerplate)
    non_template_runs = [run for run in runs if not in_template[run.block]]
    article_lines = [
        run.text
        for run in non_template_runs
        if in_content_root[run.block]
        and not in_boilerplate[run.block]
        and not is_navigation(run)
    ]
    return "\n".join(article_lines), sum(
        len(run.text) for run in runs if in_template[run.block]
    )


def _find_article(
    blocks: Sequence[Block], runs: Sequence[TextRun], recurrences: Sequence[int]
) -> tuple[int, int]:
    """Return the indices of the article paragraphs' direct container and of the headline, each 0 if not found.

    Prose marked up as content takes priority. Recurring prose gets half weight, and site-wide prose is ignored.
    """
    in_content = _propagate_to_descendants(
        blocks, lambda index: blocks[index].is_content
    )
    main_ancestors = _self_and_ancestors(
        blocks,
        next((index for index, block in enumerate(blocks) if block.tag == "main"), 0),
    )

    def is_boilerplate(index: int) -> bool:
        is_page_header = blocks[index].tag == "header" and not in_content[index]
        return index not in main_ancestors and (
            blocks[index].is_furniture or is_page_header
        )

    in_boilerplate = _propagate_to_descendants(blocks, is_boilerplate)
    eligible_runs = [
        run
        for run in runs
        if not in_boilerplate[run.block]
        and recurrences[run.block] < Recurrence.SITE_WIDE
    ]
    eligible_runs = [run for run in eligible_runs if not _is_mostly_links(run)]
    eligible_runs = [
        run for run in eligible_runs if in_content[run.block]
    ] or eligible_runs
    headline = next(
        (run.block for run in eligible_runs if blocks[run.block].tag == "h1"), 0
    )

    headline_ancestors = _self_and_ancestors(blocks, headline)
    containers = []
    lowest_common_ancestors = []
    for index, block in enumerate(blocks):
        containers.append(
            containers[block.parent] if block.tag in PROSE_TAGS else index
        )
        lowest_common_ancestors.append(
            index
            if index in headline_ancestors
            else lowest_common_ancestors[block.parent]
        )
    prose_scores = Counter()
    for run in eligible_runs:
        weight = (
            0
            if blocks[run.block].tag == "h1"
            else Recurrence.SITE_WIDE - recurrences[run.block]
        )
        prose_scores[containers[run.block]] += weight * len(run.text)
    min_score = MIN_CORE_RATIO * max(prose_scores.values(), default=0)
    candidates = [index for index, score in prose_scores.items() if score >= min_score]
    return (
        max(
            candidates,
            key=lambda index: (lowest_common_ancestors[index], prose_scores[index]),
            default=0,
        ),
        headline,
    )


def _is_mostly_links(run: TextRun) -> bool:
    return run.linked > MAX_LINK_DENSITY * len(run.text)


def _self_and_ancestors(blocks: Sequence[Block], index: int) -> set[int]:
    """Return the indices of a block and all its ancestors."""
    ancestors = {index}
    while index:
        ancestors.add(index := blocks[index].parent)
    return ancestors


def _propagate_to_descendants(
    blocks: Sequence[Block], predicate: Callable[[int], bool]
) -> list[bool]:
    """Return, for each block, whether `predicate` is true for it or any of its ancestors."""
    flags = [predicate(0)]
    for index in range(1, len(blocks)):
        flags.append(flags[blocks[index].parent] or predicate(index))
    return flags
