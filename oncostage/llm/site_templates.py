"""Main-text extraction by site template removal.

The first pass hashes the element subtrees of every page and counts how many pages of each host contain
them. The second pass removes the recurring subtrees. A host's pages are never collected into one
partition, so the job tolerates arbitrary host skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lower,
    map_from_entries,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from oncostage.functions.text import or_empty
from oncostage.llm.arrays import slice_batches
from oncostage.llm.corpus import sanitize_text
from oncostage.llm.html_blocks import Block, parse_page
from oncostage.llm.main_text import Recurrence, extract_article_text
from oncostage.operators.skew import Salting
from oncostage.session import stored

_BATCH_BYTES = 2**22

# Captures the host of a URL, excluding user info, port and a leading `www.`.
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count (`pages`) and fraction (`share`) of a host's distinct pages that must contain a subtree."""

    pages: int
    share: float

    def is_reached(self) -> Column:
        """Return a predicate that checks the `pages` and `host_pages` columns against this threshold."""
        return (col("pages") >= self.pages) & (
            col("pages") >= self.share * col("host_pages")
        )


RECURRING = RecurrenceThreshold(pages=3, share=0.01)
SITE_WIDE = RecurrenceThreshold(pages=8, share=0.85)


def extract_main_text(
    pages: DataFrame,
    recurring: RecurrenceThreshold = RECURRING,
    site_wide: RecurrenceThreshold = SITE_WIDE,
    max_broadcast: int = 500_000,
) -> DataFrame:
    """Return the id, URL, main `text` and removed `template_chars` for each row of `pages` (`page_id`, `url`, `html`).

    Template subtrees are broadcast to the tasks if there are at most `max_broadcast` of them. Otherwise
    they are joined to the pages, with the same result.

    Null or empty HTML yields empty text, and long or deeply nested pages are parsed in full. Pages without
    a host are treated as one host. Duplicate rows are preserved, but pages with identical content count
    once, so copies of an article are not mistaken for a template. Other columns are ignored.
    """
    host_hash = xxhash64(regexp_extract(lower(or_empty("url")), _HOST_PATTERN, 1))
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        sanitize_text("html").alias("html"),
        host_hash.alias("host"),
    )
    rows = rows.withColumn("page_key", xxhash64("page_id", "url", "html"))
    subtrees = stored(
        rows.mapInArrow(
            _hash_subtrees, "page_key long, host long, subtrees array<long>"
        ),
        "subtrees",
    )
    templates = stored(find_templates(subtrees, recurring, site_wide), "templates")

    if templates.count() <= max_broadcast:
        template_lookup = dict(zip(*templates.toArrow().to_pydict().values()))
        return _extract(rows, lambda page: template_lookup)
    page_subtrees = subtrees.select("page_key", explode("subtrees").alias("subtree"))
    matches = Salting.measure(page_subtrees, "subtree", "page_key").join(
        page_subtrees, templates, "inner"
    )
    page_templates = matches.groupBy("page_key").agg(
        map_from_entries(collect_set(struct(*templates.columns))).alias("own")
    )
    return _extract(
        rows.join(page_templates, "page_key", "left"),
        lambda page: dict(page["own"] or ()),
    )


def find_templates(
    subtrees: DataFrame, recurring: RecurrenceThreshold, site_wide: RecurrenceThreshold
) -> DataFrame:
    """Return each recurring `subtree` and its `recurrence` level, given each page's `host` and distinct `subtrees`."""
    distinct_pages = (
        subtrees.select("host", "subtrees").where(size("subtrees") > 0).distinct()
    )
    host_counts = distinct_pages.groupBy("host").agg(count("*").alias("host_pages"))
    subtree_counts = (
        distinct_pages.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    repeated = stored(
        subtree_counts.withColumnRenamed("count", "pages").where(
            col("pages") >= recurring.pages
        ),
        "repeated",
    )
    recurrence = when(site_wide.is_reached(), Recurrence.SITE_WIDE.value).otherwise(
        Recurrence.RECURRING.value
    )
    with_host_counts = Salting.measure(repeated, "host", "subtree").join(
        repeated, host_counts, "inner"
    )
    return with_host_counts.where(recurring.is_reached()).select(
        "subtree", recurrence.alias("recurrence")
    )


def _subtree_key(block: Block, host_hash: int) -> int | None:
    return None if block.digest is None else block.digest ^ host_hash


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _BATCH_BYTES, "html"):
        hashes = [
            sorted(
                {
                    _subtree_key(block, page["host"])
                    for block in parse_page(page["html"])[0]
                }
                - {None}
            )
            for page in batch.to_pylist()
        ]
        yield batch.select(["page_key", "host"]).append_column(
            "subtrees", pa.array(hashes, pa.list_(pa.int64()))
        )


def _extract(
    rows: DataFrame, get_templates: Callable[[dict], Mapping[int, int]]
) -> DataFrame:
    def extract_page(page: dict) -> tuple[str, int]:
        (blocks, runs), templates = parse_page(page["html"]), get_templates(page)
        recurrences = [
            templates.get(_subtree_key(block, page["host"]), Recurrence.RARE)
            for block in blocks
        ]
        return extract_article_text(blocks, runs, recurrences)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BATCH_BYTES, "html"):
            texts, template_chars = map(
                pa.array, zip(*map(extract_page, batch.to_pylist()))
            )
            yield batch.select(["page_id", "url"]).append_column(
                "text", texts
            ).append_column("template_chars", template_chars)

    return rows.mapInArrow(
        extract_batches, "page_id long, url string, text string, template_chars long"
    )
