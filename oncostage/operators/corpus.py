"""Report text preprocessing and concept mention indexing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, size, transform, when

from oncostage.functions.collections import case_when, let, struct_of
from oncostage.functions.matches import (
    split_keeping_matches,
    get_split_matches,
    get_split_match_starts,
    with_start_positions,
)
from oncostage.functions.text import fold_case, normalize
from oncostage.operators.reports import is_readable
from oncostage.operators.rows import unnest
from oncostage.vocabulary import Vocabulary


def normalize_texts(reports: DataFrame) -> DataFrame:
    """Normalize `text` and add a lowercase copy as `folded`. Unreadable reports get empty text."""
    normalized = reports.withColumn("text", normalize(when(is_readable(), col("text"))))
    return normalized.withColumn("folded", fold_case("text"))


def normalize_readable_texts(reports: DataFrame) -> DataFrame:
    """Filter to readable reports and apply `normalize_texts`."""
    return normalize_texts(reports.where(is_readable()))


def tag_concepts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the `concepts` column so that `Vocabulary.holds` doesn't have to rescan the text.

    Each rule uses it as a prefilter and runs its own patterns only on reports that can match.
    """
    return texts.withColumn("concepts", vocabulary.scan("folded"))


def clear_texts_where(texts: DataFrame, condition: Column) -> DataFrame:
    """Clear the text and concepts of rows matching `condition`, so downstream rules skip them."""
    empty_values = {"text": "", "folded": "", "concepts": array()}
    return texts.withColumns(
        {
            name: when(condition, empty).otherwise(col(name))
            for name, empty in empty_values.items()
        }
    )


def list_mentions(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per mention in the tagged `texts`, with `concept`, `start_pos` and the matched text as `mention`.

    The split text is deliberately not stored in a column. Spark would copy it for every concept and
    generate a single method for all concept patterns, which is too large for the JIT compiler.
    """
    concept = col("concept")

    def split_on_mentions(names: list[str]) -> Column:
        """Split the text on mentions of the row's concept, selected by binary search over the sorted `names`."""
        if middle := len(names) // 2:
            return case_when(
                [(concept < names[middle], split_on_mentions(names[:middle]))],
                split_on_mentions(names[middle:]),
            )
        return split_keeping_matches("text", f"(?iu){vocabulary.pattern(*names)}")

    def locate_mentions(segments: Column) -> Column:
        mentions = transform(
            get_split_matches(segments),
            lambda mention: struct_of(concept=concept, mention=mention),
        )
        up_to_last_match = F.slice(segments, 1, size(segments) - 1)
        return when(
            size(segments) > 1,
            with_start_positions(mentions, get_split_match_starts(up_to_last_match)),
        )

    per_concept = texts.select(
        "metadata_file", "text", explode(vocabulary.candidates()).alias("concept")
    )
    mention_rows = unnest(
        per_concept,
        "metadata_file",
        let(split_on_mentions(vocabulary.concepts), locate_mentions),
    )
    return mention_rows.select("metadata_file", "concept", "start_pos", "mention")
