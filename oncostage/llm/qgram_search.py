"""Approximate search of benchmark passages in a batch of texts, with the q-gram lemma as a lossless filter.

A passage of n characters that matches with e edits keeps at least n + 1 - q(e + 1) of its q-grams, on
at most e + 1 adjacent diagonals (Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding
all ε-matches over a given length", 2006). Only diagonal bands with that many hits are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from oncostage.errors import InputError
from oncostage.llm.arrays import (
    SPACE_CODE_POINT,
    NormalizedTexts,
    concat_ranges,
    ngram_hashes,
    sizes_to_offsets,
    overlapping_windows,
    split_by_budget,
)

_HITS_PER_STEP = 2**20
_ALIGNMENT_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching thresholds for contamination, measured in characters of normalized text.

    Items are split into passages of `passage_length`, one every `stride`. A shorter item is a single
    passage, and items under `min_length` are skipped because they could match by chance. A match may have
    up to `edit_rate` edits per character, capped for short passages by the q-gram lemma's bound.
    """

    passage_length: int = 64
    stride: int = 16
    min_length: int = 24
    edit_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if self.min_hits < 1 or self.min_length < self.min_hits + self.q - 1:
            raise InputError(
                "the q-gram lemma gives no bound for these settings; lower q or raise the lengths"
            )

    @property
    def max_edits(self) -> int:
        """Maximum edit distance for a full-length passage."""
        return int(self.passage_length * self.edit_rate)

    @property
    def min_hits(self) -> int:
        """Minimum number of q-grams that any match shares with its passage."""
        return self.passage_length + 1 - self.q * (self.max_edits + 1)

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each passage length in `lengths`."""
        return np.minimum(
            (lengths * self.edit_rate).astype(np.int64),
            (lengths + 1 - self.min_hits) // self.q - 1,
        )


class PassageIndex:
    """An inverted index from q-gram hashes to their positions in benchmark passages."""

    def __init__(self, items: pa.Array, tolerance: MatchTolerance) -> None:
        self._tolerance = tolerance
        self._band_step = tolerance.max_edits + 1
        normalized = NormalizedTexts.of(items, gap=1)
        self._codes = normalized.codes
        starts, ends = np.searchsorted(
            normalized.origin,
            [normalized.starts, normalized.starts + normalized.lengths],
        )
        lengths = ends - starts - (normalized.codes[ends - 1] == SPACE_CODE_POINT)
        lengths[lengths < tolerance.min_length] = 0

        self._item, offsets = overlapping_windows(
            lengths, tolerance.passage_length, tolerance.stride
        )
        self._starts = starts[self._item] + offsets
        self._lengths = np.minimum(lengths[self._item], tolerance.passage_length)
        self._ends = self._starts + self._lengths
        self._passages_per_item = np.bincount(self._item)

        # Hash collisions only add false positives, which the alignment then rejects.
        positions = concat_ranges(starts, np.maximum(lengths - tolerance.q + 1, 0))
        self._slot_bits = min(len(positions).bit_length() + 3, 24)
        slots = self._slots(normalized.codes)[positions]
        self._positions = positions[np.argsort(slots, kind="stable")]
        self._slot_starts = sizes_to_offsets(
            np.bincount(slots, minlength=2**self._slot_bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._slot_starts) > 0

    def search(self, texts: pa.Array) -> pa.Table:
        """Return one row per pair of `text` and `item` indices with a matching passage.

        `start` and `end` are code point offsets spanning all matches in the text, `edits` is the minimum
        edit distance and `coverage` is the fraction of the item's passages that match.
        """
        # Passages never contain consecutive spaces, so no match can span a gap this wide.
        normalized = NormalizedTexts.of(texts, gap=2 * self._band_step)
        matches = [
            self._align(normalized.codes, bands, passages)
            for bands, passages in self._candidates(normalized.codes)
        ]
        passage, match_start, match_end, edits = np.hstack(
            [np.empty((4, 0), np.int64), *matches]
        )
        text_idx = normalized.text_at((match_start + match_end) // 2)
        span = (
            np.stack(
                [normalized.origin[match_start], normalized.origin[match_end - 1] + 1]
            )
            - normalized.starts[text_idx]
        )
        start, end = np.clip(span, 0, normalized.lengths[text_idx])

        columns = {
            "text": text_idx,
            "item": self._item[passage],
            "start": start,
            "end": end,
            "edits": edits,
        }
        aggregations = [
            ("start", "min"),
            ("end", "max"),
            ("edits", "min"),
            ("passage", "count_distinct"),
        ]
        per_passage = pa.table({**columns, "passage": passage})
        result = per_passage.group_by(["text", "item"], use_threads=False).aggregate(
            aggregations
        )
        coverage = (
            result["passage_count_distinct"].to_numpy()
            / self._passages_per_item[result["item"].to_numpy()]
        )
        result = result.select(
            ["text", "item", "start_min", "end_max", "edits_min"]
        ).rename_columns(list(columns))
        return result.append_column("coverage", pa.array(coverage))

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return ngram_hashes(codes, self._tolerance.q) >> np.uint32(32 - self._slot_bits)

    def _candidates(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bands and passages that pass the q-gram filter, scanning chunks that overlap by the longest match."""
        slots = self._slots(codes)
        text_pos = np.flatnonzero(self._is_used.take(slots))
        slots = slots[text_pos]
        slot_starts = self._slot_starts[slots]
        counts = self._slot_starts[slots + 1] - slot_starts
        for lo, hi in split_by_budget(counts, _HITS_PER_STEP):
            chunk = slice(
                lo,
                np.searchsorted(
                    text_pos,
                    text_pos[hi - 1] + self._tolerance.passage_length + self._band_step,
                ),
            )
            item_pos = self._positions[concat_ranges(slot_starts[chunk], counts[chunk])]
            pairs = self._dense_bands(
                np.repeat(text_pos[chunk], counts[chunk]), item_pos
            )
            for start in range(0, len(pairs), _ALIGNMENT_BATCH_SIZE):
                yield np.divmod(
                    pairs[start : start + _ALIGNMENT_BATCH_SIZE], len(self._starts)
                )

    def _dense_bands(self, text_pos: np.ndarray, item_pos: np.ndarray) -> np.ndarray:
        """Return the encoded (band, passage) pairs with at least `min_hits` q-gram hits.

        Band b covers the diagonals from step b to step b + 2, so bands overlap and each hit counts in two.
        """
        tolerance = self._tolerance
        band_size = len(self._codes) + tolerance.passage_length
        hits = (text_pos - item_pos) // self._band_step * band_size + item_pos
        hits = np.sort(np.concatenate([hits, hits - band_size]))
        last_hits = hits[tolerance.min_hits - 1 :]
        dense_idx = np.flatnonzero(
            last_hits - hits[: len(last_hits)] <= tolerance.passage_length - tolerance.q
        )
        band, first_hit = np.divmod(hits[dense_idx], band_size)
        first_passage = np.searchsorted(
            self._ends, last_hits[dense_idx] % band_size + tolerance.q
        )
        passage_counts = np.maximum(
            np.searchsorted(self._starts, first_hit, side="right") - first_passage, 0
        )
        return np.unique(
            concat_ranges(band * len(self._starts) + first_passage, passage_counts)
        )

    def _align(
        self, codes: np.ndarray, bands: np.ndarray, passages: np.ndarray
    ) -> np.ndarray:
        """Return rows of passage, start, end and edits for candidates whose banded edit distance is within budget.

        Each dynamic programming cell stores edits * band width + the starting diagonal of its path.
        """
        width = 2 * self._band_step
        diagonals = np.arange(width)[:, None]
        starts = self._starts[passages]
        lengths = self._lengths[passages]
        text_starts = starts + bands * self._band_step
        window = codes.take(
            text_starts + np.arange(lengths.max() + width)[:, None], mode="clip"
        )
        dp = np.repeat(diagonals, len(bands), axis=1)
        for row in range(lengths.max()):
            next_dp = dp + width * (
                window[row : row + width] != self._codes.take(starts + row, mode="clip")
            )
            np.minimum(next_dp[:-1], dp[1:] + width, out=next_dp[:-1])
            next_dp = (
                np.minimum.accumulate(next_dp - width * diagonals) + width * diagonals
            )
            dp = np.where(row < lengths, next_dp, dp)
        edits, start_diagonal = np.divmod(dp.min(axis=0), width)
        matches = np.stack(
            [
                passages,
                text_starts + start_diagonal,
                text_starts + lengths + dp.argmin(axis=0),
                edits,
            ]
        )
        return matches[:, edits <= self._tolerance.budgets(lengths)]
