"""Split a shard of texts into short segments so that identical windows always get the same anchor.

A window's anchor is its minimizer: the minimum hash over its substrings of a fixed, shorter length. It
depends only on the window's bytes, and adjacent windows usually share it. A segment is a run of
consecutive windows with the same anchor.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from oncostage.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    concat_ranges,
    sizes_to_offsets,
    sizes_to_run_ids,
    run_bounds,
)
from oncostage.llm.collection_bwt import PAD_BYTE

NO_ID = np.iinfo(np.int64).max

_WORD_BYTES = 8
_WINDOW_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SegmentLayout:
    """Segment dimensions derived from the `window` length in bytes."""

    window: int

    @property
    def anchor(self) -> int:
        """Length of the substrings hashed to compute anchors."""
        return max(self.window * 2 // 5, _WORD_BYTES)

    @property
    def windows_per_segment(self) -> int:
        """Maximum number of windows in a segment."""
        return self.window - self.anchor + 1

    @property
    def width(self) -> int:
        """Maximum segment length in bytes."""
        return self.window + self.windows_per_segment - 1


class Segments(NamedTuple):
    """Parallel arrays of each segment's start offset in the shard, window count and anchor."""

    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray

    def where(self, selection: np.ndarray) -> Segments:
        """Return the segments indexed by `selection`."""
        return Segments(*(field[selection] for field in self))

    def windows(self) -> np.ndarray:
        """Return the start offset of every window in every segment."""
        return concat_ranges(self.start, self.size)


class Shard:
    """Document texts concatenated into one byte array. Results do not depend on document order."""

    def __init__(self, docs: pa.Table, layout: SegmentLayout) -> None:
        self.geometry = layout
        self.ids = docs["doc_id"].fill_null(NO_ID).to_numpy()
        self.bounds = layout.width + sizes_to_offsets(
            pc.binary_length(docs["text"]).to_numpy()
        )
        self.data = np.frombuffer(
            b"".join([bytes(layout.width), *docs["text"].to_pylist()]), np.uint8
        )

    def segments(self) -> Segments:
        """Return segments that cover every window of every text exactly once."""
        window = self.geometry.window
        max_windows = self.geometry.windows_per_segment
        runs = [
            self._anchor_runs(offset)
            for offset in range(0, len(self.data) - window + 1, _WINDOW_BATCH_SIZE)
        ]
        run_starts, run_anchors = map(np.concatenate, zip(*runs))
        change_indices = run_bounds(run_anchors)[:-1]
        run_starts = run_starts[change_indices]
        run_anchors = run_anchors[change_indices]

        past_last_window = np.maximum(self.bounds[1:] - window + 1, self.bounds[:-1])
        split_points = np.sort(
            np.concatenate(
                [run_starts[run_starts > self.bounds[0]], self.bounds, past_last_window]
            )
        )
        starts = split_points[:-1]
        sizes = np.diff(split_points)
        sizes[starts >= np.append(past_last_window, 0)[self.text_at(starts)]] = 0

        # Only periodic text produces a run too long for one segment.
        segment_counts = -(-sizes // max_windows)
        run_ids = sizes_to_run_ids(segment_counts)
        offsets = (
            concat_ranges(np.zeros_like(segment_counts), segment_counts) * max_windows
        )
        anchors = run_anchors[np.searchsorted(run_starts, starts, side="right") - 1]
        return Segments(
            starts[run_ids] + offsets,
            np.minimum(sizes[run_ids] - offsets, max_windows),
            _mix_hash(anchors)[run_ids],
        )

    def single_windows(self, segments: Segments) -> Segments:
        """Split `segments` into single-window segments, each anchored on the hash of the whole window."""
        starts = segments.windows()
        return Segments(
            starts,
            np.ones_like(starts),
            _mix_hash(_hash_windows(self.data, starts, self.geometry.window)),
        )

    def rows(self, segments: Segments) -> np.ndarray:
        """Return each segment's bytes as a fixed-width row, left-padded with `PAD_BYTE`."""
        pad_lengths = self.geometry.windows_per_segment - segments.size
        rows = sliding_window_view(self.data, self.geometry.width)[
            segments.start - pad_lengths
        ]
        rows |= (np.tri(self.geometry.width, k=-1, dtype=np.uint8) * PAD_BYTE).take(
            pad_lengths, axis=0
        )
        return rows

    def ids_of(self, segments: Segments) -> np.ndarray:
        """Return the document id of each segment."""
        return self.ids[self.text_at(segments.start)]

    def without_windows(self, starts: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Remove the windows at ascending `starts`, returning each text's merged removed spans and remaining bytes."""
        ends = starts + self.geometry.window
        text_indices = self.text_at(starts)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        text_indices = text_indices[is_boundary[:-1]]
        span_offsets = np.searchsorted(text_indices, np.arange(len(self.bounds)))
        spans = pa.StructArray.from_arrays(
            [starts - self.bounds[text_indices], ends - self.bounds[text_indices]],
            ["start", "end"],
        )

        remaining_bytes = np.delete(self.data, concat_ranges(starts, ends - starts))
        remaining_texts = to_binary_array(
            remaining_bytes, self.bounds - sizes_to_offsets(ends - starts)[span_offsets]
        )
        return (
            pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            remaining_texts,
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of `positions`."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def _anchor_runs(self, batch_start: int) -> tuple[np.ndarray, np.ndarray]:
        max_windows = self.geometry.windows_per_segment
        batch_end = min(
            batch_start + _WINDOW_BATCH_SIZE, len(self.data) - self.geometry.window + 1
        )
        min_hashes = _hash_windows(
            self.data,
            slice(batch_start, batch_end + max_windows - 1),
            self.geometry.anchor,
        )
        covered = 1
        while covered < max_windows:
            step = min(covered, max_windows - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        change_indices = run_bounds(min_hashes)[:-1]
        return batch_start + change_indices, min_hashes[change_indices]


def find_first_occurrences(
    rows: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the lowest-id copy of each distinct row, in byte order, and each row's rank in that order."""
    buffers = [None, pa.py_buffer(rows.tobytes())]
    encoded = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), buffers
    ).dictionary_encode()
    ranks = np.argsort(pc.sort_indices(encoded.dictionary).to_numpy())[
        encoded.indices.to_numpy()
    ]
    order = np.lexsort((ids, ranks))
    return order[run_bounds(ranks[order])[:-1]], ranks


def flag_duplicate_window_hashes(rows: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the `window`-byte windows whose hash occurs more than once in `rows`."""
    is_duplicate = np.zeros((len(rows), rows.shape[1] - window + 1), bool)
    positions = np.flatnonzero(rows[:, : is_duplicate.shape[1]] != PAD_BYTE)
    hashes = _hash_windows(
        rows.ravel(),
        positions + positions // is_duplicate.shape[1] * (window - 1),
        window,
    )
    position_mask = np.uint64(2 ** is_duplicate.size.bit_length() - 1)
    keys = np.sort(hashes & ~position_mask | positions.astype(np.uint64))
    duplicate_indices = np.flatnonzero(keys[1:] ^ keys[:-1] <= position_mask)
    is_duplicate.ravel()[
        np.append(keys[duplicate_indices], keys[duplicate_indices + 1]) & position_mask
    ] = True
    return is_duplicate


def trim_rows(
    rows: np.ndarray, window_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim each row to the span of its windows in `window_mask`; return the left-padded rows and their right shifts."""
    shifts = window_mask[:, ::-1].argmax(axis=1)
    width = rows.shape[1]
    padded = np.append(np.zeros(width, np.uint8), rows)
    trimmed = sliding_window_view(padded, width)[
        np.arange(1, len(rows) + 1) * width - shifts
    ]
    trimmed[np.arange(width) < (window_mask.argmax(axis=1) + shifts)[:, None]] = (
        PAD_BYTE
    )
    return trimmed, shifts


def _hash_windows(
    data: np.ndarray, starts: slice | np.ndarray, length: int
) -> np.ndarray:
    words = np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1)
    hashes = np.uint64(0)
    for offset in (*range(0, length - _WORD_BYTES, _WORD_BYTES), length - _WORD_BYTES):
        hashes = _mix_hash(hashes ^ words[offset:][starts])
    return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * GOLDEN_RATIO_64
