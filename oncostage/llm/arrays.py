"""Array helpers for the steps that run inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_CODE_POINT = ord(" ")

# Odd multipliers with well-spread bits: 2**32 and 2**64 over the golden ratio.
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of `sizes` begins, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start up to start + size, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """For each member of consecutive runs of `sizes`, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal `values` begins, and where the last one ends."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The bytes of `data` between consecutive `offsets`, as a binary array that shares them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def overlapping_windows(
    lengths: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """The owner and start of windows that cover sequences of `lengths`; the last one ends with its sequence."""
    overhang = np.maximum(lengths - size, 0)
    counts = np.where(lengths > 0, -(-overhang // stride) + 1, 0)
    owner = sizes_to_run_ids(counts)
    return owner, np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * stride, overhang[owner]
    )


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items, each within `budget` but for its last item."""
    return pairwise(run_bounds(sizes_to_offsets(costs)[:-1] // budget).tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """`batches` in slices of whole rows with about `text_bytes` each, which bounds a task's working memory."""
    for batch in batches:
        for first, last in split_by_budget(
            pc.binary_length(batch[column]).to_numpy(), text_bytes
        ):
            yield batch.slice(first, last - first)


def ngram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 32-bit hash of every `size` consecutive codes. Its high bits are the well-mixed ones."""
    count = max(len(codes) - size + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for shift in range(size):
        hashes += codes[shift : shift + count]
        hashes *= GOLDEN_RATIO_32
    return hashes


@dataclass(frozen=True)
class NormalizedTexts:
    """Texts as one stream of lower-case code points, in which a single space stands for all else between words.

    `origin` is each code's position in the unfolded stream, where text i has `lengths[i]` characters
    from `starts[i]` on. Runs of spaces lie before, between and after the texts.
    """

    codes: np.ndarray
    origin: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, gap: int) -> NormalizedTexts:
        """Fold `texts`, keeping at least `gap` spaces around each."""
        lowered = pc.utf8_lower(texts).to_pylist()
        lengths = np.fromiter(map(len, lowered), np.int64, len(lowered))
        codes = np.frombuffer(
            (" " * gap).join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
        )
        in_word = np.char.isalnum(
            np.arange(codes.max() + 1, dtype=np.uint32).view("U1")
        ).take(codes)
        gaps = sizes_to_offsets(lengths + gap)
        kept = in_word.copy()
        kept[1:] |= in_word[:-1]
        kept[gaps[:, None] + np.arange(gap)] = True
        origin = np.flatnonzero(kept)
        return cls(
            np.where(in_word, codes, np.uint32(SPACE_CODE_POINT)).take(origin),
            origin,
            gaps[:-1] + gap,
            lengths,
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each of `positions` in the stream."""
        return np.searchsorted(self.starts, self.origin[positions], side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins and ends in the stream."""
        edges = run_bounds(self.codes == SPACE_CODE_POINT)[1:-1]
        return edges[::2], edges[1::2]
