"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Construction goes column by column: pass j inserts each string's suffix of length j among the shorter
suffixes (Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing
datasets", 2012). Each pass streams the previous pass's file into a new one, merges in one symbol per
string, and computes the insert positions and LCP values for the next pass. Only one block and a few
integers per string are held in memory during a pass.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

# Sentinel used to left-pad strings. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF

# Each file entry packs a suffix's preceding symbol into the low byte and its LCP value into the high byte.
_ENTRY_DTYPE = np.dtype("<u2")
MAX_STRING_LENGTH = 254

BLOCK_ENTRIES = 2**17


class _PassUpdates(NamedTuple):
    """The updates to apply in one pass, sorted by `position`.

    Each update sets an LCP value (`prefix`), and also inserts a suffix unless `string` is -1.
    """

    position: np.ndarray
    prefix: np.ndarray
    string: np.ndarray


def build_bwt(
    strings: np.ndarray, work_uri: str, block_size: int = BLOCK_ENTRIES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and LCP arrays: each sorted suffix's preceding symbol and its LCP with the previous suffix.

    `strings` is a byte matrix with one string per row, left-padded with `PAD_BYTE`. Equal suffixes, including
    empty ones, are ordered by row. Intermediate files are written to a temporary directory under `work_uri`.
    """
    filesystem, parent_dir = fs.FileSystem.from_uri(work_uri)
    temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        filesystem.open_output_stream(f"{temp_dir}/0").close()
        rows = np.arange(len(strings), dtype=np.int32)
        updates, num_entries = (
            _PassUpdates(rows, np.zeros(len(rows), np.uint8), rows),
            0,
        )
        columns = [
            *np.ascontiguousarray(strings.T[::-1]),
            np.full(len(rows), PAD_BYTE, np.uint8),
        ]
        for pass_index, column in enumerate(columns):
            num_entries += np.count_nonzero(updates.string >= 0)
            input_path, output_path = (
                f"{temp_dir}/{pass_index}",
                f"{temp_dir}/{pass_index + 1}",
            )
            with filesystem.open_input_stream(
                input_path
            ) as source, filesystem.open_output_stream(output_path) as sink:
                updates = _insert_column(
                    source, sink, column, updates, num_entries, block_size
                )
            filesystem.delete_file(input_path)
        with filesystem.open_input_stream(f"{temp_dir}/{len(columns)}") as result_file:
            return _unpack_entries(_read_entries(result_file, num_entries))
    finally:
        filesystem.delete_dir(temp_dir)


def window_classes(strings: np.ndarray, window_size: int, work_uri: str) -> np.ndarray:
    """Assign an equivalence class id to each window of `window_size` bytes in `strings`.

    Equal windows share an id. Windows that start in the padding get -1.
    """
    symbols, lcp = build_bwt(strings, work_uri)
    interval_ids = np.cumsum(lcp < window_size, dtype=np.int32)
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = len(strings) + np.arange(
        len(symbols), dtype=np.int32
    )

    classes = np.full((len(strings), strings.shape[1] - window_size + 1), -1, np.int32)
    rows = suffix_ranks = np.arange(len(strings))
    for start in reversed(range(strings.shape[1])):
        can_extend = symbols[suffix_ranks] != PAD_BYTE
        rows = rows[can_extend]
        suffix_ranks = lf_mapping[suffix_ranks[can_extend]]
        if start < classes.shape[1]:
            classes[rows, start] = interval_ids[suffix_ranks]
    return classes


def _insert_column(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    column: np.ndarray,
    updates: _PassUpdates,
    num_entries: int,
    block_size: int,
) -> _PassUpdates:
    scanner = _PassScanner(block_size)
    for start in range(0, num_entries, block_size):
        lo, hi = np.searchsorted(updates.position, [start, start + block_size])
        offsets = updates.position[lo:hi] - start
        string_ids = updates.string[lo:hi]
        is_new = np.zeros(min(block_size, num_entries - start), bool)
        inserted_ids = np.empty(block_size, np.int32)
        is_new[offsets], inserted_ids[offsets] = string_ids >= 0, string_ids
        entries = np.empty(len(is_new), _ENTRY_DTYPE)
        entries[offsets] = column.take(string_ids)
        entries[~is_new] = _read_entries(source, len(is_new) - np.count_nonzero(is_new))
        entries.view(np.uint8)[2 * offsets + 1] = updates.prefix[lo:hi]
        sink.write(entries)
        scanner.feed(entries, is_new, inserted_ids)
    return scanner.changes(empty_suffixes=len(column))


class _PassScanner:
    """Computes the next pass's updates from the blocks of the current pass.

    By the LF mapping, the k-th occurrence of a symbol corresponds to the k-th suffix that starts with it.
    That suffix's LCP value is one more than the minimum LCP since the symbol's previous occurrence.
    """

    def __init__(self, block_size: int) -> None:
        self._place_bits = np.arange(block_size, dtype=np.uint32) << 1
        self._seen = np.zeros(PAD_BYTE, np.int64)
        self._shared = np.zeros(PAD_BYTE, np.uint8)
        self._found = [
            (
                np.empty(0, np.uint8),
                np.empty(0, np.int64),
                np.empty(0, np.uint8),
                np.empty(0, np.int32),
            )
        ]

    def feed(
        self, entries: np.ndarray, is_new: np.ndarray, inserted_ids: np.ndarray
    ) -> None:
        # Sorting bit-packed (symbol, position, is_new) keys is several times faster than a stable argsort and a gather.
        keys = np.left_shift(entries, 24, dtype=np.uint32)
        keys |= self._place_bits[: len(keys)]
        keys |= is_new
        keys.sort()
        bounds = np.searchsorted(keys, np.arange(PAD_BYTE + 1, dtype=np.uint32) << 24)
        keys = keys[: bounds[-1]]
        symbols = np.flatnonzero(np.diff(bounds))

        # A new entry affects its own LCP value and that of the symbol's next occurrence. Always include
        # each symbol's first occurrence in the block, since it may follow a new entry in an earlier block.
        is_affected = (keys.astype(np.uint8) & 1).view(bool)
        is_affected[1:] |= is_affected[:-1].copy()
        is_affected[bounds[symbols]] = True
        ranks = np.flatnonzero(is_affected)
        symbol_starts = np.searchsorted(ranks, bounds[symbols])
        affected_keys = keys[ranks]
        range_starts = _unpack_position(keys[ranks - 1]) + 1
        range_starts[symbol_starts] = 0
        extended_lcp = np.append(
            _unpack_entries(entries)[1] + np.uint8(1), np.full(2, PAD_BYTE, np.uint8)
        )
        lcp = _range_minima(
            extended_lcp, range_starts, _unpack_position(affected_keys) + 1
        )
        lcp[symbol_starts] = np.minimum(lcp[symbol_starts], self._shared[symbols])
        ranks += np.repeat(
            (self._seen - bounds[:-1])[symbols],
            np.diff(symbol_starts, append=len(ranks)),
        )
        self._found.append(
            (
                (affected_keys >> 24).astype(np.uint8),
                ranks,
                lcp,
                np.where(
                    affected_keys & 1, inserted_ids[_unpack_position(affected_keys)], -1
                ),
            )
        )

        self._seen += np.diff(bounds)
        self._shared = np.minimum(self._shared, extended_lcp.min())
        self._shared[symbols] = _range_minima(
            extended_lcp,
            _unpack_position(keys[bounds[symbols + 1] - 1]) + 1,
            len(entries) + 1,
        )

    def changes(self, empty_suffixes: int) -> _PassUpdates:
        symbols, ranks, lcp, string_ids = map(np.concatenate, zip(*self._found))
        order = np.argsort(symbols, kind="stable")
        positions = ranks + (empty_suffixes + np.cumsum(self._seen) - self._seen).take(
            symbols
        )
        return _PassUpdates(
            positions.take(order), lcp.take(order), string_ids.take(order)
        )


def _unpack_position(packed_keys: np.ndarray) -> np.ndarray:
    return (packed_keys & 0xFFFFFF) >> 1


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray | int
) -> np.ndarray:
    """Return the minimum of `values` over each range `[start, end)`.

    Ascending ranges are passed to `reduceat` in reverse order so that it skips the gaps between them.
    """
    bounds = np.empty((len(starts), 2), np.int64)
    bounds[::-1, 0], bounds[::-1, 1] = starts, ends
    return np.minimum.reduceat(values, bounds.ravel())[-2::-2].copy()


def _read_entries(file: pa.NativeFile, count: int) -> np.ndarray:
    return np.frombuffer(file.read_buffer(count * _ENTRY_DTYPE.itemsize), _ENTRY_DTYPE)


def _unpack_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return entries.astype(np.uint8), (entries >> 8).astype(np.uint8)
