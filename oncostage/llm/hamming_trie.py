"""Hamming distance self-join over the binary tries within a single task.

A trie is stored as a sorted array of 64-bit keys, and a node is a range of that array. Single-child chains
are skipped (path compression), since a node's first and last keys determine the common prefix of all its keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from oncostage.llm.arrays import sizes_to_run_ids

# Node pairs are traversed depth-first in batches of this size, so memory doesn't grow with the number of matches.
PAIRS_PER_STEP = 2**16


def linked_components(
    keys: np.ndarray, bounds: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each key with the smallest index in its connected component.

    Keys in the same trie are connected if their Hamming distance is at most `max_distance`.
    Trie i consists of the sorted, distinct `keys[bounds[i]:bounds[i + 1]]`.
    """
    roots = np.arange(len(keys))
    for left, right in find_close_pairs(keys, bounds, max_distance):
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def find_close_pairs(
    keys: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all keys in the same trie within Hamming distance `max_distance`."""
    unique_keys, ranks = np.unique(keys, return_inverse=True)
    trie_offsets = sizes_to_run_ids(np.diff(bounds)) * len(unique_keys)
    composite_keys = trie_offsets + ranks

    def find_split(first: np.ndarray, suffix_masks: np.ndarray) -> np.ndarray:
        split_keys = (keys[first] | suffix_masks) ^ (suffix_masks >> np.uint64(1))
        return np.searchsorted(
            composite_keys,
            trie_offsets[first] + np.searchsorted(unique_keys, split_keys),
        )

    stack = [np.stack([bounds[:-1], bounds[1:], bounds[:-1], bounds[1:]])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > PAIRS_PER_STEP:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        left_masks = _branch_suffix_masks(keys, *pairs[:2])
        right_masks = _branch_suffix_masks(keys, *pairs[2:])
        suffix_masks = left_masks | right_masks
        within_distance = (
            np.bitwise_count((keys[pairs[0]] ^ keys[pairs[2]]) & ~suffix_masks)
            <= max_distance
        )
        is_match = within_distance & (suffix_masks == 0) & (pairs[0] != pairs[2])
        yield pairs[0, is_match], pairs[2, is_match]

        # Expand the shallower node of each pair into its children. A node paired with itself produces three pairs.
        should_expand = within_distance & (suffix_masks != 0)
        if should_expand.any():
            shallower_first = np.where(
                left_masks < right_masks, pairs[[2, 3, 0, 1]], pairs
            )
            first, last, other_first, other_last = shallower_first[:, should_expand]
            split = find_split(first, suffix_masks[should_expand])
            is_self_pair = first == other_first
            zero_branch = np.stack(
                [first, split, other_first, np.where(is_self_pair, split, other_last)]
            )
            one_branch = np.stack(
                [split, last, np.where(is_self_pair, split, other_first), other_last]
            )
            stack.append(
                np.hstack(
                    [
                        zero_branch,
                        one_branch,
                        np.stack([first, split, split, last])[:, is_self_pair],
                    ]
                )
            )


def _branch_suffix_masks(
    keys: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return a mask of each node's branching bit and all lower bits, or zero for a leaf."""
    mask = keys[first] ^ keys[last - 1]
    for shift in (1, 2, 4, 8, 16, 32):
        mask |= mask >> np.uint64(shift)
    return mask
