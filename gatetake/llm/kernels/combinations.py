"""Prefix-filter signatures built from token combinations (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

A token's class is the number of tokens in each of its signatures: one for rare tokens, and more for frequent tokens,
which would otherwise have long posting lists. Each class is hashed into groups, and tokens are combined only within
a group. A set that shares no signature from a group of n class-k tokens must be missing at least n - k + 1 of them.
The prefix is extended until these guaranteed mismatches exceed what the threshold allows, so similar sets always
share a signature. It is then extended by another fifth so that they share many, unlike sets that overlap only by
chance or in a single passage.

The number of groups depends on the scale: the size of the smaller set in a pair, rounded down to a power of two.
This keeps the signature count linear in set size. Signatures are generated for every scale that a set or a smaller
matching set can have.
"""

import numpy as np

from gatetake.llm.kernels.arrays import (
    flag_run_starts,
    mix64,
    sizes_to_offsets,
    parent_indices,
    ranges,
    find_runs,
)
from gatetake.llm.kernels.sets import probe_prefix_length

MAX_CLASS = 3

# Number of tokens that add no guaranteed mismatch, summed over one group of each class.
_SLACK = MAX_CLASS * (MAX_CLASS - 1) // 2
_SURPLUS_DIVISOR = 5


def _min_match_size(sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-sizes * percent // 100)


def _prefix_surplus(sizes: np.ndarray, percent: int) -> np.ndarray:
    return (
        np.minimum(probe_prefix_length(sizes, percent), _min_match_size(sizes, percent))
        // _SURPLUS_DIVISOR
    )


def min_shared_signatures(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum number of signatures that each set shares with any similar set."""
    return _prefix_surplus(_min_match_size(sizes, percent), percent) + 1


def _signature_scales(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and group count per (set, scale) pair. Zero groups means single-token signatures only."""
    min_exp, max_exp = (
        np.frexp(bound)[1].astype(np.int64) - 1
        for bound in (_min_match_size(sizes, percent), sizes)
    )
    n_scales = (max_exp - min_exp + 1) * (sizes > 0)
    scale = 1 << ranges(min_exp, n_scales)
    # Very small sets and low thresholds allow so few groups that there would be too many combinations.
    target_groups = probe_prefix_length(scale, percent)
    min_overlap = _min_match_size(scale, percent)
    max_groups = (min_overlap - 1 - min_overlap // _SURPLUS_DIVISOR) // _SLACK
    return parent_indices(n_scales), np.minimum(target_groups, max_groups) * (
        2 * max_groups >= target_groups
    )


def signatures(
    offsets: np.ndarray, tokens: np.ndarray, classes: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Generate signatures for sets whose tokens are sorted in the global token order.

    Returns four arrays with one entry per signature: the set index, the hash, the first token, and the number of
    the set's tokens that a matching set must be missing if this is among the first `min_shared_signatures`
    signatures they share.
    """
    sizes = np.diff(offsets)
    set_ids, n_groups = _signature_scales(sizes, percent)
    surplus = _prefix_surplus(sizes[set_ids], percent)
    required_misses = probe_prefix_length(sizes[set_ids], percent) + surplus
    single_tokens_only = classes[offsets[set_ids] + required_misses - 1] == 1
    prefix_lengths = required_misses + _SLACK * n_groups * ~single_tokens_only
    prefix_ids = parent_indices(prefix_lengths)
    token_indices = ranges(offsets[set_ids], prefix_lengths)
    tokens = tokens[token_indices]
    arity = np.where(n_groups[prefix_ids] > 0, classes[token_indices], 1)

    group_ids = (
        (tokens & 0xFFFFFFFF).view(np.int64)
        % np.maximum(n_groups, 1)[prefix_ids]
        * (arity > 1)
    )
    keys = (prefix_ids * (MAX_CLASS + 1) + arity) << 32 | group_ids
    order = np.argsort(keys, kind="stable")
    rank_in_group = ranges(0, find_runs(flag_run_starts(keys[order]))[1])
    adds_miss = np.empty(len(order), bool)
    adds_miss[order] = rank_in_group >= arity[order] - 1
    misses = sizes_to_offsets(adds_miss)
    misses = misses[1:] - misses[sizes_to_offsets(prefix_lengths)[prefix_ids]]

    # Build each signature backwards in group order, from its last token to its first.
    cursor = np.flatnonzero(
        (adds_miss & (misses <= required_misses[prefix_ids]))[order]
    )
    last = order[cursor]
    hashes = np.zeros(len(cursor), np.uint64)
    results = []
    for size in range(1, MAX_CLASS + 1):
        hashes = mix64(hashes + tokens[order[cursor]])
        is_complete = arity[last] == size
        results.append(
            (last[is_complete], hashes[is_complete], tokens[order[cursor[is_complete]]])
        )
        fanout = rank_in_group[cursor] * ~is_complete
        last = np.repeat(last, fanout)
        hashes = np.repeat(hashes, fanout)
        cursor = ranges(cursor - fanout, fanout)
    last, hashes, first_tokens = map(np.concatenate, zip(*results))
    return (
        set_ids[prefix_ids[last]],
        hashes,
        first_tokens,
        np.maximum(misses[last] - 1 - surplus[prefix_ids[last]], 0),
    )
