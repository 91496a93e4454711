"""Sets of hashed tokens, and the bounds that a Jaccard threshold puts on them. Thresholds are whole percentages."""

from itertools import pairwise

import numpy as np

from gatetake.llm.kernels.arrays import (
    flag_run_starts,
    sizes_to_offsets,
    parent_indices,
)

_MATRIX_CELLS = 1 << 22


def to_sorted_sets(
    offsets: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row's tokens, returning new offsets and tokens. Reorders `tokens` in place."""
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = flag_run_starts(tokens)
    is_first[offsets[offsets < len(tokens)]] = True
    return sizes_to_offsets(is_first)[offsets], tokens.compress(is_first)


def reduce_rows(
    operation: np.ufunc, offsets: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Reduce each row's values with `operation`, returning 0 for empty rows."""
    is_nonempty = np.diff(offsets) > 0
    reduced = np.zeros(len(offsets) - 1, values.dtype)
    reduced[is_nonempty] = operation.reduceat(values, offsets[:-1][is_nonempty])
    return reduced


def validate_threshold(percent: int) -> None:
    if percent not in range(1, 101):
        raise ValueError(
            "the similarity threshold must be a whole percentage from 1 to 100"
        )


def probe_prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the prefix filter length: any subset of this size shares a token with every similar set."""
    return np.minimum(sizes * (100 - percent) // 100 + 1, sizes)


def max_match_size(
    sizes: np.ndarray, n_missing: np.ndarray, percent: int
) -> np.ndarray:
    """Return the maximum size of a similar set lacking `n_missing` of the tokens (length and positional filters)."""
    return np.maximum((sizes - n_missing) * (100 + percent) // percent - sizes, 0)


def meets_overlap_threshold(overlap, total_size, percent: int):
    """Check whether two sets with this overlap and combined size are similar. Accepts arrays or Spark columns."""
    return overlap * (100 + percent) >= total_size * percent


def passes_difference_filter(n_differing, total_size, percent: int):
    """Check whether two sets can be similar given their symmetric difference size. Accepts arrays or Spark columns."""
    return n_differing * (100 + percent) <= total_size * (100 - percent)


def compute_overlap_matrix(offsets: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes for a small number of sets. The diagonal is not meaningful."""
    n_sets = len(offsets) - 1
    order = np.argsort(tokens)
    is_first = flag_run_starts(tokens[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = parent_indices(np.diff(offsets))[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    counts = np.zeros((n_sets, n_sets), np.int64)
    chunk_width = max(1, _MATRIX_CELLS // n_sets)
    for start, end in pairwise(
        [*np.flatnonzero(flag_run_starts(columns // chunk_width)), len(columns)]
    ):
        incidence = np.zeros(
            (n_sets, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
