"""Suffix array and longest common prefix (LCP) array construction for a single shard.

A shard is a concatenation of passages of positive symbols, each terminated by `SEPARATOR`. Match
lengths are only needed up to a limit, so both algorithms stop there, and a long repeated run costs
no more than a short one.
"""

import numpy as np

from tarmac.llm.batches import run_starts, sliding_uint64_words

SEPARATOR = 0
# Kasai's algorithm scans positions sequentially, so it is vectorized across lanes of this length.
LANE = 32


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions, sorted by at least the first `depth` symbols.

    Uses Larsson and Sadakane's prefix doubling ("Faster Suffix Sorting", 2007). Suffixes that share
    their first h symbols form a group, ranked by its position in the array. Sorting a group by the
    ranks h symbols ahead extends the sorted depth to 2h. Singleton groups are never revisited.
    """
    size = len(symbols)
    index_bits = len(symbols).bit_length()
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    sorted_depth = max((63 - index_bits) // symbol_bits, 1)
    padded = np.append(symbols, np.zeros(sorted_depth, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(sorted_depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    unsorted = suffixes = np.arange(size)
    while len(unsorted):
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        order[unsorted] = suffixes
        if sorted_depth >= depth:
            break
        is_group_start = run_starts(keys)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(unsorted * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied] << index_bits | ranks.take(
            suffixes + sorted_depth, mode="clip"
        )
        sorted_depth *= 2
    return order


def compute_lcp_array(symbols: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in `order` with its predecessor, capped at `limit`.

    Common prefixes never include a separator. Uses the lemma of Kasai et al. (2001): if a suffix
    shares h symbols with its predecessor, the next suffix in text order shares at least h - 1 with
    its own predecessor.
    """
    size = len(order)
    if not size:
        return np.zeros(0, np.int64)
    ranks = invert_permutation(order)
    predecessors = order[ranks - 1]
    max_lengths = np.minimum(distance_to_separator(symbols), limit)
    max_lengths[order[0]] = 0
    # The lemma requires both suffixes to keep their order, which may not hold for full-depth ties.
    can_reuse_lcp = np.append(
        False, ranks.take(predecessors[:-1] + 1, mode="clip") < ranks[1:]
    )

    compact_symbols = symbols.astype(np.min_scalar_type(symbols.max()))
    words = sliding_uint64_words(compact_symbols)
    symbol_bits = 8 * compact_symbols.itemsize
    lane_inputs = map(
        _transpose_lanes, (np.arange(size), predecessors, max_lengths, can_reuse_lcp)
    )
    lcp, lcp_by_step = 0, []
    for positions, pred_positions, max_lcp, reuse_mask in zip(*lane_inputs):
        lcp = np.maximum(lcp - 1, 0) * reuse_mask
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            match_lengths = lcp[active]
            diff_bits = (
                words[positions[active] + match_lengths]
                ^ words[pred_positions[active] + match_lengths]
            )
            match_lengths += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // symbol_bits
            )
            lcp[active] = match_lengths
            active = active[(diff_bits == 0) & (match_lengths < max_lcp[active])]
        lcp_by_step.append(lcp := np.minimum(lcp, max_lcp))
    return np.stack(lcp_by_step, axis=1).ravel()[order]


def distance_to_separator(symbols: np.ndarray) -> np.ndarray:
    separators = np.flatnonzero(symbols == SEPARATOR)
    return np.repeat(separators, np.diff(separators, prepend=-1)) - np.arange(
        len(symbols)
    )


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the rank of each position in `order`."""
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if keys.max() >> (63 - value_bits):
        by_key = np.argsort(keys, kind="stable")
        return keys[by_key], values[by_key]
    # When key and value can be packed into one integer, a plain sort is several times faster.
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & (2**value_bits - 1)


def _transpose_lanes(values: np.ndarray) -> np.ndarray:
    """Split `values` into lanes and transpose so that row k holds the k-th value of every lane."""
    return np.pad(values, (0, -len(values) % LANE)).reshape(-1, LANE).T.copy()
