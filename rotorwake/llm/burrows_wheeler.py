"""Longest common prefixes (LCP) of a bounded shard's suffixes, computed from its Burrows-Wheeler transform (BWT).

The shard is treated as a cyclic string, so it needs no sentinel and may contain arbitrary bytes.
"""

import numpy as np

from rotorwake.llm.tokens import concat_ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic byte string by prefix doubling, sorted on at least the first `depth` bytes."""
    keys = np.zeros(len(text), np.uint64)
    for offset in range(8):
        keys = keys << np.uint64(8) | np.roll(text, -offset)
    suffix_array = np.argsort(keys)
    ranks = np.empty(len(text), np.int32)
    prefix_length = 8
    keys = keys[suffix_array]
    while prefix_length < depth:
        sorted_ranks = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        ranks[suffix_array] = sorted_ranks
        keys = sorted_ranks << 32 | np.roll(ranks, -prefix_length)[suffix_array]
        # The keys are already nearly sorted, which a stable sort exploits.
        permutation = np.argsort(keys, kind="stable")
        suffix_array = suffix_array[permutation]
        keys = keys[permutation]
        prefix_length = 2 * prefix_length
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger (2013). The suffixes
    that begin with a string w form an interval, and backward search gives the interval of cw for each
    byte c preceding w. If the interval of a string of length n + 1 ends at an unvisited position,
    the LCP there is n, and only then is the interval extended further. Values are therefore assigned
    in increasing order, and any entry still unset after `max_lcp` levels is at least `max_lcp`.
    """
    size = len(bwt)
    # Suffix `psi[i]` is suffix i without its first byte; `lf_map` is the inverse, the last-to-first mapping.
    psi = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_map = np.empty(size, np.int32)
    lf_map[psi] = np.arange(size, dtype=np.int32)
    same_byte = bwt[psi[1:]] == bwt[psi[:-1]]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[psi[1:][same_byte]] = psi[:-1][same_byte]
    next_occurrence[psi[:-1][same_byte]] = psi[1:][same_byte]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # The first and last occurrence of each byte in an interval bound its extension. The new intervals
        # are disjoint, so sorting starts and ends independently keeps them paired.
        starts = np.sort(
            lf_map[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_map[rows[next_occurrence[rows] >= np.repeat(ends, widths)]]) + 1
        )
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:size]


def compute_substring_ids(text: np.ndarray, length: int) -> np.ndarray:
    """Assign each position an id, equal for two positions if and only if their cyclic `length`-byte substrings match."""
    suffix_array = build_suffix_array(text, length)
    substring_ids = np.empty(len(text), np.int64)
    substring_ids[suffix_array] = np.cumsum(
        build_lcp_array(text[suffix_array - 1], length) < length
    )
    return substring_ids
