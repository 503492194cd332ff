"""Plan sequence packing from a length histogram. Cost scales with capacity, not corpus size.

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without
cross-contamination", 2021. A pattern is up to three lengths that fill a sequence exactly.
Non-negative least squares fits a count for each pattern so that together they match the histogram.
The counts are rounded, and the remaining pieces are packed by best fit, longest first.
"""

from collections import Counter

import numpy as np

PackingPlan = Counter[tuple[int, ...]]
"""Maps each combination of lengths to the number of sequences that use it."""

_MAX_PATTERN_DEPTH = 3
_GRADIENT_STEPS = 300


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Pack ``histogram[n]`` pieces of each length ``n``. The last index is the capacity."""
    # Reserve some short pieces to fill gaps in the best-fit pass, or the solver would use them all.
    is_short = np.arange(len(histogram)) < len(histogram) // 4
    reserved = is_short * histogram // 4
    target = histogram - reserved
    patterns = enumerate_full_patterns(target)
    plan, remaining = _round_pattern_counts(
        patterns, fit_pattern_counts(patterns, target), target
    )
    return plan + pack_best_fit(remaining + reserved)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of observed lengths, one per column, longest first and zero-padded."""
    capacity = len(histogram) - 1
    is_available = np.r_[True, histogram[1:] > 0]
    lengths = np.flatnonzero(is_available)
    middle, shortest = (
        grid.ravel()
        for grid in np.meshgrid(
            lengths[2 * lengths <= capacity], lengths[3 * lengths <= capacity]
        )
    )
    longest = capacity - middle - shortest
    is_valid = (longest >= middle) & (middle >= shortest) & is_available[longest]
    return np.stack([longest[is_valid], middle[is_valid], shortest[is_valid]])


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit counts by non-negative least squares, using accelerated projected gradient descent.

    Each length's squared error is divided by its number of occurrences in the patterns. This gives
    the most weight to long pieces, which have few packing options, and makes
    ``1 / _MAX_PATTERN_DEPTH`` a safe step size.
    """
    weights = 1 / np.maximum(np.bincount(patterns.ravel(), minlength=len(histogram)), 1)
    weights[0] = 0
    counts = lookahead = np.zeros(patterns.shape[1])
    for step in range(_GRADIENT_STEPS):
        residuals = (
            weights
            * (_count_pieces_used(patterns, lookahead, len(histogram)) - histogram)
            / _MAX_PATTERN_DEPTH
        )
        next_counts = np.maximum(
            lookahead - sum(residuals[lengths] for lengths in patterns), 0
        )
        counts, lookahead = next_counts, next_counts + step / (step + 3) * (
            next_counts - counts
        )
    return counts


def pack_best_fit(histogram: np.ndarray) -> PackingPlan:
    """Greedily apply the best-fit pattern for the longest remaining piece until all are packed."""
    plan = PackingPlan()
    remaining = np.r_[0, histogram[1:]]
    while remaining.any():
        pattern = _find_fullest_sequence(remaining)
        lengths, required = np.unique(pattern, return_counts=True)
        num_sequences = int((remaining[lengths] // required).min())
        plan[pattern] += num_sequences
        remaining[lengths] -= num_sequences * required
    return plan


def _find_fullest_sequence(histogram: np.ndarray) -> tuple[int, ...]:
    """Return the longest length and those that best fill the remaining capacity, longest first."""
    lengths = np.flatnonzero(histogram)[::-1]
    longest = int(lengths[0])
    free_space = len(histogram) - 1 - longest
    # Subset-sum bitset: bit n of ``reachable`` is set if some of the pieces tried so far sum to n.
    reachable = 1
    capacity_mask = (2 << free_space) - 1
    history = []
    for length in lengths[lengths <= free_space].tolist():
        for _ in range(
            min(histogram[length] - (length == longest), free_space // length)
        ):
            history.append((length, reachable))
            reachable |= reachable << length & capacity_mask
        if reachable >> free_space:
            break
    selected = []
    target_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> target_sum & 1:
            selected.append(length)
            target_sum -= length
    return (longest, *reversed(selected))


def _count_pieces_used(
    patterns: np.ndarray, counts: np.ndarray, num_bins: int
) -> np.ndarray:
    return sum(np.bincount(lengths, counts, num_bins) for lengths in patterns)


def _round_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> tuple[PackingPlan, np.ndarray]:
    """Round all counts down, then up by largest remainder, limited by the available pieces."""
    plan = PackingPlan()
    remaining = histogram.tolist()
    remainders, floor_counts = np.modf(counts)
    by_remainder = np.argsort(-remainders, kind="stable")[
        : np.count_nonzero(remainders)
    ]
    requests = [
        (index, int(floor_counts[index])) for index in np.flatnonzero(floor_counts)
    ]
    requests += [(index, 1) for index in by_remainder]
    for index, requested in requests:
        pattern = tuple(filter(None, patterns[:, index].tolist()))
        allocated = min(
            requested,
            *(remaining[length] // pattern.count(length) for length in pattern)
        )
        if allocated:
            plan[pattern] += allocated
            for length in pattern:
                remaining[length] -= allocated
    return plan, np.array(remaining)
