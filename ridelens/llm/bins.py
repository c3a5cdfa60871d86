"""Bin packing for a bounded group of items: best-fit decreasing, then local search to reduce the bin count.

The search increases the sum of squared bin loads. That sum grows whenever tokens move from an emptier bin to a fuller
one, which concentrates free capacity in a few bins until one of them is empty.
"""

from bisect import bisect_left, insort

import numpy as np

_NO_ITEM = -1


def pack_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, with bins numbered consecutively. Lengths must be between 1 and ``capacity``."""
    return np.unique(
        improve_by_swaps(lengths, best_fit(lengths, capacity), capacity),
        return_inverse=True,
    )[1]


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the bin where it leaves the least free capacity."""
    bins, n_bins = np.empty(len(lengths), np.int64), 0
    open_bins: list[tuple[int, int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        best_index = bisect_left(open_bins, (length, 0))
        free_capacity, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, n_bins)
        )
        bins[item], n_bins = bin_id, max(n_bins, bin_id + 1)
        if free_capacity > length:
            insort(open_bins, (free_capacity - length, bin_id))
    return bins


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Improve a packing by swapping one or two items in an underfull bin for at most one item in another.

    Underfull bins are visited in ascending order of load. The search stops when no swap increases the sum of squared
    loads, or when the bin count reaches its lower bound.
    """
    bins = bins.copy()
    loads = np.bincount(bins, lengths).astype(np.int64)
    n_excess_bins = np.count_nonzero(loads) - bin_count_lower_bound(lengths, capacity)
    has_improved = True
    while has_improved and n_excess_bins:
        has_improved = False
        is_underfull = (loads > 0) & (loads < capacity)
        underfull_bins = np.flatnonzero(is_underfull)
        items = np.flatnonzero(is_underfull[bins])
        # Add a zero-length dummy item to each underfull bin, so that a one-way move can be treated as a swap.
        candidates = np.concatenate([items, np.full(len(underfull_bins), _NO_ITEM)])
        item_lengths = np.concatenate(
            [lengths[items], np.zeros(len(underfull_bins), np.int64)]
        )
        item_bins = np.concatenate([bins[items], underfull_bins])
        no_swap_cache: set[bytes] = set()
        for source_bin in underfull_bins[
            np.argsort(loads[underfull_bins], kind="stable")
        ]:
            while n_excess_bins and (
                swap := _find_best_swap(
                    source_bin, item_lengths, item_bins, loads, capacity, no_swap_cache
                )
            ):
                outgoing, incoming = swap
                target_bin = item_bins[incoming]
                load_delta = item_lengths[outgoing].sum() - item_lengths[incoming]
                item_bins[outgoing] = target_bin
                if candidates[incoming] != _NO_ITEM:
                    item_bins[incoming] = source_bin
                loads[source_bin] -= load_delta
                loads[target_bin] += load_delta
                n_excess_bins -= loads[source_bin] == 0
                has_improved = True
        bins[items] = item_bins[: len(items)]
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute the Martello-Toth L2 lower bound on the number of bins.

    Items longer than half the capacity each need their own bin. For any k up to half the capacity, items with lengths
    from k to half the capacity can share one of those bins only if its free capacity is at least k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity // 2 + 1)
    gap_counts = np.where(2 * sizes < capacity, counts[capacity - sizes], 0)
    overflow = np.cumsum((sizes * (counts[sizes] - gap_counts))[::-1]).max(initial=0)
    return int(counts[len(sizes) :].sum() - (-overflow // capacity))


def _find_best_swap(
    source_bin: int,
    item_lengths: np.ndarray,
    item_bins: np.ndarray,
    loads: np.ndarray,
    capacity: int,
    no_swap_cache: set[bytes],
) -> tuple[list[int], int] | None:
    """Return the one or two outgoing items and the incoming item that most increase the sum of squared loads.

    If there is no improving swap, return None. ``no_swap_cache`` records the contents of bins searched without
    success, so that identical bins are skipped for the rest of the pass.
    """
    load = loads[source_bin]
    source_items = np.flatnonzero((item_bins == source_bin) & (item_lengths > 0))
    cache_key = np.sort(item_lengths[source_items]).tobytes()
    if load in (0, capacity) or cache_key in no_swap_cache:
        return None
    subsets = _subsets_by_total_length(source_items, item_lengths)
    subset_sums = np.array(sorted(subsets))
    target_loads = loads[item_bins]
    is_eligible = (
        (item_bins != source_bin) & (target_loads > 0) & (target_loads < capacity)
    )
    min_sums = item_lengths - (capacity - load)
    max_sums = item_lengths + (capacity - target_loads)

    # The gain is convex in the number of tokens moved, so only the largest and smallest feasible subsets need checking.
    cumulative_counts = np.searchsorted(
        subset_sums, np.arange(capacity + 1), side="right"
    )
    largest = subset_sums.take(cumulative_counts[max_sums] - 1, mode="clip")
    smallest = subset_sums.take(
        cumulative_counts.take(min_sums - 1, mode="clip"), mode="clip"
    )
    outgoing_sums = np.stack([largest, smallest])
    load_deltas = outgoing_sums - item_lengths
    gains = (
        load_deltas
        * (target_loads - load + load_deltas)
        * (is_eligible & (min_sums <= outgoing_sums) & (outgoing_sums <= max_sums))
    )
    sum_index, incoming = np.unravel_index(gains.argmax(), gains.shape)
    if gains[sum_index, incoming] <= 0:
        no_swap_cache.add(cache_key)
        return None
    return subsets[outgoing_sums[sum_index, incoming]], incoming


def _subsets_by_total_length(
    items: np.ndarray, lengths: np.ndarray
) -> dict[int, list[int]]:
    """Map each total length achievable with one or two items to a subset with that total."""
    singles: dict[int, list[int]] = {}
    pairs: dict[int, list[int]] = {}
    for item, length in zip(items.tolist(), lengths[items].tolist()):
        pairs |= {
            length + other_length: [item, *single]
            for other_length, single in singles.items()
        }
        singles[length] = [item]
    return pairs | singles
