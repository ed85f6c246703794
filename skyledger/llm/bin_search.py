"""Bin packing within a single task: best-fit decreasing, refined by local search over underfull bins."""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Sequence

Bin = list[int]


def pack(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items into bins of indices into `sizes`. Each size must be between 1 and `capacity`."""
    return improve_packing(best_fit_decreasing(sizes, capacity), sizes, capacity)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, in the fullest bin that has room for it."""
    bins: list[Bin] = []
    bins_by_load = _SizeIndex()
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        if load := bins_by_load.largest_up_to(capacity - sizes[item]):
            bin_id = bins_by_load.latest(load)
            bins_by_load.remove(bin_id, [load])
        else:
            bin_id = len(bins)
            bins.append([])
        bins[bin_id].append(item)
        bins_by_load.add(bin_id, [load + sizes[item]])
    return bins


def improve_packing(bins: list[Bin], sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Exchange items until no exchange improves the packing or the bin count reaches its lower bound.

    Every exchange moves load from an emptier bin to a fuller one. This increases the sum of squared loads, which
    guarantees termination, and concentrates free capacity in a few bins until they are empty.
    """
    min_bins = -(-sum(sizes) // capacity)
    bins = [list(items) for items in bins]
    while len(bins) > min_bins and _run_exchange_pass(bins, sizes, capacity):
        bins = [items for items in bins if items]
    return bins


def _run_exchange_pass(bins: list[Bin], sizes: Sequence[int], capacity: int) -> bool:
    """For each underfull bin, fullest first, swap up to two of its items for one or two from an emptier bin.

    Modifies `bins` in place and returns whether any exchange was made.
    """
    loads = [sum(sizes[item] for item in items) for items in bins]
    underfull = sorted(
        (bin_id for bin_id, load in enumerate(loads) if load < capacity),
        key=lambda bin_id: -loads[bin_id],
    )
    subsets = {bin_id: _subsets_by_size(bins[bin_id], sizes) for bin_id in underfull}
    donor_index = _SizeIndex()
    for bin_id in underfull:
        donor_index.add(bin_id, subsets[bin_id])

    donors = set()
    for receiver in underfull:
        # A donor may now be emptier than the bins after it, so it cannot receive until the next pass.
        if receiver in donors:
            continue
        donor_index.remove(receiver, subsets[receiver])
        while free_space := capacity - loads[receiver]:
            gain, outgoing_size = max(
                (donor_index.largest_up_to(size + free_space) - size, size)
                for size in subsets[receiver]
            )
            if gain <= 0:
                break
            donor = donor_index.latest(outgoing_size + gain)
            donor_index.remove(donor, subsets[donor])
            if loads[donor] >= loads[receiver] + gain:
                continue
            incoming = subsets[donor][outgoing_size + gain]
            outgoing = subsets[receiver][outgoing_size]
            for bin_id, removed, added, delta in (
                (receiver, outgoing, incoming, gain),
                (donor, incoming, outgoing, -gain),
            ):
                bins[bin_id] = [
                    item for item in bins[bin_id] if item not in removed
                ] + list(added)
                subsets[bin_id] = _subsets_by_size(bins[bin_id], sizes)
                loads[bin_id] += delta
            donor_index.add(donor, subsets[donor])
            donors.add(donor)
    return bool(donors)


def _subsets_by_size(items: Bin, sizes: Sequence[int]) -> dict[int, tuple[int, ...]]:
    """Map each total size reachable with up to two items to one subset with that total."""
    by_size = itertools.groupby(
        sorted(items, key=sizes.__getitem__), key=sizes.__getitem__
    )
    candidates = [item for _, group in by_size for item in itertools.islice(group, 2)]
    pairs = {
        sizes[first] + sizes[second]: (first, second)
        for first, second in itertools.combinations(candidates, 2)
    }
    return {0: (), **pairs, **{sizes[item]: (item,) for item in candidates}}


class _SizeIndex:
    """An index of bins by size. A bitmask of the sizes in use finds the best fit in a single step."""

    def __init__(self):
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)
        self._in_use = 0

    def add(self, bin_id: int, sizes: Iterable[int]) -> None:
        for size in sizes:
            self._bins[size][bin_id] = None
            self._in_use |= 1 << size

    def remove(self, bin_id: int, sizes: Iterable[int]) -> None:
        for size in sizes:
            del self._bins[size][bin_id]
            if not self._bins[size]:
                self._in_use ^= 1 << size

    def largest_up_to(self, limit: int) -> int:
        """Return the largest indexed size that is at most `limit`, or 0 if there is none."""
        return (self._in_use & (2 << limit) - 1 | 1).bit_length() - 1

    def latest(self, size: int) -> int:
        return next(reversed(self._bins[size]))
