"""First-fit bin packing in O(log n) per item (Johnson, 1974)."""

from __future__ import annotations


class TournamentTree:
    """Binary tree with one leaf per bin, where each node stores the maximum free capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._free = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it; return the bin index and the item's offset in that bin."""
        free, node = self._free, 1
        if free[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node if free[2 * node] >= size else 2 * node + 1
        placement = node - self._first_leaf, self._capacity - free[node]
        free[node] -= size
        while (node := node // 2) and free[node] != (
            max_free := max(free[2 * node], free[2 * node + 1])
        ):
            free[node] = max_free
        return placement
