"""Best-fit decreasing bin packing of text chunks into fixed-length windows (Ding et al., 2024).

Chunks of equal length are interchangeable, as are windows with equal free space. Both are
run-length encoded, so the plan's size is bounded by the window length regardless of the number of
chunks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns `each` chunks of `length` to every window in a run of `windows`, from `offset`."""

    length: int
    first_window: int
    windows: int
    each: int
    offset: int


class OpenWindows:
    """Runs of windows indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.greatest = [0] * (2 * self.leaves)
        self.runs: dict[int, list[range]] = defaultdict(list)

    def put(self, free_space: int, windows: range) -> None:
        if windows:
            self.runs[free_space].append(windows)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Remove and return a run with the smallest free space that is at least `length`."""
        if self.greatest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.greatest[2 * node] < length)
        free_space = node - self.leaves
        windows = self.runs[free_space].pop()
        self._refresh(free_space)
        return free_space, windows

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.greatest[node] = free_space if self.runs[free_space] else 0
        while node := node // 2:
            self.greatest[node] = max(self.greatest[2 * node : 2 * node + 2])


def fit_windows(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign chunks to windows, longest first, given a histogram of chunk lengths."""
    open_windows = OpenWindows(capacity)
    placements = []
    n_windows = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not (best_fit := open_windows.take_tightest(length)):
                n_new = -(-count // (capacity // length))
                best_fit = (capacity, range(n_windows, n_windows + n_new))
                n_windows = n_windows + n_new
            free_space, windows = best_fit
            chunks_per_window = min(free_space // length, count)
            used = windows[: count // chunks_per_window]
            placements.append(
                Placement(
                    length,
                    used.start,
                    len(used),
                    chunks_per_window,
                    capacity - free_space,
                )
            )
            open_windows.put(free_space - chunks_per_window * length, used)
            open_windows.put(free_space, windows[len(used) :])
            count -= chunks_per_window * len(used)
    return placements
