"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) over a length histogram.

The planner operates on ranges of identically filled sequences rather than on individual pieces,
so its runtime and output size depend on the sequence capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP solver stops once it is within this relative gap of the optimal sequence count.
_OPTIMALITY_GAP = 1e-4
_EPSILON = 1e-7


class Placement(NamedTuple):
    """Sequence assignment for pieces of one length with ranks in [`first_rank`, `end_rank`).

    The pieces fill consecutive sequences starting at `first_sequence`. Each sequence holds
    `per_sequence` of them, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def build_linear_groups(
    length_counts: Mapping[int, int], n_groups: int
) -> dict[int, deque[list[int]]]:
    """Partition the pieces, longest first, into groups of equal cardinality.

    Returns [length, count] runs keyed by rounded size, which is the maximum length in the group.
    """
    cardinality = -(-sum(length_counts.values()) // n_groups)
    groups: dict[int, deque[list[int]]] = {}
    free_slots = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            if not free_slots:
                group = groups.setdefault(length, deque())
                free_slots = cardinality
            n_assigned = min(count, free_slots)
            group.append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _solve_pricing_knapsacks(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, solve an unbounded knapsack to maximize the value of the remaining capacity.

    Each output row is a configuration of indexes into `sizes`, padded with `len(sizes)`.
    """
    pad_index = len(sizes)
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, pad_index)
    for index in np.flatnonzero(dual_prices > 0):
        size = sizes[index]
        for start in range(size, capacity + 1, size):
            end = min(start + size, capacity + 1)
            candidate_value = best_value[start - size : end - size] + dual_prices[index]
            last_item[start:end][candidate_value > best_value[start:end]] = index
            np.maximum(
                best_value[start:end], candidate_value, out=best_value[start:end]
            )
    slots = [np.arange(pad_index)]
    free_space = capacity - sizes
    padded_sizes = np.append(sizes, 0)
    while (selected := last_item[free_space]).min() < pad_index:
        slots.append(selected)
        free_space = free_space - padded_sizes[selected]
    return np.column_stack(slots)


def _solve_lp_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], float]]:
    """Solve the configuration LP using the simplex method with column generation."""
    n_sizes = len(sizes)
    max_copies = capacity // sizes
    basis = [[index] * copies for index, copies in enumerate(max_copies)]
    basis_inverse = np.diag(1 / max_copies)
    # Perturb the demands slightly to prevent cycling on degenerate pivots.
    amounts = (
        demands * (1 + 1e-9 * np.random.default_rng(0).random(n_sizes)) / max_copies
    )
    lower_bound = demands @ (sizes / capacity)
    while amounts.sum() > lower_bound * (1 + _OPTIMALITY_GAP):
        dual_prices = np.append(basis_inverse.sum(axis=0), 0)
        column_pool = _solve_pricing_knapsacks(sizes, dual_prices[:-1], capacity)
        lower_bound = max(
            lower_bound,
            demands
            @ dual_prices[:-1].clip(0)
            / dual_prices[column_pool].sum(axis=1).max(),
        )
        for _ in range(n_sizes):
            gains = dual_prices[column_pool].sum(axis=1) - 1
            if gains.max() < _EPSILON:
                break
            entering = [
                index
                for index in column_pool[gains.argmax()].tolist()
                if index < n_sizes
            ]
            direction = basis_inverse[:, entering].sum(axis=1)
            eligible_rows = np.flatnonzero(direction > _EPSILON)
            leaving = eligible_rows[
                (amounts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            step = amounts[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(abs(direction) > 1e-12)
            amounts = (amounts - step * direction).clip(0)
            basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            dual_prices[:-1] -= gains.max() * pivot_row
            basis[leaving], amounts[leaving], basis_inverse[leaving] = (
                entering,
                step,
                pivot_row,
            )
    return zip(basis, amounts.tolist())


def choose_configurations(
    demands: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations (sizes that share a sequence) and the sequence count for each.

    The fractional LP solution is rounded down, then rounded up wherever enough pieces remain.
    Less than one sequence's worth of pieces per size may be left unplaced.
    """
    if not demands:
        return []
    sizes, remaining = list(demands), Counter(demands)
    lp_solution = _solve_lp_relaxation(
        np.array(sizes), np.array([*demands.values()], float), capacity
    )
    fractional_configs = [
        ([sizes[index] for index in config], amount) for config, amount in lp_solution
    ]
    by_remainder_desc = sorted(fractional_configs, key=lambda column: -(column[1] % 1))
    candidates = [(config, int(amount)) for config, amount in fractional_configs]
    candidates += [
        (config, 1) for config, amount in by_remainder_desc if amount % 1 > 0.01
    ]
    selected = []
    for config, target_count in candidates:
        size_counts = Counter(config)
        if count := min(
            target_count,
            *(remaining[size] // copies for size, copies in size_counts.items()),
        ):
            remaining.subtract(
                {size: copies * count for size, copies in size_counts.items()}
            )
            selected.append((config, count))
    return selected


class _SequencePool:
    """Allocated sequences, as (free space, first sequence, count) ranges sorted by free space."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self.placed: Counter[int] = Counter()
        self._capacity = capacity
        self._ranges: list[tuple[int, int, int]] = []
        self._count = 0

    def _place(
        self,
        length: int,
        per_sequence: int,
        free_space: int,
        first_sequence: int,
        count: int,
    ) -> int:
        rank = self.placed[length]
        offset = self._capacity - free_space
        self.placed[length] += per_sequence * count
        self.placements.append(
            Placement(
                length, rank, self.placed[length], first_sequence, per_sequence, offset
            )
        )
        return free_space - per_sequence * length

    def open(self, lengths: list[int], count: int) -> None:
        """Allocate `count` new sequences, each holding pieces of the given lengths."""
        free_space = self._capacity
        for length in lengths:
            free_space = self._place(length, 1, free_space, self._count, count)
        insort(self._ranges, (free_space, self._count, count))
        self._count += count

    def best_fit(self, length: int, n_pieces: int) -> None:
        """Place each piece in the fullest sequence that fits it, opening new ones as needed."""
        while n_pieces:
            best_index = bisect_left(self._ranges, (length,))
            if best_index == len(self._ranges):
                self.open([], -(-n_pieces // (self._capacity // length)))
            free_space, first_sequence, count = self._ranges.pop(best_index)
            per_sequence = min(free_space // length, n_pieces)
            n_used = min(count, n_pieces // per_sequence)
            insort(
                self._ranges,
                (
                    self._place(
                        length, per_sequence, free_space, first_sequence, n_used
                    ),
                    first_sequence,
                    n_used,
                ),
            )
            if n_used < count:
                insort(
                    self._ranges, (free_space, first_sequence + n_used, count - n_used)
                )
            n_pieces -= per_sequence * n_used


def plan_packing(
    length_counts: Mapping[int, int],
    capacity: int,
    large_fraction: float,
    n_groups: int,
) -> list[Placement]:
    """Compute placements for all pieces from the count of each length (1 to `capacity`).

    Pieces longer than `large_fraction` of the capacity are rounded up within `n_groups` groups, and
    the best configurations of the rounded sizes are filled with the actual lengths. The remaining
    pieces are placed by best-fit decreasing. A sequence range is split only when a length or group
    is exhausted, so the number of placements is bounded regardless of corpus size.
    """
    large_counts = {
        size: n
        for size, n in length_counts.items()
        if large_fraction * capacity < size < capacity
    }
    groups = build_linear_groups(large_counts, n_groups)
    demands = {size: sum(count for _, count in runs) for size, runs in groups.items()}
    pool = _SequencePool(capacity)
    for config, count in choose_configurations(demands, capacity):
        runs_by_slot = [_pop_pieces(groups[size], count) for size in config]
        while runs_by_slot[0]:
            n_identical = min(runs[0][1] for runs in runs_by_slot)
            pool.open(
                [_pop_pieces(runs, n_identical)[0][0] for runs in runs_by_slot],
                n_identical,
            )
    for length in sorted(length_counts, reverse=True):
        pool.best_fit(length, length_counts[length] - pool.placed[length])
    return pool.placements


def _pop_pieces(runs: deque[list[int]], count: int) -> deque[list[int]]:
    """Remove the first `count` pieces from [length, count] runs, and return them as runs."""
    popped: deque[list[int]] = deque()
    while count:
        length, available = runs.popleft()
        if available > count:
            runs.appendleft([length, available - count])
        popped.append([length, min(available, count)])
        count -= popped[-1][1]
    return popped
