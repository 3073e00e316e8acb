"""Compute a bin-packing plan from a length histogram using linear grouping.

Follows Fernandez de la Vega and Lueker (1981), solving the configuration LP by column generation.
Equal-length pieces and equally filled sequences are run-length encoded, so the running time and
plan size depend on the sequence capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7


class Placement(NamedTuple):
    """Assignment of ``pieces`` equal-length, consecutively ranked pieces. Rank 0 is the longest.

    Starting at ``first_sequence``, each sequence receives ``per_sequence`` pieces, laid out
    contiguously from ``first_offset``.
    """

    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _PieceRange(NamedTuple):
    length: int
    first_rank: int
    count: int

    def after(self, consumed: int) -> _PieceRange:
        return _PieceRange(
            self.length, self.first_rank + consumed, self.count - consumed
        )


class _SequenceRange(NamedTuple):
    room: int
    first: int
    count: int

    def after(self, consumed: int) -> _SequenceRange:
        return _SequenceRange(self.room, self.first + consumed, self.count - consumed)


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Placement]:
    """Compute placements for all pieces from a histogram of their lengths.

    Pieces longer than ``small_fraction`` of the capacity are split into ``num_groups`` groups of
    equal cardinality, rounded up to their group's maximum length, and placed using the best
    configurations of those sizes. Small and leftover pieces are then added by best-fit decreasing.
    """
    large_pieces, other_pieces, rank = deque(), [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        is_large = small_fraction * capacity < length < capacity
        (large_pieces if is_large else other_pieces).append(
            _PieceRange(length, rank, count)
        )
        rank += count

    plan = _PackingPlan(capacity)
    queues = list(_split_equal_groups(large_pieces, num_groups))
    if queues:
        sizes = np.array([queue[0].length for queue in queues])
        demands = np.array(
            [sum(pieces.count for pieces in queue) for queue in queues], float
        )
        for configuration, count in _solve_configuration_lp(sizes, demands, capacity):
            group_indices = np.repeat(np.arange(len(queues)), configuration)
            plan.substitute([queues[group] for group in group_indices], count)
    for pieces in sorted(
        [*other_pieces, *(leftover for queue in queues for leftover in queue)],
        reverse=True,
    ):
        plan.best_fit(pieces)
    return plan.placements


def _split_equal_groups(
    large_pieces: deque[_PieceRange], num_groups: int
) -> Iterator[deque[_PieceRange]]:
    total = sum(pieces.count for pieces in large_pieces)
    for group in range(num_groups):
        if (
            group_size := total * (group + 1) // num_groups
            - total * group // num_groups
        ):
            yield deque(_pop_pieces(large_pieces, group_size))


def _pop_pieces(queue: deque[_PieceRange], limit: int) -> Iterator[_PieceRange]:
    """Remove and yield up to ``limit`` pieces from the front of ``queue``."""
    while limit and queue:
        pieces = queue.popleft()
        if pieces.count > limit:
            queue.appendleft(pieces.after(limit))
            pieces = pieces._replace(count=limit)
        limit -= pieces.count
        yield pieces


class _PackingPlan:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._opened = 0
        self._with_room: list[_SequenceRange] = []

    def substitute(self, slot_queues: list[deque[_PieceRange]], count: int) -> None:
        """Open ``count`` sequences and fill each slot with an unrounded piece from its queue."""
        runs = [self._open(count)]
        for queue in slot_queues:
            updated_runs = []
            for run in runs:
                for pieces in _pop_pieces(queue, run.count):
                    updated_runs.append(self._place(pieces, run, pieces.count, 1))
                    run = run.after(pieces.count)
                updated_runs.append(run)
            runs = [run for run in updated_runs if run.count]
        for run in runs:
            self._offer(run)

    def best_fit(self, pieces: _PieceRange) -> None:
        """Place each piece in the fullest sequence it fits, opening a new one if there is none."""
        while pieces.count:
            best_index = bisect_left(self._with_room, (pieces.length,))
            if best_index < len(self._with_room):
                run = self._with_room.pop(best_index)
            else:
                run = self._open(-(-pieces.count // (self._capacity // pieces.length)))
            per_sequence = min(run.room // pieces.length, pieces.count)
            num_sequences = min(run.count, pieces.count // per_sequence)
            self._offer(self._place(pieces, run, num_sequences, per_sequence))
            self._offer(run.after(num_sequences))
            pieces = pieces.after(num_sequences * per_sequence)

    def _open(self, count: int) -> _SequenceRange:
        self._opened += count
        return _SequenceRange(self._capacity, self._opened - count, count)

    def _offer(self, run: _SequenceRange) -> None:
        if run.room and run.count:
            insort(self._with_room, run)

    def _place(
        self,
        pieces: _PieceRange,
        run: _SequenceRange,
        num_sequences: int,
        per_sequence: int,
    ) -> _SequenceRange:
        offset = self._capacity - run.room
        placement = Placement(
            pieces.first_rank,
            num_sequences * per_sequence,
            run.first,
            per_sequence,
            offset,
        )
        self.placements.append(placement)
        return _SequenceRange(
            run.room - per_sequence * pieces.length, run.first, num_sequences
        )


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the LP relaxation for the minimum number of sequences that meets ``demands``.

    Returns each configuration (pieces per size) with its sequence count, rounded down. Uses the
    revised simplex method over a column pool, which is refilled with the highest-value
    configurations at the current dual prices until none has a negative reduced cost.
    """
    basis = np.diag(capacity // sizes).astype(float)
    basis_inverse = np.diag(1 / basis.diagonal())
    # Equal demands cause degenerate pivots. Perturb them slightly to prevent cycling.
    solution = (
        demands
        * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
        / basis.diagonal()
    )
    pool = np.empty((0, len(sizes)))
    improved = True
    while improved:
        new_columns = _solve_knapsack(sizes, basis_inverse.sum(axis=0), capacity)
        pool = np.vstack([new_columns, pool[: 2 * len(sizes)]])
        improved = False
        while (values := np.vecdot(pool, basis_inverse.sum(axis=0))).max() > 1 + 1e-4:
            entering = pool[values.argmax()]
            direction = np.vecdot(basis_inverse, entering)
            candidates = np.flatnonzero(direction > _TOLERANCE)
            leaving = candidates[
                (solution[candidates] / direction[candidates]).argmin()
            ]
            step = solution[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            solution = np.maximum(solution - step * direction, 0)
            basis_inverse -= np.outer(direction, pivot_row)
            solution[leaving], basis_inverse[leaving], basis[leaving], improved = (
                step,
                pivot_row,
                entering,
                True,
            )
    counts = np.floor(solution + 1e-3).astype(np.int64)
    return [
        (configuration.astype(int), int(count))
        for configuration, count in zip(basis, counts)
        if count
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-value configuration containing each size."""
    best_values = np.zeros(capacity + 1)
    best_items = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity - min_size + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(
            remaining >= 0, best_values[np.maximum(remaining, 0)] + prices, 0
        )
        best_values[capacities] = np.maximum(values.max(axis=1), 0)
        best_items[capacities] = np.where(
            best_values[capacities] > 0, values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(best_items[capacities] >= 0)):
        next_items = best_items[capacities[active]]
        configurations[active, next_items] += 1
        capacities[active] -= sizes[next_items]
    return configurations
