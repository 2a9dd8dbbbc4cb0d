"""Find periodic runs in a sequence using string synchronising sets (Kempa and Kociumaka, 2019).

At scale t, a position is a sync position if the minimum hash among the next t + 1 windows of t
symbols is the first or the last. This depends only on the next 2t symbols (its context), so sync
positions repeat with the period of a run. Any t consecutive positions include a sync position.
Hence every run of four repeats with a period in [t, 2t) has two sync positions with equal
contexts, one period apart and with no such position between them.

Highly periodic windows would all tie for the minimum hash, so they are excluded. Their periods are
handled at lower scales, and periods below the minimum scale are found by direct symbol comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from scholarweave.llm.words import combine_hashes, rolling_hashes, rolling_min

# Minimum number of repeats for which a run is guaranteed to be detected.
REPEATS = 4
MIN_SCALE = 16


def find_runs(
    symbols: np.ndarray, max_run_length: int, min_scale: int = MIN_SCALE
) -> np.ndarray:
    """Return unordered ``(start, end, period)`` rows for all runs of at least ``REPEATS`` repeats.

    ``max_run_length`` is an upper bound on the length of a run.
    """
    runs = find_short_period_runs(symbols, min_scale)
    scale = min_scale
    window_hashes = rolling_hashes(symbols.astype(np.uint64), scale)
    while REPEATS * scale <= max_run_length:
        context_hashes = combine_hashes(window_hashes[:-scale], window_hashes[scale:])
        positions = select_sync_positions(window_hashes, scale, runs)
        new_runs = list(
            _extend_candidates(
                symbols,
                *_find_run_candidates(positions, context_hashes[positions], scale),
            )
        )
        runs = np.concatenate([runs, np.array(new_runs, np.int64).reshape(-1, 3)])
        window_hashes, scale = context_hashes, 2 * scale
    return runs


def find_short_period_runs(symbols: np.ndarray, period_limit: int) -> np.ndarray:
    """Return ``(start, end, period)`` rows for runs with a period less than ``period_limit``."""
    runs_by_period = [np.empty((0, 3), np.int64)]
    for period in range(1, period_limit):
        matches = np.flatnonzero(symbols[period:] == symbols[:-period])
        group_starts = np.flatnonzero(np.diff(matches, prepend=-2) > 1)
        lengths = np.diff(group_starts, append=len(matches)) + period
        is_run = lengths >= REPEATS * period
        starts = matches[group_starts[is_run]]
        runs_by_period.append(
            np.stack(
                [starts, starts + lengths[is_run], np.full_like(starts, period)], 1
            )
        )
    # Deduplicate by (start, end), since a run is also detected at multiples of its period.
    runs = np.concatenate(runs_by_period)
    return runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]


def select_sync_positions(
    window_hashes: np.ndarray, scale: int, lower_scale_runs: np.ndarray
) -> np.ndarray:
    """Return the sync positions, given all window hashes and the runs found at lower scales."""
    starts, ends, periods = lower_scale_runs.T
    is_periodic = (REPEATS * periods <= scale) & (ends - starts >= scale)
    excluded_rank = np.iinfo(np.uint32).max
    ranks = (window_hashes >> 33).astype(np.uint32)
    for start, end in zip(
        starts[is_periodic].tolist(), ends[is_periodic].tolist(), strict=True
    ):
        ranks[start : end - scale + 1] = excluded_rank
    min_ranks = rolling_min(ranks, scale + 1)
    is_min_at_boundary = (min_ranks == ranks[:-scale]) | (min_ranks == ranks[scale:])
    return np.flatnonzero(is_min_at_boundary & (min_ranks != excluded_rank))


def _find_run_candidates(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[list[int], list[int]]:
    """Return positions whose context recurs at a distance in [scale, 2 * scale), and the distances."""
    order = np.argsort(context_hashes, kind="stable")
    positions = positions[order]
    context_hashes = context_hashes[order]
    distances = np.diff(positions)
    is_candidate = (
        (context_hashes[1:] == context_hashes[:-1])
        & (distances >= scale)
        & (distances < 2 * scale)
    )
    candidates = positions[:-1][is_candidate]
    periods = distances[is_candidate]
    order = np.lexsort((candidates, periods))
    return candidates[order].tolist(), periods[order].tolist()


def _extend_candidates(
    symbols: np.ndarray, positions: list[int], periods: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Extend candidates to maximal runs by comparing symbols. Each region is scanned once."""
    last_end_by_period: dict[int, int] = {}
    for position, period in zip(positions, periods, strict=True):
        if position + period < last_end_by_period.get(period, 0):
            continue
        start = position - _common_prefix_length(
            symbols[:position][::-1], symbols[: position + period][::-1]
        )
        end = (
            position
            + period
            + _common_prefix_length(symbols[position + period :], symbols[position:])
        )
        last_end_by_period[period] = end
        if end - start >= REPEATS * period:
            yield start, end, period


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    offset = 0
    while offset < len(shorter):
        stop = min(2 * offset + 256, len(shorter))
        mismatches = shorter[offset:stop] != longer[offset:stop]
        if mismatches.any():
            return offset + int(mismatches.argmax())
        offset = stop
    return offset
