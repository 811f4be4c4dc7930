"""Recompression of word sequences, based on Jeż, "Recompression: a simple and powerful technique for word equations".

Run compression phases replace each run of a repeated symbol with a new symbol. Pair compression
phases partition the symbols into left and right sets and replace each left-right pair. A symbol's
name is a hash of what it replaces, and its side is a hash of its name and the phase. Names are
therefore globally consistent without a shared dictionary, and identical passages produce the same
symbols in every task, except near their boundaries.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from tallymill.llm.arrays import Ragged, combine, run_start_mask

# Run compression makes a passage's boundary symbols context-dependent, so it is applied infrequently.
PHASES_PER_RUN_PHASE = 6


class Symbols(NamedTuple):
    """Symbol hashes and the half-open word spans they cover."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field.take(indices) for field in self))


class Phase(NamedTuple):
    """The symbols before and after a phase; ``new`` holds the indices of newly created symbols in ``after``.

    For each input symbol, ``is_head`` indicates whether it starts an output symbol, and
    ``is_right`` gives its side. ``is_right`` is None for run compression phases.
    """

    before: Symbols
    after: Symbols
    new: np.ndarray
    is_head: np.ndarray
    is_right: np.ndarray | None


def iter_phases(words: Ragged) -> Iterator[Phase]:
    """Yield recompression phases until each text's word hashes are reduced to a single symbol."""
    boundaries = np.arange(len(words.values) + 1)
    symbols = Symbols(words.values, boundaries[:-1], boundaries[1:])
    is_text_start = np.zeros(len(words.values), bool)
    is_text_start[words.bounds[:-1][words.lengths > 0]] = True
    for phase_index in count():
        if is_text_start.all():
            return
        if phase_index % PHASES_PER_RUN_PHASE == 0:
            is_right = None
            is_head = run_start_mask(symbols.names) | is_text_start
        else:
            odd_factor = combine(
                np.array([phase_index], np.uint64), np.uint64(0)
            ) | np.uint64(1)
            is_right = (symbols.names * odd_factor).view(np.int64) < 0
            is_head = ~is_right | np.roll(is_right, 1) | is_text_start
        head_indices = np.flatnonzero(np.append(is_head, True))
        sizes = np.diff(head_indices)
        new_indices = np.flatnonzero(sizes > 1)
        hashes = symbols.names.take(head_indices[:-1])
        hash_operands = (
            sizes[new_indices].astype(np.uint64)
            if is_right is None
            else symbols.names[head_indices[new_indices] + 1]
        )
        hashes[new_indices] = combine(hashes[new_indices], hash_operands)
        boundaries = boundaries.take(head_indices)
        is_text_start = is_text_start.take(head_indices[:-1])
        before = symbols
        symbols = Symbols(hashes, boundaries[:-1], boundaries[1:])
        yield Phase(before, symbols, new_indices, is_head, is_right)


def long_symbols(words: Ragged, min_words: int) -> Symbols:
    """Return the symbols created in any phase that span at least ``min_words`` words."""
    results = [
        Symbols(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    ]
    for phase in iter_phases(words):
        new_symbols = phase.after.take(phase.new)
        results.append(
            new_symbols.take(
                np.flatnonzero(new_symbols.ends - new_symbols.starts >= min_words)
            )
        )
    return Symbols(*map(np.concatenate, zip(*results)))


def top_interior_symbols(words: Ragged, starts: np.ndarray, width: int) -> Symbols:
    """Return the highest-level context-independent symbol in the ``width``-word window at each start offset.

    Each phase trims the boundary symbols that could merge with a symbol outside the window. The result
    is the first symbol of the last non-empty level; its value and position depend only on the window's words.
    """
    top_symbols = Symbols(
        np.empty(len(starts), np.uint64), np.empty_like(starts), np.empty_like(starts)
    )
    window_ids = np.arange(len(starts))
    first = starts
    last = starts + width - 1
    for phase in iter_phases(words):
        if not len(window_ids):
            break
        parents = np.cumsum(phase.is_head) - 1
        may_merge_left, may_merge_right = (
            (1, 1) if phase.is_right is None else (phase.is_right, ~phase.is_right)
        )
        next_first = (parents + may_merge_left).take(first)
        last = (parents - may_merge_right).take(last)
        is_finished = next_first > last
        if len(finished := np.flatnonzero(is_finished)):
            for field, values in zip(top_symbols, phase.before.take(first[finished])):
                field[window_ids[finished]] = values
            active = np.flatnonzero(~is_finished)
            window_ids = window_ids.take(active)
            next_first = next_first.take(active)
            last = last.take(active)
        first = next_first
    return top_symbols
