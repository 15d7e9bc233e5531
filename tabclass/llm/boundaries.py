"""Sorted offsets in the containers of a Roaring bitmap, read by rank."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Offsets with equal upper bits share a container of this many places.
SPAN = 2**16
#: A container with more members than this takes less room as a bitmap than as an array.
ARRAY_MEMBERS = SPAN // 16

Select = Callable[[int], int]


def array_container(low: np.ndarray) -> Select:
    """The members themselves, two bytes each."""
    kept = low.astype(np.uint16)
    return lambda rank: int(kept[rank])


def run_container(starts: np.ndarray, lengths: np.ndarray) -> Select:
    """Runs of consecutive members, with the number of members up to the end of each run."""
    kept, upto = starts.astype(np.uint16), np.cumsum(lengths)

    def select(rank: int) -> int:
        run = int(np.searchsorted(upto, rank, "right"))
        return int(kept[run]) + rank - (int(upto[run - 1]) if run else 0)
    return select


def bitmap_container(low: np.ndarray) -> Select:
    """One bit for each place, with the number of members up to the end of each 64-bit word."""
    bits = np.zeros(SPAN, bool)
    bits[low] = True
    words = np.packbits(bits, bitorder="little").view("<u8")
    upto = np.cumsum(np.bitwise_count(words), dtype=np.int64)

    def select(rank: int) -> int:
        word = int(np.searchsorted(upto, rank, "right"))
        members = np.flatnonzero(np.unpackbits(words[word:word + 1].view(np.uint8), bitorder="little"))
        return word * 64 + int(members[rank - (int(upto[word - 1]) if word else 0)])
    return select


def container(low: np.ndarray) -> Select:
    """The smallest of the three forms for the sorted members ``low``."""
    first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 2 * first.size < min(low.size, ARRAY_MEMBERS):
        return run_container(low[first], np.diff(first, append=low.size))
    return array_container(low) if low.size <= ARRAY_MEMBERS else bitmap_container(low)


class BoundarySet:
    """A set of offsets, given in ascending order, that finds the member of any rank."""

    def __init__(self, offsets: np.ndarray):
        upper = offsets // SPAN
        first = np.flatnonzero(np.diff(upper, prepend=-1))
        self._base = upper[first] * SPAN
        self._upto = np.append(first[1:], offsets.size)
        self._containers = [container(part % SPAN) for part in np.split(offsets, first[1:])] if offsets.size else []

    def __len__(self) -> int:
        return int(self._upto[-1]) if self._containers else 0

    def select(self, rank: int) -> int:
        """The member that ``rank`` others are smaller than."""
        if not 0 <= rank < len(self):
            raise IndexError(rank)
        at = int(np.searchsorted(self._upto, rank, "right"))
        return int(self._base[at]) + self._containers[at](rank - (int(self._upto[at - 1]) if at else 0))
