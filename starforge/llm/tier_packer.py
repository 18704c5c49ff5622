"""Bin-pack a bounded pool of pieces into context windows of several sizes, using only lengths."""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from starforge.session import pickle_module_by_value

pickle_module_by_value(__name__)


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``skip`` in the pool's ``row``. Sorts by length."""

    length: int
    row: int
    skip: int = 0


class PackedSequence:
    """A training sequence with a capacity of ``tier`` tokens, of which ``room`` are still free."""

    def __init__(self, tier: int):
        self.tier = self.room = tier
        self.pieces: list[Piece] = []

    def add(self, piece: Piece) -> Piece | None:
        """Append as much of a piece as fits and return the remainder, if any."""
        n_added = min(piece.length, self.room)
        self.pieces.append(Piece(n_added, piece.row, piece.skip))
        self.room -= n_added
        n_remaining = piece.length - n_added
        return (
            Piece(n_remaining, piece.row, piece.skip + n_added) if n_remaining else None
        )

    def attention_cost(self) -> int:
        """Return the cost of block-diagonal attention: the sum of squared piece lengths."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_tiers(
    pieces_by_tier: dict[int, list[Piece]], close_gaps: bool
) -> dict[int, list[PackedSequence]]:
    """Pack tiers from longest to shortest, filling gaps with pieces from the shorter tiers."""
    pending = {
        tier: sorted(pieces)
        for tier, pieces in sorted(pieces_by_tier.items(), reverse=True)
    }
    packed = {}
    for tier in list(pending):
        windows = _pack_best_fit_decreasing(pending.pop(tier), tier)
        for window in sorted(windows, key=_remaining_capacity):
            _fill_gap(window, pending.values())
        packed[tier] = _close_gaps(windows, pending) if close_gaps else windows
    return packed


def assign_steps(
    windows: Sequence[PackedSequence], devices: int, per_device: int
) -> Iterator[list[tuple[PackedSequence, int]]]:
    """Group windows of similar cost into steps and assign them to devices in snake order."""
    sorted_windows = sorted(windows, key=PackedSequence.attention_cost, reverse=True)
    device_order = [*range(devices), *reversed(range(devices))]
    for start in range(0, len(sorted_windows), devices * per_device):
        step = sorted_windows[start : start + devices * per_device]
        yield [
            (window, device_order[index % len(device_order)])
            for index, window in enumerate(step)
        ]


def _remaining_capacity(window: PackedSequence) -> int:
    return window.room


def _piece_length(piece: Piece) -> int:
    return piece.length


def _pack_best_fit_decreasing(pieces: list[Piece], tier: int) -> list[PackedSequence]:
    """Place each piece, longest first, in the fullest window with enough remaining capacity."""
    full_windows, open_windows = [], []
    for piece in reversed(pieces):
        index = bisect_left(open_windows, piece.length, key=_remaining_capacity)
        window = (
            open_windows.pop(index)
            if index < len(open_windows)
            else PackedSequence(tier)
        )
        window.add(piece)
        if window.room:
            insort(open_windows, window, key=_remaining_capacity)
        else:
            full_windows.append(window)
    return full_windows + open_windows


def _fill_gap(window: PackedSequence, shorter_tiers: Iterable[list[Piece]]) -> None:
    """Move the longest pieces that fit from the shorter tiers into a window's free space."""
    for pieces in shorter_tiers:
        while window.room and (
            index := bisect_right(pieces, window.room, key=_piece_length)
        ):
            window.add(pieces.pop(index - 1))


def _close_gaps(
    windows: list[PackedSequence], shorter_tiers: dict[int, list[Piece]]
) -> list[PackedSequence]:
    """Split up the emptiest windows to fill the others.

    Leftover pieces move to the next shorter tier, or are repacked if there is none.
    """
    full_windows = [window for window in windows if not window.room]
    open_windows = deque(
        sorted((window for window in windows if window.room), key=_remaining_capacity)
    )
    unassigned: list[Piece] = []
    while open_windows:
        if not open_windows[0].room:
            full_windows.append(open_windows.popleft())
        elif not unassigned:
            unassigned = open_windows.pop().pieces
        elif remainder := open_windows[0].add(unassigned.pop()):
            unassigned.append(remainder)
    if unassigned and not shorter_tiers:
        return full_windows + _pack_best_fit_decreasing(
            sorted(unassigned), windows[0].tier
        )
    for length, row, offset in unassigned:
        tier = max(shorter_tiers)
        for start in range(0, length, tier):
            insort(
                shorter_tiers[tier],
                Piece(min(tier, length - start), row, offset + start),
            )
    return full_windows
