"""A distributed rate limiter that coordinates tasks using only a shared folder."""

import math
from typing import Protocol

from pyarrow import fs

from starforge.session import pickle_module_by_value

pickle_module_by_value(__name__)

_MICROS_PER_SECOND = 1_000_000


class Clock(Protocol):
    """A time source that is synchronized across all workers."""

    def now(self) -> float:
        """Return the current time in seconds since the epoch."""

    def sleep(self, seconds: float) -> None:
        """Block for the given number of seconds."""


class SharedRateLimiter:
    """Enforce one worker's (``lane``) share of a global rate limit.

    Time slots are assigned to workers round-robin, so no sliding one-second window exceeds
    ``per_second`` requests. A throttled worker publishes its backoff deadline in the name of an
    empty marker file, and every worker polls the folder before each request.
    """

    def __init__(
        self, folder: str, lane: int, lanes: int, per_second: float, clock: Clock
    ):
        self._files, self._folder = fs.FileSystem.from_uri(folder)
        self._lane = lane
        self._lanes = lanes
        self._clock = clock
        # Requests may be sent slightly late, so widen the slots to allow for that grace period.
        self._grace = min(0.5 / per_second, 0.05)
        self._slot = (1 + self._grace) / per_second
        self._not_before = self._look_seconds = 0.0
        self._notice: str | None = None

    def wait_turn(self, due_at: float) -> float:
        """Sleep until this worker's first free slot at or after ``due_at`` and return the time."""
        while True:
            earliest = max(
                due_at, self._not_before, self._clock.now() + self._look_seconds
            )
            cycle = math.ceil((earliest / self._slot - self._lane) / self._lanes)
            slot_start = (cycle * self._lanes + self._lane) * self._slot
            self._sleep_until(slot_start - self._look_seconds)
            self._look()
            if self._not_before <= max(slot_start, earliest):
                self._sleep_until(slot_start)
                if (now := self._clock.now()) <= slot_start + self._grace:
                    self._not_before = slot_start + self._slot / 2
                    return now

    def hold_all(self, resume_at: float) -> None:
        """Pause requests from all workers until ``resume_at``."""
        marker_path = (
            f"{self._folder}/{math.ceil(resume_at * _MICROS_PER_SECOND)}.{self._lane}"
        )
        self._files.open_output_stream(marker_path).close()
        if self._notice not in (None, marker_path):
            self._files.delete_file(self._notice)
        self._notice, self._not_before = marker_path, max(self._not_before, resume_at)

    def _look(self) -> None:
        started_at = self._clock.now()
        for marker in self._files.get_file_info(fs.FileSelector(self._folder)):
            self._not_before = max(
                self._not_before,
                int(marker.base_name.split(".")[0]) / _MICROS_PER_SECOND,
            )
        self._look_seconds = self._clock.now() - started_at

    def _sleep_until(self, deadline: float) -> None:
        self._clock.sleep(max(deadline - self._clock.now(), 0.0))
