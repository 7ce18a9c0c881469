"""Per-instance pacing: at most N rows per second, dropping nothing.

Each sink instance (one task, or one task of one micro-batch) owns a pacer.
Rows are released in slices; a slice of ``n`` rows may start only once the
rows before it have had their share of time, and :meth:`Pacer.finish` waits
out the last slice too, so an instance that delivers ``k`` rows takes at least
``k / N`` seconds even when tasks restart with every micro-batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable


class Pacer:
    """Token pacing of one sink instance at ``rate`` rows per second (rate > 0)."""

    def __init__(
        self,
        rate: int,
        clock: Callable[[], float] = time.monotonic,
        sleep: Callable[[float], None] = time.sleep,
    ):
        if rate <= 0:
            raise ValueError("a pacer needs a positive rate")
        self.rate = rate
        self.clock = clock
        self.sleep = sleep
        self.due: float | None = None

    def slice_size(self) -> int:
        """Rows per slice: about 50 ms worth of rows, at least one."""
        return max(1, self.rate // 20)

    def next_due(self) -> float:
        """Clock time at which the next rows may be delivered."""
        return self.clock() if self.due is None else self.due

    def _wait(self) -> float:
        """Wait until the next rows are due; return the time."""
        now = self.clock()
        if self.due is not None and self.due > now:
            self.sleep(self.due - now)
            return self.due
        return now

    def acquire(self, n: int) -> None:
        """Block until ``n`` more rows may be delivered.

        Time in which no rows came isn't saved up: after a pause the rate holds from now on.
        """
        self.due = self._wait() + n / self.rate

    def finish(self) -> None:
        """Wait out the share of time of the rows already delivered."""
        self._wait()
