"""Detection of late-arriving events for event-time windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.time import HALF_HOUR, shift_timestamp, window_end

ALLOWED_LATENESS = timedelta(seconds=60)


@dataclass(frozen=True)
class LatenessPolicy:
    """Tumbling windows of length ``every`` with an allowed lateness of ``disorder``.

    A window closes ``disorder`` after its end, measured in arrival time. Lateness therefore
    depends only on a row's event and arrival timestamps, not on other rows, batch boundaries or
    restarts, and is consistent between batch and streaming jobs.
    """

    every: timedelta = HALF_HOUR
    disorder: timedelta = ALLOWED_LATENESS

    def __post_init__(self) -> None:
        if self.every <= timedelta(0):
            raise ValueError(f"the window length must be positive, got {self.every}")
        if self.disorder < timedelta(0):
            raise ValueError(
                f"the allowed disorder must not be negative, got {self.disorder}"
            )

    def closes_at(self) -> Column:
        """Return the arrival-time cutoff for a row's window: its end plus the allowed lateness."""
        return shift_timestamp(window_end("event_ts", self.every), self.disorder)

    def missed(self) -> Column:
        """Return whether a row is late, having arrived at or after its window's cutoff."""
        return F.col("arrival_ts") >= self.closes_at()
