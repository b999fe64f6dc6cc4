"""Derive a streaming job's clock from per-topic or per-partition timestamps."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from threadmill.functions.time import to_micros


@dataclass(frozen=True)
class TopicTimestamps:
    """A topic's latest event time (``newest``) and latest arrival time (``heard``).

    Both are in microseconds, or 0 if unknown. ``has_more`` is true if the topic contributed to the
    last micro-batch and may therefore still have unread messages.
    """

    newest: int
    heard: int
    has_more: bool


@dataclass(frozen=True)
class Clock:
    """Controls how the clock advances in a job that consumes topics.

    By default, the clock is the arrival time up to which all topics have been read. A running job
    emits a heartbeat at the ``heartbeat`` interval, so windows still close while topics are idle.

    With ``by_events``, each topic's clock is its latest event time, and the job uses the minimum.
    Lag alone then causes no data loss. If ``idle_timeout`` is nonzero, a topic that has been idle
    for that long no longer holds back the clock.

    Message order is guaranteed only within a partition. If messages specify one, each partition is
    tracked as a separate topic, starting from its first message.

    ``end_of_input`` closes all windows after the currently available messages; the rest are late.

    A ``merged`` stream delivers all topics in one arrival order, so the clock advances per message,
    regardless of batch size. Otherwise it advances once per micro-batch.
    """

    by_events: bool = False
    end_of_input: bool = False
    heartbeat: timedelta = timedelta(seconds=60)
    idle_timeout: timedelta = timedelta(0)
    merged: bool = False

    def __post_init__(self) -> None:
        if self.idle_timeout < timedelta(0):
            raise ValueError(
                f"the idle timeout must not be negative, got {self.idle_timeout}"
            )

    @property
    def needs_heartbeats(self) -> bool:
        """Whether elapsed processing time alone can close a window."""
        return not self.end_of_input and (not self.by_events or bool(self.idle_timeout))

    def read_up_to(self, topics: Collection[TopicTimestamps], heartbeat: int) -> int:
        """Return the arrival time before which all topics have been fully consumed."""
        pending_arrival_times = [
            topic.heard for topic in topics if topic.has_more and not self.merged
        ]
        return min(
            pending_arrival_times,
            default=max(heartbeat, *(topic.heard for topic in topics)),
        )

    def time(
        self, topics: Collection[TopicTimestamps], read_up_to: int, first_arrival: int
    ) -> int:
        """Return the job's clock time, given the ``topics`` that its windows depend on."""
        if not self.by_events:
            return read_up_to

        def is_idle(topic: TopicTimestamps) -> bool:
            idle_micros = read_up_to - max(topic.heard, first_arrival)
            return bool(self.idle_timeout) and idle_micros >= to_micros(
                self.idle_timeout
            )

        active_event_times = [topic.newest for topic in topics if not is_idle(topic)]
        return min(active_event_times, default=max(topic.newest for topic in topics))
