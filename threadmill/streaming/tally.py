"""Cumulative metrics for one stage of a streaming job."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from contextlib import suppress

from py4j.protocol import Py4JJavaError

from threadmill.sources.filesystem import Location


class MetricsAccumulator:
    """Accumulates a stage's observed metrics, counting each micro-batch once across restarts.

    Spark reports a batch's progress only after committing it, so a crash can lose that report.
    These metrics are persisted before the commit instead. Writes alternate between two files: after
    a partial write, the other file is still intact and the batch is replayed.
    """

    def __init__(self, folder: Location, names: Iterable[str]):
        self._folder = folder
        states = [
            {"saves": 0, "batch_id": -1, "totals": dict.fromkeys(names, 0), "marks": {}}
        ]
        for filename in folder.names("tally-"):
            with suppress(ValueError, Py4JJavaError):
                states.append(json.loads((folder / filename).read_bytes()))
        self._now = max(states, key=lambda state: state["saves"])

    @property
    def totals(self) -> dict[str, int]:
        """The running total of each metric."""
        return self._now["totals"]

    @property
    def marks(self) -> dict[str, int]:
        """The metadata recorded with the last batch's counts."""
        return self._now["marks"]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been counted."""
        return batch_id <= self._now["batch_id"]

    def add(self, batch_id: int, counts: Mapping[str, int], **marks: int) -> None:
        """Add a batch's counts to the totals and persist them, unless it was already counted."""
        if self.has(batch_id):
            return
        totals = {name: total + counts[name] for name, total in self.totals.items()}
        version = self._now["saves"] + 1
        state = {
            "saves": version,
            "batch_id": batch_id,
            "totals": totals,
            "marks": marks,
        }
        (self._folder / f"tally-{version % 2}.json").write_text(json.dumps(state))
        self._now = state
