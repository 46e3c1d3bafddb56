"""A durable journal of the completed steps of a warehouse build."""

import logging
from collections.abc import Callable

from landfall.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_RUNS_DIR = "_runs"
_CLOSED_MARKER = "_closed"


def _latest_run(warehouse: Warehouse) -> tuple[int, bool]:
    """Return the latest run id (0 if there are no runs) and whether that run is still open."""
    runs_dir = warehouse.root / _RUNS_DIR
    latest_run_id = max(map(int, runs_dir.names("[0-9]*")), default=0)
    return latest_run_id, latest_run_id > 0 and not (runs_dir / str(latest_run_id)).has(
        _CLOSED_MARKER
    )


class Journal:
    """Tracks one build run in a numbered warehouse directory, with a marker file for each completed step.

    If ``resume`` is set and the latest run is still open, that run is resumed. Otherwise a new run starts.
    """

    def __init__(self, warehouse: Warehouse, resume: bool = False):
        latest_run_id, is_open = _latest_run(warehouse)
        self.run = latest_run_id if resume and is_open else latest_run_id + 1
        self._folder = warehouse.root / _RUNS_DIR / str(self.run)
        self._folder.create()

    @property
    def batch(self) -> str:
        """The batch id under which this run quarantines rejected rows."""
        return f"run-{self.run}"

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step unless this run has already completed it.

        ``action`` must be idempotent, because the build can fail before the step's marker is written.
        """
        if self._folder.has(step):
            log.info("Run %d: %s is already done", self.run, step)
            return
        action()
        self.record(step)

    def record(self, step: str) -> None:
        self._folder.write(step)
        log.info("Run %d: finished %s", self.run, step)

    def close(self) -> None:
        """Mark the run as closed so that it cannot be resumed."""
        self._folder.write(_CLOSED_MARKER)


def abandon_interrupted_build(warehouse: Warehouse) -> None:
    """Prevent an interrupted build from being resumed. Call this before overwriting any of its output."""
    _, is_open = _latest_run(warehouse)
    if is_open:
        Journal(warehouse, resume=True).close()


class InjectedFailure(Exception):
    """Raised by ``FaultInjectingJournal`` to simulate a crash."""


class FaultInjectingJournal(Journal):
    """A journal for recovery testing that fails after step ``stop_at`` runs but before its marker is written."""

    def __init__(self, warehouse: Warehouse, stop_at: str):
        super().__init__(warehouse)
        self._stop_at = stop_at

    def record(self, step: str) -> None:
        if step == self._stop_at:
            raise InjectedFailure(step)
        super().record(step)
