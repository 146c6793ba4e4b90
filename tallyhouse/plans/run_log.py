"""Job progress logging, persisted to the warehouse."""

from __future__ import annotations

import logging
import time
from datetime import UTC, datetime

from tallyhouse.model import LOAD_LOG
from tallyhouse.storage.warehouse import Warehouse

# Default load version recorded in log entries; jobs can override it.
LOAD_VERSION = "1_300"

RUN_OPENED = "run opened"
RUN_CLOSED = "run closed"
RUN_FAILED = "run failed"

RUN_LOG = LOAD_LOG.with_columns(row_count="bigint")

logger = logging.getLogger("tallyhouse")


def version_prefix(version: str) -> str:
    return f"(ver {version}) "


def current_log_time() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


class RunLog:
    """Context manager that records the log entries of a single run.

    Each run is stored as one small file in the warehouse's ``load_log`` table. The file is rewritten at every step, so
    progress is visible even if the run is killed. Entries also go to the Python logger. See
    ``tallyhouse.analytics.load_log`` for reports on the table.
    """

    def __init__(self, warehouse: Warehouse, version: str = LOAD_VERSION):
        self._warehouse = warehouse
        self._version = version
        # Ids are based on the run's start time in nanoseconds, so runs need no shared counter.
        self._run_id = time.time_ns()
        self._entries: list[list] = []
        self._current_step = RUN_OPENED

    def __enter__(self) -> RunLog:
        self.step(RUN_OPENED)
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            self.step(RUN_CLOSED)
        else:
            self.step(
                RUN_FAILED, f"{error_type.__name__}: {error} (at {self._current_step})"
            )

    def step(self, step: str, detail: object = None) -> None:
        """Log the start of a step and flush all entries to the warehouse."""
        self._current_step = self.remark(step, detail)
        self._warehouse.put_file(RUN_LOG, f"run-{self._run_id}.parquet", self._entries)

    def wrote(self, row_count: int) -> None:
        """Record the number of rows written on the latest entry. The count is persisted at the next step."""
        self._entries[-1][-1] = row_count

    def remark(self, subject: str, detail: object = None) -> str:
        """Log an informational message. The entry is persisted at the next step."""
        message = subject if detail is None else f"{subject}: {detail}"
        entry = version_prefix(self._version) + message
        self._entries.append(
            [
                self._run_id + len(self._entries),
                self._run_id,
                current_log_time(),
                entry,
                None,
            ]
        )
        logger.info(entry)
        return message
