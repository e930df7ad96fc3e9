"""Progress reporting for multi-step jobs.

Jobs invoke their ``on_step`` callback after each step. The default callback logs the step. An
exception raised by the callback aborts the job at that point, which is used to test restarts.
"""

import itertools
import logging
from collections.abc import Callable

from quaywork.errors import JobStopped

StepCallback = Callable[[str, str], None]

_log = logging.getLogger(__name__)


def log_step(step: str, subject: str) -> None:
    """Log that ``step`` completed for ``subject`` (a file, table, date or run)."""
    _log.info("%s: %s", step, subject)


class StopAfter:
    """An ``on_step`` callback that raises ``JobStopped`` once, on the n-th occurrence of a step."""

    def __init__(self, step: str, occurrence: int = 1):
        self._step = step
        self._remaining = itertools.count(occurrence - 1, -1)

    def __call__(self, step: str, subject: str) -> None:
        log_step(step, subject)
        if step == self._step and next(self._remaining) == 0:
            raise JobStopped(f"stopped after {step}: {subject}")
