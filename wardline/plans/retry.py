"""Retry a failed pipeline step once after a delay (five minutes by default)."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

log = logging.getLogger(__name__)

Result = TypeVar("Result")

RETRY_PAUSE_SECONDS = 300


def run_with_retry(
    step_name: str, step: Callable[[], Result], pause_seconds: float
) -> Result:
    """Run `step` and return its result, retrying once after `pause_seconds`. A second failure propagates."""
    try:
        return step()
    except Exception:
        log.exception(
            "%s failed; trying once more in %s seconds", step_name, pause_seconds
        )
    time.sleep(pause_seconds)
    return step()
