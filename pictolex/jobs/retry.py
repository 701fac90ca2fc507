"""Retry failed jobs. Jobs commit at most once per run id, so a retry cannot write duplicates."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import timedelta
from typing import TypeVar

logger = logging.getLogger(__name__)

MAX_RETRIES = 1
RETRY_DELAY = timedelta(minutes=5)

Result = TypeVar("Result")


def with_retries(
    func: Callable[[], Result],
    retries: int = MAX_RETRIES,
    delay: timedelta = RETRY_DELAY,
) -> Result:
    """Return the result of ``func``, retrying up to ``retries`` times. An error in the final attempt propagates."""
    for _ in range(retries):
        try:
            return func()
        except Exception as exc:
            logger.warning(
                "the attempt failed and is retried in %s: %s",
                delay,
                str(exc).partition("\n")[0],
            )
            time.sleep(delay.total_seconds())
    return func()
