"""Retry a failed batch group in a long-running load, e.g. after the source drops a connection."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rxmart.storage.store import StagedVersion

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 5.0


def publish_with_retries(
    write: Callable[[], StagedVersion], description: str, retry_seconds: float
) -> None:
    """Publish the first successful write. Failed ones stay unpublished, so no rows are duplicated."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            staged_version = write()
            break
        except (Py4JJavaError, PySparkException):
            if attempt == MAX_ATTEMPTS:
                raise
            log.warning("attempt %d at %s failed", attempt, description)
            time.sleep(retry_seconds * attempt)
    staged_version.publish()
