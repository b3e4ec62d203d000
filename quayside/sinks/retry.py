"""Retry logic for transient write failures."""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JJavaError

log = logging.getLogger(__name__)

T = TypeVar("T")

# All I/O errors are retryable except these.
_PERMANENT_PYTHON_ERRORS = (FileNotFoundError, PermissionError)
_PERMANENT_JAVA_ERRORS = {
    "java.io.FileNotFoundException",
    "java.nio.file.AccessDeniedException",
    "org.apache.hadoop.security.AccessControlException",
}


def _iter_java_exception_classes(error: Py4JJavaError) -> Iterator[str]:
    """Yield the class and superclass names of a Java exception and all its causes."""
    cause = error.java_exception
    while cause is not None:
        java_class = cause.getClass()
        while java_class is not None:
            yield java_class.getName()
            java_class = java_class.getSuperclass()
        cause = cause.getCause()


def is_transient(error: Exception) -> bool:
    """Return whether ``error`` is a storage or network failure rather than a data, schema or permission error."""
    if isinstance(error, Py4JJavaError):
        class_names = set(_iter_java_exception_classes(error))
        return (
            "java.io.IOException" in class_names
            and not class_names & _PERMANENT_JAVA_ERRORS
        )
    return isinstance(error, OSError) and not isinstance(
        error, _PERMANENT_PYTHON_ERRORS
    )


@dataclass(frozen=True)
class RetryPolicy:
    """Retries transient failures with exponential backoff. Other errors are raised immediately."""

    attempts: int = 5
    first_pause_seconds: float = 1.0

    def run(self, action: Callable[[], T]) -> T:
        """Run ``action`` and return its result, raising the last error if all attempts fail."""
        for attempt in range(self.attempts - 1):
            try:
                return action()
            except Exception as error:
                if not is_transient(error):
                    raise
                delay_seconds = self.first_pause_seconds * 2**attempt
                log.warning(
                    "write failed, retrying in %.1f s: %s", delay_seconds, error
                )
                time.sleep(delay_seconds)
        return action()
