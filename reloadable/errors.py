"""Exceptions raised by table loads."""

from __future__ import annotations

from collections.abc import Mapping


class LoadError(Exception):
    """Base class for all errors in this library."""


class InvalidDateError(LoadError, ValueError):
    """A load date is empty or malformed, or a date range starts after it ends."""


class ColumnMismatchError(LoadError):
    """A batch has a schema mismatch. ``problems`` maps each invalid column to the reason."""

    def __init__(self, context: str, problems: Mapping[str, str]):
        self.problems = dict(problems)
        details = "; ".join(
            f"column '{name}' {problem}" for name, problem in problems.items()
        )
        super().__init__(f"{context}: {details}")


class UnsafeKeysError(LoadError):
    """A batch has a null or duplicate key, so the load would not be idempotent."""


class LockTimeoutError(LoadError):
    """Timed out waiting for another run to release the table lock."""


class LockLostError(LoadError):
    """This run failed to renew its lock in time, so another run may be writing to the table."""


class IncompleteFeedError(LoadError):
    """A feed date has no rows or is below the minimum row count."""
