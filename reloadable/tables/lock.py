"""A lease-based distributed lock on shared storage, for runs in separate processes or machines.

A run writes its own lock file to the lock directory and then lists the directory. If there is no
other unexpired file, it holds the lock; otherwise it removes its file and retries with backoff.
When two runs race, at least one sees the other. This requires only list-after-write consistency,
which HDFS and the major object stores provide, and no atomic create or rename.

The holder renews its lease by periodically rewriting its file. A crashed run's file expires after
the lease duration encoded in its name.
"""

from __future__ import annotations

import logging
import random
import threading
import time
from dataclasses import dataclass

from py4j.protocol import Py4JError

from reloadable.errors import LockLostError, LockTimeoutError
from reloadable.storage import TempPath, StoragePath

log = logging.getLogger(__name__)

_MIN_BACKOFF_SECONDS = 0.2
_MAX_BACKOFF_SECONDS = 15.0


@dataclass(frozen=True)
class LockPolicy:
    """Lease duration and acquisition timeout for a lock."""

    lease_seconds: float = 300.0
    wait_seconds: float = 6 * 3600.0


class StorageLock:
    """Context manager that holds the lock backed by ``folder`` for a single ``with`` block."""

    def __init__(self, folder: StoragePath, policy: LockPolicy):
        self._folder = folder
        self._policy = policy
        self._claim = TempPath(folder, f"lease_{policy.lease_seconds}")
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)
        self._renewed_at = 0.0

    def __enter__(self) -> StorageLock:
        started_at = time.monotonic()
        while not self._try_acquire():
            elapsed = time.monotonic() - started_at
            if elapsed >= self._policy.wait_seconds:
                raise LockTimeoutError(
                    f"{self._folder.uri} is still held after {elapsed:.0f} s"
                )
            backoff = min(_MIN_BACKOFF_SECONDS + elapsed / 20, _MAX_BACKOFF_SECONDS)
            time.sleep(random.uniform(0, backoff))
        self._renewer.start()
        return self

    def __exit__(self, *_exc_info) -> None:
        self._released.set()
        self._renewer.join()
        self._claim.remove()

    def confirm(self) -> None:
        """Raise if the lease has expired at any point since the lock was acquired."""
        if self._lapsed():
            raise LockLostError(f"the lease on {self._folder.uri} ran out")

    def _lapsed(self) -> bool:
        return time.monotonic() - self._renewed_at >= self._policy.lease_seconds

    def _try_acquire(self) -> bool:
        acquired = False
        self._renewed_at = time.monotonic()
        try:
            self._claim.write_text("")
            mtimes = self._folder.modification_times()
            now = mtimes.pop(self._claim.name)
            acquired = all(
                now - mtime > _parse_lease(name) for name, mtime in mtimes.items()
            )
        finally:
            if not acquired:
                self._claim.remove()
        return acquired

    def _keep_renewing(self) -> None:
        while (
            not self._released.wait(self._policy.lease_seconds / 10)
            and not self._lapsed()
        ):
            attempted_at = time.monotonic()
            try:
                self._claim.write_text("")
            except Py4JError:
                log.warning("could not renew %s", self._claim.uri, exc_info=True)
                continue
            if not self._lapsed():
                self._renewed_at = attempted_at


def _parse_lease(filename: str) -> float:
    return float(filename.split("_")[1])
