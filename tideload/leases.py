"""Single-writer leases for any file system with list-after-write consistency.

Each contender writes its own lease file, then lists the others. It acquires the lease if none of them is still
active; simultaneous contenders both back off and retry. The holder rewrites its file as a heartbeat, so the lease of
a crashed holder eventually expires. Lease age is measured using only the file system's clock.
"""

from __future__ import annotations

import itertools
import logging
import random
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError

from tideload.errors import Busy
from tideload.storage import Location, escape_glob

log = logging.getLogger(__name__)

# A lease expires if it is not renewed within this time.
LEASE_SECONDS = 60.0

_MIN_ATTEMPTS = 4
_EXPIRED_SUFFIX = ".lapsed"

# Raises `Busy` if the lease was lost to another writer. Call it immediately before making any change visible.
LeaseCheck = Callable[[], None]


@contextmanager
def lease(subject: Location, label: str, wait_s: float = 0.0) -> Iterator[LeaseCheck]:
    """Acquire a lease on `subject` using hidden sibling files. Raise `Busy` if it is still held after `wait_s`."""
    prefix = f"_{subject.name}.lease-".replace("=", "-")
    deadline = time.monotonic() + wait_s
    for attempt in itertools.count(1):
        with subject.parent.temporary_file(prefix) as own:
            if _is_sole_holder(own, prefix):
                with _auto_renew(own, label) as check_lease:
                    yield check_lease
                return
        if attempt >= _MIN_ATTEMPTS and time.monotonic() >= deadline:
            raise Busy(
                f"{label} is held by another run; if that one has died, it is free within {LEASE_SECONDS:g} s"
            )
        time.sleep(random.uniform(0, min(0.1 * attempt, 5)))


def _is_sole_holder(own: Location, prefix: str) -> bool:
    """Check whether `own` is the only active lease file.

    Expired leases are marked and then rechecked to avoid a race: either their holder sees the marker, or the
    recheck sees the renewal.
    """
    mtimes = own.parent.modification_times(escape_glob(prefix) + "*")
    other_leases = [
        name
        for name in mtimes
        if name != own.name and not name.endswith(_EXPIRED_SUFFIX)
    ]
    if any(mtimes[own.name] - mtimes[name] < LEASE_SECONDS for name in other_leases):
        return False
    unmarked = [name for name in other_leases if name + _EXPIRED_SUFFIX not in mtimes]
    for name in unmarked:
        own.sibling(name + _EXPIRED_SUFFIX).touch()
    return not unmarked or _is_sole_holder(own, prefix)


@contextmanager
def _auto_renew(own: Location, label: str) -> Iterator[LeaseCheck]:
    released, renewed_at = threading.Event(), time.time()

    def renew() -> None:
        nonlocal renewed_at
        now = time.time()
        own.touch()
        renewed_at = now

    def run_heartbeat() -> None:
        while not released.wait(LEASE_SECONDS / 6):
            try:
                renew()
            except Py4JError:
                log.warning(
                    "The lease of %s could not be renewed", label, exc_info=True
                )

    def check_lease() -> None:
        if time.time() - renewed_at > LEASE_SECONDS / 3:
            renew()
        if own.sibling(own.name + _EXPIRED_SUFFIX).exists():
            raise Busy(
                f"{label} has passed to another run, since this one stood still for too long"
            )

    heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
    heartbeat_thread.start()
    try:
        yield check_lease
    finally:
        released.set()
        heartbeat_thread.join()
