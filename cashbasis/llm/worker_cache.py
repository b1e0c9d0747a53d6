"""One large cache for each Python worker.

Spark keeps Python workers for later jobs, and whatever a job has cached in them
stays.  Jobs that cache much, or need much memory themselves, ask here first:
a worker holds the cache of its latest job only.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, Any] = {}


def worker_cache(key: Hashable, make: Callable[[], Any]) -> Any:
    """This worker's cache ``key``, made if it isn't there; the caches of other jobs are dropped."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def free_worker() -> None:
    """Drop whatever earlier jobs have cached in this worker."""
    _held.clear()
