"""What a Python worker keeps from one task to the next.

Spark runs many tasks in the same worker, so what takes long to build is kept for the next
one. Only the latest is kept: a worker that has gone on to other work doesn't hold the
memory of what it did before.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_latest: dict[Hashable, Any] = {}


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` returned for this key, built anew if the worker has done other work since."""
    if key not in _latest:
        _latest.clear()
        _latest[key] = build()
    return _latest[key]
