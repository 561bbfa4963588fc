"""What a Python worker process keeps from one task to the next.

Spark reuses worker processes, also for the next operator of a pipeline. Each
keeps one prepared model at most, so what different operators need never adds up.
"""

from __future__ import annotations

from collections.abc import Callable

_kept: dict = {}


def free() -> None:
    """Let go of the kept model; operators that need none call this before they fill memory."""
    _kept.clear()


def keep(build: Callable, *args):
    """``build(*args)``, built once per worker; the model kept before is freed first."""
    if (build, args) not in _kept:
        free()
        _kept[build, args] = build(*args)
    return _kept[build, args]
