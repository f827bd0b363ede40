"""Caching and memory management for Python workers across tasks.

Spark reuses its workers for all steps of an application. Without cleanup, each worker would retain the caches and freed
pages of every earlier step, so an executor would need memory for all steps combined rather than just the largest.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable
from functools import cache, lru_cache
from typing import Any

import pyarrow as pa


@cache
def get_or_create_cached(make: Callable[..., Any], *arguments: Hashable) -> Any:
    """Return ``make(*arguments)``, cached on this worker for all tasks of the current step."""
    return make(*arguments)


@lru_cache(maxsize=1)
def enter_step(step: str) -> None:
    """Clear the previous step's cache and release its memory. A no-op for later tasks of the same step."""
    get_or_create_cached.cache_clear()
    release_unused()


def release_unused() -> None:
    """Release memory freed by Arrow and the C allocator to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
