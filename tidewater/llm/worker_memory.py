"""Giving back the memory that a Python worker no longer uses.

Spark keeps Python workers for later tasks, and the allocators keep what a batch
of texts once took.  Idle workers would so hold memory that joins and sorts on
the same executor need.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the operating system, as far as its allocator can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def releasing(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function`` over Arrow batches, with unused memory given back after each batch and at the end."""
    def each(batches: Iterator) -> Iterator:
        for batch in batches:
            yield batch
            del batch
            release_memory()

    @wraps(function)
    def run(batches: Iterator) -> Iterator:
        yield from function(each(batches))
        release_memory()

    return run
