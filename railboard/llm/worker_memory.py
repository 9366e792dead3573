"""Give the memory of finished tasks back to the system.

Spark reuses its Python workers and keeps idle ones for a minute. Allocators
hold on to what a task freed, so each worker would stay as large as its largest
task, beside those that work on the next stage.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

M_MMAP_THRESHOLD = -3
LARGE_BYTES = 1 << 20


def _c_library(function: str, argument: int, *more: int) -> None:
    """Call a function of glibc; other C libraries may lack it, and nothing happens."""
    found = getattr(ctypes.CDLL(None), function, None)
    if found:
        found(argument, *more)


def release_memory() -> None:
    """Return the unused memory of Arrow and of the C library."""
    pa.default_memory_pool().release_unused()
    _c_library("malloc_trim", 0)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, a function for ``mapInArrow``, which releases memory when its task ends, and that of large arrays at once."""
    @wraps(run)
    def wrapped(batches):
        _c_library("mallopt", M_MMAP_THRESHOLD, LARGE_BYTES)
        try:
            yield from run(batches)
        finally:
            release_memory()

    return wrapped
