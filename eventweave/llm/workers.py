"""Memory of the Python processes in which tasks run."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def frugal(run: Callable) -> Callable:
    """A function for ``mapInArrow`` that gives the memory it has freed back to the system when its task ends.

    Worker processes go on to other tasks, and the C library keeps freed memory for itself. Step by step,
    the workers of one executor would come to hold the most that any step has ever needed.
    """
    @wraps(run)
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)
    return task
