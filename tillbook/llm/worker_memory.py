"""Release unused memory between tasks in reused Python workers.

Arrow and numpy use separate allocators, and both retain freed memory. Across a chain of operators,
a worker would otherwise grow to the sum of their peaks, leaving less memory for its executor.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import cache, wraps
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)
BatchTask = Callable[[Iterator[Batch]], Iterator[Batch]]
GroupTask = Callable[[pa.Table], pa.Table]


def release_memory() -> None:
    """Release this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := _load_malloc_trim():
        malloc_trim(0)


def releasing(task: BatchTask) -> BatchTask:
    """Wrap a batch iterator function to release memory after the partition's last batch."""

    @wraps(task)
    def wrapper(batches):
        yield from task(batches)
        release_memory()

    return wrapper


def releasing_per_group(task: GroupTask) -> GroupTask:
    """Wrap a function that processes large groups to release memory after each group."""

    @wraps(task)
    def wrapper(group):
        result = task(group)
        release_memory()
        return result

    return wrapper


@cache
def _load_malloc_trim() -> Callable[[int], int] | None:
    """Return `malloc_trim`, or None if unavailable. Only glibc provides it."""
    return (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )
