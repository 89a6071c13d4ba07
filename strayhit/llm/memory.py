"""Release memory freed by a task back to the operating system.

Spark reuses Python workers, and their allocators retain memory freed by NumPy and Arrow. Without an
explicit release, a worker holds its peak memory through all later stages, including JVM-only stages
that need that memory for the executor heap.
"""

import ctypes
import sys
from collections.abc import Callable

import pyarrow as pa


def release_memory() -> None:
    """Release unused pages from the Arrow memory pool and, where supported, the C heap."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def call_and_release(func: Callable[..., pa.Table], *args: object) -> pa.Table:
    """Call `func(*args)`, release the memory of its temporary allocations, and return the result."""
    result = func(*args)
    release_memory()
    return result
