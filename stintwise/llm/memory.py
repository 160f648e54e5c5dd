"""Memory of Python workers, which Spark keeps for the tasks of later stages."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Give what a task has freed back to the system.

    The C library otherwise keeps it for the process, and an idle worker counts with its
    former size.  Where the library cannot do so, only Arrow's memory is given back."""
    pa.default_memory_pool().release_unused()
    try:
        trim = ctypes.CDLL(None).malloc_trim
    except (AttributeError, OSError, TypeError):
        return
    trim(0)
