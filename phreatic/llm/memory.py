"""Limit Python worker memory, which lies outside the executor heap and is neither tracked nor spilled by Spark."""

import ctypes
import sys

import pyarrow as pa

from phreatic.session import BATCH_BYTES, BATCH_SETTING, limit_batches

__all__ = ["BATCH_BYTES", "BATCH_SETTING", "limit_batches", "release_freed_memory"]


def release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
