"""How NumPy and Arrow ask the system for memory."""

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def small_pages() -> Iterator[None]:
    """Keep NumPy from asking for huge pages, as ``NUMPY_MADVISE_HUGEPAGE=0`` does for a process.

    Some kernels make and drop large arrays quickly. On a virtual machine, faulting in fresh huge
    pages for each of them can take longer than all the arithmetic. The library's own session sets
    that variable; this serves any other. The switch is not public, so without it nothing is done.
    """
    core = sys.modules.get("numpy._core.multiarray")
    switch = getattr(core, "_set_madvise_hugepage", lambda wanted: wanted)
    earlier = switch(False)
    try:
        yield
    finally:
        switch(earlier)


@contextmanager
def lean_memory() -> Iterator[None]:
    """Work in ``small_pages``, and then give back what Arrow's allocator would keep for later."""
    with small_pages():
        yield
    pa.default_memory_pool().release_unused()
