"""BLAS thread control for NumPy work inside Spark tasks and on the Spark driver.

Spark already runs one task per core, so a multi-threaded BLAS inside each Python worker
oversubscribes the machine (eight workers × eight BLAS threads on eight cores), which can
make a matrix product or an eigendecomposition many times slower than on one thread.
Workers therefore run BLAS on one thread; the driver-side decomposition does the same for
its duration and restores the previous setting afterwards.
"""

from __future__ import annotations

import contextlib
import ctypes
import glob
import os

_SETTERS = ("scipy_openblas_set_num_threads64_", "scipy_openblas_set_num_threads_64_", "openblas_set_num_threads64_", "openblas_set_num_threads")
_GETTERS = ("scipy_openblas_get_num_threads64_", "scipy_openblas_get_num_threads_64_", "openblas_get_num_threads64_", "openblas_get_num_threads")
_controls: tuple | None = None
_worker_done = False


def _find_controls():
    global _controls
    if _controls is not None:
        return _controls
    _controls = (None, None)
    try:
        import numpy
    except ImportError:
        return _controls
    base = os.path.dirname(os.path.dirname(numpy.__file__))
    candidates = glob.glob(os.path.join(base, "numpy.libs", "*openblas*")) + glob.glob(
        os.path.join(base, "scipy_openblas*", "lib", "*openblas*")
    )
    for lib in candidates:
        try:
            handle = ctypes.CDLL(lib)
        except OSError:
            continue
        setter = next((getattr(handle, n) for n in _SETTERS if hasattr(handle, n)), None)
        getter = next((getattr(handle, n) for n in _GETTERS if hasattr(handle, n)), None)
        if setter is not None:
            _controls = (setter, getter)
            break
    return _controls


def set_threads(n: int) -> int | None:
    """Sets the BLAS thread count; returns the previous count when it can be read."""
    setter, getter = _find_controls()
    if setter is None:
        return None
    previous = int(getter()) if getter is not None else None
    setter(int(n))
    return previous


def worker_single_thread() -> None:
    """Called at the start of batch functions: one BLAS thread for this Python worker."""
    global _worker_done
    if not _worker_done:
        set_threads(1)
        _worker_done = True


@contextlib.contextmanager
def single_thread():
    """One BLAS thread inside the block, the previous count restored after it."""
    previous = set_threads(1)
    try:
        yield
    finally:
        if previous is not None:
            set_threads(previous)
