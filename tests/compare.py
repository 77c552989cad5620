"""Order-insensitive comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, digits) + 0.0
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def normalized_rows(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected_rows, digits=6, columns=None):
    got = spark_df.collect()
    if columns is not None:
        assert list(spark_df.columns) == list(columns), spark_df.columns
    a = normalized_rows([tuple(r) for r in got], digits)
    b = normalized_rows([tuple(r) for r in expected_rows], digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
