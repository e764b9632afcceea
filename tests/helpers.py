"""Helpers that several test modules share."""

import math
import os
from datetime import timezone


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if hasattr(v, "tzinfo") and v is not None and hasattr(v, "year"):
        return v.replace(tzinfo=timezone.utc) if v.tzinfo is None else v.astimezone(timezone.utc)
    return v


def collect(df, *key):
    """Rows by their key, which must not repeat."""
    out = {}
    for row in df.collect():
        d = row.asDict()
        k = tuple(_norm(d[c]) for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = {c: _norm(v) for c, v in d.items() if c not in key}
    return out


def close(a, b, tol=1e-9):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
