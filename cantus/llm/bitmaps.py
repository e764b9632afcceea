"""Bitmaps of a fixed size that tell most 64-bit keys seen once from those seen more often.

A bitmap is a filter: it never misses a key that repeats, but lets some others pass,
more of them the larger the corpus is. What follows must not rely on it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Bits of a bitmap, and of each block that it is built in.
BITS, BLOCK_BITS = 28, 17
# Keys whose blocks are counted in one task each; more are cut into parts.
KEYS_TOGETHER = 1 << 33
PACKED = "block long, part int, keys binary"


def slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - BITS)).astype(np.int64)


def packed(keys: np.ndarray, n_keys: int) -> pd.DataFrame:
    """32 bits of each key, by the bitmap's blocks. ``n_keys`` is about how many keys there are in all."""
    keys = np.sort(keys)
    block, rest = slots(keys) >> BLOCK_BITS, (keys >> np.uint64(32 - BITS + BLOCK_BITS)).astype(np.uint32)
    parts, out = 1 + n_keys // KEYS_TOGETHER, []
    for part in range(parts):
        mine = slice(None) if parts == 1 else rest % parts == part
        cuts = np.flatnonzero(np.diff(block[mine], prepend=-1))
        pieces = np.split(rest[mine], cuts[1:]) if len(cuts) else []
        out.append(pd.DataFrame({"block": block[mine][cuts], "part": part, "keys": [piece.tobytes() for piece in pieces]}))
    return pd.concat(out)


def bitmap(rows: DataFrame, least: int) -> np.ndarray:
    """The bitmap of packed keys: a bit is unset where no key occurs ``least`` times."""

    def frequent(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n = np.unique(np.frombuffer(b"".join(rows["keys"]), np.uint32), return_counts=True)
        bits = np.zeros(1 << BLOCK_BITS, bool)
        bits[keys[n >= least] >> np.uint32(32 - BLOCK_BITS)] = True
        return pd.DataFrame({"block": rows["block"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    def either(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.bitwise_or.reduce([np.frombuffer(b, np.uint8) for b in rows["bits"]])
        return pd.DataFrame({"block": rows["block"].iloc[:1], "bits": [bits.tobytes()]})

    blocks = rows.groupBy("block", "part").applyInPandas(frequent, "block long, bits binary").groupBy("block").applyInPandas(either, "block long, bits binary")
    out = np.zeros((1 << BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for row in blocks.toLocalIterator():
        out[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def maybe(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set."""
    at = slots(keys)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
