"""Reproducible uniform draws.

``rand()`` changes with partitioning and blocks predicate pushdown, so noise
and scattered coordinates come from a hash instead: the first 32 bits of
``md5(seed | name | key...)`` divided by 2^32. The same row always gets the
same draw, on any cluster layout and after any task retry, and any engine with
md5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def uniform(seed: int, name: str, *keys: Column | str) -> Column:
    """A draw in [0, 1) for each row, independent per ``name`` and key."""
    parts = [F.lit(str(seed)), F.lit(name)]
    parts += [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def symmetric(seed: int, name: str, half_width: float, *keys: Column | str) -> Column:
    """A draw in [-half_width, half_width)."""
    return uniform(seed, name, *keys) * F.lit(2.0 * half_width) - F.lit(half_width)


def fast_uniform(seed: int, name: str, *keys: Column | str) -> Column:
    """A draw in [0, 1) from the top 32 bits of ``xxhash64(seed, name, keys)``.

    It hashes the key columns' binary values directly, with no text
    rendering, so it is far cheaper than ``uniform``; use it where no other
    engine needs to reproduce the draw.
    """
    cols = [F.lit(seed), F.lit(name)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.shiftrightunsigned(F.xxhash64(*cols), 32) / F.lit(TWO_POW_32)


def fast_symmetric(seed: int, name: str, half_width: float, *keys: Column | str) -> Column:
    return fast_uniform(seed, name, *keys) * F.lit(2.0 * half_width) - F.lit(half_width)
