"""Repeatable random numbers derived from row keys.

``rand(seed)`` depends on how rows are partitioned, so the same seed can give
different draws on a different cluster.  Here every draw is a hash of a row
key, a seed and a draw number, so it depends on the data alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(*keys: Column | str | int) -> Column:
    """A uniform draw in [0, 1) determined by the keys."""
    cols = [F.lit(k) if isinstance(k, int) else (F.col(k) if isinstance(k, str) else k)
            for k in keys]
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / F.lit(_TWO_53)


def standard_normal(*keys: Column | str | int) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = F.lit(1.0) - uniform(*keys, 1)
    u2 = uniform(*keys, 2)
    return F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2 * math.pi) * u2)
