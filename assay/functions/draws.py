"""Seeded, partition-independent random draws.

``draw(n, seed, tag, key)`` is an integer in ``0..n-1`` taken from the first eight hex digits of
``md5(seed|tag|key)``. Unlike ``rand()`` it depends only on its arguments, never on how the rows
are partitioned, so a generated table is the same on one core or a thousand executors, and a
recomputed task after an executor loss produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(n: int | Column, seed: int, tag: str, *key: Column) -> Column:
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in key]))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    modulus = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(value, modulus.cast("long"))
