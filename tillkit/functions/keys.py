"""Keys and seeded hashes.

Seeded draws hash the row's own values together with the seed, so a draw depends
only on the data and the seed: the same row gets the same draw however the table
is partitioned, and a re-run after an executor loss repeats it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values joined by ``-``, each NULL taken as ''."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of ``cols`` under ``seed``."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_below(seed: int, bound: Column | int, *cols: Column | str) -> Column:
    """A seeded integer drawn uniformly from ``[0, bound)``."""
    b = F.lit(bound) if isinstance(bound, int) else bound
    return F.pmod(seeded_hash(seed, *cols), b.cast("long"))


def seeded_unit(seed: int, *cols: Column | str) -> Column:
    """A seeded double drawn uniformly from ``[0, 1)`` (53 bits of the hash)."""
    h = F.shiftrightunsigned(seeded_hash(seed, *cols), 11)
    return h.cast("double") / F.lit(float(1 << 53))
