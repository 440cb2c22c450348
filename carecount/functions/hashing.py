"""Seeded, partition-independent hashing of row ids.

Random splits and samples must give the same rows on every run and every
cluster size, and must be reproducible outside Spark. A row's draw is the
integer value of the first 8 hex digits of md5(salt + ':' + id).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def salted_hash(salt: str, id_col: Column | str) -> Column:
    """Integer in [0, 2^32) drawn from the row id and a salt."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{salt}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def uniform_draw(salt: str, id_col: Column | str) -> Column:
    """The hash scaled to [0, 1)."""
    return salted_hash(salt, id_col) / F.lit(float(HASH_RANGE))
