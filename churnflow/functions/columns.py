"""Column expressions used across cleaning, features and checks.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and push down where Catalyst allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_missing_float(c: Column | str) -> Column:
    """Null or NaN becomes 0.0; every other value, negative and infinite ones included, is kept. Stays FLOAT."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nanvl(c, F.lit(None).cast("float")), F.lit(0.0).cast("float")).cast("float")


def zero_if_null_int(c: Column | str) -> Column:
    """Null becomes 0; every other value is kept. Stays INT."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0)).cast("int")


def zero_if_missing_double(c: Column | str) -> Column:
    """Null or NaN becomes 0.0 for a DOUBLE, as a zero fill after aggregation does."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0)).cast("double")


def seeded_hash_bucket(key: Column | str, seed: int, buckets: int = 100) -> Column:
    """Bucket in [0, buckets) from the first 8 hex digits of MD5('<seed>:' || key), read unsigned.

    Depends only on the key and the seed, so it is the same on any partitioning
    and in any engine that has MD5.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def bernoulli(seed: int, *parts: Column) -> Column:
    """A uniform draw in [0, 1) hashed from the seed and the given columns.

    Unlike ``rand()`` it does not depend on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *parts)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
