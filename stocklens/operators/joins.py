"""Join helpers for lookups whose probe side can be dominated by one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"

# Largest side, in rows, that a join broadcasts to every task once its size is checked.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a large side. A side
    over the bound is joined as usual (a shuffle join, or whatever adaptive execution picks
    from its measured size), so a configuration table that grows never floods the executors.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_lookup_join(left: DataFrame, right: DataFrame, left_keys: list[str],
                       right_keys: list[str], spread_by: list[str], buckets: int = 8,
                       how: str = "left") -> DataFrame:
    """Join ``left`` to a ``right`` side that holds at most one row per key.

    When one key holds a large share of ``left`` (a fitting listed by most bundles), a plain
    sort-merge join sends all of it to one task. Here each left row gets a salt derived from
    its own ``spread_by`` columns, and every right row is repeated once per salt value, so the
    hot key is spread over ``buckets`` tasks. The salt is a hash of row values rather than a
    random number, so a retried task rebuilds exactly the same partitions. ``buckets=1``
    turns the spreading off. The right-side columns keep their names; the right keys are
    dropped after the join.
    """
    if buckets <= 1:
        cond = [left[lk] == right[rk] for lk, rk in zip(left_keys, right_keys)]
        joined = left.join(right, cond, how)
        return joined.drop(*[right[rk] for rk in right_keys if rk not in left_keys])
    salted_left = left.withColumn(SALT, F.pmod(F.xxhash64(*spread_by), F.lit(buckets)))
    salted_right = right.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>")))
    cond = [salted_left[lk] == salted_right[rk] for lk, rk in zip(left_keys, right_keys)]
    cond.append(salted_left[SALT] == salted_right[SALT])
    joined = salted_left.join(salted_right, cond, how)
    return joined.drop(salted_left[SALT]).drop(salted_right[SALT]).drop(
        *[salted_right[rk] for rk in right_keys if rk not in left_keys])
