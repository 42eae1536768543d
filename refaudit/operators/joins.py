"""Join helpers that keep plans safe at scale.

* ``broadcast_if_small`` broadcasts a lookup only after counting it, and falls back to
  a shuffle join when it is larger than the bound.
* ``left_join_spread_nulls`` keeps rows whose join key is null from landing in a single
  shuffle partition: such rows can never match, so they get a spread salt instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup table may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000
# Number of shuffle buckets rows with a null join key are spread over.
NULL_KEY_SPREAD = 256
# A key holding at least this share of the rows counts as hot; at most 1/share keys can.
HOT_KEY_SHARE = 1 / 64
# Number of shuffle buckets the rows of one hot key are spread over.
HOT_KEY_SPREAD = 64


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so checking a large table is cheap.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Non-null values of ``key`` holding at least ``share`` of ``df``'s rows.

    At most ``1 / share`` values can qualify, so the list brought to the driver has a
    fixed bound. Counting is one scan of the key column with map-side combining.
    """
    keys = df.select(key)
    total = keys.count()
    if total == 0:
        return []
    counts = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") >= F.lit(share * total)).select(key).collect()]


def left_join_spread_nulls(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    spread: int = NULL_KEY_SPREAD,
    hot: list | None = None,
    hot_spread: int = HOT_KEY_SPREAD,
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` with null and hot keys spread.

    Both sides are shuffled on (key, salt). Ordinary keys carry salt 0 on both sides and
    meet as usual. Null left keys get a salt derived from the whole row, so a table whose
    key is null in half its rows does not funnel them into one task; they match nothing.
    Keys listed in ``hot`` (see :func:`hot_keys`) get a row-derived salt in
    ``[0, hot_spread)`` on the left, and their right rows are repeated once per salt, so
    one referrer with a tenth of all referrals is joined by ``hot_spread`` tasks. The
    right salt is computed from the key so the optimizer cannot fold it away.
    """
    lk = F.col(left_key)
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salt_l = F.when(lk.isNull(), F.pmod(row_hash, F.lit(spread)))
    if hot:
        salt_l = salt_l.when(lk.isin(hot), F.pmod(row_hash, F.lit(hot_spread)))
    salt_l = salt_l.otherwise(F.lit(0).cast("long"))
    rk = F.col(right_key)
    salt_r = F.pmod(F.xxhash64(rk), F.lit(1))
    r = right
    if hot:
        copies = F.array(*[F.lit(i).cast("long") for i in range(hot_spread)])
        r = r.withColumn("_hot_copy", F.explode(F.when(rk.isin(hot), copies).otherwise(F.array(F.lit(0).cast("long")))))
        salt_r = salt_r + F.col("_hot_copy")
    l = left.withColumn("_null_salt_l", salt_l)
    r = r.withColumn("_null_salt_r", salt_r).drop("_hot_copy")
    cond: Column = (l[left_key] == r[right_key]) & (l["_null_salt_l"] == r["_null_salt_r"])
    return l.join(r, cond, "left").drop("_null_salt_l", "_null_salt_r")
