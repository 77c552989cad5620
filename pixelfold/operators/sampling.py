"""Repeatable per-group samples and de-duplication of append-only tables.

The sample keeps, per group, the first ``n`` rows by a string key in UTF-8 byte order (Spark's
default string order), so ``100_100.jpg`` comes before ``36_100.jpg``. It is written as a
rank-filter over a window so Catalyst plans a ``WindowGroupLimit``: every partition keeps only
its own first ``n`` rows per group before the shuffle, so a hot group ships at most
``n`` rows per input partition instead of all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_N = 45
# sampled keys up to this count are broadcast to the payload scan
BROADCAST_KEYS = 500_000


def first_n_per_group(
    df: DataFrame, by: str = "label", order: str = "path", n: int = DEFAULT_N, copies: bool = False
) -> DataFrame:
    """First ``n`` rows of each ``by`` group in ``order``; smaller groups are kept whole.

    With ``copies=True`` the input may hold exact copies of a row (equal in ``order``); each
    distinct key then takes one slot and one copy is returned. Copies share their group and
    key, so both windows reuse one exchange on ``by``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    by_group = Window.partitionBy(by).orderBy(F.col(order))
    if not copies:
        return df.withColumn("_rank", F.row_number().over(by_group)).filter(F.col("_rank") <= n).drop("_rank")
    ranked = df.withColumn("_rank", F.dense_rank().over(by_group)).filter(F.col("_rank") <= n)
    one_copy = Window.partitionBy(by, order).orderBy(F.col(order))
    return (
        ranked.withColumn("_copy", F.row_number().over(one_copy))
        .filter(F.col("_copy") == 1)
        .drop("_rank", "_copy")
    )


def first_n_with_payload(
    df: DataFrame,
    by: str = "label",
    order: str = "path",
    n: int = DEFAULT_N,
    copies: bool = False,
    broadcast_rows: int = BROADCAST_KEYS,
) -> DataFrame:
    """``first_n_per_group`` for rows carrying heavy columns (image bytes, vectors).

    Only ``by`` and ``order`` go through the ranking, so no task sorts or shuffles payload.
    The payload of the sampled keys is then taken with a semi-join on ``order``; the sampled
    key set has at most ``n`` rows per group and is broadcast when it holds at most
    ``broadcast_rows`` keys (counted first), otherwise the join shuffles. ``order`` must
    identify a row up to exact copies.
    """
    keys = first_n_per_group(df.select(by, order), by=by, order=order, n=n, copies=copies).select(order)
    n_keys = keys.count()
    side = F.broadcast(keys) if n_keys <= broadcast_rows else keys
    sampled = df.join(side, on=order, how="left_semi")
    return sampled.dropDuplicates([order]) if copies else sampled


def distinct_by(df: DataFrame, key: str = "path") -> DataFrame:
    """One row per key, for tables whose rows with equal key are exact copies."""
    return df.dropDuplicates([key])
