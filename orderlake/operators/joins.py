"""Equi-joins on one key that stay balanced when a key is hot.

A single account can hold a large share of all orders.  A plain sort-merge
join then sends that whole group to one task.  ``keyed_join`` finds the keys
that hold more than one task's even share of the left rows, with a sampled,
map-side-combined count.  Each such key's left rows are spread over as many
salts as it holds shares, and only the matching right rows are repeated, once
per salt.  All other keys keep salt 0, so the join is still a single shuffle
join on (key, salt) and its result is exactly that of the plain join.

With ``n`` shuffle partitions fewer than ``n`` keys can hold more than an
``n``-th of the rows, so the list of hot keys is small at every data size.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"
_RIGHT_KEY = "__right_key"


@dataclass(frozen=True)
class HotKeyPolicy:
    """How hot keys of a join are found and spread.

    ``tasks``: the number of even shares; by default the session's shuffle
    partitions.  A key with more than one share is spread.
    ``sample_fraction``: share of left rows counted to find hot keys.  The
    choice only affects balance, never the result.
    ``enabled``: False gives the plain shuffle join.
    """

    tasks: int | None = None
    sample_fraction: float = 0.05
    enabled: bool = True


DEFAULT_HOT_KEYS = HotKeyPolicy()


def _key_match(left_key: Column, right_key: Column, null_safe: bool) -> Column:
    return left_key.eqNullSafe(right_key) if null_safe else left_key == right_key


def hot_keys(df: DataFrame, key: str, policy: HotKeyPolicy) -> list[tuple]:
    """``(key, salts)`` of every key with more than one task's share of the rows.

    This is a Spark action: a partial and a final hash aggregate over the key
    column of a sample.
    """
    tasks = policy.tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(key)
    if policy.sample_fraction < 1.0:
        keys = keys.sample(fraction=policy.sample_fraction, seed=17)
    counts = keys.groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot = counts.where(F.col("count") * tasks > F.lit(total)).collect()
    return sorted(((k, -(-n * tasks // total)) for k, n in hot), key=lambda h: -h[1])


def _with_salts(df: DataFrame, key: str, hot: list[tuple]) -> DataFrame:
    """Add ``__salts``, over how many salts the row's key is spread."""
    schema = f"__hot {df.schema[key].dataType.simpleString()}, __n int"
    salts = F.broadcast(df.sparkSession.createDataFrame(hot, schema))
    known = df.join(salts, df[key].eqNullSafe(salts["__hot"]), "left")
    return known.withColumn("__salts", F.coalesce("__n", F.lit(1))).drop("__hot", "__n")


def _row_hash(df: DataFrame) -> Column:
    # Deterministic, so a recomputed partition gets the same salts after an
    # executor loss.
    return F.xxhash64(*[F.col(c) for c in df.columns])


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: Literal["left", "inner", "left_anti", "left_semi"] = "left",
    null_safe: bool = True,
    policy: HotKeyPolicy = DEFAULT_HOT_KEYS,
    suffixes: tuple[str, str] = ("_x", "_y"),
    split_nulls: bool = False,
) -> DataFrame:
    """Join ``left`` to ``right`` on ``key`` with hot keys spread by salting.

    ``split_nulls`` (with ``null_safe``) joins non-NULL keys with plain
    equality and NULL keys in a second, separate join, then unions the two.
    Plain equality on the bare key column lets Spark use a right side that
    is stored bucketed on ``key`` without shuffling it, which matters when
    the same large table is joined again for every streaming micro-batch.

    ``null_safe=True`` makes a NULL key match NULL keys (``<=>``); False is
    plain SQL equality.  Output columns: the left columns in order, then the
    right columns other than the key (none for semi and anti joins); a right
    column whose name clashes with a left one is renamed with ``suffixes``
    (the left one too).

    With ``policy.enabled`` the hot keys are found first (one small Spark
    job); when there are none, the plan is the plain shuffle join.
    """
    if null_safe and split_nulls:
        given = left.where(F.col(key).isNotNull())
        hot = hot_keys(given, key, policy) if policy.enabled and not left.isStreaming else []
        rest = HotKeyPolicy(enabled=False)
        if hot:
            # Busy keys are joined apart, so the other rows still meet the
            # right side as it is stored.
            names = [k for k, _ in hot]
            busy = keyed_join(given.where(F.col(key).isin(names)), right.where(F.col(key).isin(names)),
                              key, how, null_safe=False, policy=policy, suffixes=suffixes, split_nulls=True)
            given = given.where(~F.col(key).isin(names))
        known = keyed_join(given, right, key, how, null_safe=False, policy=rest, suffixes=suffixes,
                           split_nulls=True)
        known = known.unionByName(busy) if hot else known
        unknown = keyed_join(left.where(F.col(key).isNull()), right.where(F.col(key).isNull()),
                             key, how, null_safe=True, policy=policy, suffixes=suffixes)
        return known.unionByName(unknown)
    if not null_safe and how in ("left", "left_anti") and not split_nulls:
        # NULL keys match nothing: they are added back without being joined.
        alone = left.where(F.col(key).isNull())
        joined = keyed_join(left.where(F.col(key).isNotNull()), right, key, how, null_safe=False,
                            policy=policy, suffixes=suffixes, split_nulls=True)
        new = {c: c + suffixes[0] for c in left.columns if c not in joined.columns}
        return joined.unionByName(alone.withColumnsRenamed(new), allowMissingColumns=True)
    right_cols = [c for c in right.columns if c != key]
    clashes = set(right_cols) & set(left.columns)
    left_named = left.select(
        *[F.col(c).alias(c + suffixes[0] if c in clashes else c) for c in left.columns]
    )
    right_named = right.select(
        F.col(key).alias(_RIGHT_KEY),
        *[F.col(c).alias(c + suffixes[1] if c in clashes else c) for c in right_cols],
    )
    out_right = [] if how in ("left_anti", "left_semi") else [
        c + suffixes[1] if c in clashes else c for c in right_cols
    ]

    hot = hot_keys(left, key, policy) if policy.enabled and not left.isStreaming else []
    if not hot:
        cond = _key_match(left_named[key], right_named[_RIGHT_KEY], null_safe)
        return left_named.join(right_named, cond, how).select(*left_named.columns, *out_right)

    left_salted = _with_salts(left_named, key, hot).withColumn(
        _SALT, F.pmod(_row_hash(left_named), F.col("__salts")).cast("int"))
    right_salted = _with_salts(right_named, _RIGHT_KEY, hot).withColumn(
        _SALT + "_r", F.explode(F.sequence(F.lit(0), F.col("__salts") - 1)))
    cond = _key_match(left_salted[key], right_salted[_RIGHT_KEY], null_safe) & (
        left_salted[_SALT] == right_salted[_SALT + "_r"]
    )
    return left_salted.join(right_salted, cond, how).select(*left_named.columns, *out_right)
