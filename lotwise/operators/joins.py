"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.storage import checkpoint

BROADCAST_LIMIT_SETTING = "spark.lotwise.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 32

# A key is hot if it accounts for more than 1 in 10,000 rows, so there are fewer than 10,000 hot keys.
_MAX_HOT_KEYS = 10_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size is within the broadcast limit. Supports strings, numbers and numeric arrays."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))]
    for name, dtype in df.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8 * coalesce(array_size(`{name}`), 0)")
    size_bytes = df.selectExpr(f"sum(0L + {' + '.join(size_exprs)})").first()[0] or 0
    return size_bytes <= get_broadcast_limit(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    small: bool | None = None,
    counts: str | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, using a plan that scans ``df`` once.

    The lookup table is broadcast if it fits the limit; pass ``small`` to reuse an earlier size check. Otherwise
    hot keys are salted. ``counts`` names a lookup column of precomputed key frequencies, which is dropped from
    the result. If it is omitted, the frequencies are computed from ``df`` first.
    """
    entries = lookup.drop(counts) if counts else lookup
    if fits_broadcast(entries) if small is None else small:
        return df.join(F.broadcast(entries), key, how)
    frequencies = (
        lookup.select(key, counts) if counts else checkpoint(df.groupBy(key).count())
    )
    frequencies = frequencies.toDF("_hot", "count")
    required_salts = F.ceil(
        F.col("count")
        * _MAX_HOT_KEYS
        / (frequencies.agg(F.sum("count")).first()[0] or 1)
    )
    hot_keys = F.broadcast(
        checkpoint(
            frequencies.select("_hot", required_salts.alias("_salts")).filter(
                "_salts > 1"
            )
        )
    )
    is_hot = F.expr(f"`{key}` <=> _hot")
    num_salts = F.coalesce("_salts", F.lit(1))
    # Null keys never match, so their rows can be spread across any partitions.
    salt = F.pmod(
        F.xxhash64(*df.columns),
        F.when(F.col(key).isNull(), _MAX_HOT_KEYS).otherwise(num_salts),
    )
    salted = df.join(hot_keys, is_hot, "left").select(*df.columns, salt.alias("_salt"))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = entries.join(hot_keys, is_hot, "left").select(
        *entries.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join so that adaptive query execution (AQE) can split hot keys in ``left`` across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later step relies
    on the join's partitioning. This does not hold when ``right`` is aggregated on the join key, which is exactly
    when skew is likely. Adding the key's hash to the join keys forces a dedicated shuffle on both sides.
    """
    key_hash = F.hash(*keys)
    joined = left.withColumn("_digest", key_hash).join(
        right.withColumn("_digest", key_hash), ["_digest", *keys], how
    )
    return joined.drop("_digest")


def semi_join_stored(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``stored`` rows whose key is in ``batch``. For a small batch, ``stored`` is scanned without a shuffle."""
    batch_keys = batch.select(*keys)
    return stored.join(
        F.broadcast(batch_keys) if fits_broadcast(batch_keys) else batch_keys,
        list(keys),
        "left_semi",
    )


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``batch`` rows whose key is not in ``stored``. For a small batch, ``stored`` is scanned without a shuffle."""
    batch_keys = batch.select(*keys)
    stored_keys = stored.select(*keys)
    if fits_broadcast(batch_keys):
        stored_keys = stored_keys.join(F.broadcast(batch_keys), list(keys), "left_semi")
    return batch.join(stored_keys, list(keys), "left_anti").select(*batch.columns)
