"""Joins of a large table with a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes of JSON text, that is sent whole to every executor.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def join_checked(big: DataFrame, side: DataFrame, on: list[str], max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
                 salt_buckets: int = 32, how: str = "inner") -> DataFrame:
    """Equi-join (inner or left) of ``big`` with ``side``, never broadcasting ``big``.

    The side is materialised in the shared checkpoint folder and measured. Up to
    ``max_broadcast_bytes`` it is broadcast, so ``big`` is joined where it
    lies without a shuffle. A larger side is joined by shuffling both, with
    ``big`` spread over ``salt_buckets`` salts and every side row repeated
    once per salt, so a key that holds a third of ``big`` still lands in many
    tasks.
    """
    from flightlens.session import checkpoint_root
    checkpoint_root(side.sparkSession)
    side = side.checkpoint(eager=True)
    size = side.agg(F.sum(F.length(F.to_json(F.struct(*side.columns))))).first()[0] or 0
    if size <= max_broadcast_bytes:
        return big.join(F.broadcast(side), on, how)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]),
                                                F.lit(salt_buckets)))
    salted_side = side.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_side, [*on, "_salt"], how).drop("_salt")
