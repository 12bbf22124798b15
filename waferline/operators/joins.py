"""Joins of a large table with a side that is expected to be small.

``join_small`` materializes the small side once (a reliable checkpoint in the session's
checkpoint folder, or a written table in the shared work folder), counts it, and broadcasts it
only when the count is within ``max_rows``. Beyond that it falls back to a shuffle join in
which the large side is spread over ``salt_buckets`` salts and the small side is repeated
once per salt, so one hot key of the large side is split over many tasks instead of landing
in one. Either way the large side is never shuffled by a key that may be skewed just to meet
a small table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import context_checkpoint_dir, shared_path

DEFAULT_MAX_ROWS = 200_000
DEFAULT_SALT_BUCKETS = 64


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, so counting and joining it do not recompute it."""
    spark = df.sparkSession
    if context_checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    path = f"{shared_path(spark, 'small_sides')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = DEFAULT_MAX_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """``big.join(small, on, how)`` with a size-checked broadcast of ``small``.

    ``how`` is one of the joins that keep ``big`` on the left (inner, left, left_semi,
    left_anti), for which repeating ``small`` per salt leaves the result unchanged.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"join_small does not support {how!r} joins")
    keys = [on] if isinstance(on, str) else list(on)
    small = materialize(small)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), keys, how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)).cast("int")
    salted_big = big.withColumn("_salt", salt)
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
