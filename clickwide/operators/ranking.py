"""Keep one row per key without sorting whole groups.

``first_per_key`` picks, per key, the row that is smallest under a column ordering (NULLs
first, strings by code point) as one aggregate: ``min(struct(order..., payload...))``.
Spark aggregates it partially before the shuffle, so a key holding a large share of the
rows costs one partial row per task instead of a one-task sort of the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str] | None = None,
                  largest: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the smallest (or largest) ``order`` tuple.

    Struct comparison puts NULL fields first in ascending order, which is the ordering the
    jobs need. Ties on the whole ``order`` tuple are broken by the payload columns, so the
    choice is deterministic.
    """
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys and c not in order]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(c) for c in payload]
    agg = F.max if largest else F.min
    best = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order)],
                       *[F.col(f"_best.{c}").alias(c) for c in payload])
