"""Small DataFrame helpers used by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Join one-row aggregates column-wise without a join.

    Each input must be a global aggregate (exactly one row). The frames are
    stacked with missing columns as null and collapsed by a global aggregate,
    which keeps the plan to a handful of rows and avoids a cartesian product.
    """
    names: list[str] = []
    types = {}
    for f in frames:
        for field in f.schema.fields:
            if field.name in types:
                raise ValueError(f"column {field.name} appears in two frames")
            names.append(field.name)
            types[field.name] = field.dataType
    stacked = None
    for f in frames:
        own = set(f.columns)
        aligned = f.select(
            *[F.col(n) if n in own else F.lit(None).cast(types[n]).alias(n) for n in names]
        )
        stacked = aligned if stacked is None else stacked.unionByName(aligned)
    return stacked.agg(*[F.max(n).alias(n) for n in names])


def count_if(cond: Column) -> Column:
    """Number of rows where `cond` holds, as bigint (0 over no rows)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def sum_long(c: Column) -> Column:
    """Sum as bigint, 0 over no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
