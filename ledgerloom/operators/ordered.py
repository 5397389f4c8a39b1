"""Running values along an order within each key, however many rows one key has.

A window over a key puts all its rows into one task. Here rows are cut into ranges of
like size along key and order, so a very active user spans many of them. Windows run
inside a range, and what earlier ranges of the same key hold is carried over from one
summary row per range. Only the first key of a range can have begun before it, so there
are at most as many rows to carry as ranges, and they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.decimals import signed_sum
from ledgerloom.session import materialize


def in_ranges(rows: DataFrame, keys: Sequence[str], order: Sequence[str], purpose: str) -> DataFrame:
    """``rows`` cut into ranges along ``keys`` and ``order``, whose columns are never null, and the range's number as ``part``."""
    return materialize(rows.repartitionByRange(*keys, *order).withColumn("part", F.spark_partition_id()), purpose)


def running(ranged: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, tuple[str, str]], before: bool = False) -> DataFrame:
    """``ranged`` (see ``in_ranges``) with a column for each of ``values``: name -> (``sum``, ``max`` or ``last``, column).

    It covers the rows of the same key up to this one, or only those ``before`` it.
    ``last`` is the newest value that isn't null. ``order`` tells all rows of a key apart.
    """
    along = {"sum": F.sum, "max": F.max, "last": lambda c: F.last(c, ignorenulls=True)}
    place = F.struct(*order)
    whole = {"sum": F.sum, "max": F.max, "last": lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), place))}

    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part", *keys).agg(*[whole[how](column).alias(name) for name, (how, column) in values.items()])
    carried = totals.select("part", *keys, *[along[how](name).over(earlier).alias(f"_{name}") for name, (how, _) in values.items()])
    carried = carried.where(F.coalesce(*[F.col(f"_{name}").cast("string") for name in values]).isNotNull())

    own = Window.partitionBy("part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    inside = ranged.select("*", *[along[how](column).over(own).alias(f"_own_{name}") for name, (how, column) in values.items()])
    joined = inside.join(F.broadcast(carried), ["part", *keys], "left")
    kinds = dict(zip(joined.columns, (f.dataType for f in joined.schema.fields)))
    both = {name: _combined(how, F.col(f"_{name}"), F.col(f"_own_{name}"), kinds[f"_own_{name}"]) for name, (how, _) in values.items()}
    return joined.select(*ranged.columns, *[c.alias(name) for name, c in both.items()])


def _combined(how: str, earlier: Column, own: Column, kind: T.DataType) -> Column:
    if how == "last":
        return F.coalesce(own, earlier)
    if how == "max":
        return F.greatest(own, earlier)  # skips nulls
    added = signed_sum((1, earlier), (1, own)) if isinstance(kind, T.DecimalType) else earlier + own
    return F.when(earlier.isNull(), own).when(own.isNull(), earlier).otherwise(added)
