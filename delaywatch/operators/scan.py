"""Running aggregates over an order of all rows, without a task that sees every row.

The rows are dealt to tasks by ranges of the order and written once. Each
range is scanned on its own; what earlier ranges add up to is carried in from
a table of one row a range, or less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaywatch.session import new_run_dir

#: Number of the range that a row lies in, rising with the order.
PART = "_part"

#: How an aggregate of earlier ranges joins that of a row's own range.
_JOIN = {
    "max": F.greatest,
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "bit_xor": lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0))),
}


def in_ranges(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` written in ranges of ``order`` of about equal size, with the number of the range as ``_part``.

    Rows that are equal in ``order`` lie in one range.
    """
    spread = df.repartitionByRange(*order).withColumn(PART, F.spark_partition_id())
    path = new_run_dir(df.sparkSession, "ranges")
    spread.write.parquet(path)
    return df.sparkSession.read.schema(spread.schema).parquet(path)


def running(rows: DataFrame, values: dict[str, tuple[str, Column]], order: list[Column | str], within: str | None = None,
            own: bool = True) -> DataFrame:
    """Add running aggregates to the rows of :func:`in_ranges`.

    ``values`` names each new column with its aggregate (``max``, ``sum`` or
    ``bit_xor``) and the value aggregated over all earlier rows and, if
    ``own``, the row itself. ``order`` is that of the ranges. With ``within``,
    the first column of that order, each of its values is scanned apart.
    """
    groups = [within] if within else []
    local = Window.partitionBy(PART, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    totals = rows.groupBy(PART, *groups).agg(*(getattr(F, how)(value).alias(f"_carry_{name}") for name, (how, value) in values.items()))
    earlier = Window.partitionBy(*groups).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(F.col(PART).alias("_to"), *(F.col(g).alias("_of") for g in groups), F.lag(PART).over(
        Window.partitionBy(*groups).orderBy(PART)).alias("_before"), *(
            getattr(F, how)(f"_carry_{name}").over(earlier).alias(f"_carry_{name}") for name, (how, _) in values.items()))
    # At most one group reaches over the start of a range, so this table has no more rows than there are ranges.
    carried = carried.where("_before IS NOT NULL").drop("_before")
    match = F.col(PART) == F.col("_to")
    if within:
        match &= F.col(within).eqNullSafe(F.col("_of"))
    scanned = rows.select("*", *(getattr(F, how)(value).over(local).alias(name) for name, (how, value) in values.items()))
    joined = scanned.join(F.broadcast(carried), match, "left")
    return joined.withColumns({name: _JOIN[how](F.col(name), F.col(f"_carry_{name}")) for name, (how, _) in values.items()}).drop(
        "_to", "_of", *(f"_carry_{name}" for name in values))
