"""Running maxima over a time order, computed without a global sort in one task.

A watermark is the largest event time seen before a record arrived. Computing
it row by row needs a prefix maximum over arrival order, which a plain window
without ``partitionBy`` would run in one task. Here the prefix is built in
levels: exact arrival times within a minute, minutes within a day, and days
over the whole run. Each level is a window partitioned by the next coarser
unit, and the top level holds one row per day, so no task ever sees more than
one day's distinct minutes or one minute's distinct arrival times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _exclusive_max(df: DataFrame, part: str | None, order: str, value: str, out: str) -> DataFrame:
    spec = Window.orderBy(order) if part is None else Window.partitionBy(part).orderBy(order)
    return df.withColumn(out, F.max(value).over(spec.rowsBetween(Window.unboundedPreceding, -1)))


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str = "max_before") -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over rows whose ``order_col`` is strictly smaller.

    NULL when no earlier row has a value. Rows with equal ``order_col`` see the
    same result. ``order_col`` must be a timestamp.
    """
    per_time = df.groupBy(order_col).agg(F.max(value_col).alias("_v"))
    per_time = per_time.withColumns(
        {"_minute": F.date_trunc("minute", order_col), "_day": F.date_trunc("day", order_col)}
    )
    per_minute = per_time.groupBy("_day", "_minute").agg(F.max("_v").alias("_mv"))
    per_day = per_minute.groupBy("_day").agg(F.max("_mv").alias("_dv"))

    days = _exclusive_max(per_day, None, "_day", "_dv", "_before_day")
    minutes = _exclusive_max(per_minute, "_day", "_minute", "_mv", "_before_minute_in_day")
    times = _exclusive_max(per_time, "_minute", order_col, "_v", "_before_time_in_minute")

    prefix = (
        times.join(minutes.select("_day", "_minute", "_before_minute_in_day"), ["_day", "_minute"])
        .join(days.select("_day", "_before_day"), "_day")
        .select(
            order_col,
            F.greatest("_before_day", "_before_minute_in_day", "_before_time_in_minute").alias(out_col),
        )
    )
    return df.join(prefix, order_col, "left")
