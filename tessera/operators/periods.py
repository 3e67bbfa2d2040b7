"""Billing periods as data.

A close runs for one or many periods in the same plan: facts are attached to
every period whose closed range holds their timestamp.  The period list is
built on the driver from the caller's parameters (one row per month at most),
so broadcasting it is bounded by the number of periods, not by the data.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import day_end, to_datetime, ts_lit

DEFAULT_START = dt.datetime(2023, 11, 1)
DEFAULT_END = dt.datetime(2023, 12, 1)

_SCHEMA = T.StructType([
    T.StructField("p_start", T.TimestampNTZType(), False),
    T.StructField("p_end", T.TimestampNTZType(), False),
    T.StructField("p_ticket_end", T.TimestampNTZType(), False),
])


@dataclass(frozen=True)
class Periods:
    """Closed billing periods ``[start, end]``; ``ticket_end`` is 23:59 of end's day."""

    bounds: tuple[tuple[dt.datetime, dt.datetime], ...]

    @staticmethod
    def single(start=DEFAULT_START, end=DEFAULT_END) -> Periods:
        return Periods(((to_datetime(start), to_datetime(end)),))

    @staticmethod
    def months(first: str | dt.date, last: str | dt.date) -> Periods:
        """Every calendar month from ``first`` to ``last`` (``YYYY-MM`` or a date)."""
        def parse(v):
            if isinstance(v, str):
                y, m = v.split("-")[:2]
                return int(y), int(m)
            return v.year, v.month
        y, m = parse(first)
        ly, lm = parse(last)
        out = []
        while (y, m) <= (ly, lm):
            ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
            out.append((dt.datetime(y, m, 1), dt.datetime(ny, nm, 1)))
            y, m = ny, nm
        return Periods(tuple(out))

    @property
    def low(self) -> dt.datetime:
        return min(s for s, _ in self.bounds)

    @property
    def high(self) -> dt.datetime:
        return max(max(e, day_end(e)) for _, e in self.bounds)

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(s, e, day_end(e)) for s, e in self.bounds]
        return F.broadcast(spark.createDataFrame(rows, _SCHEMA))

    def prefilter(self, ts: Column, ticket: bool = False) -> Column:
        """Literal bounds covering every period, so the scan can skip row groups."""
        high = self.high if ticket else max(e for _, e in self.bounds)
        return ts.between(ts_lit(self.low), ts_lit(high))


def _period_structs(periods: Periods) -> list[Column]:
    return [F.struct(ts_lit(s).alias("p_start"), ts_lit(e).alias("p_end"), ts_lit(day_end(e)).alias("p_ticket_end"),
                     ts_lit(max(e, day_end(e))).alias("p_last"))
            for s, e in periods.bounds]


def attach_periods(df: DataFrame, ts: str, periods: Periods, end: str = "p_end") -> DataFrame:
    """Pair each row with every period whose closed range holds ``ts``.

    ``end`` names the bound: ``p_end``, ``p_ticket_end`` or ``p_last``, the later of both.  The literal prefilter reaches
    the Parquet scan.  The periods of a row are picked from a literal list, so no join
    is needed.
    """
    col = F.col(ts)
    narrowed = df.filter(periods.prefilter(col, ticket=(end != "p_end")))
    items = _period_structs(periods)
    if len(items) == 1:
        period = items[0]
        narrowed = narrowed.filter(col.between(period["p_start"], period[end])).withColumn("_p", period)
    else:
        fits = F.filter(F.array(*items), lambda p: col.between(p["p_start"], p[end]))
        narrowed = narrowed.withColumn("_p", F.explode(fits))
    return narrowed.select(*df.columns, "_p.p_start", "_p.p_end", "_p.p_ticket_end")


def for_each_period(df: DataFrame, periods: Periods) -> DataFrame:
    """Repeat each row of a small configuration frame once per period (``p_start``, ``p_end``)."""
    items = _period_structs(periods)
    return df.select("*", F.explode(F.array(*items)).alias("_p")).select(
        *[F.col(c) for c in df.columns], "_p.p_start", "_p.p_end", "_p.p_ticket_end",
    )
