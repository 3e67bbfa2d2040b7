"""Stock jobs over a folder of tables: stock by day, and the receipts behind each issue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import stock as S
from ..sources.tables import Tables


def daily_stock_history(spark: SparkSession, root: str, start=dt.date(2023, 1, 1), end=dt.date(2024, 6, 30)) -> DataFrame:
    """Products in stock, pieces and value per branch at the end of each day from ``start`` to ``end``."""
    t = Tables(spark, root)
    return S.daily_stock_history(t.stock_moves, t.branches, start, end)


def issue_lot_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every outbound movement with the receipts that supplied it, in quantity and cost."""
    t = Tables(spark, root)
    return S.issue_lot_trace(t.stock_moves, t.branches)
