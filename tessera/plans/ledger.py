"""Stock ledger jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ledger as L
from ..sources.tables import Tables


def _t(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t.stock_moves, t.branches


def ledger_branches(spark: SparkSession, root: str) -> DataFrame:
    return L.ledger_branches(*_t(spark, root))


def erp_receipts(spark: SparkSession, root: str) -> DataFrame:
    return L.erp_receipts(*_t(spark, root))


def api_receipts(spark: SparkSession, root: str) -> DataFrame:
    return L.api_receipts(*_t(spark, root))


def erp_issues(spark: SparkSession, root: str) -> DataFrame:
    return L.erp_issues(Tables(spark, root).stock_moves)


def api_issues(spark: SparkSession, root: str) -> DataFrame:
    return L.api_issues(*_t(spark, root))


def unmapped_accounts(spark: SparkSession, root: str) -> DataFrame:
    return L.unmapped_accounts(*_t(spark, root))


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The FIFO ledger of every branch and barcode (write it with :func:`write_stock_ledger`)."""
    return L.stock_ledger(*_t(spark, root))


def write_stock_ledger(spark: SparkSession, root: str, out: str) -> None:
    L.write_ledger(stock_ledger(spark, root), out)


def ledger_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    return L.ledger_conservation_check(stock_ledger(spark, root))


def receipt_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return L.receipt_hierarchy(Tables(spark, root).stock_moves)


def receipt_average_cost(spark: SparkSession, root: str) -> DataFrame:
    """ERP receipts with their product's as-of average cost (highest-ordem cost row on or before the movement)."""
    from ..operators import costs as C
    moves, branches = _t(spark, root)
    return C.as_of_cost(L.erp_receipts(moves, branches), C.average_cost_history(moves))
