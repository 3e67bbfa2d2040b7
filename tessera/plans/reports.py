"""Detail report jobs over a folder of tables (default period: November 2023)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import freight
from ..operators import reports as R
from ..operators.periods import DEFAULT_END, DEFAULT_START
from ..sources import sinks
from ..sources.tables import Tables


def report_gmv(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = Tables(spark, root)
    return R.report_gmv(t.erp_invoices, t.branches, start, end)


def report_storage(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = Tables(spark, root)
    return R.report_storage(t.wms_positions, t.branches, start, end)


def report_handling(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = Tables(spark, root)
    return R.report_handling(t.handling_lines, t.branches, start, end)


def report_daily_stock(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = Tables(spark, root)
    return R.report_daily_stock(t.wms_views.filter("visao = 'stock'"), t.branches, start, end)


def report_carrier_freight(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = Tables(spark, root)
    return freight.report_carrier_freight(freight.split_records(t.freight_records), t.erp_invoices, t.branches, start, end)


def report_postal_freight(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = Tables(spark, root)
    return freight.report_postal_freight(freight.split_records(t.freight_records), t.erp_invoices, t.branches, start, end)


def report_all(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The six detail reports stacked into one padded table of 66 columns."""
    return R.report_all([report(spark, root, start, end) for report in (
        report_gmv, report_storage, report_handling, report_daily_stock, report_carrier_freight, report_postal_freight)])


def write_report_all(spark: SparkSession, root: str, out: str, start=DEFAULT_START, end=DEFAULT_END) -> None:
    sinks.write_replace(report_all(spark, root, start, end), out)
