"""Billing close jobs over a folder of tables.

Defaults bill November 2023 (2023-11-01 00:00 to 2023-12-01 00:00, both
included) with a fixed run stamp so that reruns give identical rows.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import billing as B
from ..operators import freight
from ..operators.periods import DEFAULT_END, DEFAULT_START, Periods
from ..sources import sinks
from ..sources.tables import Tables

DEFAULT_RUN_TS = dt.datetime(2024, 7, 1)


def close_inputs(spark: SparkSession, root: str) -> B.CloseInputs:
    t = Tables(spark, root)
    return B.CloseInputs(
        branches=t.branches, billing_rules=t.billing_rules, gmv_tiers=t.gmv_tiers, forms=t.forms,
        wms_positions=t.wms_positions, handling_lines=t.handling_lines, erp_invoices=t.erp_invoices,
        storefront_orders=t.storefront_orders,
    )


def close_params(start=DEFAULT_START, end=DEFAULT_END, run_ts=DEFAULT_RUN_TS, mf_origins=(), **kw) -> B.CloseParams:
    return B.CloseParams(periods=Periods.single(start, end), run_ts=run_ts, mf_origins=tuple(mf_origins), **kw)


def _job(charge, taxed: bool):
    def run(spark: SparkSession, root: str, **params) -> DataFrame:
        t = close_inputs(spark, root)
        p = close_params(**params)
        if taxed:
            return charge(t, p, B.branch_tax_rates(t.billing_rules, t.branches))
        return charge(t, p)
    run.__name__ = charge.__name__
    run.__doc__ = charge.__doc__
    return run


charge_storage_peak = _job(B.charge_storage_peak, True)
charge_handling_by_weight = _job(B.charge_handling_by_weight, True)
charge_handling_flat = _job(B.charge_handling_flat, True)
charge_handling_signed = _job(B.charge_handling_signed, False)
charge_gmv_per_invoice = _job(B.charge_gmv_per_invoice, False)
charge_gmv_ticket_site = _job(B.charge_gmv_ticket_site, False)
charge_gmv_ticket_marketplace = _job(B.charge_gmv_ticket_marketplace, False)
charge_gmv_ticket_mf = _job(B.charge_gmv_ticket_mf, False)
charge_gmv_volume = _job(B.charge_gmv_volume, False)
charge_support_fixed = _job(B.charge_support_fixed, True)
charge_telesales = _job(B.charge_telesales, True)
charge_support_overtime = _job(B.charge_support_overtime, True)
charge_platform_fixed = _job(B.charge_platform_fixed, True)
charge_revenue_share = _job(B.charge_revenue_share, True)
charge_revenue_share_untaxed = _job(B.charge_revenue_share_untaxed, False)
charge_per_seller = _job(B.charge_per_seller, True)
charge_product_setup = _job(B.charge_product_setup, True)
charge_saturday_shifts = _job(B.charge_saturday_shifts, True)
charge_stock_count = _job(B.charge_stock_count, True)
charge_reimbursement = _job(B.charge_reimbursement, True)
charge_reversal = _job(B.charge_reversal, True)


def charge_stock_insurance(spark: SparkSession, root: str, **params) -> DataFrame:
    """Insurance on the period's largest daily stock value of each branch."""
    t = Tables(spark, root)
    stock = t.wms_views.filter(F.col("visao") == "stock")
    return B.charge_stock_insurance(stock, t.billing_rules, t.branches, close_params(**params), B.branch_tax_rates(t.billing_rules, t.branches))


def charge_carrier_freight(spark: SparkSession, root: str, **params) -> DataFrame:
    """Carrier freight of the period's invoices, marked up and resold to each branch."""
    t = Tables(spark, root)
    return freight.charge_carrier_freight(freight.split_records(t.freight_records), t.erp_invoices, t.branches, close_params(**params),
                                          B.branch_tax_rates(t.billing_rules, t.branches))


def charge_postal_freight(spark: SparkSession, root: str, **params) -> DataFrame:
    """Postal freight posted in the period, marked up and resold to each branch."""
    t = Tables(spark, root)
    return freight.charge_postal_freight(freight.split_records(t.freight_records), t.branches, close_params(**params),
                                         B.branch_tax_rates(t.billing_rules, t.branches))


def monthly_close(spark: SparkSession, root: str, **params) -> DataFrame:
    """Every applicable charge for every branch in one default-filled 22-column table."""
    return B.monthly_close(close_inputs(spark, root), close_params(**params))


def monthly_close_backfill(spark: SparkSession, root: str, first="2023-01", last="2024-06",
                           run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The close of every calendar month from ``first`` to ``last`` in one plan."""
    params = B.CloseParams(periods=Periods.months(first, last), run_ts=run_ts)
    return B.monthly_close(close_inputs(spark, root), params)


def write_close(lines: DataFrame, folder: str) -> list[str]:
    """Replace the months that close ``lines`` cover in the close table at ``folder``; return them.

    Other months stay as they are, and an empty close changes nothing.  The months switch together, after all lines
    are written.
    """
    spark, version = lines.sparkSession, f"lines-{uuid.uuid4().hex}"
    path = os.path.join(folder, version)
    lines.withColumn("month", F.date_format("dataperiodoinicio", "yyyy-MM")).write.partitionBy("month").parquet(path)
    written = spark.read.schema(f"{lines.schema.toDDL()}, month string").parquet(path)
    months = sorted(r["month"] for r in written.select("month").distinct().collect())
    if months:
        sinks.commit(spark, folder, {m: os.path.join(version, f"month={m}") for m in months})
    return months


def read_close(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current lines of all closed months; None before the first close."""
    paths = sinks.current_versions(spark, folder).values()
    return reduce(DataFrame.unionByName, [sinks.read_version(spark, p) for p in paths]) if paths else None


def billing_branches(spark: SparkSession, root: str) -> DataFrame:
    return B.billing_branches(Tables(spark, root).branches)


def rule_book(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return B.rule_book(t.billing_rules, t.branches)


def applicable_rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return B.applicable_rules(t.billing_rules, t.gmv_tiers, t.branches)


def branch_tax_rates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return B.branch_tax_rates(t.billing_rules, t.branches)


def latest_form(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    f = Tables(spark, root).forms
    return B.latest_forms(f, Periods.single(start, end)).select(*f.columns)


def invoice_channels(spark: SparkSession, root: str) -> DataFrame:
    from ..functions.text import classify_channel
    i = Tables(spark, root).erp_invoices
    return i.select("id_nota", "num_filial", "origem_pedido", classify_channel(F.col("origem_pedido")).alias("canal"))


def branch_average_ticket(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    i = Tables(spark, root).erp_invoices
    return B.branch_average_ticket(i, Periods.single(start, end)).select(
        "num_filial", "valorfaturado", "pedidosfaturados", "ticket_medio")


def channel_gmv(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    i = Tables(spark, root).erp_invoices
    return B.channel_gmv(i, Periods.single(start, end)).drop("p_start", "p_end")


def daily_positions_by_type(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = Tables(spark, root)
    return B.daily_positions(t.wms_positions, t.branches, Periods.single(start, end)).select(
        "numfilial", "codfilial", "datainclusao", "tipo", "qtde")
