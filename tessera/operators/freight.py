"""Freight resold to clients: carrier waybills and postal bills, as monthly charges and as detail reports.

Waybills meet invoices by invoice key, and postal bills meet shipments by label; both sides grow with the business, so
these are shuffle joins of a few columns each.  Carriers, branch markups and price rules are configuration and are
broadcast after amounts have been summed per branch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import EXACT, currency_amount, decimal_text
from ..functions.structs import newest
from ..functions.text import norm
from ..functions.times import ts_lit
from .billing import CloseParams, billed, branch_rules, charge_line
from .periods import Periods, attach_periods
from .reports import report_head

# What a line's description adds for the carrier's markup flag.
MARKUP_LABELS = {"S": " markup S", "N": " markup N"}
NO_MARKUP_LABEL = " markup vazio"


@dataclass(frozen=True)
class FreightTables:
    """Freight records by kind."""

    carriers: DataFrame
    rules: DataFrame
    markups: DataFrame
    waybills: DataFrame
    shipments: DataFrame
    postal_bills: DataFrame


def split_records(records: DataFrame) -> FreightTables:
    """The six kinds of record that land in one table, told apart by ``tipo``; each read takes its own columns."""
    def kind(name: str, *columns: str) -> DataFrame:
        return records.filter(F.col("tipo") == name).select("registro_id", *columns)

    return FreightTables(
        carriers=kind("carrier", "cnpj_transportadora", "aplicamarkup"),
        rules=kind("rule", "client", "mainrule", "subrule", "item", "criteria", "price", "unit", "obs").drop("registro_id"),
        markups=kind("markup", "num_filial", "markup_transportadora", "markup_correios"),
        waybills=kind("waybill", "cte", "chave_nfe", "cnpj_emitente", "valor_prestacao", "data"),
        shipments=kind("shipment", "numero_objeto", "pedidov", "cod_pedidov", "num_filial"),
        postal_bills=kind("postal_bill", "numero_etiqueta", "data_postagem", "valor_liquido"),
    )


def branch_markups(markups: DataFrame, column: str) -> DataFrame:
    """Each branch's newest markup in percent (``m_filial, percent``); NULL where it can't be read."""
    return newest(markups, ["num_filial"], ["registro_id"]).select(F.col("num_filial").alias("m_filial"), decimal_text(column).alias("percent"))


def _freight_lines(totals: DataFrame, t: FreightTables, branches: DataFrame, params: CloseParams, subrule: str,
                   markup: str, description: Column, percent: Column) -> DataFrame:
    """Charge lines of freight ``total`` per period and branch; ``percent`` is the markup of a line."""
    rules = branch_rules(t.rules, branches, "FRETE", subrule)
    j = (totals.join(F.broadcast(rules), F.col("num_filial") == F.col("numfilial"))
         .join(F.broadcast(branch_markups(t.markups, markup)), F.col("num_filial") == F.col("m_filial"), "left"))
    return charge_line(
        j, run_ts=params.run_ts, filial=F.col("client"), regra=F.col("mainrule"), subregra=F.col("subrule"), descricao=description,
        quantidade=None, valortotal=F.col("total"), preco=F.lit(100), unidade=F.lit("%"), base=F.col("total"), markup=percent)


def charge_carrier_freight(t: FreightTables, invoices: DataFrame, branches: DataFrame, params: CloseParams,
                           taxes: DataFrame | None) -> DataFrame:
    """Waybills of the period's invoices, one line for each branch and markup flag of the carrier; FRETE tax.

    The branch's markup applies where the carrier's flag is ``S``.  Without a readable one such lines have no total.
    Waybills of unknown invoices belong to no branch and are left out; several waybills of an invoice add up.
    """
    i = attach_periods(invoices.filter("chave_nfe is not null").select("chave_nfe", "num_filial", "data_nf"), "data_nf", params.periods)
    carriers = newest(t.carriers, ["cnpj_transportadora"], ["registro_id"]).select("cnpj_transportadora", norm("aplicamarkup").alias("flag"))
    freight = t.waybills.groupBy("chave_nfe", "cnpj_emitente").agg(F.sum("valor_prestacao").alias("total"))
    flag = F.when(F.col("flag").isin(*MARKUP_LABELS), F.col("flag"))
    totals = (i.join(freight, "chave_nfe").join(F.broadcast(carriers), F.col("cnpj_emitente") == F.col("cnpj_transportadora"), "left")
              .groupBy("p_start", "p_end", "num_filial", flag.alias("flag")).agg(F.sum("total").cast(EXACT).alias("total")))
    label = F.lit(NO_MARKUP_LABEL)
    for value, text in MARKUP_LABELS.items():
        label = F.when(F.col("flag") == value, F.lit(text)).otherwise(label)
    percent = F.when(F.col("flag") == "S", F.col("percent")).otherwise(F.lit(0))
    lines = _freight_lines(totals, t, branches, params, "FRT_CTE", "markup_transportadora", F.concat("item", label), percent)
    return billed(lines, taxes, "FRETE")


def labelled_shipments(shipments: DataFrame, *columns: str) -> DataFrame:
    """Distinct ``label`` and other columns of shipments that have one."""
    return shipments.filter("numero_objeto is not null").select(norm("numero_objeto").alias("label"), *columns).distinct()


def charge_postal_freight(t: FreightTables, branches: DataFrame, params: CloseParams, taxes: DataFrame | None) -> DataFrame:
    """Postal bills posted in the period, by the branch of the label's order, with the branch's markup; FRETE tax.

    A label on several shipments of a branch is billed to it once.  Amounts that can't be read add nothing; without a
    readable markup nothing is added to the freight.
    """
    bills = attach_periods(t.postal_bills.select("numero_etiqueta", "data_postagem", "valor_liquido"), "data_postagem", params.periods)
    paid = bills.groupBy("p_start", "p_end", norm("numero_etiqueta").alias("label")).agg(F.sum(currency_amount("valor_liquido")).alias("total"))
    totals = (paid.join(labelled_shipments(t.shipments, "num_filial"), "label")
              .groupBy("p_start", "p_end", "num_filial").agg(F.sum("total").cast(EXACT).alias("total")))
    lines = _freight_lines(totals, t, branches, params, "FRT_COR", "markup_correios", F.col("item"), F.coalesce("percent", F.lit(0)))
    return billed(lines, taxes, "FRETE")


def report_carrier_freight(t: FreightTables, invoices: DataFrame, branches: DataFrame, start, end) -> DataFrame:
    """Waybills of the period's invoices with their order, for every branch; freight without its cents."""
    s, e = Periods.single(start, end).bounds[0]
    i = invoices.filter(F.col("chave_nfe").isNotNull() & F.col("data_nf").between(ts_lit(s), ts_lit(e)))
    known = F.broadcast(branches.select("numfilial").distinct())
    i = i.select("chave_nfe", "num_filial", "cod_pedidov", "nota", "valor_nota").join(known, F.col("num_filial") == F.col("numfilial"), "left_semi")
    return i.join(t.waybills, "chave_nfe").select(
        *report_head("FRTCTE", "num_filial", s, e), F.col("cte").alias("FRTCTE_NUM_CTE"), F.col("cod_pedidov").alias("FRTCTE_NUM_PEDIDO"),
        F.col("valor_prestacao").cast("bigint").alias("FRTCTE_VALOR_FRETE"), F.col("data").cast("timestamp_ntz").alias("FRTCTE_DATA_CTE"),
        F.col("nota").alias("FRTCTE_NF"), F.col("valor_nota").alias("FRTCTE_VALOR_NF"))


def report_postal_freight(t: FreightTables, invoices: DataFrame, branches: DataFrame, start, end) -> DataFrame:
    """Postal bill lines posted in the period with shipment, order and invoices, for every branch.

    A line is repeated for each invoice of its order; orders without one keep it with empty invoice columns.
    """
    s, e = Periods.single(start, end).bounds[0]
    bills = t.postal_bills.filter(F.col("data_postagem").between(ts_lit(s), ts_lit(e))).withColumn("label", norm("numero_etiqueta"))
    known = F.broadcast(branches.select("numfilial").distinct())
    sent = labelled_shipments(t.shipments, "numero_objeto", "pedidov", "cod_pedidov", "num_filial").join(
        known, F.col("num_filial") == F.col("numfilial"), "left_semi")
    billed_orders = invoices.filter("pedidov is not null").select(F.col("pedidov").alias("i_pedidov"), "nota", "valor_nota")
    return bills.join(sent, "label").join(billed_orders, F.col("pedidov") == F.col("i_pedidov"), "left").select(
        *report_head("FRTCOR", "num_filial", s, e), F.col("numero_objeto").alias("FRTCOR_NUMERO_OBJETO"),
        F.col("cod_pedidov").alias("FRTCOR_PEDIDO"), currency_amount("valor_liquido").alias("FRTCOR_VALOR_FRETE"),
        F.col("data_postagem").cast("timestamp_ntz").alias("FRTCOR_DATA_POSTAGEM"), F.col("num_filial").alias("FRTCOR_NUM_FILIAL"),
        F.col("nota").alias("FRTCOR_NUM_NF"), F.col("valor_nota").alias("FRTCOR_VALOR_NF"))
