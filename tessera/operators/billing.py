"""Monthly billing close: rule book, usage bases, tiered commissions and tax.

Every charge is computed for all branches (and all requested periods) in one
plan.  Usage facts are aggregated first, per period and branch, and only the
small aggregates meet the rule tables, which are configuration data a few
thousand rows long.  Each charge yields the 22-column charge line.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.defaults import fill_defaults
from ..functions.money import EXACT, MONEY, RATE, cents, percent_of, times, zero_money, zero_rate
from ..functions.text import (
    LIVE_ORDER_STATUSES,
    OWN_SITE_ORIGINS,
    TICKET_WORKFLOW_STATUSES,
    classify_channel,
    is_in,
    norm,
)
from ..functions.times import parse_dmy_hms, ts_lit
from .periods import Periods, attach_periods, for_each_period

# The charge line, in output order, with its column types.
CHARGE_COLUMNS = (
    ("dataconsulta", "timestamp_ntz"),
    ("dataperiodoinicio", "timestamp_ntz"),
    ("dataperiodofim", "timestamp_ntz"),
    ("datapico", "timestamp_ntz"),
    ("filial", "string"),
    ("NUM_FILIAL", "bigint"),
    ("regra", "string"),
    ("subregra", "string"),
    ("descricao", "string"),
    ("quantidade", "bigint"),
    ("valortotal", MONEY),
    ("preco", RATE),
    ("unidade", "string"),
    ("valorfinal", MONEY),
    ("markup", RATE),
    ("unidademarkup", "string"),
    ("valormarkup", MONEY),
    ("valorcommarkup", MONEY),
    ("imposto", RATE),
    ("unidadeimposto", "string"),
    ("valorimposto", MONEY),
    ("valorfinalcomimposto", MONEY),
)

# Storage type by the first two letters of the aisle code.
STORAGE_TYPES = {"PA": "Palete", "PR": "Prateleira", "BI": "Bin", "AV": "Avaria"}

# Handling measures of the ERP report, by column name.
HANDLING_MEASURES = ("recebimento", "expedicao", "devolucao")
# Old per-measure handling subrules, by measure.
SIGNED_HANDLING_SUBRULES = {"recebimento": "REC_PDR", "expedicao": "EXP_PDR", "devolucao": "DEV_PDR"}


@dataclass(frozen=True)
class CloseInputs:
    """The tables a close reads."""

    branches: DataFrame
    billing_rules: DataFrame
    gmv_tiers: DataFrame | None = None
    forms: DataFrame | None = None
    wms_positions: DataFrame | None = None
    handling_lines: DataFrame | None = None
    erp_invoices: DataFrame | None = None
    storefront_orders: DataFrame | None = None


@dataclass(frozen=True)
class CloseParams:
    periods: Periods
    run_ts: dt.datetime
    own_site: tuple[str, ...] = OWN_SITE_ORIGINS
    mf_origins: tuple[str, ...] = ()
    live_statuses: tuple[str, ...] = LIVE_ORDER_STATUSES
    ticket_statuses: tuple[str, ...] = TICKET_WORKFLOW_STATUSES


# --------------------------------------------------------------------------- rules


def billing_branches(branches: DataFrame) -> DataFrame:
    """Distinct billable branches with ERP code, client name and ERP name."""
    return branches.select(
        F.col("codfilial").alias("codfilialmill"),
        "nomeprocesso",
        "numfilial",
        F.col("nomefilial").alias("nomefilialmill"),
    ).distinct()


def rule_book(rules: DataFrame, branches: DataFrame) -> DataFrame:
    """Each distinct rule row attached to every branch of its client.

    A rule whose client has no branch is kept once with NULL branch columns.
    """
    r = rules.distinct()
    b = branches.select("numfilial", "nomeprocesso", "codfilial", "nomefilialvtex")
    return r.join(F.broadcast(b), norm(r["client"]) == norm(b["nomeprocesso"]), "left").select(
        r["client"], r["mainrule"], r["subrule"], r["item"], r["criteria"], r["price"], r["unit"],
        r["obs"], b["numfilial"], b["nomeprocesso"], b["codfilial"], b["nomefilialvtex"],
    )


def branch_rules(rules: DataFrame, branches: DataFrame, mainrule: str, subrule: str | Iterable[str]) -> DataFrame:
    """Distinct rules of one pair (or several subrules) with the branches of their client."""
    subs = [subrule] if isinstance(subrule, str) else list(subrule)
    r = rules.filter((norm("mainrule") == mainrule.upper()) & is_in("subrule", subs)).distinct()
    b = branches.select("numfilial", "nomeprocesso", "codfilial", "nomefilialvtex")
    return r.join(F.broadcast(b), norm(r["client"]) == norm(b["nomeprocesso"]), "inner")


def branch_tax_rates(rules: DataFrame, branches: DataFrame) -> DataFrame:
    """Tax rules per branch: one row per branch and distinct IMPOSTO rule."""
    r = rules.filter(norm("mainrule") == "IMPOSTO")
    b = branches.select("numfilial", "nomeprocesso", "codfilial")
    return (
        r.join(F.broadcast(b), norm(r["client"]) == norm(b["nomeprocesso"]), "inner")
        .select(
            b["numfilial"], b["codfilial"], r["subrule"].alias("grupo"), r["item"].alias("tributo"),
            r["price"].alias("imposto"), r["unit"].alias("unidadeimposto"),
        )
        .distinct()
    )


def applicable_rules(rules: DataFrame, tiers: DataFrame, branches: DataFrame) -> DataFrame:
    """Distinct rule pairs per branch from the tier sheet and the price sheet."""
    b = branches.select("numfilial", "nomeprocesso")
    gmv = tiers.select(
        F.col("client"), F.lit("GMV").alias("sheet"),
        norm("mainidentifier").alias("regra"), norm("subidentifier").alias("subregra"),
    )
    other = rules.select(
        F.col("client"), F.lit("OTHER").alias("sheet"),
        norm("mainrule").alias("regra"), norm("subrule").alias("subregra"),
    )
    pairs = gmv.unionByName(other)
    return (
        pairs.join(F.broadcast(b), norm(pairs["client"]) == norm(b["nomeprocesso"]), "inner")
        .select("numfilial", "sheet", "regra", "subregra")
        .distinct()
    )


def latest_forms(forms: DataFrame, periods: Periods) -> DataFrame:
    """Per period and client (ignoring case and trailing blanks), the form with the highest id."""
    f = attach_periods(forms, "mes", periods)
    w = Window.partitionBy("p_start", "p_end", norm("cliente")).orderBy(F.col("id").desc())
    return f.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


# --------------------------------------------------------------------------- line assembly


def _money_or_null(c: Column | None) -> Column:
    return F.lit(None).cast(EXACT) if c is None else c.cast(EXACT)


def charge_line(
    df: DataFrame,
    *,
    run_ts: dt.datetime,
    filial: Column,
    regra: Column,
    subregra: Column,
    descricao: Column,
    quantidade: Column | None,
    valortotal: Column | None,
    preco: Column,
    unidade: Column,
    base: Column | None,
    datapico: Column | None = None,
    period_end: str = "p_end",
    markup: Column | None = None,
) -> DataFrame:
    """Project a frame of priced usage to the pre-tax charge line.

    ``base`` is the exact ``valorfinal``; rounding happens in :func:`finish`.
    ``markup``, in percent, is added to it before tax; such lines have one more column.
    """
    return df.select(
        ts_lit(run_ts).alias("dataconsulta"),
        F.col("p_start").alias("dataperiodoinicio"),
        F.col(period_end).alias("dataperiodofim"),
        (datapico if datapico is not None else F.lit(None)).cast("timestamp_ntz").alias("datapico"),
        filial.cast("string").alias("filial"),
        F.col("numfilial").cast("bigint").alias("NUM_FILIAL"),
        regra.cast("string").alias("regra"),
        subregra.cast("string").alias("subregra"),
        descricao.cast("string").alias("descricao"),
        (quantidade if quantidade is not None else F.lit(None)).cast("bigint").alias("quantidade"),
        _money_or_null(valortotal).alias("_valortotal"),
        preco.cast(RATE).alias("preco"),
        unidade.cast("string").alias("unidade"),
        _money_or_null(base).alias("_base"),
        F.col("p_start"),
        F.col("p_end"),
        *([] if markup is None else [markup.cast(RATE).alias("_markup")]),
    )


def marked_up(lines: DataFrame) -> Column:
    """What a line costs before tax: its base, and its markup if it has one."""
    if "_markup" not in lines.columns:
        return F.col("_base")
    return F.col("_base") + percent_of(F.col("_base"), F.col("_markup"))


def taxed(lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """Attach the branch's tax rules of each line's ``_group``; one line per rule, NULL tax when none.

    Tax = base with markup × rate / 100 and total = base with markup + tax, both exact until rounded.
    """
    t = taxes.select(F.col("numfilial").alias("_t_filial"), norm("grupo").alias("_t_group"), "imposto", "unidadeimposto")
    j = lines.join(F.broadcast(t), (lines["NUM_FILIAL"] == t["_t_filial"]) & (lines["_group"] == t["_t_group"]), "left")
    tax = F.when(F.col("_t_filial").isNotNull(), percent_of(marked_up(lines), F.coalesce("imposto", zero_rate())))
    return j.select(
        *[c for c in lines.columns],
        F.col("imposto").cast(RATE).alias("imposto"),
        F.col("unidadeimposto"),
        tax.alias("_tax"),
    )


def untaxed(lines: DataFrame) -> DataFrame:
    """Commission lines: tax columns are zero, not NULL."""
    return lines.select(
        *lines.columns,
        zero_rate().alias("imposto"),
        F.lit("%").alias("unidadeimposto"),
        F.lit(Decimal("0")).cast(EXACT).alias("_tax"),
    )


def billed(lines: DataFrame, taxes: DataFrame, group: str) -> DataFrame:
    """The finished lines of a charge that bears the taxes of ``group``."""
    return finish(taxed(lines.withColumn("_group", F.lit(group.upper())), taxes))


def finish(lines: DataFrame) -> DataFrame:
    """Round once and lay out the 22 charge columns (plus the period start for partitioning)."""
    base, before_tax = F.col("_base"), marked_up(lines)
    has_markup = "_markup" in lines.columns
    total = F.when(F.col("_tax").isNull(), F.lit(None)).otherwise(before_tax + F.col("_tax"))
    return lines.select(
        "dataconsulta", "dataperiodoinicio", "dataperiodofim", "datapico", "filial", "NUM_FILIAL",
        "regra", "subregra", "descricao", "quantidade",
        cents(F.col("_valortotal")).alias("valortotal"),
        "preco", "unidade",
        cents(base).alias("valorfinal"),
        (F.col("_markup") if has_markup else zero_rate()).alias("markup"),
        F.lit("%").alias("unidademarkup"),
        (cents(before_tax - base) if has_markup else zero_money()).alias("valormarkup"),
        cents(before_tax).alias("valorcommarkup"),
        "imposto", "unidadeimposto",
        cents(F.col("_tax")).alias("valorimposto"),
        cents(total).alias("valorfinalcomimposto"),
    )


# --------------------------------------------------------------------------- usage bases


def daily_positions(positions: DataFrame, branches: DataFrame, periods: Periods) -> DataFrame:
    """Occupied positions per period, branch, day and storage type.

    Sums skip NULL quantities and are NULL when every quantity is NULL.
    """
    b = branches.select("numfilial", "codfilial")
    p = positions.select(
        parse_dmy_hms("datainclusao").alias("_ts"), "filial", "siglarua", "qtde",
    )
    p = attach_periods(p, "_ts", periods)
    prefix = F.upper(F.substring("siglarua", 1, 2))
    tipo = None
    for code, name in STORAGE_TYPES.items():
        tipo = F.when(prefix == code, F.lit(name)) if tipo is None else tipo.when(prefix == code, F.lit(name))
    p = p.join(F.broadcast(b), norm(p["filial"]) == norm(b["codfilial"]), "inner")
    return p.groupBy(
        "p_start", "p_end", "numfilial", "codfilial",
        F.date_trunc("DAY", "_ts").cast("timestamp_ntz").alias("datainclusao"),
        tipo.alias("tipo"),
    ).agg(F.sum("qtde").alias("qtde"))


def live_order_totals(orders: DataFrame, periods: Periods, live_statuses: Iterable[str]) -> DataFrame:
    """Live storefront orders aggregated per period and normalised account.

    One pass serves the revenue-share, telesales and per-seller charges.
    Distinct sellers are counted exactly; names that differ in case or trailing blanks are one seller.
    """
    o = orders.filter(is_in("status", live_statuses)).select(
        "invoiceddate", "accounthostname", "totalvalue", "marketingdatacoupon", "sellersname",
    )
    o = attach_periods(o, "invoiceddate", periods)
    tele = F.upper(F.col("marketingdatacoupon")).contains("TELEVENDAS")
    return o.groupBy("p_start", "p_end", norm("accounthostname").alias("account")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("totalvalue").alias("total"),
        F.count(F.when(tele, 1)).alias("tele_orders"),
        F.sum(F.when(tele, F.col("totalvalue"))).alias("tele_total"),
        F.count_distinct(norm("sellersname")).alias("sellers"),
    )


def invoice_channel(inv: DataFrame, params: CloseParams) -> Column:
    return classify_channel(inv["origem_pedido"], params.own_site, params.mf_origins)


def channel_gmv(invoices: DataFrame, periods: Periods, own_site=OWN_SITE_ORIGINS, mf_origins=()) -> DataFrame:
    """Invoice count and value per period, branch and channel (cancelled invoices included)."""
    i = invoices.filter(F.col("pedidov").isNotNull()).select("num_filial", "data_nf", "valor_nota", "origem_pedido")
    i = attach_periods(i, "data_nf", periods)
    return i.groupBy(
        "p_start", "p_end", "num_filial",
        classify_channel(F.col("origem_pedido"), own_site, mf_origins).alias("canal"),
    ).agg(
        F.count(F.lit(1)).alias("notas"),
        F.sum("valor_nota").cast(MONEY).alias("valor"),
        F.sum(F.when(F.col("valor_nota") > 0, F.col("valor_nota"))).cast(MONEY).alias("valor_positivo"),
    )


def _ticket_invoices(invoices: DataFrame, periods: Periods) -> DataFrame:
    i = invoices.filter(
        F.col("pedidov").isNotNull()
        & (norm("cancelada") == "F")
        & F.col("tipo_faturamento").isNotNull()
        & (norm("tipo_faturamento") != "OUTRO")
    ).select("num_filial", "data_nf", "valor_nota", "origem_pedido", "status_workflow", "faturado", "tipo_faturamento")
    return attach_periods(i, "data_nf", periods, end="p_ticket_end")


def branch_average_ticket(invoices: DataFrame, periods: Periods, ticket_statuses=TICKET_WORKFLOW_STATUSES) -> DataFrame:
    """Average ticket per period and branch over all channels."""
    i = _ticket_invoices(invoices, periods)
    billed = (norm("faturado") == "T") & (norm("tipo_faturamento") == "FATURAMENTO")
    g = i.groupBy("p_start", "p_end", "num_filial").agg(
        F.sum(F.when(is_in("status_workflow", ticket_statuses), F.col("valor_nota"))).cast(MONEY).alias("valorfaturado"),
        F.count(F.when(billed, 1)).alias("pedidosfaturados"),
    )
    ticket = F.when(
        F.col("pedidosfaturados") > 0,
        F.round(F.col("valorfaturado").cast("decimal(30,8)") / F.col("pedidosfaturados").cast("decimal(20,0)"), 6),
    ).cast("decimal(24,6)")
    return g.withColumn("ticket_medio", ticket)


def invoice_totals(invoices: DataFrame, params: CloseParams) -> DataFrame:
    """Per period and branch, in one pass over the invoices: the average ticket, count and value per channel, and the
    value of marketplace invoices above zero.

    Tickets count valid invoices up to the ticket end, the marketplace value all invoices up to the period's end.
    """
    i = invoices.filter(F.col("pedidov").isNotNull()).select(
        "num_filial", "data_nf", "valor_nota", "origem_pedido", "status_workflow", "faturado", "tipo_faturamento", "cancelada",
    )
    i = attach_periods(i, "data_nf", params.periods, end="p_last").withColumn("channel", invoice_channel(i, params))
    kind, value, channel = norm("tipo_faturamento"), F.col("valor_nota"), F.col("channel")
    valid = (F.col("data_nf") <= F.col("p_ticket_end")) & (norm("cancelada") == "F") & (kind != "OUTRO")
    billed_orders = valid & (norm("faturado") == "T") & (kind == "FATURAMENTO")
    per_channel = [agg for code in ("SP", "MP", "MF") for agg in (
        F.count(F.when(valid & (channel == code), 1)).alias(f"n_{code}"),
        F.sum(F.when(valid & (channel == code), value)).alias(f"v_{code}"))]
    g = i.groupBy("p_start", "p_end", "p_ticket_end", "num_filial").agg(
        F.sum(F.when(valid & is_in("status_workflow", params.ticket_statuses), value)).alias("_num"),
        F.count(F.when(billed_orders, 1)).alias("_den"),
        F.sum(F.when((F.col("data_nf") <= F.col("p_end")) & (value > 0) & (channel == "MP"), value)).alias("marketplace"),
        *per_channel)
    ticket = F.when(F.col("_den") > 0, F.col("_num").cast("decimal(30,8)") / F.col("_den").cast("decimal(20,0)"))
    return g.withColumn("ticket", ticket)


# --------------------------------------------------------------------------- priced usage

# Rules are named by main rule and subrule.  Usage is counted for a branch, for a storefront account or for a client.
STORAGE, BY_WEIGHT, HANDLED = "ARMZ/LC_PDR", "MOV/MOV_PDR", "MOV/MOV_SC"
SHARE, SHARE_OF_CLIENT, SELLERS, TELESALES = "VTEX/RVS_PDR", "VTEX/VTX_PDR", "VTEX/WTL_PDR", "SAC/SAC_TVGMV"
SUPPORT, PLATFORM, REIMBURSEMENT = "SAC/SAC_FX", "VTEX/AA_FIXO", "REEMBOLSO/RMB_PDR"
OVERTIME, SETUP, COUNTING, REVERSAL, SATURDAYS = (
    "SAC/SAC_HRX", "CADPROD/CAD_PDR", "INV/INV_PDR", "ESTORNO/EST_PDR", "SAB/SAB_PDR")
BLOCK_SIZE, BLOCK_PRICE = "SAB/SAB_PDR_QNT", "SAB/SAB_PDR_VAL"

OF_BRANCHES = (STORAGE, BY_WEIGHT, HANDLED)
OF_ACCOUNTS = (SHARE, SELLERS)
OF_ORDERS = (SHARE, SHARE_OF_CLIENT, SELLERS, TELESALES)
PERCENTAGES = (SHARE, SHARE_OF_CLIENT, TELESALES)
FIXED = (SUPPORT, PLATFORM, REIMBURSEMENT)
OF_FORMS = (OVERTIME, SETUP, COUNTING, REVERSAL, SATURDAYS)

# Rule groups taxed under another name than their own.
TAX_GROUPS = {"SAB": "CADPROD", "REEMBOLSO": "RMB", "ESTORNO": "RMB"}

USAGE_KEYS = ("p_start", "p_end", "pair", "place", "u_item", "u_criteria")
USAGE_SCHEMA = (f"p_start timestamp_ntz, p_end timestamp_ntz, pair string, place string, u_item string, u_criteria string, "
                f"quantity bigint, amount {EXACT}, day timestamp_ntz, label string")


def _pair(main: str, sub: str) -> Column:
    return F.concat(norm(main), F.lit("/"), norm(sub))


def _usage(df: DataFrame, place: str, **given: Column) -> DataFrame:
    """Usage rows of ``df``, which has the period and the ``pair`` of the rule that prices them.

    Items and criteria that aren't given are blank, as in rules that don't ask for them.
    """
    def column(name: str, kind: str, default: str | None = None) -> Column:
        return given.get(name, F.lit(default)).cast(kind).alias(name)

    return df.select(
        "p_start", "p_end", "pair", F.col(place).cast("string").alias("place"), column("u_item", "string", ""),
        column("u_criteria", "string", ""), column("quantity", "bigint"), column("amount", EXACT), column("day", "timestamp_ntz"),
        column("label", "string"))


def storage_usage(t: CloseInputs, params: CloseParams) -> DataFrame:
    """Positions on the peak day of each branch and storage type; of equal days the earliest."""
    d = daily_positions(t.wms_positions, t.branches, params.periods).filter(F.col("tipo").isNotNull())
    w = Window.partitionBy("p_start", "p_end", "numfilial", "tipo").orderBy(
        F.col("qtde").desc_nulls_last(), F.col("datainclusao").asc(),
    )
    peak = d.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").withColumn("pair", F.lit(STORAGE))
    return _usage(peak, "numfilial", u_item=norm("tipo"), quantity=F.col("qtde"), day=F.col("datainclusao"), label=F.col("codfilial"))


def _handling_sums(t: CloseInputs, params: CloseParams, absolute: bool) -> DataFrame:
    """Units per period, branch, weight class and measure."""
    p = params.periods.frame(t.handling_lines.sparkSession).select("p_start", "p_end")
    starts = [ts_lit(s) for s, _ in params.periods.bounds]
    h = t.handling_lines.filter(F.col("periodo").isin(*starts))
    h = h.join(p, h["periodo"] == p["p_start"])
    keys = ["p_start", "p_end", "numfilial", "classe"]
    sums = h.withColumn("classe", norm("categoria_peso")).groupBy(*keys).agg(
        *[F.sum(F.abs(m) if absolute else F.col(m)).alias(m) for m in HANDLING_MEASURES])
    measures = F.array(*[F.struct(F.lit(m).alias("medida"), F.col(m).alias("unidades")) for m in HANDLING_MEASURES])
    return sums.select(*keys, F.inline(measures))


def handling_usage(t: CloseInputs, params: CloseParams) -> DataFrame:
    """Units handled per branch and measure, for each weight class and for all classes together."""
    levels = F.array(F.struct(F.lit(BY_WEIGHT).alias("pair"), F.col("classe").alias("criteria")),
                     F.struct(F.lit(HANDLED).alias("pair"), F.lit("").alias("criteria")))
    s = _handling_sums(t, params, absolute=True).select("p_start", "p_end", "numfilial", "medida", "unidades", F.inline(levels))
    s = s.groupBy("p_start", "p_end", "numfilial", "medida", "pair", "criteria").agg(F.sum("unidades").alias("unidades"))
    return _usage(s, "numfilial", u_item=norm("medida"), u_criteria=F.col("criteria"), quantity=F.col("unidades"))


def order_usage(t: CloseInputs, params: CloseParams) -> DataFrame:
    """Value, telesales value and number of sellers of each account's live storefront orders."""
    def use(pair: str, quantity: Column, amount: Column) -> Column:
        return F.struct(F.lit(pair).alias("pair"), quantity.cast("bigint").alias("q"), amount.cast(EXACT).alias("v"))

    none = F.lit(None)
    totals = live_order_totals(t.storefront_orders, params.periods, params.live_statuses)
    uses = F.array(use(SHARE, none, F.col("total")), use(SHARE_OF_CLIENT, none, F.col("total")),
                   use(SELLERS, F.col("sellers"), none), use(TELESALES, none, F.col("tele_total")))
    o = totals.select("p_start", "p_end", "account", "tele_orders", F.inline(uses)).filter(
        (F.col("pair") != TELESALES) | (F.col("tele_orders") > 0))
    return _usage(o, "account", quantity=F.col("q"), amount=F.col("v"))


def form_usage(t: CloseInputs, params: CloseParams) -> DataFrame:
    """What each client's latest form of a period says yes to, with its quantity."""
    def answer(pair: str, flag: str, quantity: Column) -> Column:
        return F.struct(F.lit(pair).alias("pair"), (norm(flag) == "SIM").alias("yes"), quantity.cast("bigint").alias("q"))

    answers = F.array(
        answer(OVERTIME, "id_sac", F.col("n_hrx")), answer(SETUP, "id_cadprod", F.col("n_cadprod")),
        answer(COUNTING, "id_invmensal", F.col("n_invmensal")), answer(REVERSAL, "id_estornos", F.lit(1)),
        answer(SATURDAYS, "id_sab", F.col("n_sabqnt")))
    f = latest_forms(t.forms, params.periods).select("p_start", "p_end", norm("cliente").alias("client"), F.inline(answers))
    return _usage(f.filter("yes"), "client", quantity=F.col("q"))


USAGE_SOURCES = (
    (storage_usage, (STORAGE,)), (handling_usage, (BY_WEIGHT, HANDLED)), (order_usage, OF_ORDERS), (form_usage, OF_FORMS),
)


def priced_rules(t: CloseInputs, pairs: Iterable[str]) -> DataFrame:
    """The distinct rules of ``pairs`` for each branch of their client, with the keys of the usage they price.

    Support fees of one item, price and unit add up to one rule.  A client's Saturday rules become one rule with the
    size and price of a block; of several sizes or prices the largest counts.
    """
    pairs = [*pairs, *((BLOCK_SIZE, BLOCK_PRICE) if SATURDAYS in pairs else ())]
    r = t.billing_rules.withColumn("pair", _pair("mainrule", "subrule")).filter(F.col("pair").isin(pairs)).distinct()
    b = t.branches.select("numfilial", "nomeprocesso", "nomefilialvtex")
    r = r.join(F.broadcast(b), norm("client") == norm("nomeprocesso"))
    pair, price = F.col("pair"), F.coalesce("price", zero_rate())
    place = (F.when(pair.isin(*OF_BRANCHES), F.col("numfilial").cast("string"))
             .when(pair.isin(*OF_ACCOUNTS), norm("nomefilialvtex")).otherwise(norm("client")))
    layout = ("numfilial", "pair", "place", "u_item", "u_criteria", "client", "mainrule", "subrule", "item", "price", "unit",
              "fee", "size")

    def laid_out(df: DataFrame, **columns: Column) -> DataFrame:
        return df.withColumns(columns).select(*layout)

    none, blank = F.lit(None).cast(RATE), F.lit("")
    parts = [laid_out(
        r.filter(~pair.isin(SUPPORT, SATURDAYS, BLOCK_SIZE, BLOCK_PRICE)), place=place, size=none,
        u_item=F.when(pair.isin(*OF_BRANCHES), norm("item")).otherwise(blank),
        u_criteria=F.when(pair == BY_WEIGHT, norm("criteria")).otherwise(blank),
        item=F.when(pair == BY_WEIGHT, F.concat("item", F.lit(" - "), "criteria")).otherwise(F.col("item")),
        fee=F.when(pair == REIMBURSEMENT, F.col("price")).otherwise(price).cast(EXACT))]
    if SUPPORT in pairs:
        fees = r.filter(pair == SUPPORT).groupBy("numfilial", "pair", norm("item").alias("_item"), "price", norm("unit").alias("_unit")).agg(
            *(F.min(c).alias(c) for c in ("item", "unit", "client", "mainrule", "subrule")), F.sum(price).cast(EXACT).alias("fee"))
        parts.append(laid_out(fees, place=norm("client"), u_item=blank, u_criteria=blank, size=none))
    if SATURDAYS in pairs:
        blocks = r.filter(pair.isin(SATURDAYS, BLOCK_SIZE, BLOCK_PRICE)).groupBy("numfilial", "nomeprocesso").agg(
            F.min(F.when(pair == SATURDAYS, F.col("client"))).alias("client"),
            F.max(F.when(pair == BLOCK_SIZE, F.col("price"))).alias("size"),
            F.max(F.when(pair == BLOCK_PRICE, F.col("price"))).alias("price"))
        parts.append(laid_out(
            blocks.filter("client is not null"), pair=F.lit(SATURDAYS), place=norm("client"), u_item=blank, u_criteria=blank,
            mainrule=F.lit("SAB"), subrule=F.lit("SAB_PDR"), item=F.lit("Trabalho aos Sabados"), unit=F.lit("R$"),
            fee=F.lit(None).cast(EXACT)))
    return reduce(DataFrame.union, parts)


def priced_lines(t: CloseInputs, params: CloseParams, pairs: Iterable[str]) -> DataFrame:
    """Untaxed lines of all rules of ``pairs``: one usage table meets one rule table.

    Rules without usage give no line, but fixed fees always apply and services that no form asks for cost zero.
    """
    pairs = tuple(pairs)
    used = [source(t, params) for source, served in USAGE_SOURCES if set(served) & set(pairs)]
    usage = reduce(DataFrame.union, used) if used else t.billing_rules.sparkSession.createDataFrame([], USAGE_SCHEMA)
    rules = for_each_period(priced_rules(t, pairs), params.periods)
    j = rules.join(usage.withColumn("used", F.lit(True)), list(USAGE_KEYS), "left")
    pair, used, quantity, size = F.col("pair"), F.col("used").isNotNull(), F.col("quantity"), F.col("size")
    j = j.filter(used | pair.isin(*FIXED, *OF_FORMS))
    blocks = F.ceil(quantity.cast("decimal(20,0)") / F.nullif(size, zero_rate()))
    quantity = (F.when(pair == REIMBURSEMENT, F.lit(1)).when(pair.isin(*OF_FORMS) & ~used, F.lit(0))
                .when(pair == SATURDAYS, F.when(blocks.isNotNull(), F.greatest(F.lit(1), blocks.cast("bigint"))))
                .otherwise(quantity))
    j = j.withColumn("quantity", quantity.cast("bigint"))
    price = F.when(pair == SATURDAYS, F.col("price")).otherwise(F.coalesce("price", zero_rate()))
    base = (F.when(pair.isin(*FIXED), F.col("fee")).when(pair.isin(*PERCENTAGES), percent_of(F.col("amount"), price).cast(EXACT))
            .otherwise(times(F.col("quantity"), price)))
    lines = charge_line(
        j, run_ts=params.run_ts, filial=F.coalesce("label", "client"), regra=F.col("mainrule"), subregra=F.col("subrule"),
        descricao=F.col("item"), quantidade=F.col("quantity"), preco=F.col("price"), unidade=F.col("unit"), base=base,
        valortotal=F.when(pair == SUPPORT, F.col("fee")).otherwise(F.col("amount")), datapico=F.col("day"))
    group = norm("regra")
    for rule, name in TAX_GROUPS.items():
        group = F.when(norm("regra") == rule, F.lit(name)).otherwise(group)
    return lines.withColumn("_group", group)


def _priced(t: CloseInputs, params: CloseParams, taxes: DataFrame, pair: str) -> DataFrame:
    return finish(taxed(priced_lines(t, params, [pair]), taxes))


def charge_storage_peak(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """Peak day's positions per branch and type times the ARMZ/LC_PDR price, ARMZ tax."""
    return _priced(t, params, taxes, STORAGE)


def charge_handling_by_weight(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """Absolute handling units per branch, weight class and measure times MOV/MOV_PDR, MOV tax."""
    return _priced(t, params, taxes, BY_WEIGHT)


def charge_handling_flat(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """Absolute handling units per branch and measure times MOV/MOV_SC, MOV tax."""
    return _priced(t, params, taxes, HANDLED)


def charge_support_fixed(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """Sum of SAC/SAC_FX prices per branch, item, price and unit; SAC tax."""
    return _priced(t, params, taxes, SUPPORT)


def charge_platform_fixed(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """One line per VTEX/AA_FIXO rule at its price; VTEX tax."""
    return _priced(t, params, taxes, PLATFORM)


def charge_reimbursement(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """One unit at the REEMBOLSO/RMB_PDR price; a NULL price stays NULL; RMB tax."""
    return _priced(t, params, taxes, REIMBURSEMENT)


def charge_telesales(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """Percentage of live telesales-coupon orders of the rule's client account; SAC tax."""
    return _priced(t, params, taxes, TELESALES)


def charge_revenue_share(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """Percentage of the branch's live storefront order value; VTEX tax."""
    return _priced(t, params, taxes, SHARE)


def charge_per_seller(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """Distinct sellers of the branch's live orders times the VTEX/WTL_PDR price; VTEX tax."""
    return _priced(t, params, taxes, SELLERS)


def charge_support_overtime(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """Overtime hours of the latest form times the SAC/SAC_HRX price, or zero; SAC tax."""
    return _priced(t, params, taxes, OVERTIME)


def charge_product_setup(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """Products set up per the latest form times the CADPROD/CAD_PDR price, or zero; CADPROD tax."""
    return _priced(t, params, taxes, SETUP)


def charge_stock_count(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """Pieces counted per the latest form times the INV/INV_PDR price, or zero; INV tax."""
    return _priced(t, params, taxes, COUNTING)


def charge_reversal(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """One reversal at the ESTORNO/EST_PDR price when the latest form asks for it, else zero; RMB tax."""
    return _priced(t, params, taxes, REVERSAL)


def charge_saturday_shifts(t: CloseInputs, params: CloseParams, taxes: DataFrame) -> DataFrame:
    """Blocks of Saturday orders from the latest form times the block price; CADPROD tax.

    Where a client has several block sizes or prices, the largest counts.
    """
    return _priced(t, params, taxes, SATURDAYS)


def charge_revenue_share_untaxed(t: CloseInputs, params: CloseParams) -> DataFrame:
    """Deprecated revenue share matched on the rule's client, without tax."""
    return priced_lines(t, params, [SHARE_OF_CLIENT]).select(
        "dataconsulta", "filial", "NUM_FILIAL", "regra", "subregra", "descricao", "quantidade",
        cents(F.col("_valortotal")).alias("valortotal"), "preco", "unidade",
        cents(F.col("_base")).alias("valorfinal"),
    )


def charge_handling_signed(t: CloseInputs, params: CloseParams) -> DataFrame:
    """Deprecated signed handling charge by the old per-measure rules, untaxed."""
    s = _handling_sums(t, params, absolute=False)
    r = branch_rules(t.billing_rules, t.branches, "MOV", SIGNED_HANDLING_SUBRULES.values()).select(
        F.col("numfilial").alias("_r_filial"), "mainrule", "subrule", "item", "criteria", "price", "unit",
    )
    j = s.join(F.broadcast(r), (s["numfilial"] == r["_r_filial"]) & (norm(r["item"]) == norm(s["medida"]))
               & (norm(r["criteria"]) == s["classe"]))
    return j.select(
        ts_lit(params.run_ts).alias("dataconsulta"),
        F.lit(None).cast("timestamp_ntz").alias("datapico"),
        F.col("numfilial").cast("bigint").alias("filial"),
        F.col("mainrule").alias("regra"),
        F.col("subrule").alias("subregra"),
        F.col("item").alias("descricao"),
        F.col("unidades").cast("bigint").alias("quantidade"),
        F.lit(None).cast(MONEY).alias("valortotal"),
        F.col("price").cast(RATE).alias("preco"),
        F.concat(F.col("unit"), F.lit(" - "), F.col("criteria")).alias("unidade"),
        cents(times(F.col("unidades"), F.coalesce("price", zero_rate()))).alias("valorfinal"),
    )

def charge_stock_insurance(stock: DataFrame, rules: DataFrame, branches: DataFrame, params: CloseParams,
                           taxes: DataFrame) -> DataFrame:
    """The largest stock value counted in the period times the ARMZ/SG_PDR percentage, ARMZ tax.

    Of equal values the earliest day is named; a branch whose counts have no value gets no line.
    """
    s = stock.filter("valorestoque is not null").select("filial", "dia", "valorestoque")
    b = branches.select("codfilial", "numfilial")
    s = attach_periods(s, "dia", params.periods).join(F.broadcast(b), norm("filial") == norm("codfilial"))
    peak = s.groupBy("p_start", "p_end", F.col("numfilial").alias("_filial"), F.col("codfilial").alias("_code")).agg(
        F.min(F.struct((-F.col("valorestoque")).alias("less"), "dia")).alias("_peak"))
    r = branch_rules(rules, branches, "ARMZ", "SG_PDR").filter(norm("item") == "SEGURO")
    value = -F.col("_peak.less")
    lines = charge_line(
        peak.join(F.broadcast(r), F.col("_filial") == F.col("numfilial")), run_ts=params.run_ts, filial=F.col("_code"),
        regra=F.col("mainrule"), subregra=F.col("subrule"), descricao=F.col("item"), quantidade=None, valortotal=value,
        preco=F.col("price"), unidade=F.col("unit"), base=percent_of(value, F.coalesce("price", zero_rate())),
        datapico=F.col("_peak.dia"))
    return billed(lines, taxes, "ARMZ")


# --------------------------------------------------------------------------- commissions

# Tiers are named by main and sub identifier: own-site invoices by their value, channels by the branch's average ticket,
# and marketplace sales by their total.
PER_INVOICE, VOLUME = "VNF/SP", "SR/MP"
TICKET_SITE, TICKET_MARKETPLACE, TICKET_MF = "TM/SP", "TM/MP", "TM/MF"


def branch_tiers(t: CloseInputs, pairs: Iterable[str]) -> DataFrame:
    """Distinct tiers of ``pairs`` for each branch of their client."""
    tiers = t.gmv_tiers.withColumn("pair", _pair("mainidentifier", "subidentifier")).filter(F.col("pair").isin(list(pairs)))
    b = t.branches.select("numfilial", "nomeprocesso")
    return tiers.join(F.broadcast(b), norm("client") == norm("nomeprocesso")).select(
        "pair", "numfilial", "nomeprocesso", "descricao", "lowerrange", "upperrange", "takerate").distinct()


def tier_fits(v: Column, lower: Column, upper: Column) -> Column:
    """A value fits a closed tier, or the open top tier written as upper < lower."""
    return ((lower <= v) & (v <= upper)) | ((upper < lower) & (lower < v))


COMMISSION_COLUMNS = ("p_start", "p_end", "until", "numfilial", "nomeprocesso", "pair", "descricao", "takerate", "n", "total")


def invoice_commissions(t: CloseInputs, params: CloseParams) -> DataFrame:
    """Own-site invoices summed per tier that their own value fits.

    Only these invoices are shuffled one by one: those repeated in number, order, value, quantity and event count once
    for each tier, whatever the case and trailing blanks of their text.
    """
    i = t.erp_invoices.filter(F.col("pedidov").isNotNull()).select(
        "num_filial", "data_nf", "nota", "pedidov", "valor_nota", "quantidade", "evento", "origem_pedido",
    )
    i = attach_periods(i, "data_nf", params.periods)
    i = i.filter(invoice_channel(i, params) == "SP")
    fits = (F.col("num_filial") == F.col("numfilial")) & tier_fits(F.col("valor_nota"), F.col("lowerrange"), F.col("upperrange"))
    j = i.join(F.broadcast(branch_tiers(t, [PER_INVOICE])), fits)
    tier = ["p_start", "p_end", "numfilial", "nomeprocesso", "pair", "descricao", "lowerrange", "upperrange", "takerate"]
    j = j.withColumns({c: norm(c) for c in ("nota", "evento")}).dropDuplicates(
        [*(c for c in tier if c != "nomeprocesso"), "nota", "pedidov", "valor_nota", "quantidade", "evento"])
    g = j.groupBy(*tier).agg(F.sum("valor_nota").cast("decimal(20,2)").alias("total"))
    return g.withColumns({"until": F.col("p_end"), "n": F.lit(None).cast("bigint")}).select(*COMMISSION_COLUMNS)


def total_commissions(t: CloseInputs, params: CloseParams, pairs: Iterable[str]) -> DataFrame:
    """Totals per branch and channel with the tier that the average ticket or the marketplace total fits."""
    def priced_by(pair: str, fitted: str, n: Column, total: str, until: str) -> Column:
        return F.struct(F.lit(pair).alias("u_pair"), F.col(fitted).cast("decimal(38,16)").alias("fitted"),
                        n.cast("bigint").alias("n"), F.col(total).cast("decimal(20,2)").alias("total"), F.col(until).alias("until"))

    totals = F.array(
        *(priced_by(pair, "ticket", F.col(f"n_{code}"), f"v_{code}", "p_ticket_end")
          for pair, code in ((TICKET_SITE, "SP"), (TICKET_MARKETPLACE, "MP"), (TICKET_MF, "MF"))),
        priced_by(VOLUME, "marketplace", F.lit(None), "marketplace", "p_end"))
    g = invoice_totals(t.erp_invoices, params).select("p_start", "p_end", "num_filial", F.inline(totals)).filter("fitted != 0")
    fits = ((F.col("num_filial") == F.col("numfilial")) & (F.col("u_pair") == F.col("pair"))
            & tier_fits(F.col("fitted"), F.col("lowerrange"), F.col("upperrange")))
    return g.join(branch_tiers(t, pairs), fits).select(*COMMISSION_COLUMNS)


def commission_lines(t: CloseInputs, params: CloseParams, pairs: Iterable[str]) -> DataFrame:
    """Finished lines of the commissions named by ``pairs``; they bear no tax.

    The channel whose origins ``params.mf_origins`` lists has no lines without any.
    """
    by_total = [p for p in pairs if p != PER_INVOICE and (p != TICKET_MF or params.mf_origins)]
    parts = [invoice_commissions(t, params)] if PER_INVOICE in pairs else []
    if by_total or not parts:
        parts.append(total_commissions(t, params, by_total))
    pair, total = F.col("pair"), F.col("total")
    lines = charge_line(
        reduce(DataFrame.union, parts), run_ts=params.run_ts, filial=F.col("nomeprocesso"),
        regra=F.when(pair == VOLUME, F.lit("GMV")).otherwise(F.split_part(pair, F.lit("/"), F.lit(1))),
        subregra=F.when(pair == VOLUME, F.lit("SR")).otherwise(F.split_part(pair, F.lit("/"), F.lit(2))),
        descricao=F.col("descricao"), quantidade=F.col("n"), valortotal=total, preco=F.col("takerate"), unidade=F.lit("R$"),
        base=times(total, F.col("takerate")), period_end="until")
    return finish(untaxed(lines))


def charge_gmv_per_invoice(t: CloseInputs, params: CloseParams) -> DataFrame:
    """Own-site invoices priced by the VNF/SP tier their own value fits; summed per tier."""
    return commission_lines(t, params, [PER_INVOICE])


def charge_gmv_ticket_site(t: CloseInputs, params: CloseParams) -> DataFrame:
    """Own-site sales priced by the TM/SP tier that the branch's average ticket fits."""
    return commission_lines(t, params, [TICKET_SITE])


def charge_gmv_ticket_marketplace(t: CloseInputs, params: CloseParams) -> DataFrame:
    """Marketplace sales priced by the TM/MP tier that the branch's average ticket fits."""
    return commission_lines(t, params, [TICKET_MARKETPLACE])


def charge_gmv_ticket_mf(t: CloseInputs, params: CloseParams) -> DataFrame:
    """Commission on the channel whose origins ``params.mf_origins`` lists; without any, no line."""
    return commission_lines(t, params, [TICKET_MF])


def charge_gmv_volume(t: CloseInputs, params: CloseParams) -> DataFrame:
    """The period's positive marketplace total priced by the SR/MP tier it fits."""
    return commission_lines(t, params, [VOLUME])


# --------------------------------------------------------------------------- the close

CLOSE_CHARGES = (
    "charge_storage_peak", "charge_handling_by_weight", "charge_handling_flat", "charge_gmv_per_invoice",
    "charge_gmv_ticket_site", "charge_gmv_ticket_marketplace", "charge_gmv_ticket_mf", "charge_gmv_volume",
    "charge_support_fixed", "charge_telesales", "charge_support_overtime", "charge_platform_fixed",
    "charge_revenue_share", "charge_per_seller", "charge_product_setup", "charge_saturday_shifts",
    "charge_stock_count", "charge_reimbursement", "charge_reversal",
)


def close_lines(t: CloseInputs, params: CloseParams) -> DataFrame:
    """Every charge line of every branch and period, before default filling.

    All usage meets the rules in one join and the taxes in another, and all commissions are laid out together.  Each
    fact table is read once, but invoices twice: to be summed, and for tiers that price single invoices.
    """
    priced = priced_lines(t, params, [*OF_BRANCHES, SHARE, SELLERS, TELESALES, *FIXED, *OF_FORMS])
    commissions = commission_lines(t, params, [PER_INVOICE, TICKET_SITE, TICKET_MARKETPLACE, TICKET_MF, VOLUME])
    return finish(taxed(priced, branch_tax_rates(t.billing_rules, t.branches))).union(commissions)


def monthly_close(t: CloseInputs, params: CloseParams) -> DataFrame:
    """The 22-column close for all branches and periods, default-filled."""
    return fill_defaults(close_lines(t, params))
