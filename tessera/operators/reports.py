"""Detail reports of the monthly close, for every branch whatever its rules.

Each report starts with ``REGRA, NUM_FILIAL, dataperiodoinicio,
dataperiodofim`` and prefixes its own columns with the rule code, so the
reports stack into one padded table (:func:`report_all`).  Branch lists are
60-row configuration tables and are broadcast; the facts are filtered on
literal period bounds that reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import OWN_SITE_ORIGINS, channel_report_label, classify_channel, norm
from ..functions.times import ts_lit
from .billing import daily_positions
from .periods import Periods

COMMON = ("REGRA", "NUM_FILIAL", "dataperiodoinicio", "dataperiodofim")

# Invoice and order columns of the GMV report, copied under a GMV_ prefix.
GMV_FIELDS = (
    ("GMV_ID_NOTA", "id_nota"), ("GMV_NOTA", "nota"), ("GMV_SERIE", "serie"), ("GMV_DATA_NF", "data_nf"),
    ("GMV_FILIAL", "filial"), ("GMV_NUM_FILIAL", "num_filial"), ("GMV_COD_PEDIDOV", "cod_pedidov"),
)
GMV_TAIL = (
    ("GMV_VALOR_NOTA", "valor_nota"), ("GMV_QUANTIDADE", "quantidade"), ("GMV_NOME_CLIENTE", "nome_cliente"),
    ("GMV_B2B_B2C", "b2b_b2c"), ("GMV_CHAVE_NFE", "chave_nfe"), ("GMV_CFOP", "cfop"),
)
# Storage report columns, in output order, by storage type.
ARMZ_TYPES = (("ARMZ_AVARIA", "Avaria"), ("ARMZ_PALETE", "Palete"), ("ARMZ_PRATELEIRA", "Prateleira"),
              ("ARMZ_BIN", "Bin"))
MOV_FIELDS = (
    ("MOV_NUM_FILIAL", "numfilial"), ("MOV_CATEGORIA_PESO", "categoria_peso"), ("MOV_COD_PRODUTO", "cod_produto"),
    ("MOV_PESO", "peso"), ("MOV_RECEBIMENTO", "recebimento"), ("MOV_DEVOLUCAO", "devolucao"),
    ("MOV_EXPEDICAO", "expedicao"), ("MOV_NOTA", "nota"),
)
# Daily stock columns, by output name.
STOCK_FIELDS = (
    ("ESTDIA_QTDSKU", "qtdsku"), ("ESTDIA_QTDPECAS", "qtdpecas"), ("ESTDIA_QTDAPTOBLOCADO", "qtdaptoblocado"),
    ("ESTDIA_QTDAPTOPICKING", "qtdaptopicking"), ("ESTDIA_QTDAPTOPULMAO", "qtdaptopulmao"), ("ESTDIA_VALORESTOQUE", "valorestoque"),
)
# Columns of the stacked table that no source table fills.
UNFILLED = (
    "GMV_COD_OPERACAO", "GMV_OrderID", "GMV_CNPJ", "GMV_CPF", "GMV_STATUS", "GMV_TIPO_OPERACAO", "GMV_IDRECIBO",
    "GMV_IDPROTOCOLO", "GMV_TIPOEMISNFE", "GMV_OBS", "MOV_FILIAL",
)


def report_head(regra: str, branch: str, start, end) -> list:
    """The columns that every report begins with."""
    return [F.lit(regra).alias("REGRA"), F.col(branch).cast("bigint").alias("NUM_FILIAL"),
            ts_lit(start).alias("dataperiodoinicio"), ts_lit(end).alias("dataperiodofim")]


def report_gmv(invoices: DataFrame, branches: DataFrame, start, end, own_site=OWN_SITE_ORIGINS) -> DataFrame:
    """The period's invoices that have an order, of known branches, with a long-form channel label."""
    p = Periods.single(start, end)
    s, e = p.bounds[0]
    b = F.broadcast(branches.select(F.col("numfilial").alias("_b")).distinct())
    i = invoices.filter(F.col("pedidov").isNotNull() & F.col("data_nf").between(ts_lit(s), ts_lit(e)))
    i = i.join(b, i["num_filial"] == b["_b"], "left_semi")
    label = channel_report_label(classify_channel(F.col("origem_pedido"), own_site))
    return i.select(
        *report_head("GMV", "num_filial", s, e),
        *[F.col(src).alias(dst) for dst, src in GMV_FIELDS],
        label.alias("GMV_BASE_CALCULO"),
        *[F.col(src).alias(dst) for dst, src in GMV_TAIL],
    )


def report_storage(positions: DataFrame, branches: DataFrame, start, end) -> DataFrame:
    """Daily positions per branch pivoted into damaged, pallet, shelf and bin columns with a total.

    The pivot is a conditional sum over a fixed type list, so it needs no
    extra pass to discover the pivot values.
    """
    p = Periods.single(start, end)
    s, e = p.bounds[0]
    d = daily_positions(positions, branches, p)
    sums = [F.sum(F.when(F.col("tipo") == name, F.col("qtde"))).alias(col) for col, name in ARMZ_TYPES]
    g = d.groupBy("numfilial", "codfilial", "datainclusao").agg(*sums)
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c, _ in ARMZ_TYPES), F.lit(0))
    return g.select(
        *report_head("ARMZ", "numfilial", s, e),
        F.col("datainclusao").alias("ARMZ_DATA_INCLUSAO"), F.col("codfilial").alias("ARMZ_FILIAL"),
        *[F.col(c).cast("bigint").alias(c) for c, _ in ARMZ_TYPES],
        total.cast("bigint").alias("ARMZ_TOTAL"),
    )


def report_handling(handling: DataFrame, branches: DataFrame, start, end) -> DataFrame:
    """The month's signed handling rows of known branches, repeats kept."""
    p = Periods.single(start, end)
    s, e = p.bounds[0]
    b = F.broadcast(branches.select(F.col("numfilial").alias("_b")).distinct())
    h = handling.filter(F.col("periodo") == ts_lit(s))
    h = h.join(b, h["numfilial"] == b["_b"], "left_semi")
    return h.select(*report_head("MOV", "numfilial", s, e), *[F.col(src).alias(dst) for dst, src in MOV_FIELDS])


def report_daily_stock(stock: DataFrame, branches: DataFrame, start, end) -> DataFrame:
    """The warehouse's daily counts of products, pieces and locations with their value, for every branch.

    A day that was counted several times keeps each count; counts that landed twice appear once.
    """
    s, e = Periods.single(start, end).bounds[0]
    b = F.broadcast(branches.select("numfilial", "codfilial"))
    d = stock.filter(F.col("dia").between(ts_lit(s), ts_lit(e))).select("filial", "dia", *(c for _, c in STOCK_FIELDS)).distinct()
    return d.join(b, norm(d["filial"]) == norm(b["codfilial"])).select(
        *report_head("ESTDIA", "numfilial", s, e), F.col("numfilial").cast("bigint").alias("ESTDIA_NUM_FILIAL"),
        F.col("filial").alias("ESTDIA_FILIAL"), F.col("dia").cast("timestamp_ntz").alias("ESTDIA_DATA_MOVIMENTO"),
        *[F.col(src).alias(dst) for dst, src in STOCK_FIELDS])


def report_all(reports: list[DataFrame]) -> DataFrame:
    """Stack detail reports into one padded table: common columns first, then each report's own.

    Columns that the table's readers expect and no source fills are NULL text, after those of the same report.
    """
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    own = [c for r in reports for c in r.columns if c not in COMMON]
    prefixes = list(dict.fromkeys(c.split("_")[0] for c in own))
    order = [c for p in prefixes for c in [*(x for x in own if x.split("_")[0] == p), *(x for x in UNFILLED if x.split("_")[0] == p)]]
    return out.select(*COMMON, *(F.lit(None).cast("string").alias(c) if c in UNFILLED else F.col(c) for c in order))
