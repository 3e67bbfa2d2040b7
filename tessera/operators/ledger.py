"""FIFO stock ledger: which inbound lots the all-time sales of a barcode consumed.

Receipts (lots) come from the ERP and from the warehouse API; sales are the
outbound lines of both.  For each branch and barcode the lots are ordered by
movement time and the all-time sold quantity is laid over them in that order,
so that every lot is marked fulfilled, partly consumed, untouched or oversold.

The running total of earlier lots is the expensive part: one barcode can hold
a large share of all movements.  It is computed in two levels so that no task
ever holds a whole barcode:

1. lots are cut into time buckets (an hour of movement time; lots without a
   time go to blocks of move ids), and the running total inside each bucket is
   a window over (branch, barcode, bucket);
2. one row per bucket carries the bucket's total; a window over these small
   rows gives each bucket the total of all earlier buckets.

Joining the bucket rows back adds the two parts.  Both windows and the join
are keyed by (branch, barcode, bucket), which spreads a hot barcode over as
many tasks as it has busy hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ERP = "erp"
API = "wms_api"
INBOUND = "E"
OUTBOUND = "S"

# Lots without a movement time are bucketed by blocks of this many move ids.
NULL_TIME_BLOCK = 1 << 16

RECEIPT_COLUMNS = (
    "move_id", "numfilial", "codfilial", "codbarra", "codnota", "data_movimento", "data_nf", "quantity",
    "price", "valor_total", "codproduto", "produto", "codcor", "codtamanho",
)

LEDGER_COLUMNS = (
    "codfilial", "numfilial", "codbarra", "data_origem", "data_movimento", "data_nf", "price", "valor_total",
    "codnota", "codproduto", "produto", "codcor", "codtamanho", "quantity", "total_sold_quantity",
    "outbound_quantity", "fufilled_quantity", "consumed_quantity", "status", "last_nota_status",
)


def _moves(moves: DataFrame, origin: str, op: str) -> DataFrame:
    return moves.filter((F.col("data_origem") == origin) & (F.col("tipo_operacao") == op))


def _branch_codes(branches: DataFrame) -> DataFrame:
    # The branch master has one row per client branch; it is a bounded dimension.
    return F.broadcast(branches.select(F.col("numfilial").alias("_b_num"), F.col("codfilial").alias("_b_cod")))


def _api_accounts(branches: DataFrame, active_only: bool) -> DataFrame:
    b = branches.filter(F.col("conta_api").isNotNull())
    if active_only:
        b = b.filter(F.col("conta_ativa") == "T")
    return F.broadcast(b.select(F.col("conta_api").alias("_acc"), F.col("numfilial").alias("_acc_num")))


def ledger_branches(moves: DataFrame, branches: DataFrame) -> DataFrame:
    """Branches with at least one ERP receipt carrying an invoice number."""
    m = _moves(moves, ERP, INBOUND).filter(F.col("numfilial").isNotNull() & F.col("nota").isNotNull())
    nums = m.select("numfilial").distinct()
    b = _branch_codes(branches)
    return nums.join(b, nums["numfilial"] == b["_b_num"], "left").select("numfilial", F.col("_b_cod").alias("codfilial"))


def erp_receipts(moves: DataFrame, branches: DataFrame) -> DataFrame:
    """Every ERP inbound line in the receipt shape, repeats included."""
    m = _moves(moves, ERP, INBOUND)
    b = _branch_codes(branches)
    j = m.join(b, m["numfilial"] == b["_b_num"], "left")
    return j.select(
        "move_id", "numfilial", F.col("_b_cod").alias("codfilial"), "codbarra", F.col("nota").alias("codnota"),
        "data_movimento", "data_nf", F.col("quantidade").alias("quantity"), F.col("preco").alias("price"),
        "valor_total", "codproduto", "produto", "codcor", "codtamanho",
    )


def api_receipts(moves: DataFrame, branches: DataFrame) -> DataFrame:
    """Warehouse-API receipts with an invoice number, on every active mapping of their account."""
    m = _moves(moves, API, INBOUND).filter(F.col("nota").isNotNull())
    acc = _api_accounts(branches, active_only=True)
    j = m.join(acc, m["accountname"] == acc["_acc"], "inner")
    return j.select(
        "move_id", F.col("_acc_num").alias("numfilial"), F.col("accountname").alias("codfilial"), "codbarra",
        F.col("nota").alias("codnota"), "data_movimento", "data_nf", F.col("quantidade").alias("quantity"),
        F.col("preco").alias("price"), "valor_total", "codproduto", "produto", "codcor", "codtamanho",
    )


def erp_issues(moves: DataFrame) -> DataFrame:
    """All-time ERP outbound quantity per branch and barcode."""
    m = _moves(moves, ERP, OUTBOUND).filter(F.col("numfilial").isNotNull())
    return m.groupBy("numfilial", "codbarra").agg(F.sum("quantidade").alias("quantidade"))


def api_issues(moves: DataFrame, branches: DataFrame) -> DataFrame:
    """All-time API outbound quantity per branch and barcode, over active and inactive mappings.

    Quantities are summed per account first, so only one row per account and
    barcode meets the mapping.
    """
    m = _moves(moves, API, OUTBOUND)
    per_account = m.groupBy("accountname", "codbarra").agg(
        F.sum("quantidade").alias("_q"), F.count("quantidade").alias("_n"),
    )
    acc = _api_accounts(branches, active_only=False)
    j = per_account.join(acc, per_account["accountname"] == acc["_acc"], "inner")
    g = j.groupBy(F.col("_acc_num").alias("numfilial"), "codbarra").agg(
        F.sum("_q").alias("_q"), F.sum("_n").alias("_n"),
    )
    return g.select("numfilial", "codbarra", F.when(F.col("_n") > 0, F.col("_q")).alias("quantidade"))


def unmapped_accounts(moves: DataFrame, branches: DataFrame) -> DataFrame:
    """API receipt accounts with no active branch mapping, with their movement counts."""
    m = _moves(moves, API, INBOUND).groupBy("accountname").agg(F.count(F.lit(1)).alias("movimentos"))
    acc = _api_accounts(branches, active_only=True)
    return m.join(acc, m["accountname"] == acc["_acc"], "left_anti").select("accountname", "movimentos")


def receipt_lots(moves: DataFrame, branches: DataFrame) -> DataFrame:
    """One lot per (branch, barcode, invoice): the API line first, then the lowest move id.

    The choice is a grouped minimum, so it combines map-side and no invoice
    group is gathered into one task.
    """
    erp = erp_receipts(moves, branches).withColumn("_src", F.lit(1)).withColumn("data_origem", F.lit(ERP))
    api = api_receipts(moves, branches).withColumn("_src", F.lit(0)).withColumn("data_origem", F.lit(API))
    erp = erp.filter(F.col("numfilial").isNotNull())
    both = erp.unionByName(api)
    payload = [c for c in both.columns if c not in ("numfilial", "codbarra", "codnota", "_src", "move_id")]
    best = both.groupBy("numfilial", "codbarra", "codnota").agg(
        F.min(F.struct("_src", "move_id", *payload)).alias("_l"),
    )
    return best.select("numfilial", "codbarra", "codnota", "_l.*")


def _sold(moves: DataFrame, branches: DataFrame) -> DataFrame:
    """S per branch and barcode: ERP plus API sales, NULL quantities ignored, 0 when none."""
    both = erp_issues(moves).unionByName(api_issues(moves, branches))
    return both.groupBy("numfilial", "codbarra").agg(F.coalesce(F.sum("quantidade"), F.lit(0.0)).alias("_sold"))


def fifo_order() -> Column:
    """Ledger order: movement time (missing first), API before ERP, move id; all fields non-NULL."""
    ts = F.col("data_movimento")
    return F.struct(
        ts.isNotNull().cast("int").alias("has_ts"),
        F.coalesce(ts, F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"),
        F.col("_src").alias("src"),
        F.col("move_id").alias("move_id"),
    )


def fifo_bucket() -> Column:
    ts = F.col("data_movimento")
    return F.struct(
        ts.isNotNull().cast("int").alias("has_ts"),
        F.date_trunc("HOUR", ts).cast("timestamp_ntz").alias("hour"),
        F.when(ts.isNull(), F.col("_src")).alias("src"),
        F.when(ts.isNull(), F.floor(F.col("move_id") / NULL_TIME_BLOCK)).alias("block"),
    )


def stock_ledger(moves: DataFrame, branches: DataFrame) -> DataFrame:
    """The FIFO ledger: one row per lot with sold, consumed and status columns."""
    key = ["numfilial", "codbarra"]
    lots = (receipt_lots(moves, branches)
            .withColumn("_q", F.coalesce(F.col("quantity"), F.lit(0.0)))
            .withColumn("_ord", fifo_order())
            .withColumn("_bucket", fifo_bucket()))

    inside = Window.partitionBy(*key, "_bucket").orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
    lots = lots.withColumn("_before_in_bucket", F.coalesce(F.sum("_q").over(inside), F.lit(0.0)))

    buckets = lots.groupBy(*key, "_bucket").agg(F.sum("_q").alias("_bq"), F.max("_ord").alias("_bmax"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*key)
    buckets = buckets.select(
        *key, "_bucket",
        F.coalesce(F.sum("_bq").over(earlier), F.lit(0.0)).alias("_before_bucket"),
        F.max("_bmax").over(whole).alias("_last"),
    )
    sold = _sold(moves, branches)
    buckets = buckets.join(sold, key, "left").withColumn("_sold", F.coalesce("_sold", F.lit(0.0)))

    j = lots.join(buckets, key + ["_bucket"], "inner")
    q = F.col("_q")
    s = F.col("_sold")
    b = s - (F.col("_before_bucket") + F.col("_before_in_bucket"))
    j = j.withColumn("_b", b)
    b = F.col("_b")
    status = (F.when(s == 0, "x").when(b == 0, "e").when(b < 0, "n").when(b >= q, "f").otherwise("p"))
    return j.select(
        "codfilial", "numfilial", "codbarra", "data_origem", "data_movimento", "data_nf", "price", "valor_total",
        "codnota", "codproduto", "produto", "codcor", "codtamanho",
        q.alias("quantity"),
        s.alias("total_sold_quantity"),
        (b - q).alias("outbound_quantity"),
        F.when(status.isin("f", "p"), q).otherwise(F.lit(0.0)).alias("fufilled_quantity"),
        F.greatest(F.lit(0.0), F.least(q, b)).alias("consumed_quantity"),
        status.alias("status"),
        F.when(F.col("_ord") == F.col("_last"), "t").otherwise("f").alias("last_nota_status"),
    )


def ledger_conservation_check(ledger: DataFrame) -> DataFrame:
    """Per branch and barcode: consumed must equal min(max(sold, 0), received)."""
    g = ledger.groupBy("numfilial", "codbarra").agg(
        F.max("total_sold_quantity").alias("total_sold_quantity"),
        F.sum("quantity").alias("received_quantity"),
        F.sum("consumed_quantity").alias("consumed_quantity"),
        F.count(F.lit(1)).alias("lots"),
    )
    want = F.least(F.greatest(F.col("total_sold_quantity"), F.lit(0.0)), F.col("received_quantity"))
    got = F.col("consumed_quantity")
    tol = F.lit(1e-9) * F.greatest(F.abs(want), F.abs(got), F.lit(1.0))
    return g.withColumn("balanced", F.abs(got - want) <= tol)


def receipt_hierarchy(moves: DataFrame) -> DataFrame:
    """ERP receipts nested per branch as product → colour → size with received quantities.

    Quantities are summed per (branch, product, colour, size) before any
    nesting, so each level collects catalogue entries, not movement lines.
    """
    m = _moves(moves, ERP, INBOUND).filter(F.col("numfilial").isNotNull())
    sizes = m.groupBy("numfilial", "produto", "codcor", "codtamanho").agg(F.sum("quantidade").alias("quantidade"))
    colours = sizes.groupBy("numfilial", "produto", "codcor").agg(
        F.sort_array(F.collect_list(F.struct("codtamanho", "quantidade"))).alias("tamanhos"))
    products = colours.groupBy("numfilial", "produto").agg(
        F.sort_array(F.collect_list(F.struct("codcor", "tamanhos"))).alias("cores"))
    return products.groupBy("numfilial").agg(
        F.sort_array(F.collect_list(F.struct("produto", "cores"))).alias("produtos"))


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Replace the ledger output, one folder per branch.

    Rows are not shuffled by branch first: a busy branch would then be
    written by a single task.  Sorting within each task keeps one open file
    per branch at a time.
    """
    ledger.sortWithinPartitions("numfilial").write.mode("overwrite").partitionBy("numfilial").parquet(path)
