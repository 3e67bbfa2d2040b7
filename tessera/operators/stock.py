"""Stock over time, and the receipts that supplied each issue, both rebuilt from stock movements.

Both sweep over changes only.  A balance holds until its next change, so days without movements cost no rows per
product; and two running quantities cut each other at their own starts, so no pairs of receipts and issues are formed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import to_datetime
from .ledger import API, ERP, INBOUND, OUTBOUND, fifo_bucket, fifo_order, receipt_lots

QUANTITY = "decimal(24,6)"
LEAST_BALANCE = 0.001
# Running quantity covered by one sorted group of the sweep; longer runs of a busy product continue in the next group.
SWEEP_WIDTH = 4096
LEAST_PART = 1e-6


def branch_moves(moves: DataFrame, branches: DataFrame, active_only: bool) -> DataFrame:
    """Movements with the branch they belong to; those of no known branch are left out.

    ERP rows carry their branch, warehouse-API rows belong to each branch that their account is mapped to.
    """
    known = F.broadcast(branches.select(F.col("numfilial").alias("branch")).distinct())
    mapped = branches.filter(F.col("conta_ativa") == "T") if active_only else branches
    accounts = F.broadcast(mapped.select(F.col("numfilial").alias("branch"), F.col("conta_api").alias("account")).distinct())
    erp = moves.filter(F.col("data_origem") == ERP).join(known, F.col("numfilial") == F.col("branch"))
    api = moves.filter(F.col("data_origem") == API).join(accounts, F.col("accountname") == F.col("account")).drop("account")
    return erp.unionByName(api).drop("numfilial").withColumnRenamed("branch", "numfilial")


def daily_stock_history(moves: DataFrame, branches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Products in stock, pieces and value at the end of each day, from a branch's first movement on.

    Movements are summed per product and day, so a busy product has at most one row a day.  Running sums give its
    balance and price after each change; what a change adds to the branch's totals is summed over products, and then
    over days.  Amounts are exact decimals until the end, so running totals don't drift.
    """
    m = branch_moves(moves, branches, active_only=True).filter("data_movimento is not null and quantidade is not null")
    inbound = F.col("tipo_operacao") == INBOUND
    amount = F.col("quantidade").cast(QUANTITY)
    days = m.filter(inbound | (F.col("tipo_operacao") == OUTBOUND)).groupBy(
        "numfilial", "codbarra", F.to_date("data_movimento").alias("dia")).agg(
        F.sum(F.when(inbound, amount).otherwise(-amount)).alias("change"),
        F.max_by("preco", F.when(inbound & F.col("preco").isNotNull(), F.struct("data_movimento", "move_id"))).alias("price"))

    product = Window.partitionBy("numfilial", "codbarra").orderBy("dia")
    upto = product.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum("change").over(upto).cast(QUANTITY)
    state = days.select("numfilial", "dia", "codbarra", balance.alias("balance"),
                        F.coalesce(F.last("price", ignorenulls=True).over(upto), F.lit(0)).cast("decimal(18,2)").alias("price"))
    held = F.col("balance") >= LEAST_BALANCE
    totals = {"skus": F.when(held, 1).otherwise(0).cast("long"), "pecas": F.when(held, F.col("balance")).otherwise(0).cast(QUANTITY),
              "valor": F.when(held, (F.col("balance") * F.col("price"))).otherwise(0).cast("decimal(38,8)")}
    state = state.select("numfilial", "dia", "codbarra", *(c.alias(n) for n, c in totals.items()))
    changes = state.select("numfilial", "dia", *((F.col(n) - F.coalesce(F.lag(n).over(product), F.lit(0))).alias(n) for n in totals))
    changes = changes.groupBy("numfilial", "dia").agg(*(F.sum(n).alias(n) for n in totals))

    first, last = (F.lit(to_datetime(d).date()) for d in (start, end))
    spans = changes.groupBy("numfilial").agg(F.greatest(F.min("dia"), first).alias("since")).filter(F.col("since") <= last)
    calendar = spans.select("numfilial", F.explode(F.sequence("since", last)).alias("dia"), *(F.lit(0).alias(n) for n in totals))
    branch = Window.partitionBy("numfilial").orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = changes.union(calendar).groupBy("numfilial", "dia").agg(*(F.sum(n).alias(n) for n in totals))
    return (by_day.select("numfilial", "dia", *(F.sum(n).over(branch).cast("long" if n == "skus" else "double").alias(n) for n in totals))
            .filter(F.col("dia").between(first, last)))


def _with_start(rows: DataFrame) -> DataFrame:
    """Add ``start``, the quantity of all earlier rows of the branch and barcode; hours are summed first, then added up."""
    key = ["numfilial", "codbarra"]
    rows = rows.withColumns({"_order": fifo_order(), "_bucket": fifo_bucket()})
    inside = Window.partitionBy(*key, "_bucket").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (rows.groupBy(*key, "_bucket").agg(F.sum("q").alias("_q"))
               .select(*key, "_bucket", F.coalesce(F.sum("_q").over(earlier), F.lit(0)).alias("_before")))
    own = rows.withColumn("_own", F.coalesce(F.sum("q").over(inside), F.lit(0)))
    return own.join(buckets, [*key, "_bucket"]).withColumn("start", (F.col("_own") + F.col("_before")).cast(QUANTITY))


def issue_lot_trace(moves: DataFrame, branches: DataFrame) -> DataFrame:
    """Which receipts supplied each issue, first in, first out: one row for each issue and lot it took from.

    Lots and issues of a barcode are laid along one line, each from where the quantity before it ends.  Between two
    neighbouring starts the lot and the issue are the same, so each stretch of the line is a row of the result.  Lots
    are those of the stock ledger; issues beyond all receipts give no row.
    """
    key = ["numfilial", "codbarra"]
    lots = receipt_lots(moves, branches).withColumn("q", F.col("quantity").cast(QUANTITY)).filter("q > 0")
    issues = branch_moves(moves.filter(F.col("tipo_operacao") == OUTBOUND), branches, active_only=False).withColumns(
        {"q": F.col("quantidade").cast(QUANTITY), "_src": F.lit(0)}).filter("q > 0")
    lots, issues = _with_start(lots), _with_start(issues)
    lot = F.struct(F.col("move_id").alias("lot_id"), "codnota", "price")
    issue = F.struct(F.col("move_id").alias("issue_id"), F.col("data_movimento").alias("issue_date"))
    none = lambda c, rows: F.lit(None).cast(rows.select(c).schema[0].dataType)
    marks = (lots.select(*key, "start", "q", lot.alias("lot"), none(issue, issues).alias("issue"))
             .union(issues.select(*key, "start", "q", none(lot, lots), issue))
             .withColumn("part", F.floor(F.col("start") / SWEEP_WIDTH)))

    # In each part of the line: the lot and issue at its start, and where the next part begins.
    parts = marks.groupBy(*key, "part").agg(
        F.min("start").alias("begin"), *(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("start"))).alias(f"last_{c}") for c in ("lot", "issue")),
        *(F.max(F.when(F.col(c).isNotNull(), F.col("start") + F.col("q"))).alias(f"end_{c}") for c in ("lot", "issue")))
    by_part = Window.partitionBy(*key).orderBy("part")
    before, whole = by_part.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*key)
    parts = parts.select(
        *key, "part", F.lead("begin").over(by_part).alias("next_part"),
        *(F.last(f"last_{c}", ignorenulls=True).over(before).alias(f"old_{c}") for c in ("lot", "issue")),
        F.least(F.max("end_lot").over(whole), F.max("end_issue").over(whole)).alias("covered"),
        (F.max("end_lot").over(whole).isNotNull() & F.max("end_issue").over(whole).isNotNull()).alias("both"))
    inside = Window.partitionBy(*key, "part").orderBy("start", F.col("lot").isNull())
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = marks.select(*key, "part", "start", F.lead("start").over(inside).alias("next"),
                         *(F.last(c, ignorenulls=True).over(upto).alias(c) for c in ("lot", "issue")))
    j = swept.join(parts.filter("both"), [*key, "part"])
    until = F.least(F.coalesce("next", "next_part", "covered"), F.col("covered"))
    amount = (until - F.col("start")).cast("double")
    return (j.select(*key, F.coalesce("lot", "old_lot").alias("lot"), F.coalesce("issue", "old_issue").alias("issue"), amount.alias("quantity"))
            .filter(F.col("quantity") > LEAST_PART)
            .select(*key, "issue.issue_id", "lot.lot_id", "issue.issue_date", "lot.codnota", "quantity",
                    (F.col("quantity") * F.col("lot.price").cast("double")).alias("cost")))
