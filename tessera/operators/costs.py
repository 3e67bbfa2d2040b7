"""Average cost of products over time, and its as-of attachment to receipts.

The cost history has one row per ERP receipt line of a product: the moving
average cost (received value over received quantity, running) after that
line, numbered by ``ordem`` in (movement time, move id) order.  A receipt
takes, among the cost rows of its product dated on or before its movement,
the one with the **highest ordem** (not the latest date), or 0 when none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def average_cost_history(moves: DataFrame) -> DataFrame:
    """Per product, the running average cost after each ERP receipt line with a date and quantity.

    Running sums have two levels: within each (product, hour), and over the hours' totals before it, so that a product
    with a large share of the receipts isn't one sorted task.
    """
    r = moves.filter(
        (F.col("data_origem") == "erp") & (F.col("tipo_operacao") == "E")
        & F.col("codproduto").isNotNull() & F.col("data_movimento").isNotNull()
        & F.col("quantidade").isNotNull() & F.col("valor_total").isNotNull()
    ).select("codproduto", "data_movimento", "move_id", "quantidade", F.col("valor_total").cast("decimal(28,2)"),
             F.date_trunc("HOUR", "data_movimento").cast("timestamp_ntz").alias("_hour"))
    hour = ["codproduto", "_hour"]
    sums = {"_n": F.count(F.lit(1)), "_qty": F.sum("quantidade"), "_value": F.sum("valor_total")}
    inside = (Window.partitionBy(*hour).orderBy("data_movimento", "move_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("codproduto").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    totals = r.groupBy(*hour).agg(*[s.alias(c) for c, s in sums.items()])
    totals = totals.select(*hour, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in sums])
    rows = r.select(*hour, "data_movimento", *[s.over(inside).alias(c) for c, s in sums.items()]).join(totals, hour)
    n, qty, value = (F.col(c) + F.col(f"{c}_before") for c in sums)
    return rows.select(
        "codproduto", F.col("data_movimento").alias("data_custo"), n.cast("bigint").alias("ordem"),
        F.when(qty != 0, F.round(value.cast("double") / qty, 4)).alias("custo_medio"),
    )


def as_of_cost(facts: DataFrame, history: DataFrame, key: str = "codproduto", ts: str = "data_movimento") -> DataFrame:
    """Attach to each fact the cost row of its key with the highest ``ordem`` dated on or before ``ts``.

    Both sides are unioned and swept in time order, history rows before
    facts at equal times, carrying a running ``max_by(cost, ordem)``, so no
    pairs of facts and history rows are formed.  The sweep has two levels
    so that a product with a large share of the rows is not one sorted task:
    each (product, hour) bucket is swept on its own, and the best cost row
    of all earlier buckets comes from a running maximum over one aggregate
    row per bucket.  The cost is rounded half-even to two places; no match
    gives 0.
    """
    f = facts.select(
        F.col(key).alias("_k"), F.col(ts).alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast("bigint").alias("ordem"), F.lit(None).cast("double").alias("custo_medio"),
        F.struct(*[F.col(c) for c in facts.columns]).alias("_fact"),
    )
    h = history.select(
        F.col(key).alias("_k"), F.col("data_custo").alias("_t"), F.lit(0).alias("_side"),
        "ordem", "custo_medio", F.lit(None).cast(f.schema["_fact"].dataType).alias("_fact"),
    )
    row = F.struct(F.col("ordem").alias("o"), F.col("custo_medio").alias("c"))
    u = f.unionByName(h).withColumn("_bucket", F.date_trunc("HOUR", "_t").cast("timestamp_ntz"))

    inside = (Window.partitionBy("_k", "_bucket").orderBy(F.col("_t"), "_side", "ordem")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumn("_in", F.max_by(row, "ordem").over(inside))

    buckets = u.groupBy("_k", "_bucket").agg(F.max_by(row, "ordem").alias("_bb"))
    earlier = Window.partitionBy("_k").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_k", "_bucket", F.max_by("_bb", "_bb.o").over(earlier).alias("_before"))

    j = u.filter(F.col("_side") == 1).join(buckets, ["_k", "_bucket"], "left")
    best = (F.when(F.col("_in.o").isNull(), F.col("_before"))
            .when(F.col("_before.o").isNull() | (F.col("_in.o") > F.col("_before.o")), F.col("_in"))
            .otherwise(F.col("_before")))
    cost = F.when(F.col("_t").isNull(), F.lit(None)).otherwise(best.getField("c"))
    return j.select("_fact.*", F.bround(F.coalesce(cost, F.lit(0.0)), 2).alias("custo_medio"))
