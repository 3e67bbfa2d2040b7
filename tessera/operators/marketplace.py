"""Marketplace normalisation: landed order pages, shipments and seller documents into tables.

Every job starts from the landed ``marketplace_docs`` rows and parses bodies
with fixed schemas.  Versions are chosen with one hash aggregation per key
(``max_by`` over a (fetched_at, doc_id, position) rank), which combines
map-side before the shuffle; a seller holding a large share of the orders
still spreads over many order keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.structs import flatten, newest
from ..functions.times import ts_lit, wall_clock
from ..sources import documents as D
from .typing import coerce_types, quarantine_rows

PAGE_SIZE = 50

PAYMENT_SPEC = {c: "iso" for c in D.PAYMENT_TIMES}
ORDER_SPEC = {c: "iso" for c in D.ORDER_TIMES}
SHIPMENT_SPEC = {c: "iso" for c in D.SHIPMENT_TIMES}


def order_occurrences(docs: DataFrame) -> DataFrame:
    """One row per element of ``results`` in every orders page, with its 0-based position."""
    p = D.orders_pages(docs)
    return p.select(
        *D.META, F.col("doc.paging.total").alias("page_total"),
        F.posexplode("doc.results").alias("position", "o"),
    )


def marketplace_order_versions(docs: DataFrame) -> DataFrame:
    """Every order occurrence with its paging facts and header fields (pages landed twice give rows twice)."""
    o = order_occurrences(docs)
    return o.select(
        "doc_id", F.col("position").cast("int").alias("position"), "client_id", "fetched_at", "page_offset",
        "page_total", F.col("o.id").alias("order_id"), F.col("o.status").alias("status"),
        wall_clock("o.date_created").alias("date_created"), wall_clock("o.last_updated").alias("last_updated"),
        F.col("o.total_amount").alias("total_amount"), F.col("o.seller.id").alias("seller_id"),
    )


def newest_orders(docs: DataFrame, without: tuple[str, ...]) -> DataFrame:
    """The newest version of each order id: latest fetched_at, then largest doc_id.

    Fields of the order named in ``without`` are dropped before the shuffle.
    """
    o = order_occurrences(docs).filter(F.col("o.id").isNotNull()).withColumn("o", F.col("o").dropFields(*without))
    return newest(o.withColumn("_id", F.col("o.id")), ["_id"], ["fetched_at", "doc_id", "position"])


def order_headers(docs: DataFrame) -> DataFrame:
    """Newest order versions without payments, items and tags, flattened with '_' and typed."""
    o = newest_orders(docs, without=("payments", "order_items", "tags"))
    flat = flatten(o.select("o.*", "client_id"))
    cols = ["id", "client_id", "status", "date_created", "date_closed", "last_updated", "total_amount",
            "currency_id", "buyer_id", "buyer_nickname", "seller_id", "shipping_id"]
    return coerce_types(flat.select(*cols), ORDER_SPEC)


def order_items(docs: DataFrame) -> DataFrame:
    """One row per item line of each order's newest version."""
    o = newest_orders(docs, without=("payments", "tags", "buyer", "seller", "shipping"))
    i = o.select(F.col("o.id").alias("order_id"), F.posexplode("o.order_items").alias("position", "it"))
    return i.select(
        "order_id", F.col("position").cast("int").alias("position"),
        F.col("it.item.id").alias("item_id"), F.col("it.item.title").alias("item_title"),
        F.col("it.item.seller_sku").alias("item_seller_sku"), F.col("it.quantity").alias("quantity"),
        F.col("it.unit_price").alias("unit_price"), F.col("it.currency_id").alias("currency_id"),
    )


def payment_occurrences(docs: DataFrame) -> DataFrame:
    o = order_occurrences(docs)
    return o.select(
        "doc_id", "client_id", "fetched_at", "position", F.col("o.id").alias("_order"),
        F.posexplode("o.payments").alias("_pay_pos", "p"),
    )


def _raw_payments(docs: DataFrame) -> DataFrame:
    """Newest flattened payment per (id, order_id), times still text."""
    p = payment_occurrences(docs)
    latest = newest(p, [F.col("p.id"), F.col("p.order_id")], ["fetched_at", "doc_id", "position", "_pay_pos"])
    return flatten(latest.select("p.*"))


def payments_raw(docs: DataFrame) -> DataFrame:
    """Every payment field flattened, without lists, typed, one row per (id, order_id)."""
    return coerce_types(_raw_payments(docs), PAYMENT_SPEC)


def payments_quarantine(docs: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Payments holding a time value that fails typing, once each, with the failed names."""
    return quarantine_rows(_raw_payments(docs), PAYMENT_SPEC, run_ts)


def payments_summary(docs: DataFrame) -> DataFrame:
    """Client, order, payment, status and approval time per (payment, client, order)."""
    p = payment_occurrences(docs)
    latest = newest(p, ["client_id", "_order", F.col("p.id")], ["fetched_at", "doc_id", "position", "_pay_pos"])
    return latest.select(
        F.col("client_id").alias("result_client_id"), F.col("_order").alias("result_order_id"),
        F.col("p.id").alias("result_payment_id"), F.col("p.status").alias("result_payment_status"),
        wall_clock("p.date_approved").alias("result_payment_approvation_date"),
    )


def _flat_shipments(docs: DataFrame) -> DataFrame:
    s = D.shipments(docs)
    return flatten(s.select("doc.*", "doc_id", "client_id", "fetched_at"))


def shipments_raw(docs: DataFrame) -> DataFrame:
    """Newest version per (id, order_id) by last_updated then doc_id, flattened and typed."""
    s = coerce_types(_flat_shipments(docs), SHIPMENT_SPEC)
    latest = newest(s, ["id", "order_id"], ["last_updated", "doc_id"])
    return latest.drop("doc_id", "client_id", "fetched_at")


def shipments_summary(docs: DataFrame) -> DataFrame:
    """One row per (client, order) with its shipment's status, tracking and two deadlines.

    The shipment id comes from the order's newest version (0 when missing);
    orders whose shipment never landed keep NULL shipment fields.
    """
    o = order_occurrences(docs).select(
        "client_id", "fetched_at", "doc_id", "position", F.col("o.id").alias("_order"),
        F.coalesce(F.col("o.shipping.id"), F.lit(0).cast("bigint")).alias("_ship"),
    ).filter(F.col("_order").isNotNull())
    o = newest(o, ["client_id", "_order"], ["fetched_at", "doc_id", "position"])
    s = coerce_types(_flat_shipments(docs), SHIPMENT_SPEC).filter(F.col("id").isNotNull()).select(
        F.col("id").alias("_sid"), "last_updated", "doc_id", "status", "substatus", "tracking_number",
        "tracking_method", "shipping_option_estimated_delivery_limit_date",
        wall_clock("shipping_option_estimated_handling_limit_date").alias("_handling"),
    )
    s = newest(s, ["_sid"], ["last_updated", "doc_id"])
    j = o.join(s, o["_ship"] == s["_sid"], "left")
    return j.select(
        F.col("client_id").alias("result_client_id"), F.col("_order").alias("result_order_id"),
        F.col("_ship").alias("result_shipment_id"),
        F.col("shipping_option_estimated_delivery_limit_date").alias("result_estimated_delivery_limit_date"),
        F.col("_handling").alias("result_estimated_handling_limit_date"),
        F.col("status").alias("result_shipment_status"),
        F.col("substatus").alias("result_shipment_shipment_substatus"),
        F.col("tracking_number").alias("result_shipment_tracking_number"),
        F.col("tracking_method").alias("result_shipment_tracking_method"),
    )


def refresh_recent_orders(docs: DataFrame, run_at: dt.datetime, days: int = 7) -> DataFrame:
    """Orders created in the ``days`` days before a run, each with the shipment to fetch again.

    The window opens at midnight, ``days`` days before ``run_at``, and includes both ends.  Status and update time come
    from the shipment's newest version landed so far (by last_updated, then order); they are NULL when none has landed,
    as is the shipment id of orders that have none.
    """
    opens = dt.datetime.combine(run_at.date() - dt.timedelta(days), dt.time())
    o = order_headers(docs).filter(F.col("date_created").between(ts_lit(opens), ts_lit(run_at)))
    s = D.shipments(docs).select(
        F.col("doc.id").alias("shipment_id"), F.col("doc.status").alias("shipment_status"),
        wall_clock("doc.last_updated").alias("shipment_updated"), F.col("doc.order_id").alias("_order"), "doc_id",
    ).filter(F.col("shipment_id").isNotNull())
    s = newest(s, ["shipment_id"], ["shipment_updated", "_order", "doc_id"]).drop("_order", "doc_id")
    o = o.select(F.col("id").alias("order_id"), "client_id", "status", "date_created",
                 F.col("shipping_id").alias("shipment_id"))
    return o.join(s, "shipment_id", "left").select(*o.columns, "shipment_status", "shipment_updated")


def delivery_punctuality(docs: DataFrame) -> DataFrame:
    """Shipments of each seller account by month of their promised limit: delivered in time, late, or not delivered.

    Only a shipment's newest version counts (by last_updated, then doc_id), and only if it has a limit.
    """
    s = D.shipments(docs).select(
        "client_id", "doc_id", F.col("doc.id").alias("_sid"), wall_clock("doc.last_updated").alias("_updated"),
        wall_clock("doc.shipping_option.estimated_delivery_limit.date").alias("_limit"),
        wall_clock("doc.status_history.date_delivered").alias("_delivered"),
    ).filter(F.col("_sid").isNotNull())
    s = newest(s, ["_sid"], ["_updated", "doc_id"]).filter(F.col("_limit").isNotNull())
    counts = s.groupBy("client_id", F.trunc("_limit", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("envios"),
        F.count_if(F.col("_delivered") <= F.col("_limit")).alias("no_prazo"),
        F.count_if(F.col("_delivered") > F.col("_limit")).alias("atrasadas"),
        F.count_if(F.col("_delivered").isNull()).alias("nao_entregues"),
    )
    delivered = F.col("no_prazo") + F.col("atrasadas")
    return counts.withColumn("pct_no_prazo", F.when(delivered > 0, 100.0 * F.col("no_prazo") / delivered))


def reputation_summary(docs: DataFrame) -> DataFrame:
    """Each seller document's reputation level with its fetch time; identical rows once."""
    s = D.sellers(docs)
    return s.select(
        F.col("client_id").alias("result_client_id"), F.col("fetched_at").alias("result_date"),
        F.col("doc.seller_reputation.level_id").alias("result_level_id"),
    ).distinct()


def reputation_raw(docs: DataFrame) -> DataFrame:
    """Seller documents flattened with '_', stamped with the fetch time as dd/MM/yyyy HH:mm:ss text."""
    s = D.sellers(docs)
    flat = flatten(s.select("doc.*", "fetched_at"))
    return flat.select(
        *[c for c in flat.columns if c != "fetched_at"],
        F.date_format("fetched_at", "dd/MM/yyyy HH:mm:ss").alias("result_date"),
    ).distinct()


def order_page_coverage(docs: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per fetch (client and fetch day): pages planned from the reported total against pages landed.

    Totals, landed offsets and order ids are each reduced to distinct values
    per fetch before they meet, so the join works on small aggregates.
    """
    o = D.orders_pages(docs).select(
        "client_id", F.to_date("fetched_at").alias("fetch_day"), "page_offset",
        F.coalesce(F.col("doc.paging.total"), F.lit(0).cast("bigint")).alias("_total"),
        F.col("doc.results.id").alias("_ids"),
    )
    fetch = ["client_id", "fetch_day"]
    totals = o.groupBy(*fetch).agg(F.max("_total").alias("page_total"))
    offsets = o.select(*fetch, "page_offset").distinct()
    ids = o.select(*fetch, F.explode("_ids").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    n_ids = ids.groupBy(*fetch).agg(F.count(F.lit(1)).alias("orders_landed"))
    pages = offsets.join(totals, fetch).filter(
        (F.col("page_offset") >= 0) & (F.col("page_offset") % page_size == 0)
        & (F.col("page_offset") < F.col("page_total"))
    ).groupBy(*fetch).agg(F.count(F.lit(1)).alias("pages_landed"))
    r = totals.join(pages, fetch, "left").join(n_ids, fetch, "left")
    expected = F.when(F.col("page_total") > 0, F.ceil(F.col("page_total") / F.lit(page_size))).otherwise(0)
    return r.select(
        "client_id", "fetch_day", "page_total", expected.cast("bigint").alias("pages_expected"),
        F.coalesce("pages_landed", F.lit(0)).cast("bigint").alias("pages_landed"),
        F.coalesce("orders_landed", F.lit(0)).cast("bigint").alias("orders_landed"),
    ).withColumn(
        "complete",
        (F.col("page_total") == 0)
        | ((F.col("pages_landed") == F.col("pages_expected")) & (F.col("orders_landed") >= F.col("page_total"))),
    )


def ingest_offset_pages(docs: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every page that an order fetch (client and day) should have landed, ``0, 50, … < total``, with its orders.

    Pages with ``landed`` false are those to fetch again.  Offsets are generated per fetch from its own reported total;
    pages and order ids are reduced to distinct values before they meet the plan.
    """
    page = ["client_id", "fetch_day", "page_offset"]
    o = D.orders_pages(docs).select("client_id", F.to_date("fetched_at").alias("fetch_day"), "page_offset",
                                    F.coalesce("doc.paging.total", F.lit(0)).cast("bigint").alias("total"), F.col("doc.results.id").alias("ids"))
    totals = o.groupBy(*page[:2]).agg(F.max("total").alias("total")).filter("total > 0")
    planned = totals.select(*page[:2], F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1, F.lit(page_size).cast("bigint"))).alias(page[2]))
    ids = o.select(*page, F.explode_outer("ids").alias("id")).distinct()
    landed = ids.groupBy(*page).agg(F.count("id").alias("orders"), F.lit(True).alias("landed"))
    return planned.join(landed, page, "left").select(
        *page, F.coalesce("landed", F.lit(False)).alias("landed"), F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


def current_account_state(docs: DataFrame) -> DataFrame:
    """Each selling account with its newest seller-document state, or its seed state when none landed.

    Accounts are the client ids with landed order pages.  The newest state is
    the latest seller document (fetched_at, then doc_id); an account with none
    falls back to a seed row stamped with its first order-page fetch.
    """
    accounts = D.orders_pages(docs).groupBy("client_id").agg(F.min("fetched_at").alias("seed_at"))
    s = D.sellers(docs).select(
        "client_id", "doc_id", "fetched_at",
        F.col("doc.nickname").alias("nickname"),
        F.col("doc.seller_reputation.level_id").alias("level_id"),
        F.col("doc.seller_reputation.power_seller_status").alias("power_seller_status"),
    )
    latest = newest(s, ["client_id"], ["fetched_at", "doc_id"])
    j = accounts.join(latest, "client_id", "left")
    return j.select(
        "client_id",
        F.when(F.col("doc_id").isNotNull(), F.lit("history")).otherwise(F.lit("seed")).alias("state_source"),
        F.coalesce("fetched_at", "seed_at").alias("state_at"),
        "nickname", "level_id", "power_seller_status",
    )
