"""Landed marketplace API responses: JSON body schemas and parsers.

Bodies are parsed with fixed schemas (``from_json``), never inferred, so a
scan of any size plans the same way and a malformed body yields NULL fields
instead of failing the job.  Times stay text here; typing happens in the
operators with the typing specs below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYMENT = (
    "struct<id:bigint, order_id:bigint, status:string, status_detail:string, transaction_amount:double,"
    " installments:bigint, payment_method_id:string, date_created:string, date_approved:string,"
    " date_last_modified:string>"
)

ORDER_ITEM = (
    "struct<item:struct<id:string, title:string, seller_sku:string, variation_id:string>,"
    " quantity:bigint, unit_price:double, currency_id:string>"
)

ORDER = (
    "struct<id:bigint, status:string, date_created:string, date_closed:string, last_updated:string,"
    " total_amount:double, currency_id:string, buyer:struct<id:bigint, nickname:string>,"
    f" seller:struct<id:bigint>, payments:array<{PAYMENT}>, order_items:array<{ORDER_ITEM}>,"
    " shipping:struct<id:bigint>, tags:array<string>>"
)

ORDERS_PAGE = f"struct<paging:struct<total:bigint, offset:bigint, limit:bigint>, results:array<{ORDER}>>"

SHIPMENT = (
    "struct<id:bigint, order_id:bigint, status:string, substatus:string, tracking_number:string,"
    " tracking_method:string, last_updated:string, date_created:string, date_first_printed:string,"
    " status_history:struct<date_handling:string, date_ready_to_ship:string, date_shipped:string,"
    " date_delivered:string, date_first_visit:string, date_not_delivered:string, date_cancelled:string>,"
    " shipping_option:struct<id:bigint, name:string, cost:double,"
    " estimated_delivery_limit:struct<date:string>, estimated_handling_limit:struct<date:string>,"
    " estimated_delivery_final:struct<date:string>>,"
    " receiver_address:struct<city:struct<name:string>, state:struct<id:string>,"
    " geolocation_last_updated:string>,"
    " comments:string>"
)

SELLER = (
    "struct<id:bigint, nickname:string, seller_reputation:struct<level_id:string,"
    " power_seller_status:string, transactions:struct<total:bigint, period:string>>>"
)

# Time fields typed on load, by document (flattened names).  The handling
# deadline of the shipping option is left as text, as the source spec omits it.
PAYMENT_TIMES = ("date_created", "date_approved", "date_last_modified")
ORDER_TIMES = ("date_created", "date_closed", "last_updated")
SHIPMENT_TIMES = (
    "last_updated", "date_created", "date_first_printed",
    "status_history_date_handling", "status_history_date_ready_to_ship", "status_history_date_shipped",
    "status_history_date_delivered", "status_history_date_first_visit", "status_history_date_not_delivered",
    "status_history_date_cancelled",
    "shipping_option_estimated_delivery_limit_date", "shipping_option_estimated_delivery_final_date",
    "receiver_address_geolocation_last_updated",
)

META = ("doc_id", "client_id", "page_offset", "fetched_at")


BODIES = {"orders_page": ORDERS_PAGE, "shipment": SHIPMENT, "seller": SELLER}


def with_parsed_bodies(docs: DataFrame) -> DataFrame:
    """Documents with their bodies parsed, each in a column named for its type.

    Write the result and pass it on in place of ``docs`` when several tables are made from the same documents.
    """
    return docs.select("doc_type", *META, *(
        F.when(F.col("doc_type") == name, F.from_json("body", schema)).alias(name) for name, schema in BODIES.items()))


def parse_bodies(docs: DataFrame, doc_type: str) -> DataFrame:
    """Docs of one type with the body parsed as ``doc`` (the filter reaches the scan)."""
    body = F.col(doc_type) if doc_type in docs.columns else F.from_json("body", BODIES[doc_type])
    return docs.filter(F.col("doc_type") == doc_type).select(*META, body.alias("doc"))


def orders_pages(docs: DataFrame) -> DataFrame:
    return parse_bodies(docs, "orders_page")


def shipments(docs: DataFrame) -> DataFrame:
    return parse_bodies(docs, "shipment")


def sellers(docs: DataFrame) -> DataFrame:
    return parse_bodies(docs, "seller")
