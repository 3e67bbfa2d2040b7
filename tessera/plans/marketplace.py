"""Marketplace jobs over a folder of tables: normalised tables and the sync that writes them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import ingest
from ..operators import marketplace as M
from ..sources import documents as D
from ..sources import sinks
from ..sources.tables import Tables


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).marketplace_docs


def marketplace_order_versions(spark: SparkSession, root: str) -> DataFrame:
    return M.marketplace_order_versions(_docs(spark, root))


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    return M.order_headers(_docs(spark, root))


def order_items(spark: SparkSession, root: str) -> DataFrame:
    return M.order_items(_docs(spark, root))


def payments_raw(spark: SparkSession, root: str) -> DataFrame:
    return M.payments_raw(_docs(spark, root))


def payments_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.payments_summary(_docs(spark, root))


def shipments_raw(spark: SparkSession, root: str) -> DataFrame:
    return M.shipments_raw(_docs(spark, root))


def shipments_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.shipments_summary(_docs(spark, root))


def reputation_raw(spark: SparkSession, root: str) -> DataFrame:
    return M.reputation_raw(_docs(spark, root))


def reputation_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.reputation_summary(_docs(spark, root))


def order_page_coverage(spark: SparkSession, root: str) -> DataFrame:
    return M.order_page_coverage(_docs(spark, root))


def ingest_offset_pages(spark: SparkSession, root: str) -> DataFrame:
    return M.ingest_offset_pages(_docs(spark, root))


def fetch_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Every key asked of the marketplace and warehouse APIs with its newest answer, or what to do about it."""
    log = Tables(spark, root).api_log
    return ingest.fetch_by_key(log.filter("papel = 'request'"), log.filter("papel = 'reply'"))


def current_account_state(spark: SparkSession, root: str) -> DataFrame:
    return M.current_account_state(_docs(spark, root))


def refresh_recent_orders(spark: SparkSession, root: str, run_at: dt.datetime = dt.datetime(2023, 12, 1)) -> DataFrame:
    return M.refresh_recent_orders(_docs(spark, root), run_at)


def delivery_punctuality(spark: SparkSession, root: str) -> DataFrame:
    return M.delivery_punctuality(_docs(spark, root))


# Upsert keys of the synced tables.
SYNC_UPSERTS = {
    "payments_summary": ("result_payment_id", "result_client_id", "result_order_id"),
    "shipments_summary": ("result_shipment_id", "result_client_id", "result_order_id"),
    "payments_raw": ("id", "order_id"),
    "shipments_raw": ("id", "order_id"),
}
SYNC_APPENDS = ("reputation_summary", "reputation_raw")


def sync_tables(docs: DataFrame) -> dict[str, DataFrame]:
    return {name: getattr(M, name)(docs) for name in (*SYNC_UPSERTS, *SYNC_APPENDS)}


def marketplace_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sync the landed documents into ``out``, by default a new folder below the checkpoint folder.

    Returns how many rows each table was given.
    """
    written = run_marketplace_sync(spark, root, out or sinks.scratch_path(spark, "marketplace"))
    return spark.createDataFrame(list(written.items()), "table string, rows bigint").coalesce(1)


def run_marketplace_sync(spark: SparkSession, root: str, out: str,
                         run_ts: dt.datetime | None = None) -> dict[str, int]:
    """Parse the landed documents once, upsert the payment and shipment tables, append reputation history.

    Empty extracts leave their tables untouched, and history rows that an
    earlier run appended are not added again.  Payment values that fail
    typing are appended to ``payments_attention``.  Returns rows written per table.
    """
    parsed = sinks.scratch_path(spark, "documents")
    D.with_parsed_bodies(_docs(spark, root)).write.parquet(parsed)
    docs = spark.read.parquet(parsed)
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    written = {}
    for name, df in sync_tables(docs).items():
        path = os.path.join(out, name)
        known = sinks.read_if_exists(spark, path) if name in SYNC_APPENDS else None
        df = (df if known is None else df.exceptAll(known.select(*df.columns))).checkpoint(eager=True)
        written[name] = df.count()
        if written[name] == 0:
            continue
        if name in SYNC_UPSERTS:
            sinks.upsert(df, path, SYNC_UPSERTS[name])
        else:
            sinks.write_append(df, path)
    bad = M.payments_quarantine(docs, run_ts)
    sinks.write_if_nonempty(bad, os.path.join(out, "payments_attention"), mode="append")
    return written
