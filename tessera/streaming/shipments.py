"""Late-arriving shipment versions: a stream that remembers the newest one of each shipment and upserts changes."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions.structs import newest
from ..functions.times import wall_clock
from ..sources import documents as D
from ..sources import sinks
from .files import run_available, stream_dirs, table_stream

LATENESS = "7 days"
LATENESS_MS = 7 * 24 * 3600 * 1000
COLUMNS = ("shipment_id", "order_id", "client_id", "status", "substatus", "last_updated")


def shipment_versions(docs: DataFrame) -> DataFrame:
    """Shipment documents as (key, version) rows; works on a stream or a table."""
    s = docs.filter(F.col("doc_type") == "shipment").select(
        "doc_id", "client_id", "fetched_at",
        F.from_json("body", D.SHIPMENT).alias("d"),
    )
    return s.select(
        F.col("d.id").alias("shipment_id"), F.col("d.order_id").alias("order_id"), "client_id",
        F.col("d.status").alias("status"), F.col("d.substatus").alias("substatus"),
        wall_clock("d.last_updated").alias("last_updated"), "doc_id", "fetched_at",
    ).filter(F.col("shipment_id").isNotNull())


def newest_wins(batch: DataFrame, target: DataFrame | None) -> DataFrame:
    """The newest version per shipment over the batch and the target: last_updated, then doc_id."""
    cols = [*COLUMNS, "doc_id"]
    both = batch.select(*cols) if target is None else batch.select(*cols).unionByName(target.select(*cols))
    return newest(both, ["shipment_id"], ["last_updated", "doc_id"])


class NewestVersion(StatefulProcessor):
    """Passes on a shipment's newest version when it changes; forgets the shipment when no version came for a while."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.known = handle.getValueState("known", "updated long, doc_id long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        version = lambda r: (r["updated"], r["doc_id"])
        newest = max(rows, key=version)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentWatermarkInMs() + LATENESS_MS)
        if not self.known.exists() or version(newest) > tuple(self.known.get()):
            self.known.update(version(newest))
            yield newest

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.known.clear()
        return iter(())


def stream_late_updates(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                        max_files: int | None = None) -> str:
    """Keep the newest version of each shipment in an upserted table, tolerating 7 days of lateness.

    Keyed state holds which version of a shipment is the newest, so documents landed twice and older versions go no
    further, and a micro-batch rewrites only the parts of the table that hold changed shipments.  State is dropped seven
    days after a shipment's last document; a version that comes later still is compared with the table itself, so
    replays and restarts change nothing.  Returns the target folder.
    """
    out, checkpoint = stream_dirs(spark, "stream_late_updates", out, checkpoint)
    # Watermarks need a zoned timestamp; the cast keeps the wall-clock order.
    versions = shipment_versions(table_stream(spark, root, "marketplace_docs", max_files)).select(
        *COLUMNS, "doc_id", F.coalesce(F.unix_micros(F.col("last_updated").cast("timestamp_ltz")), F.lit(-(1 << 62))).alias("updated"),
        F.col("fetched_at").cast("timestamp_ltz").alias("event_time")).withWatermark("event_time", LATENESS)
    schema = versions.schema
    changed = versions.groupBy("shipment_id").transformWithState(NewestVersion(), schema, "Update", "EventTime")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_tables({"shipments": sinks.Change(batch.checkpoint(), ["shipment_id"], newest_wins)}, out)

    run_available(changed, handle, checkpoint, mode="update", keyed_state=True)
    return out


def current_shipments(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_table_at(spark, os.path.join(out, "shipments")).select(*COLUMNS)
