"""Ties between shipment versions, and feeds without a name, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from tessera.operators.ingest import ingest_numbered_pages
from tessera.streaming import shipments


def test_the_last_document_wins_a_tie(spark, small, tmp_path):
    schema = spark.read.parquet(os.path.join(small, "marketplace_docs.parquet")).schema
    body = lambda status: json.dumps({"id": 5, "order_id": 1, "status": status, "last_updated": "2023-11-10T00:00:00.000-03:00"})
    rows = [{"doc_id": i, "doc_type": "shipment", "client_id": "S", "fetched_at": dt.datetime(2023, 11, 11), "body": body(s)}
            for i, s in enumerate("aba", 1)]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(
        str(tmp_path / "land" / "marketplace_docs.parquet"))
    out = shipments.stream_late_updates(spark, str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "progress"))
    assert [r.status for r in shipments.current_shipments(spark, out).collect()] == ["a"]


def land(spark, folder, rows, schema):
    """Made-up shipment documents, landed as one more file."""
    body = lambda i, status, day: json.dumps({"id": i, "order_id": i, "status": status, "last_updated": f"2023-11-{day:02}T00:00:00"})
    docs = [{"doc_id": d, "doc_type": "shipment", "client_id": "S", "fetched_at": dt.datetime(2023, 11, fetched), "body": body(i, s, day)}
            for d, i, s, day, fetched in rows]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in docs], schema).coalesce(1).write.mode("append").parquet(folder)


def test_only_changed_shipments_are_written(spark, small, tmp_path, monkeypatch):
    schema = spark.read.parquet(os.path.join(small, "marketplace_docs.parquet")).schema
    table, out, progress = (str(tmp_path / n) for n in ("land/marketplace_docs.parquet", "out", "progress"))
    passed_on, upsert = [], shipments.sinks.upsert_tables

    def spied(changes, folder):
        passed_on.extend((r.shipment_id, r.status) for r in changes["shipments"].rows.collect())
        upsert(changes, folder)

    monkeypatch.setattr(shipments.sinks, "upsert_tables", spied)
    run = lambda: shipments.stream_late_updates(spark, str(tmp_path / "land"), out, progress)
    land(spark, table, [(1, 1, "sent", 2, 2), (2, 1, "ready", 1, 2), (3, 2, "sent", 2, 2)], schema)
    run()
    land(spark, table, [(4, 1, "sent", 2, 3), (5, 1, "lost", 1, 3), (6, 2, "delivered", 3, 3)], schema)
    run()
    land(spark, table, [(7, 3, "sent", 28, 28)], schema)  # four weeks later: what is known of the others may go
    run()
    land(spark, table, [(8, 2, "sent", 2, 29), (9, 1, "delivered", 29, 29)], schema)
    run()
    assert sorted(passed_on[:3]) == [(1, "sent"), (2, "delivered"), (2, "sent")] and (1, "lost") not in passed_on
    got = {r.shipment_id: r.status for r in shipments.current_shipments(spark, out).collect()}
    assert got == {1: "delivered", 2: "delivered", 3: "sent"}


def test_pages_of_an_unnamed_feed_are_kept(spark):
    pages = spark.createDataFrame([(None, 1, [(7,)]), (None, 2, []), (None, 3, [(8,)]), ("f", 1, [(9,)])],
                                  "feed string, page int, rows array<struct<x: int>>")
    assert sorted(r.x for r in ingest_numbered_pages(pages).collect()) == [7, 9]
