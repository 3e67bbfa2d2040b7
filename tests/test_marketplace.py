"""Marketplace tables against plain SQL over the landed documents, and the sinks they use."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comparing import duck, same_rows
from tessera.functions.structs import ColumnCollision, flatten
from tessera.operators import marketplace as M
from tessera.operators import reference_sql
from tessera.plans import marketplace as P
from tessera.sources import sinks


@pytest.mark.parametrize("name", [
    "marketplace_order_versions", "payments_summary", "order_page_coverage", "reputation_summary",
    "refresh_recent_orders", "delivery_punctuality",
])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    got = getattr(P, name)(spark, root).collect()
    want = duck(root, reference_sql(name))
    same_rows(got, want)


DOCS_SCHEMA = "doc_id bigint, doc_type string, client_id string, page_offset bigint, fetched_at timestamp_ntz, body string"


def _page(total, offset, orders):
    return json.dumps({"paging": {"total": total, "offset": offset, "limit": 50}, "results": orders})


def _order(oid, status, ship=None, payments=(), items=()):
    return {"id": oid, "status": status, "date_created": "2023-11-05T10:00:00.000-04:00",
            "last_updated": "2023-11-06T10:00:00.000-03:00", "total_amount": 10.5, "currency_id": "BRL",
            "buyer": {"id": 7, "nickname": "B"}, "seller": {"id": 1},
            "payments": list(payments), "order_items": list(items),
            "shipping": {"id": ship} if ship is not None else {}, "tags": []}


def _docs(spark):
    t0 = dt.datetime(2023, 11, 10, 8)
    later = dt.datetime(2023, 11, 12, 8)
    pay = {"id": 900, "order_id": 1, "status": "pending", "date_approved": None}
    pay2 = dict(pay, status="approved", date_approved="2023-11-12T01:02:03.000-03:00")
    newer = _page(1, 0, [_order(1, "shipped", 50, [pay2], [{"item": {"id": "I"}, "quantity": 2}])])
    rows = [
        # order 1 fetched twice; the later document carries the approved payment
        (1, "orders_page", "S1", 0, t0, _page(2, 0, [_order(1, "paid", 50, [pay]), _order(2, "paid")])),
        (2, "orders_page", "S1", 0, later, newer),
        # the same page landed twice
        (3, "orders_page", "S1", 0, later, newer),
        # a page with an unreadable total and no results
        (4, "orders_page", "S2", 0, t0, '{"paging": {"total": "x"}, "results": []}'),
        (5, "shipment", "S1", None, t0, json.dumps({"id": 50, "order_id": 1, "status": "ready",
                                                     "last_updated": "2023-11-10T00:00:00.000-03:00"})),
        (6, "shipment", "S1", None, later, json.dumps({"id": 50, "order_id": 1, "status": "shipped",
                                                        "last_updated": "2023-11-11T00:00:00.000-03:00"})),
        (7, "seller", "S1", None, t0, json.dumps({"id": 1, "seller_reputation": {"level_id": "5_green"}})),
        (8, "seller", "S1", None, t0, json.dumps({"id": 1, "seller_reputation": {"level_id": "5_green"}})),
    ]
    return spark.createDataFrame(rows, DOCS_SCHEMA)


def test_newest_versions_and_summaries(spark):
    docs = _docs(spark)
    heads = {r["id"]: r for r in M.order_headers(docs).collect()}
    assert heads[1]["status"] == "shipped" and heads[1]["shipping_id"] == 50
    assert heads[2]["shipping_id"] is None
    assert heads[1]["date_created"] == dt.datetime(2023, 11, 5, 10)
    pays = M.payments_summary(docs).collect()
    assert [(r.result_payment_status, r.result_payment_approvation_date) for r in pays] == [
        ("approved", dt.datetime(2023, 11, 12, 1, 2, 3))]
    ships = {r.result_order_id: r for r in M.shipments_summary(docs).collect()}
    assert ships[1].result_shipment_status == "shipped"
    assert ships[2].result_shipment_id == 0 and ships[2].result_shipment_status is None
    items = M.order_items(docs).collect()
    assert [(r.order_id, r.position, r.item_id, r.quantity) for r in items] == [(1, 0, "I", 2)]
    assert M.reputation_summary(docs).count() == 1
    cov = {r.client_id: r for r in M.order_page_coverage(docs).collect()}
    assert cov["S2"].page_total == 0 and cov["S2"].complete


def test_raw_tables(spark):
    docs = _docs(spark)
    pay, = M.payments_raw(docs).collect()
    assert (pay["id"], pay["order_id"], pay["status"], pay["date_approved"]) == (900, 1, "approved", dt.datetime(2023, 11, 12, 1, 2, 3))
    ship, = M.shipments_raw(docs).collect()
    assert (ship["id"], ship["status"], ship["last_updated"]) == (50, "shipped", dt.datetime(2023, 11, 11))
    seller, = M.reputation_raw(docs).collect()
    assert (seller["seller_reputation_level_id"], seller["result_date"]) == ("5_green", "10/11/2023 08:00:00")


def test_sync_writes_every_table_and_adds_no_history_twice(spark, tmp_path):
    docs, root, out = _docs(spark), str(tmp_path), str(tmp_path / "out")
    docs.write.parquet(f"{root}/marketplace_docs.parquet")
    first, again = ({r["table"]: r["rows"] for r in P.marketplace_sync(spark, root, out).collect()} for _ in range(2))
    upserted = {"payments_summary": 1, "shipments_summary": 2, "payments_raw": 1, "shipments_raw": 1}
    assert first == upserted | {"reputation_summary": 1, "reputation_raw": 1}
    assert again == upserted | {"reputation_summary": 0, "reputation_raw": 0}
    for name, df in P.sync_tables(docs).items():
        path = os.path.join(out, name)
        kept = sinks.read_table_at(spark, path) if name in P.SYNC_UPSERTS else spark.read.parquet(path)
        same_rows(kept.select(*df.columns).collect(), df.collect())


def test_flatten_rejects_collisions(spark):
    schema = T.StructType([
        T.StructField("a", T.StructType([T.StructField("b_c", T.StringType())])),
        T.StructField("a_b", T.StructType([T.StructField("c", T.StringType())])),
        T.StructField("xs", T.ArrayType(T.StringType())),
    ])
    df = spark.createDataFrame([(("1",), ("2",), ["x"])], schema)
    with pytest.raises(ColumnCollision):
        flatten(df)
    assert flatten(df.drop("a_b")).columns == ["a_b_c"]


def test_upsert_updates_inserts_and_keeps(spark, tmp_path):
    path = os.path.join(str(tmp_path), "t")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    sinks.upsert(first, path, ["k"])
    second = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], "k bigint, v string")
    out = sinks.upsert(second, path, ["k"]).collect()
    same_rows(out, [(1, "a"), (2, None), (3, "c"), (None, "n"), (None, "m")])
    # rerunning the same source changes nothing (NULL keys never match, so only they repeat)
    again = sinks.upsert(second.filter("k is not null"), path, ["k"]).collect()
    same_rows(again, [(1, "a"), (2, None), (3, "c"), (None, "n"), (None, "m")])


def files_below(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_upsert_rewrites_only_the_parts_it_touches(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k long, v string"
    rows = spark.createDataFrame([(i, "old") for i in range(200)] + [(None, "unkeyed")], schema)
    sinks.write_replace(rows, path)  # a table without parts is split by its first upsert
    sinks.upsert(spark.createDataFrame([(0, "old")], schema), path, ["k"], parts=8)
    before = set(sinks.current_versions(spark, str(tmp_path))["t"])
    files = files_below(path)
    out = sinks.upsert(spark.createDataFrame([(5, "new")], schema), path, ["k"], parts=8)
    after = set(sinks.current_versions(spark, str(tmp_path))["t"])
    assert len(before - after) == len(after - before) == 1 and len(before) == 8
    assert sorted(out.collect(), key=str) == sorted([(i, "new" if i == 5 else "old") for i in range(200)] + [(None, "unkeyed")], key=str)
    assert 0 < sum(spark.read.parquet(f).count() for f in files_below(path) - files) < 60
    # another number of parts, and a new column
    out = sinks.upsert(spark.createDataFrame([(5, "newer", 1), (999, "x", 2)], schema + ", n int"), path, ["k"], parts=3)
    assert out.count() == 202 and out.filter("n is not null").count() == 2
    assert len(sinks.current_versions(spark, str(tmp_path))["t"]) == 3


def test_a_stopped_upsert_keeps_every_table(spark, tmp_path):
    folder, schema = str(tmp_path), "k long, v string"
    one = spark.createDataFrame([(1, "a")], schema)
    sinks.upsert_tables({n: sinks.Change(one, ["k"]) for n in ("a", "b")}, folder)
    two = spark.createDataFrame([(1, "b"), (2, "b")], schema)
    broken = lambda rows, target: rows.withColumn("v", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        sinks.upsert_tables({"a": sinks.Change(two, ["k"]), "b": sinks.Change(two, ["k"], broken)}, folder)
    assert [sinks.read_table_at(spark, os.path.join(folder, n)).collect() for n in ("a", "b")] == [[(1, "a")]] * 2
