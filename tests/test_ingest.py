"""Numbered-page concatenation and per-branch payload ingestion on small landed responses."""

from __future__ import annotations

import json

from comparing import same_rows
from tessera.operators.ingest import ingest_branch_payloads, ingest_numbered_pages

PAGES = "feed string, page int, rows array<struct<id:bigint, v:string>>"


def test_pages_stop_at_first_empty_page(spark):
    pages = spark.createDataFrame([
        ("a", 2, [(3, "c")]),
        ("a", 1, [(1, "a"), (2, "b")]),
        ("a", 3, []),
        ("a", 4, [(9, "stale")]),      # landed after the closing page: dropped
        ("b", 1, [(5, "e")]),          # no empty page yet: every page kept
        ("c", 1, None),                # empty at once: nothing
        ("c", 2, [(7, "g")]),
    ], PAGES)
    got = ingest_numbered_pages(pages).orderBy("feed", "page", "position").collect()
    assert [(r.feed, r.page, r.position, r.id) for r in got] == [
        ("a", 1, 0, 1), ("a", 1, 1, 2), ("a", 2, 0, 3), ("b", 1, 0, 5)]


def test_payloads_tagged_and_failures_apart(spark):
    body = json.dumps({"value": [{"nota": "1", "recebimento": 5}, {"nota": "2", "recebimento": -1}]})
    responses = spark.createDataFrame([
        (101, "2023-11", 200, body),
        (102, "2023-11", 503, "busy"),
        (103, "2023-11", 200, json.dumps({"value": []})),
        (104, "2023-11", None, None),
    ], "numfilial bigint, periodo string, status int, body string")
    rows, failed = ingest_branch_payloads(responses, "struct<nota:string, recebimento:bigint>")
    same_rows(rows.collect(), [(101, "2023-11", "1", 5), (101, "2023-11", "2", -1)])
    assert sorted(r.numfilial for r in failed.collect()) == [102, 104]
