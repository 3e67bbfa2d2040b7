"""Huge JSON arrays read in byte ranges: every record once, whatever its text holds."""

from __future__ import annotations

import json
import random

import pytest

from tessera.sources.json_arrays import read_json_array


@pytest.fixture
def small_ranges(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "300")
    yield
    for n, v in old.items():
        spark.conf.set(n, v)


def test_records_survive_ranges_and_odd_text(spark, small_ranges, tmp_path):
    rng = random.Random(1)
    signs = ['"', "\\", "{", "}", "[", "]", ",", "}, {", "\n", "é", "🎉", "a", " ", '"}', '\\"', "]}"]
    rows = [{"id": i, "text": "".join(rng.choice(signs) for _ in range(rng.randrange(30))), "in": {"x": {"y": "}" * (i % 3)}}}
            for i in range(400)] + [{"id": 7, "text": ""}, {"text": None, "id": 7}, {"id": 7, "text": ""}, {}]
    rng.shuffle(rows)
    gap = lambda: rng.choice(["", " ", "\n\t", "\r\n"])
    body = ",".join(gap() + json.dumps(r, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2])) + gap() for r in rows)
    (tmp_path / "a.json").write_text(f" [{body}]\n", encoding="utf-8", newline="")
    (tmp_path / "b.json").write_text("[ ]")
    (tmp_path / "c.json").write_text('[{"id": 1, "text": "}"}]')
    got = read_json_array(spark, str(tmp_path), "id long, text string, `in` struct<x: struct<y: string>>")
    assert got.select("id").rdd.getNumPartitions() > 1
    key = lambda r: (str(r[0]), str(r[1]), str(r[2]))
    want = [(r.get("id"), r.get("text"), r["in"]["x"]["y"] if "in" in r else None) for r in [*rows, {"id": 1, "text": "}"}]]
    assert sorted(((r[0], r[1], r[2] and r[2].x.y) for r in got.collect()), key=key) == sorted(want, key=key)
