"""Change capture: cursor semantics, split runs, failed merges and the restartable stream."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from comparing import duck, same_rows
from tessera.operators import surveys as S
from tessera.plans import surveys as P
from tessera.sources import sinks
from tessera.streaming import changes

AUDIT = "auditid bigint, id_nps bigint, eventdate timestamp_ntz"


def _audit(spark, rows):
    return spark.createDataFrame(rows, AUDIT)


def test_changed_keys_after_cursor(spark):
    d = dt.datetime(2024, 1, 1)
    a = _audit(spark, [(10, 1, d), (11, 1, d + dt.timedelta(1)), (12, 2, d), (13, 1, d + dt.timedelta(2)),
                       # an event dated before the previous one of its key; the newest by date wins
                       (14, 2, d - dt.timedelta(5))])
    got = S.changed_keys(a, 10).collect()
    same_rows(got, [(1, 13, d + dt.timedelta(2)), (2, 12, d)])
    assert S.new_cursor(a, 10) == 14
    assert S.new_cursor(a, 14) == 14
    assert S.changed_keys(a, 14).count() == 0


def _copy_tables(src: str, dst: str, names=("nps_audit", "nps_responses")):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src, f"{n}.parquet"), os.path.join(dst, f"{n}.parquet"))


def _targets(spark, out):
    r = sinks.read_table_at(spark, os.path.join(out, "respostas_nps")).collect()
    e = sinks.read_table_at(spark, os.path.join(out, "emails_nps")).collect()
    return r, e


def test_split_runs_equal_one_run(spark, small, tmp_path):
    """Two runs with an advancing cursor leave the same targets as one run over the whole log."""
    root = str(tmp_path / "land")
    _copy_tables(small, root)
    audit = spark.read.parquet(os.path.join(root, "nps_audit.parquet"))
    ids = sorted(r[0] for r in audit.select("auditid").collect())
    mid = ids[len(ids) // 2]
    # the first run sees the first half of the log only
    half = str(tmp_path / "half")
    os.makedirs(half)
    audit.filter(f"auditid <= {mid}").write.parquet(os.path.join(half, "nps_audit.parquet"))
    shutil.copy(os.path.join(root, "nps_responses.parquet"), os.path.join(half, "nps_responses.parquet"))

    split, whole = str(tmp_path / "split"), str(tmp_path / "whole")
    t = dt.datetime(2024, 7, 1)
    first = P.run_incremental_sync(spark, half, split, t)
    assert first["cursor"] == mid
    second = P.run_incremental_sync(spark, root, split, t + dt.timedelta(hours=1))
    assert second["cursor"] == ids[-1]
    P.run_incremental_sync(spark, root, whole, t)
    for a, b in zip(_targets(spark, split), _targets(spark, whole)):
        same_rows(a, b)
    # a rerun with nothing new changes nothing and logs the same cursor again
    again = P.run_incremental_sync(spark, root, split, t + dt.timedelta(hours=2))
    assert again == {"rows": 0, "cursor": ids[-1]}
    assert P.logged_cursor(spark, os.path.join(split, "run_log")) == ids[-1]


def test_failed_second_write_keeps_both_targets_and_cursor(spark, small, tmp_path, monkeypatch):
    half, out = str(tmp_path / "half"), str(tmp_path / "out")
    _copy_tables(small, half, ("nps_responses",))
    audit = spark.read.parquet(os.path.join(small, "nps_audit.parquet"))
    audit.filter("auditid % 2 = 0").write.parquet(os.path.join(half, "nps_audit.parquet"))
    first = P.run_incremental_sync(spark, half, out, dt.datetime(2024, 7, 1))
    before = _targets(spark, out)
    audit.withColumn("auditid", audit.auditid + 10**6).write.mode("overwrite").parquet(os.path.join(half, "nps_audit.parquet"))

    # stopped after the first target's new version was written, and then before the switch
    real = sinks.merged
    broken = lambda src, target, keys, *rest: (
        src.selectExpr("assert_true(false, 'target unavailable') AS id_nps") if "filial" in src.columns
        else real(src, target, keys, *rest))
    for name, stand_in in (("merged", broken), ("commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))):
        with monkeypatch.context() as patch, pytest.raises(Exception):
            patch.setattr(sinks, name, stand_in)
            P.run_incremental_sync(spark, half, out, dt.datetime(2024, 7, 2))
        for a, b in zip(_targets(spark, out), before):
            same_rows(a, b)
        assert P.logged_cursor(spark, os.path.join(out, "run_log")) == first["cursor"]
    errors = spark.read.parquet(os.path.join(out, "run_log_errors")).collect()
    assert [r.reason for r in errors] == ["MERGE_FAILED"] * 2 and errors[0].severity == 4
    assert P.run_incremental_sync(spark, half, out, dt.datetime(2024, 7, 3))["cursor"] > first["cursor"]


def test_columns_set_on_insert_or_update_only(spark):
    schema = "k int, a string, b string, c string"
    target = spark.createDataFrame([(1, "old", "old", "old")], schema)
    source = spark.createDataFrame([(1, "new", "new", "new"), (2, "new", "new", "new")], schema)
    got = sinks.merged(source, target, ["k"], insert_only=["a"], update_only=["b"]).collect()
    same_rows(got, [(1, "old", "new", "new"), (2, "new", None, "new")])


def test_stream_restart_matches_batch(spark, small, tmp_path):
    """Two audit files landed between two stream runs give the batch result, with no key lost or doubled."""
    land = str(tmp_path / "land")
    os.makedirs(os.path.join(land, "nps_audit.parquet"))
    audit = spark.read.parquet(os.path.join(small, "nps_audit.parquet"))
    nps = spark.read.parquet(os.path.join(small, "nps_responses.parquet"))
    top = audit.agg({"auditid": "max"}).first()[0]
    audit.filter(f"auditid <= {top // 2}").write.mode("append").parquet(os.path.join(land, "nps_audit.parquet"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    changes.stream_change_upsert(spark, land, nps, out, ck)
    audit.filter(f"auditid > {top // 2}").write.mode("append").parquet(os.path.join(land, "nps_audit.parquet"))
    changes.stream_change_upsert(spark, land, nps, out, ck)
    got = changes.current_targets(spark, out).collect()
    want = P.incremental_sync(spark, small).collect()
    same_rows(got, want)


@pytest.mark.parametrize("span", [3, 1_000_000])
def test_events_out_of_order_match_sql_whatever_the_span(spark, small, span):
    nps, audit = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("nps_responses", "nps_audit"))
    got = S.audit_anomalies(nps, audit, span).filter("reason = 'EVENT_OUT_OF_ORDER'").select("auditid").collect()
    same_rows(got, duck(small, """
        SELECT auditid FROM nps_audit
        QUALIFY eventdate < lag(eventdate) OVER (PARTITION BY id_nps ORDER BY auditid)"""))
