"""Positions snapshots loaded as they land."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import snapshots as S
from ..sources import sinks
from .files import run_available, stream_dirs, table_stream


def _new_rows(bad: DataFrame, existing: DataFrame | None, raw: list[str]) -> DataFrame:
    """Quarantine rows not already present (null-safe on the raw columns), so replays add nothing."""
    if existing is None:
        return bad
    cond = None
    for c in raw:
        e = bad[c].eqNullSafe(existing[c])
        cond = e if cond is None else cond & e
    return bad.join(existing, cond, "left_anti")


def stream_snapshot_load(spark: SparkSession, root: str, run_ts: dt.datetime, out: str | None = None,
                         checkpoint: str | None = None) -> str:
    """The files landed since the last run are one snapshot: they replace the typed table together.

    Failed rows join the quarantine once.  The checkpoint records processed
    files, so a restart loads no file twice.
    Returns the target folder.
    """
    out, checkpoint = stream_dirs(spark, "stream_snapshot_load", out, checkpoint)
    landed = table_stream(spark, root, "wms_positions")
    raw = [c if c != "dataconsulta" else "dataconsulta_origem" for c in S.POSITIONS_COLUMNS]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        sinks.write_replace(S.load_positions_snapshot(batch), os.path.join(out, "wms_positions"))
        qpath = os.path.join(out, S.POSITIONS_ATTENTION)
        bad = S.quarantine_positions(batch, run_ts)
        new = _new_rows(bad, sinks.read_if_exists(spark_, qpath), raw).checkpoint(eager=True)
        if not new.isEmpty():
            sinks.write_append(new, qpath)
        log = S.run_log_attention(new, run_ts).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        sinks.upsert(log, os.path.join(out, "run_log_attention"), ["batch_id"])

    run_available(landed, handle, checkpoint)
    return out
