"""Survey change capture as a restartable stream over the audit log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import surveys as S
from ..sources import sinks
from .files import run_available, stream_dirs, table_stream


def stream_change_upsert(spark: SparkSession, root: str, nps: DataFrame, out: str | None = None,
                         checkpoint: str | None = None, max_files: int | None = None) -> str:
    """Upsert the current responses of each micro-batch's audited keys into both targets.

    Per micro-batch: distinct keys, their current values (deleted keys give
    none), an upsert of the responses and e-mail targets on ``id_nps``, then
    a cursor row keyed by the batch id.  The three tables switch to their new
    versions together, and replaying a batch changes nothing.  Returns the target folder.
    """
    out, checkpoint = stream_dirs(spark, "stream_change_upsert", out, checkpoint)
    events = table_stream(spark, root, "nps_audit", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        top = batch.agg(F.max("auditid")).first()[0]
        if top is None:
            return
        keys = batch.select("id_nps").distinct()
        delta = nps.join(keys, "id_nps", "left_semi").select("id_nps", *S.RESPONSE_COLUMNS, *S.EMAIL_COLUMNS).checkpoint()
        log = batch.sparkSession.createDataFrame([(batch_id, int(top))], "batch_id bigint, identifierValue bigint")
        sinks.upsert_tables({
            "respostas_nps": sinks.Change(S.responses_target_rows(delta), ["id_nps"]),
            "emails_nps": sinks.Change(S.emails_target_rows(delta), ["id_nps"]),
            "cursor_log": sinks.Change(log, ["batch_id"])}, out)

    run_available(events, handle, checkpoint)
    return out


def current_targets(spark: SparkSession, out: str) -> DataFrame:
    """Both targets joined per key, with the largest logged cursor."""
    r = sinks.read_table_at(spark, os.path.join(out, "respostas_nps"))
    e = sinks.read_table_at(spark, os.path.join(out, "emails_nps"))
    cursor = sinks.read_table_at(spark, os.path.join(out, "cursor_log")).agg(F.max("identifierValue")).first()[0]
    return r.join(e, "id_nps", "inner").select(
        "id_nps", *S.RESPONSE_COLUMNS, *S.EMAIL_COLUMNS, F.lit(cursor).cast("bigint").alias("new_cursor"),
    )
