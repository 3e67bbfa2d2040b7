"""Survey change-capture jobs: extracts, the two-target incremental sync, and its logs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import surveys as S
from ..sources import sinks
from ..sources.tables import Tables

DEFAULT_RUN_TS = dt.datetime(2024, 7, 1)


def _t(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t.nps_responses, t.nps_audit


def changed_keys(spark: SparkSession, root: str, cursor: int | None = None) -> DataFrame:
    return S.changed_keys(Tables(spark, root).nps_audit, cursor)


def changed_responses(spark: SparkSession, root: str, cursor: int | None = None) -> DataFrame:
    return S.changed_responses(*_t(spark, root), cursor)


def changed_emails(spark: SparkSession, root: str, cursor: int | None = None) -> DataFrame:
    return S.changed_emails(*_t(spark, root), cursor)


def incremental_sync(spark: SparkSession, root: str, cursor: int | None = None) -> DataFrame:
    """The rows one sync run merges: current values of the changed keys, with the new cursor."""
    nps, audit = _t(spark, root)
    return S.sync_delta(nps, audit, cursor, S.new_cursor(audit, cursor))


def run_log_success(spark: SparkSession, root: str, cursor: int | None = None, run_ts=DEFAULT_RUN_TS,
                    job: str = S.DEFAULT_JOB) -> DataFrame:
    nps, audit = _t(spark, root)
    return S.run_log_success(S.changed_responses(nps, audit, cursor), run_ts, S.new_cursor(audit, cursor), job)


def nps_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return S.nps_by_branch(Tables(spark, root).nps_responses)


def audit_failures(spark: SparkSession, root: str) -> DataFrame:
    return S.audit_anomalies(*_t(spark, root))


def run_log_errors(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The audit log's anomalies described from the error catalogue, as error-log rows."""
    return S.run_log_errors(audit_failures(spark, root), run_ts)


def logged_cursor(spark: SparkSession, run_log_path: str, job: str = S.DEFAULT_JOB) -> int | None:
    log = sinks.read_if_exists(spark, run_log_path)
    if log is None:
        return None
    row = S.last_cursor(log).filter(F.col("runFile") == job).first()
    return None if row is None else row["identifierValue"]


def run_incremental_sync(spark: SparkSession, root: str, out: str, run_ts: dt.datetime,
                         job: str = S.DEFAULT_JOB) -> dict:
    """One change-capture run: read after the logged cursor, merge both targets, then log the cursor.

    Both targets are written as new versions that become current together, so
    a failure in either leaves both and the cursor as they were; the failure
    is logged and re-raised.  The success row with
    the new cursor is written last.  With no changes the old cursor is
    logged again.
    """
    nps, audit = _t(spark, root)
    log_path = os.path.join(out, "run_log")
    cursor = logged_cursor(spark, log_path, job)
    advanced = S.new_cursor(audit, cursor)
    delta = S.sync_delta(nps, audit, cursor, advanced).checkpoint(eager=True)
    targets = {"respostas_nps": S.responses_target_rows(delta), "emails_nps": S.emails_target_rows(delta)}
    rows = delta.count()
    if rows:
        try:
            sinks.upsert_tables({name: sinks.Change(src, ["id_nps"]) for name, src in targets.items()}, out)
        except Exception:
            fail = spark.createDataFrame([("MERGE_FAILED", cursor)], "reason string, cursor bigint")
            sinks.write_append(S.run_log_errors(fail, run_ts, job), os.path.join(out, "run_log_errors"))
            raise
    log = S.run_log_success(S.responses_target_rows(delta), run_ts, advanced, job).withColumn(
        "runID", F.lit(int(run_ts.timestamp() * 1_000_000)).cast("bigint"))
    sinks.write_append(log, log_path)
    return {"rows": rows, "cursor": advanced}
