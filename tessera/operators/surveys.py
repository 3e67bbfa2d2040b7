"""Survey change capture: audit events after a cursor select the responses to merge.

The audit log is append-only and keyed by an increasing ``auditid``, so the
cursor filter reaches the Parquet scan and each run reads only its tail.
Changed keys are reduced with a hash aggregation (one row per key, combined
map-side) before they meet the response table, so a key with thousands of
events costs no more than one with a single event.  Deleted responses never
propagate: only keys still present are merged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.structs import newest
from ..functions.times import ts_lit

# Columns of the responses target (scores and comments) and of the e-mail target.
RESPONSE_COLUMNS = (
    "score", "dificuldade", "recomenda", "navegacao", "entrega", "atendimento",
    "dificuldade_observacao", "navegacao_observacao", "entrega_observacao", "atendimento_observacao",
)
EMAIL_COLUMNS = ("cod_pedidov", "filial", "cod_filial", "data_criacao")

DEFAULT_JOB = "nps_emailNps"
OUTPUT_TABLE = "respostas_nps"

# Run outcomes by severity: any failure outranks a success, which outranks "nothing to do".
OUTCOME_SEVERITY = {"allClear": 0, "Success": 1, "failed": 2}


def audit_since(audit: DataFrame, cursor: int | None) -> DataFrame:
    """Audit rows after the cursor (all rows when the cursor is NULL)."""
    return audit if cursor is None else audit.filter(F.col("auditid") > F.lit(cursor))


def changed_keys(audit: DataFrame, cursor: int | None = None) -> DataFrame:
    """Per changed key, its newest event: latest eventdate, then highest auditid."""
    a = audit_since(audit, cursor).select("id_nps", "auditid", "eventdate")
    return newest(a, ["id_nps"], ["eventdate", "auditid"]).select("id_nps", "auditid", "eventdate")


def _changed(nps: DataFrame, audit: DataFrame, cursor: int | None) -> DataFrame:
    k = changed_keys(audit, cursor).select("id_nps", F.col("auditid").alias("_audit"))
    return nps.join(k, "id_nps", "inner")


def changed_responses(nps: DataFrame, audit: DataFrame, cursor: int | None = None) -> DataFrame:
    """Current scores and comments of the changed keys still present, with the chosen event's auditid."""
    j = _changed(nps, audit, cursor)
    return j.select(
        F.col("id_nps").alias("ID_NPS"), *[F.col(c).alias(c.upper()) for c in RESPONSE_COLUMNS],
        F.col("_audit").alias("auditId"),
    )


def changed_emails(nps: DataFrame, audit: DataFrame, cursor: int | None = None) -> DataFrame:
    """Order, branch number and creation date of the changed keys, for the e-mail target."""
    j = _changed(nps, audit, cursor)
    return j.select(
        F.col("id_nps").alias("ID_NPS"), F.col("cod_pedidov").alias("COD_PEDIDOV"),
        F.col("filial").cast("bigint").alias("NUM_FILIAL"), F.lit(None).cast("string").alias("FILIAL"),
        F.col("cod_filial").alias("COD_FILIAL"), F.col("data_criacao").alias("DATA_CRIACAO"),
        F.col("_audit").alias("auditId"),
    )


def new_cursor(audit: DataFrame, cursor: int | None) -> int | None:
    """The largest auditid after the cursor, or the old cursor when nothing changed (one scalar)."""
    top = audit_since(audit, cursor).agg(F.max("auditid")).first()[0]
    return cursor if top is None else int(top)


def sync_delta(nps: DataFrame, audit: DataFrame, cursor: int | None, advanced: int | None) -> DataFrame:
    """Current values of every changed key still present, stamped with the run's new cursor."""
    keys = audit_since(audit, cursor).select("id_nps").distinct()
    return nps.join(keys, "id_nps", "left_semi").select(
        "id_nps", *RESPONSE_COLUMNS, *EMAIL_COLUMNS, F.lit(advanced).cast("bigint").alias("new_cursor"),
    )


def responses_target_rows(delta: DataFrame) -> DataFrame:
    return delta.select("id_nps", *RESPONSE_COLUMNS)


def emails_target_rows(delta: DataFrame) -> DataFrame:
    return delta.select("id_nps", *EMAIL_COLUMNS)


def run_log_success(changed_rows: DataFrame, run_ts: dt.datetime, advanced: int | None,
                    job: str = DEFAULT_JOB, output_table: str = OUTPUT_TABLE) -> DataFrame:
    """One success-log row: rows extracted and the cursor the run advances to."""
    return changed_rows.agg(F.count(F.lit(1)).cast("bigint").alias("runRowNumber")).select(
        F.lit(job).alias("runFile"), ts_lit(run_ts).alias("runStartTime"),
        F.lit(output_table).alias("runOutputTable"), "runRowNumber",
        F.lit("auditId").alias("identifier"), F.lit(advanced).cast("bigint").alias("identifierValue"),
    )


def last_cursor(run_log: DataFrame) -> DataFrame:
    """Each job's cursor name and value from its newest run-log row (highest runID)."""
    return newest(run_log, ["runFile"], ["runID"]).select("runFile", "identifier", "identifierValue")


def run_status(outcomes: DataFrame) -> DataFrame:
    """Fold per-target outcomes of each run into ``failed``, ``Success`` or ``allClear``.

    ``outcomes`` holds (runID, target, outcome).  A run whose any target
    failed is ``failed`` and may merge nothing; otherwise ``Success`` when some
    target changed, else ``allClear``.
    """
    sev = F.lit(None).cast("int")
    for name, rank in OUTCOME_SEVERITY.items():
        sev = F.when(F.col("outcome") == name, F.lit(rank)).otherwise(sev)
    g = outcomes.groupBy("runID").agg(F.max(sev).alias("_sev"), F.count(F.lit(1)).alias("targets"))
    label = F.lit(None).cast("string")
    for name, rank in OUTCOME_SEVERITY.items():
        label = F.when(F.col("_sev") == rank, F.lit(name)).otherwise(label)
    return g.select("runID", label.alias("status"), (F.col("_sev") < OUTCOME_SEVERITY["failed"]).alias("merge_allowed"),
                    "targets")


def nps_by_branch(nps: DataFrame) -> DataFrame:
    """Net promoter score of each branch and month of creation: the share of scores from 9 less that of scores up to 6.

    Missing scores and those outside 0 to 10 don't count; answers without a branch form a group of their own.
    """
    score = F.col("score")
    counts = nps.filter(score.between(0, 10)).groupBy("filial", F.trunc("data_criacao", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("respostas"), F.count_if(score >= 9).alias("promotores"),
        F.count_if(score.between(7, 8)).alias("neutros"), F.count_if(score <= 6).alias("detratores"),
    )
    return counts.withColumn("nps", 100.0 * (F.col("promotores") - F.col("detratores")) / F.col("respostas"))


def audit_anomalies(nps: DataFrame, audit: DataFrame, span: int = 1_000_000) -> DataFrame:
    """Failures found in the audit log: events dated before the key's previous event, and deleted keys.

    The ordering check runs in spans of ``span`` audit ids, so that a key with many
    events isn't one sorted task; the first event of a span is held against the
    key's last event before it.  The deleted-key check is an anti join against
    the current responses.
    """
    keys = ["id_nps", "_span"]
    events = audit.select("id_nps", "auditid", "eventdate", F.floor(F.col("auditid") / span).alias("_span"))
    before = F.lag("_last").over(Window.partitionBy("id_nps").orderBy("_span"))
    ends = events.groupBy(*keys).agg(F.max_by("eventdate", "auditid").alias("_last")).select(*keys, before.alias("_before"))
    w = Window.partitionBy(*keys).orderBy("auditid")
    events = events.withColumn("_prev", F.lag("eventdate").over(w)).withColumn("_at", F.row_number().over(w))
    late = events.join(ends, keys).filter(
        F.col("eventdate") < F.when(F.col("_at") == 1, F.col("_before")).otherwise(F.col("_prev"))
    ).select("id_nps", "auditid", "eventdate", F.lit("EVENT_OUT_OF_ORDER").alias("reason"))
    last = newest(audit.select("id_nps", "auditid", "eventdate"), ["id_nps"], ["auditid"])
    gone = last.join(nps.select("id_nps"), "id_nps", "left_anti").select(
        "id_nps", "auditid", "eventdate", F.lit("KEY_DELETED").alias("reason"))
    return late.unionByName(gone)


# Catalogue of run failures: description, procedure, retry hint and severity (1 low .. 5 high).
ERROR_CATALOGUE: Mapping[str, tuple[str, str, str, int]] = {
    "EVENT_OUT_OF_ORDER": ("Audit event dated before the previous event of the same key",
                           "Order by auditid, not eventdate, when replaying", "no retry needed", 2),
    "KEY_DELETED": ("Audited key no longer exists in the responses table",
                    "Deletes do not propagate; keep the target row", "no retry needed", 1),
    "MERGE_FAILED": ("A target merge failed; both merges were blocked",
                     "Fix the target and rerun from the logged cursor", "retry the run", 4),
    "SOURCE_UNAVAILABLE": ("The source could not be read", "Check the source connection",
                           "retry in 15 minutes", 5),
}


def run_log_errors(failures: DataFrame, run_ts: dt.datetime, job: str = DEFAULT_JOB) -> DataFrame:
    """Each failure with its catalogue description, procedure, retry hint and severity.

    The catalogue is a handful of rows, so it is broadcast; unknown reasons
    keep NULL descriptions and severity 3.
    """
    spark = failures.sparkSession
    cat = F.broadcast(spark.createDataFrame(
        [(k, *v) for k, v in ERROR_CATALOGUE.items()],
        "reason string, description string, procedure string, retry string, severity int",
    ))
    j = failures.join(cat, "reason", "left")
    return j.select(
        F.lit(job).alias("runFile"), ts_lit(run_ts).alias("runStartTime"), "reason",
        *[c for c in failures.columns if c != "reason"],
        "description", "procedure", "retry", F.coalesce("severity", F.lit(3)).alias("severity"),
    )
