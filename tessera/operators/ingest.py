"""Landed API responses into rows: numbered pages, per-branch report payloads and answers by key.

Responses are landed as tables first (one row per page or response), so
these are ordinary DataFrame transformations: no request is made here and
no page is fetched twice when a job is rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingest_numbered_pages(pages: DataFrame, feed: str = "feed", page: str = "page", rows: str = "rows") -> DataFrame:
    """Concatenate pages 1, 2, … of each feed up to its first empty page, keeping arrival order.

    The cut-off is the smallest page number whose row list is empty or NULL
    (computed per feed as an aggregate); pages at or after it are dropped,
    so a stale page landed after the end never leaks in.  Output rows carry
    ``page`` and ``position`` so that arrival order survives any shuffle.
    """
    empty = (F.col(rows).isNull()) | (F.size(rows) == 0)
    cut = pages.groupBy(feed).agg(F.min(F.when(empty, F.col(page))).alias("_cut"))
    cut = cut.withColumnRenamed(feed, "_feed")  # a NULL feed is a feed of its own
    kept = pages.join(cut, F.col(feed).eqNullSafe(F.col("_feed"))).filter(
        F.col("_cut").isNull() | (F.col(page) < F.col("_cut")))
    return kept.select(feed, page, F.posexplode(rows).alias("position", "_r")).select(
        feed, page, F.col("position").cast("int").alias("position"), "_r.*")


def split_responses(responses: DataFrame, status: str = "status") -> tuple[DataFrame, DataFrame]:
    """Successful (HTTP 200) and failed responses."""
    ok = F.coalesce(F.col(status) == 200, F.lit(False))
    return responses.filter(ok), responses.filter(~ok)


def ingest_branch_payloads(responses: DataFrame, value_schema: str, branch: str = "numfilial",
                           period: str = "periodo") -> tuple[DataFrame, DataFrame]:
    """Rows under ``value`` of each successful response, tagged with its branch and period; failures apart.

    ``value_schema`` is the element type of ``value``.  Failed responses are
    returned as the error path (branch, period, status, body) for the run log.
    """
    ok, failed = split_responses(responses)
    parsed = ok.select(branch, period, F.from_json("body", f"struct<value:array<{value_schema}>>").alias("_b"))
    rows = parsed.select(branch, period, F.inline("_b.value"))
    return rows, failed.select(branch, period, "status", "body")


# HTTP statuses of a server that is busy: the request is sent again.
BUSY = (503, 504)


def fetch_by_key(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Each distinct requested key (``tipo, chave``) with its newest answer among the landed replies.

    Busy replies aren't answers.  ``next_step`` says what the next run does with a key: ``keep`` a successful answer,
    ``fetch`` it (never answered), ``retry`` it (only busy replies so far) or ``give up`` (its newest answer is an error).
    NULL keys, also those written as ``None``, are skipped.  Replies are reduced to one row per key before the join, so a
    key that is asked again and again costs one row.
    """
    key = ["tipo", "chave"]
    asked = requests.filter(F.col("chave").isNotNull() & ~F.trim("chave").isin("", "None")).select(*key).distinct()
    busy = F.coalesce(F.col("status_code").isin(*BUSY), F.lit(True))
    newest = F.struct("recebido_em", "log_id")
    answers = replies.groupBy(*key).agg(
        F.max_by(F.struct("status_code", "recebido_em", "corpo"), F.when(~busy, newest)).alias("answer"),
        F.count_if(busy).alias("busy_replies"))
    status = F.col("answer.status_code")
    step = F.when(F.col("busy_replies").isNull(), "fetch").when(status.isNull(), "retry").when(status == 200, "keep").otherwise("give up")
    return asked.join(answers, key, "left").select(
        *key, "answer.*", F.coalesce("busy_replies", F.lit(0)).alias("busy_replies"), step.alias("next_step"))
