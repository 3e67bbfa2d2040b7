"""Stream jobs run to completion over a folder of landed tables, returning their final tables.

Each call processes every file available now into fresh target and
checkpoint folders under the shared checkpoint folder; pass ``out`` and
``checkpoint`` to keep progress between runs instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources import sinks
from ..sources.tables import Tables
from ..streaming import changes, shipments, snapshots
from .snapshots import DEFAULT_RUN_TS


def stream_change_upsert(spark: SparkSession, root: str, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    target = changes.stream_change_upsert(spark, root, Tables(spark, root).nps_responses, out, checkpoint)
    return changes.current_targets(spark, target)


def stream_late_updates(spark: SparkSession, root: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    target = shipments.stream_late_updates(spark, root, out, checkpoint)
    return shipments.current_shipments(spark, target)


def stream_snapshot_load(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    target = snapshots.stream_snapshot_load(spark, root, run_ts, out, checkpoint)
    return sinks.read_table_at(spark, os.path.join(target, "wms_positions"))
