"""File-stream helpers shared by the streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.sinks import scratch_path


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landed under ``root`` (``<name>.parquet`` or a folder).

    The schema is taken from the landed files once, so the stream never infers per batch.
    """
    path = os.path.join(root, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path):
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(root)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(df: DataFrame, handler, checkpoint: str, mode: str = "append", keyed_state: bool = False) -> None:
    """Process everything available through ``handler(batch_df, batch_id)`` and stop.

    Streams with ``keyed_state`` of their own need the RocksDB state store; other streams of the session keep theirs.
    """
    conf = df.sparkSession.conf
    usual = conf.get(STATE_STORE)
    if keyed_state:
        conf.set(STATE_STORE, ROCKS_DB)
    try:
        q = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(mode)
             .trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, usual)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_dirs(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Target and checkpoint folders; fresh ones under the shared checkpoint folder when not given."""
    base = scratch_path(spark, name) if out is None or checkpoint is None else None
    return (out or os.path.join(base, "target")), (checkpoint or os.path.join(base, "checkpoint"))
