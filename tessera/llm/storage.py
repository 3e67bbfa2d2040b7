"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path below the session's checkpoint folder, which the driver and all executors share."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{folder}/{name}-{uuid.uuid4()}"


def written(df: DataFrame, name: str = "table") -> DataFrame:
    """The rows of ``df`` read back from Parquet: later jobs start there, and lost executors cost no recomputing.

    Smaller on disk than ``checkpoint()`` for wide or long tables.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hand_over_fewer_rows(df: DataFrame, rows: int = 1000) -> DataFrame:
    """Let Python workers take ``rows`` long texts at a time instead of Spark's default 10,000, and return ``df``.

    This sets ``spark.sql.execution.arrow.maxRecordsPerBatch`` of the session, unless it differs from the default.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if conf.get(name) == "10000":
        conf.set(name, str(rows))
    return df
