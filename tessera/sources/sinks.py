"""Table writers: safe replacement of one or several tables, append, write-if-nonempty and upsert.

A replaced table is a folder of versions.  A new version is written beside the old one, and a row in the parent
folder's ``_commits`` table, written last and in one file, makes it the current one.  A job that stops at any point
leaves the old version in place, and tables that belong together switch together.  Read such tables with
:func:`read_table_at`.  Old versions stay until someone removes them.  One job at a time may write to a folder.

An upserted table is split into parts by a hash of its key.  An upsert writes new versions of the parts that its rows
fall into; the commit names them beside the unchanged parts, whose files are neither read nor written.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Parts of an upserted table: about one for every GB that it will hold.
PARTS = 16
# Between the folders of a version in the commit table.
AND = "\n"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``); never a local temp path."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return os.path.join(shared_dir(spark), "tessera", f"{name}-{uuid.uuid4().hex}")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in (e.getCondition() or "") or "Path does not exist" in str(e):
            return None
        raise


def _commits(spark: SparkSession, folder: str) -> DataFrame | None:
    return read_if_exists(spark, os.path.join(folder, "_commits"))


def commit(spark: SparkSession, folder: str, versions: Mapping[str, str]) -> None:
    """Make written versions (paths below ``folder``, by table name) the current ones, all at once.

    A version may consist of several paths, joined by :data:`AND`.
    """
    log = _commits(spark, folder)
    last = None if log is None else log.agg(F.max("number")).first()[0]
    rows = [((last or 0) + 1, name, path) for name, path in versions.items()]
    (spark.createDataFrame(rows, "number long, name string, path string").coalesce(1)
     .write.mode("append").parquet(os.path.join(folder, "_commits")))


def _committed(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The paths below ``folder`` that make up the current version of each table."""
    log = _commits(spark, folder)
    newest = [] if log is None else log.groupBy("name").agg(F.max_by("path", "number").alias("path")).collect()
    return {r["name"]: r["path"].split(AND) for r in newest}


def current_versions(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Full paths of the current version of every table in ``folder``."""
    return {name: [os.path.join(folder, p) for p in paths] for name, paths in _committed(spark, folder).items()}


def read_version(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The rows below all ``paths``; columns that a part lacks are NULL there."""
    return spark.read.option("mergeSchema", len(paths) > 1).parquet(*paths)


def read_table_at(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``; None if none was written."""
    folder, name = os.path.split(path)
    version = current_versions(spark, folder).get(name)
    return None if version is None else read_version(spark, version)


def replace_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Full refresh of data and schema of several tables in ``folder``: all of them, or none if a write fails.

    The new rows may be derived from the current versions.
    """
    versions = {}
    for name, df in tables.items():
        versions[name] = os.path.join(name, f"v-{uuid.uuid4().hex}")
        df.write.parquet(os.path.join(folder, versions[name]))
        spark = df.sparkSession
    if versions:
        commit(spark, folder, versions)


def write_replace(df: DataFrame, path: str) -> None:
    """Full refresh of one table."""
    folder, name = os.path.split(path)
    replace_tables({name: df}, folder)


def write_append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def write_if_nonempty(df: DataFrame, path: str, mode: str = "overwrite") -> bool:
    """Write unless the result is empty; an empty extract leaves the old table untouched."""
    if df.isEmpty():
        return False
    df.write.mode(mode).parquet(path)
    return True


def merged(source: DataFrame, target: DataFrame | None, keys: Sequence[str],
           insert_only: Sequence[str] = (), update_only: Sequence[str] = ()) -> DataFrame:
    """Target rows updated from the source on ``keys``, plus new source rows; nothing is deleted.

    Matching uses plain equality, so a NULL key never matches and such rows
    are kept as they are.  A presence marker (not ``coalesce``) decides which
    side wins, so a NULL in the source overwrites a target value.  Target
    columns the source lacks keep their target values.  ``insert_only`` columns
    are set on new rows alone, ``update_only`` columns on matched rows alone.
    """
    if target is None:
        return source.withColumns({c: F.lit(None).cast(source.schema[c].dataType) for c in update_only})
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns], F.lit(True).alias("_s"))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns], F.lit(True).alias("_t"))
    cond = reduce(Column.__and__, [s[f"_s_{k}"] == t[f"_t_{k}"] for k in keys])
    new, old = F.col("_s").isNotNull(), F.col("_t").isNotNull()
    out = []
    for c in source.columns:
        value = F.col(f"_s_{c}")
        if c in target.columns:
            taken = new & ~old if c in insert_only else new & old if c in update_only else new
            value = F.when(taken, value).otherwise(F.col(f"_t_{c}"))
        out.append(value.alias(c))
    out += [F.col(f"_t_{c}").alias(c) for c in target.columns if c not in source.columns]
    return s.join(t, cond, "full_outer").select(*out)


@dataclass(frozen=True)
class Change:
    """Rows to merge into a table on ``keys``; ``merge(rows, target)`` gives the new rows of the parts they fall into."""

    rows: DataFrame
    keys: Sequence[str]
    merge: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None


def _changed_version(change: Change, folder: str, name: str, old: list[str], parts: int) -> list[str]:
    """Write the parts that a change touches; return the paths of the table's new version."""
    spark = change.rows.sparkSession
    part = F.concat(F.pmod(F.xxhash64(*change.keys), F.lit(parts)).cast("string"), F.lit(f"-of-{parts}"))
    touched = [f"part={r[0]}" for r in change.rows.select(part).distinct().collect()]  # no more than there are parts
    split_alike = all(p.endswith(f"-of-{parts}") for p in old)
    replaced = [p for p in old if not split_alike or os.path.basename(p) in touched]
    target = read_version(spark, [os.path.join(folder, p) for p in replaced]) if replaced else None
    merge = change.merge or partial(merged, keys=change.keys)
    version = os.path.join(name, f"v-{uuid.uuid4().hex}")
    (merge(change.rows, target).withColumn("part", part).hint("rebalance", "part")
     .write.partitionBy("part").parquet(os.path.join(folder, version)))
    written = touched if split_alike else [
        f"part={r[0]}" for r in spark.read.parquet(os.path.join(folder, version)).select("part").distinct().collect()]
    return [p for p in old if p not in replaced] + [os.path.join(version, p) for p in written]


def upsert_tables(changes: Mapping[str, Change], folder: str, parts: int = PARTS) -> None:
    """Merge changes into several tables of ``folder``: all of them, or none if a write fails.

    Only the parts that hold a changed key are read and rewritten.  A table without parts, or with another number of
    them, is split anew.  Rows are evaluated twice, so pass a checkpointed table where that is costly or not repeatable.
    """
    versions = {}
    for name, change in changes.items():
        spark = change.rows.sparkSession
        if not change.rows.isEmpty():
            versions[name] = AND.join(_changed_version(change, folder, name, _committed(spark, folder).get(name, []), parts))
    if versions:
        commit(spark, folder, versions)


def upsert(source: DataFrame, path: str, keys: Sequence[str], parts: int = PARTS) -> DataFrame:
    """Merge ``source`` into the table at ``path`` on ``keys`` and return the new version."""
    folder, name = os.path.split(path)
    upsert_tables({name: Change(source, keys)}, folder, parts)
    return read_table_at(source.sparkSession, path)
