"""Reader for snapshots that arrive as one huge JSON array per file.

Spark reads a multi-line JSON file in one task.  Here the file is cut at every closing brace, which Spark's text reader
does in parallel byte ranges.  Braces also occur inside text and nested objects, so running counts of quotes and braces
tell where a record really ends.  Most pieces are whole records and are parsed as they are; the others are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import total_before


def _opened(parts: Column, odd: int) -> Column:
    """Opening braces in every second part of a piece that was split at its quotes."""
    text = F.array_join(F.filter(parts, lambda _, i: i % 2 == odd), "")
    return F.length(text) - F.length(F.replace(text, F.lit("{"), F.lit("")))


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The objects of the JSON array in each file at ``path``, one row each, typed by ``schema``.

    Keys may come in any order; missing keys and nulls give NULL, equal objects stay repeated and an empty array gives no
    rows.  White space between elements, and quotes, brackets and backslashes inside text, don't matter.
    """
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value")
    parts = F.split(F.regexp_replace("value", r"(?s)\\.", ""), '"')  # without escaped characters
    pieces = pieces.select("*", (F.size(parts) - 1).alias("quotes"), _opened(parts, 0).alias("opened"), _opened(parts, 1).alias("reopened"))
    pieces = total_before(pieces, ["file"], "block", "at", "quotes_before", F.col("quotes"))
    within = F.col("quotes_before") % 2  # 1 where the piece begins inside a text
    closed = F.when((within + F.col("quotes")) % 2 == 0, 1).otherwise(0)
    pieces = pieces.withColumn("change", F.when(within == 0, F.col("opened")).otherwise(F.col("reopened")) - closed)
    pieces = total_before(pieces, ["file"], "block", "at", "depth", F.col("change"))
    begins, ends = (F.col("depth") == 0) & (within == 0), F.col("depth") + F.col("change") == 0
    text = F.concat("value", F.lit("}"))
    begun = F.regexp_replace(text, r"^[\s,\[\x{FEFF}]+", "")
    pieces = pieces.select("file", "block", "at", begins.alias("begins"), (ends & (closed == 1)).alias("ends"),
                           F.when(begins, begun).otherwise(text).alias("text"))
    pieces = pieces.filter("not begins or text like '{%'")  # what follows the last record isn't one

    whole = pieces.filter("begins and ends").select("text")
    broken = total_before(pieces.filter("not (begins and ends)"), ["file"], "block", "at", "before", F.col("begins").cast("long"))
    record = F.col("before") + F.col("begins").cast("long")
    joined = broken.groupBy("file", record.alias("record")).agg(F.sort_array(F.collect_list(F.struct("block", "at", "text"))).alias("pieces"))
    records = whole.union(joined.select(F.array_join("pieces.text", "")))
    return records.select(F.from_json("text", schema, {"mode": "FAILFAST"}).alias("r")).select("r.*")
