"""Load of the billing workbook: eight sheets into eight typed tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.defaults import fill_defaults
from ..operators import rule_sheets as R
from ..operators.typing import coerce_types, quarantine_rows
from ..sources import sinks
from ..sources.tables import Tables


def load_rule_tables(spark: SparkSession, root: str, out: str | None = None, run_ts=dt.datetime(2024, 7, 1)) -> DataFrame:
    """Replace the table of every sheet in ``out``, by default a new folder below the checkpoint folder.

    Values that can't be read become NULL and then the column's default; distinct rows that hold one are written to
    ``<sheet>_attention``.  All tables switch together.  Returns the rows loaded and the rows with failed values by sheet.
    """
    cells, counts, tables = Tables(spark, root).rule_sheets, {}, {}
    for sheet in R.SHEETS:
        rows, spec = R.sheet_rows(cells, sheet), R.sheet_spec(sheet)
        for name, df in ((sheet, fill_defaults(coerce_types(rows, spec))), (f"{sheet}_attention", quarantine_rows(rows, spec, run_ts))):
            counts[name] = Observation(name)
            tables[name] = df.observe(counts[name], F.count(F.lit(1)).alias("rows"))
    out = out or sinks.scratch_path(spark, "rules")
    sinks.replace_tables(tables, out)
    done = [(s, counts[s].get["rows"], counts[f"{s}_attention"].get["rows"], os.path.join(out, s)) for s in R.SHEETS]
    return spark.createDataFrame(done, "sheet string, rows bigint, failed_rows bigint, path string").coalesce(1)
