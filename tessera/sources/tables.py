"""Parquet readers for the fulfilment tables.

Every table lives as ``<root>/<name>.parquet``.  Readers return plain
DataFrames so that filters and projections applied later reach the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "branches", "billing_rules", "gmv_tiers", "forms", "wms_positions", "handling_lines",
    "erp_invoices", "storefront_orders", "stock_moves", "marketplace_docs", "nps_responses",
    "nps_audit", "freight_records", "wms_views", "api_log", "rule_sheets",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """Lazy accessor for the tables under one folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
