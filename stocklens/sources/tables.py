"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stocklens.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives below ``folder``: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema.

    Giving the schema spares Spark from inferring it (reading file footers on the driver for
    every job); columns the table does not declare are not read. Catalyst still prunes
    columns and pushes filters into the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
