"""Reading the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adsight.schema import LOG_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet scan of one table; callers select columns so the scan reads only those."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan of the typed 85-column ad log at ``path`` with its fixed schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``ad_log`` table of a data folder."""
    return read_log(spark, table_path(data_dir, "ad_log"))
