"""Writers for reports, snapshots and the daily profile store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.session import entries_of


def report_text_lines(report: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One ``value`` line per group: ``(key,List(v1, ..., vn))`` with values as doubles.

    A one-part key prints bare, a two-part key as ``(a,b)``.
    """
    key_parts = [F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]
    key = key_parts[0] if len(key_parts) == 1 else F.concat(
        F.lit("("), F.concat_ws(",", *key_parts), F.lit(")")
    )
    nums = F.concat_ws(", ", *[F.col(v).cast("double").cast("string") for v in values])
    line = F.concat(F.lit("("), key, F.lit(",List("), nums, F.lit("))"))
    return report.select(line.alias("value"))


def write_report_text(report: DataFrame, keys: Sequence[str], values: Sequence[str],
                      path: str, mode: str = "errorifexists") -> None:
    """Save a report as text lines (see ``report_text_lines``)."""
    report_text_lines(report, keys, values).write.mode(mode).text(path)


def append_to_table(df: DataFrame, table: str) -> None:
    """Append rows to a SQL table of the session catalog, creating it on first use."""
    df.write.mode("append").format("parquet").saveAsTable(table)


def append_to_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                   batchsize: int = 1000) -> None:
    """Append rows to a table of an external SQL database through Spark's JDBC writer."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    df.write.mode("append").jdbc(url, table, properties=props)


def write_partitioned_json(df: DataFrame, keys: Sequence[str], path: str,
                           mode: str = "errorifexists") -> None:
    """JSON files in one folder per key combination, written in parallel.

    Rows are clustered by the keys first so each folder gets few files. An empty-string
    key value is written as Spark's default partition and reads back as NULL.
    """
    cols = [F.col(k) for k in keys]
    df.repartition(*cols).write.mode(mode).partitionBy(*keys).json(path)


def replace_day(df: DataFrame, path: str, day: str, day_col: str = "day") -> None:
    """Make the rows of ``df`` for ``day`` the whole content of that day in a store
    partitioned by day. Without such rows the day is empty afterwards; other days stay."""
    rows = df.where(F.col(day_col) == day).drop(day_col)
    rows.write.mode("overwrite").parquet(f"{path}/{day_col}={day}")


def write_day(df: DataFrame, path: str, day_col: str = "day") -> None:
    """Write rows into a store partitioned by day, replacing only the days present in ``df``.

    The store is created when absent; other days stay as they are. A day without rows is
    not present: use ``replace_day`` to replace one whatever its rows.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )


def read_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """All snapshots under ``root`` (column ``version``), or None if there are none yet. A
    store that holds something else is an error."""
    return spark.read.parquet(root) if entries_of(spark, root) else None


def latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest snapshot under ``root`` without its ``version`` column, or None."""
    versions = read_versions(spark, root)
    if versions is None:
        return None
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")


def _claimed(spark: SparkSession, root: str, number: int) -> bool:
    """Whether this call is the first to ask for a version number: it creates a marker beside
    the store, which the storage lets only one writer create."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{root}-claims/version={number}")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(marker)


def write_version(df: DataFrame, root: str) -> int:
    """Add ``df`` as a new snapshot under ``root``; earlier snapshots stay readable.

    Returns the new version number (1 for the first snapshot). Writers at the same time get
    a number each, so no version mixes two snapshots; the number of a writer that failed
    stays unused.
    """
    spark = df.sparkSession
    number = 1 + max((int(name.split("=")[1]) for name in entries_of(spark, root)), default=0)
    while not _claimed(spark, root, number):
        number += 1
    df.withColumn("version", F.lit(number)).write.mode("append").partitionBy("version").parquet(root)
    return number
