"""Small hand-built inputs for tests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adsight.schema import LOG_FIELDS, LOG_SCHEMA

_DEFAULTS = {"s": "", "i": 0, "d": 0.0}


def log_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """An ad log with the given fields; every other field is '' or 0."""
    full = []
    for i, r in enumerate(rows):
        row = {name: _DEFAULTS[kind] for name, kind in LOG_FIELDS}
        row["sessionid"] = f"s{i}"
        row.update(r)
        for name, kind in LOG_FIELDS:
            if kind == "d" and isinstance(row[name], int):
                row[name] = float(row[name])
        full.append(tuple(row[name] for name, _ in LOG_FIELDS))
    return spark.createDataFrame(full, LOG_SCHEMA)


def write_tables(base: str, tables: dict[str, DataFrame]) -> str:
    """Write DataFrames as ``<name>.parquet`` datasets in a new data folder."""
    os.makedirs(base, exist_ok=True)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(base, f"{name}.parquet"))
    return base


def side_tables(spark: SparkSession, dictionary: list[tuple[str, str]] = (),
                stop: list[str] = (), cache: list[tuple[str, list[str] | None]] = ()) -> dict:
    """Dictionary lines, stop words and area cache tables from small lists."""
    lines = [(i + 1, f"{i}\t{name}\tpkg\tcat\t{appid}\t1.0\turl")
             for i, (appid, name) in enumerate(dictionary)]
    return {
        "app_dict_lines": spark.createDataFrame(lines, "line_no bigint, line string"),
        "stop_words": spark.createDataFrame([(w,) for w in stop], "word string"),
        "area_cache": spark.createDataFrame(list(cache), "geohash string, areas array<string>"),
    }
