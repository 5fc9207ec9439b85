"""Left lookups that stay balanced when many rows cannot match.

A left join sends every row with the same key to one shuffle partition. Rows whose key
cannot match anything (a NULL or empty app id, a point outside the country box) would
all share one key and one task. ``left_lookup`` gives such rows a key that no lookup row
has, spread over many buckets by a hash of the row, and keeps them out of matching with
an explicit condition, so they are spread across tasks and still come out unmatched.
When the lookup table is small, Spark broadcasts it and no shuffle happens at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets over which rows that cannot match are spread.
UNMATCHED_BUCKETS = 4096
# Who a row belongs to; jobs that have such a column spread unmatched rows by it alone, so
# the scan reads nothing just for that. Adaptive execution splits what one user piles up.
USER_COLUMNS = ("user_id", "first_id", "user_ids")
# Otherwise, columns that vary from row to row, in order of preference.
SPREAD_CANDIDATES = ("sessionid", "appname", "requestmode", "processnode", "client", "winprice")


def spread_columns(rows: DataFrame, limit: int = 3) -> list[str]:
    """The columns of ``rows`` to hash when spreading unmatched rows: the one that names the
    user, else up to ``limit`` others."""
    users = [c for c in USER_COLUMNS if c in rows.columns]
    if users:
        return users[:1]
    return [c for c in SPREAD_CANDIDATES if c in rows.columns][:limit]


def left_lookup(rows: DataFrame, table: DataFrame, row_key: Column, table_key: str,
                can_match: Column, spread_by: Sequence[str] | None = None) -> DataFrame:
    """``rows`` left-joined to ``table`` on ``row_key = table[table_key]`` for rows where
    ``can_match`` holds; the table's key column is dropped from the result.

    ``spread_by`` names the columns hashed to spread rows that cannot match (default:
    ``spread_columns``)."""
    cols = list(spread_by) if spread_by is not None else spread_columns(rows)
    bucket = (F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(UNMATCHED_BUCKETS))
              if cols else F.lit(0))
    spread = F.concat(F.lit("\u0000"), bucket.cast("string"))
    keyed = rows.withColumn("_can", F.coalesce(can_match, F.lit(False))).withColumn(
        "_key", F.when(F.col("_can"), row_key.cast("string")).otherwise(spread)
    )
    cond = (keyed["_key"] == table[table_key]) & keyed["_can"]
    return keyed.join(table, cond, "left").drop("_key", "_can", table_key)
