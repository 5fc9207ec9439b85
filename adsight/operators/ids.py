"""Device identifiers: which rows are identified, the primary id and the full id list.

Identifier columns are tried in a fixed priority (``schema.ID_PRIORITY``); a value counts
when it is not blank (NULL, empty and white space only are blank). Values are used raw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.sql import ident, lit
from adsight.functions.text import not_blank_sql
from adsight.schema import ID_PRIORITY


def has_identifier_sql(priority: Sequence[tuple[str, str]] = ID_PRIORITY) -> str:
    """SQL text: any identifier column is non-blank.

    The plain ``<> ''`` tests come first so the Parquet scan can use them; the regex
    decides the white-space-only cases.
    """
    cheap = " OR ".join(f"{ident(c)} != ''" for c, _ in priority)
    exact = " OR ".join(not_blank_sql(ident(c)) for c, _ in priority)
    return f"(({cheap}) AND ({exact}))"


def primary_id_sql(priority: Sequence[tuple[str, str]] = ID_PRIORITY) -> str:
    """SQL text of ``primary_id``."""
    parts = [f"CASE WHEN {not_blank_sql(ident(c))} THEN concat({lit(p)}, {ident(c)}) END"
             for c, p in priority]
    return f"coalesce({', '.join(parts)})"


def all_ids_sql(priority: Sequence[tuple[str, str]] = ID_PRIORITY) -> str:
    """SQL text of ``all_ids``."""
    parts = [f"CASE WHEN {not_blank_sql(ident(c))} THEN concat({lit(p + ' : ')}, {ident(c)}) END"
             for c, p in priority]
    return f"filter(array({', '.join(parts)}), x -> x IS NOT NULL)"


def has_identifier(priority: Sequence[tuple[str, str]] = ID_PRIORITY) -> Column:
    """True when any identifier column is non-blank."""
    return F.expr(has_identifier_sql(priority))


def primary_id(priority: Sequence[tuple[str, str]] = ID_PRIORITY) -> Column:
    """Prefix + raw value of the first non-blank identifier (``IM123``); NULL when none."""
    return F.expr(primary_id_sql(priority))


def all_ids(priority: Sequence[tuple[str, str]] = ID_PRIORITY) -> Column:
    """Every non-blank identifier as ``'PREFIX : value'``, in priority order."""
    return F.expr(all_ids_sql(priority))


def identified_rows(log: DataFrame) -> DataFrame:
    """Log rows with at least one identifier."""
    return log.where(has_identifier())


def with_primary_id(log: DataFrame, name: str = "user_id") -> DataFrame:
    """Identified rows with their primary id added."""
    return identified_rows(log).withColumn(name, primary_id())


def with_all_ids(log: DataFrame, name: str = "user_ids") -> DataFrame:
    """Identified rows with their identifier list added."""
    return identified_rows(log).withColumn(name, all_ids())


def id_columns() -> list[str]:
    return [c for c, _ in ID_PRIORITY]
