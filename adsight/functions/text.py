"""Text predicates and splitting with exact, documented semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adsight.functions.sql import ident, lit

# A character that is not white space: not ASCII space / tab / line breaks / vertical tab,
# not a Unicode space or separator (U+3000 included), not an ASCII file/group/record/unit
# separator.
_NON_SPACE = r"[^\s\x{0B}\p{Z}\x{1C}-\x{1F}]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def not_blank_sql(c: str) -> str:
    """SQL text of ``not_blank`` for the SQL expression ``c``."""
    return f"coalesce(({c} != '' AND {c} RLIKE {lit(_NON_SPACE)}), false)"


def not_blank(col: Column | str) -> Column:
    """True when the value holds at least one non-space character; NULL counts as blank."""
    if isinstance(col, str):
        return F.expr(not_blank_sql(ident(col)))
    return F.coalesce((col != "") & col.rlike(_NON_SPACE), F.lit(False))


def is_blank(col: Column | str) -> Column:
    """NULL, empty, or white space only."""
    return ~not_blank(col)


def as_text(col: Column | str) -> Column:
    """The value with NULL read as the empty string (how group keys treat missing text)."""
    return F.coalesce(_c(col), F.lit(""))


def split_keep_empty(col: Column | str, sep: str) -> Column:
    """Split on every occurrence of a literal separator, keeping all empty parts."""
    return F.split(_c(col), _quote(sep), -1)


def split_drop_trailing(col: Column | str, sep: str) -> Column:
    """Split like ``String.split`` on the JVM: inner empty parts stay, trailing ones go.

    ``''`` gives one empty part and a value made only of separators gives no parts.
    """
    c = _c(col)
    q = _quote(sep)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(c.rlike("\\A(" + q + ")+\\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(c, "(" + q + ")+\\z", ""), q, -1))
    )


def utf16_length_sql(c: str) -> str:
    """SQL text of ``utf16_length`` for the SQL expression ``c``."""
    return f"CAST(octet_length(encode({c}, 'UTF-16BE')) DIV 2 AS INT)"


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units (characters outside the BMP count twice)."""
    return (F.octet_length(F.encode(_c(col), "UTF-16BE")) / 2).cast("int")


def _quote(sep: str) -> str:
    """Regex-escape a literal separator."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
