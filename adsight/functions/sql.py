"""Writing Spark SQL expression text safely.

Large expressions (fifteen identifier tests, a tag array, 85 typed fields) are built as
SQL text and parsed once by ``F.expr``: one call into the JVM instead of hundreds of
Column calls, with the same native expression tree as the result.
"""

from __future__ import annotations


def lit(s: str) -> str:
    """A Spark SQL string literal holding exactly ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"
