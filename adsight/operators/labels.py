"""Readable labels for code columns and the three app-name policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.text import as_text, not_blank
from adsight.operators.joins import left_lookup
from adsight.schema import DEVICE_CLASSES, OS_LABELS, OTHER, TERMINAL_OS_LABELS, UNKNOWN


def code_label(col: str, labels: dict[int, str], default: str = OTHER) -> Column:
    """Label of an int code through a small fixed table; other values get ``default``."""
    out = None
    for code, name in labels.items():
        out = (F.when(F.col(col) == code, F.lit(name)) if out is None
               else out.when(F.col(col) == code, F.lit(name)))
    return out.otherwise(F.lit(default))


def os_label(col: str = "client") -> Column:
    return code_label(col, OS_LABELS)


def device_class(col: str = "devicetype") -> Column:
    return code_label(col, DEVICE_CLASSES)


def terminal_os_label(col: str = "client") -> Column:
    return code_label(col, TERMINAL_OS_LABELS)


def unknown_as_other(col: str) -> Column:
    """Raw text (NULL as ``''``) with exactly ``未知`` (unknown) replaced by ``其他`` (other)."""
    t = as_text(col)
    return F.when(t == UNKNOWN, F.lit(OTHER)).otherwise(t)


def with_dictionary_name(log: DataFrame, dictionary: DataFrame, name: str = "_dict_name"
                         ) -> DataFrame:
    """Left join of the dictionary name onto each row by exact ``appid``.

    The dictionary has one row per id, so the join never multiplies rows. Spark broadcasts
    it when its size estimate is under the broadcast threshold and otherwise sort-merges;
    adaptive execution re-decides from the real size. Rows with a NULL or empty id, which
    no dictionary entry has, are spread over many tasks instead of sharing one key.
    """
    d = dictionary.select(F.col("appid").alias("_dict_id"), F.col("appname").alias(name))
    can_match = F.col("appid").isNotNull() & (F.col("appid") != "")
    return left_lookup(log, d, F.col("appid"), "_dict_id", can_match)


def app_for_report(dict_name: str = "_dict_name") -> Column:
    """Report policy: the app name, or when it is empty and the id is not, the dictionary
    name (``其他`` on a miss)."""
    name, appid = as_text("appname"), as_text("appid")
    return F.when(
        (name == "") & (appid != ""), F.coalesce(F.col(dict_name), F.lit(OTHER))
    ).otherwise(name)


def app_for_media(dict_name: str = "_dict_name") -> Column:
    """Media policy: placeholder names (``其他``, ``未知``) are replaced from the dictionary;
    NULL on a miss, which the media report drops."""
    name = as_text("appname")
    return F.when(name.isin(OTHER, UNKNOWN), F.col(dict_name)).otherwise(name)


def app_for_tag(dict_name: str = "_dict_name") -> Column:
    """Tag policy: a non-blank name; else, for a non-blank id, the dictionary name or the id
    itself; NULL when both are blank."""
    return (
        F.when(not_blank("appname"), F.col("appname"))
        .when(not_blank("appid"), F.coalesce(F.col(dict_name), F.col("appid")))
    )
