"""Column expressions shared by the operators. All are native Spark SQL expressions."""

from adsight.functions.geohash import geohash
from adsight.functions.numbers import java_double, java_int, money_total
from adsight.functions.text import (
    as_text,
    is_blank,
    not_blank,
    split_keep_empty,
    split_drop_trailing,
    utf16_length,
)

__all__ = [
    "as_text", "geohash", "is_blank", "java_double", "java_int", "money_total", "not_blank",
    "split_drop_trailing", "split_keep_empty", "utf16_length",
]
