"""Strict text-to-number parsing and display truncation, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
EXPONENT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(col: str | Column, type_name: str = "bigint", trim: bool = True) -> Column:
    """Optionally signed digits that fit ``type_name``; anything else is null."""
    text = F.trim(_col(col)) if trim else _col(col)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_decimal(col: str | Column, nan_text: str | None = "NaN", trim: bool = True) -> Column:
    """A plain decimal number as double; ``nan_text`` gives NaN; else null."""
    text = F.trim(_col(col)) if trim else _col(col)
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    if nan_text is None:
        return number
    return F.when(text == F.lit(nan_text), F.lit(float("nan"))).otherwise(number)


def empty_to_null(col: str | Column) -> Column:
    c = _col(col)
    return F.when(c != F.lit(""), c)


def truncate_text(col: str | Column, width: int = 20) -> Column:
    """Cut text longer than ``width`` to ``width - 3`` characters plus '...'."""
    c = _col(col)
    return F.when(F.length(c) > width,
                  F.concat(F.substring(c, 1, width - 3), F.lit("..."))).otherwise(c)


def clean_text(col: str | Column) -> Column:
    """Text without the white space at its ends, of any kind that Unicode knows."""
    return F.regexp_replace(_col(col), r"(?U)^\s+|\s+\z", "")
