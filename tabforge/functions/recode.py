"""Column expressions that recode values: exact and substring class codes,
binary labels, value remaps and null fills.  All stay inside Spark's code
generation; none needs a Python UDF."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact species codes of the forest job: versicolor 1, virginica 2, setosa 3;
# anything else, null included, also 3.
SPECIES_EXACT_CODES = [("Iris-versicolor", 1.0), ("Iris-virginica", 2.0), ("Iris-setosa", 3.0)]
SPECIES_EXACT_DEFAULT = 3.0

# Substring rules of the network job, first match wins: setosa 1, virginica 3;
# anything else, null included, 2.
SPECIES_CONTAINS_RULES = [("Iris-setosa", 1.0), ("Iris-virginica", 3.0)]
SPECIES_CONTAINS_DEFAULT = 2.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_exact(col: str | Column, mapping: Iterable[tuple[object, object]],
                 default: object) -> Column:
    """Case-sensitive lookup; null and unmatched values take ``default``."""
    c = _col(col)
    expr = None
    for value, code in mapping:
        cond = c == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def recode_contains(col: str | Column, rules: Iterable[tuple[str, object]],
                    default: object) -> Column:
    """Ordered substring rules, first match wins; null takes ``default``."""
    c = _col(col)
    expr = None
    for needle, code in rules:
        cond = c.contains(needle)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def binary_label(col: str | Column, positive: object, pos: object = 1, neg: object = 2) -> Column:
    """``pos`` when the column equals ``positive`` exactly, else ``neg`` (null too)."""
    c = _col(col)
    return F.when(c == F.lit(positive), F.lit(pos)).otherwise(F.lit(neg))


def remap_values(col: str | Column, mapping: dict) -> Column:
    """Replace listed values; every other value, and null, passes through."""
    c = _col(col)
    expr = None
    for old, new in mapping.items():
        cond = c == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return c if expr is None else expr.otherwise(c)


def fill_null(col: str | Column, value: float = 0.0) -> Column:
    """Null becomes ``value``; NaN is left as it is (unlike ``na.fill``)."""
    return F.coalesce(_col(col), F.lit(value))


def species_exact_code(col: str | Column = "species") -> Column:
    return recode_exact(col, SPECIES_EXACT_CODES, SPECIES_EXACT_DEFAULT)


def species_contains_code(col: str | Column = "species") -> Column:
    return recode_contains(col, SPECIES_CONTAINS_RULES, SPECIES_CONTAINS_DEFAULT)


def sales_channel(col: str | Column = "channel", missing: str = "unknown") -> Column:
    """Sales channel in one spelling: trimmed lower case, ``missing`` for null
    or blank (``'HORECA '`` and ``'Retail'`` become ``'horeca'`` and ``'retail'``)."""
    cleaned = F.lower(F.trim(_col(col)))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(missing)).otherwise(cleaned)
