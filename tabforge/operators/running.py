"""Running totals and ranks inside groups of any size.

A window that runs over a whole group puts the group in one task.  Here each
group is cut into ordered parts: totals run inside a part, and what the earlier
parts add up to is carried over.  Only one row per group and part is brought
together, so a client or branch with a large share of all rows is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import work_path
from tabforge.sources.sinks import write_table


def running_totals(rows: DataFrame, groups: list[str], part: str, order: list[Column],
                   totals: dict[str, tuple[Callable, Column]]) -> DataFrame:
    """Add running totals, each row included, to ``rows``.

    ``part`` names a column that never falls along ``order`` inside a group; it and the
    ``groups`` are never null.  ``totals`` maps a new column to ``F.sum`` or ``F.max`` and
    what it adds up.  ``order`` must leave no ties where the total of a single row matters."""
    keys = [*groups, part]
    parts = rows.groupBy(*keys).agg(*[how(c).alias(name) for name, (how, c) in totals.items()])
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*keys, *[how(name).over(earlier).alias(f"_{name}")
                                    for name, (how, _) in totals.items()])
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)

    def total(name: str) -> Column:
        how, c = totals[name]
        own, before = how(c).over(inside), F.col(f"_{name}")
        return F.greatest(own, before) if how is F.max else own + F.coalesce(before, F.lit(0))

    return (rows.join(carried, keys, "left").withColumns({name: total(name) for name in totals})
            .drop(*[f"_{name}" for name in totals]))


def in_ordered_parts(rows: DataFrame, order: list[Column], part: str = "part") -> DataFrame:
    """``rows`` with a column that numbers ranges of about equal size along ``order``.

    The rows are written, as ranges are drawn from a sample and must not change when a lost
    task runs again."""
    ranged = rows.repartitionByRange(*order).withColumn(part, F.spark_partition_id())
    return write_table(ranged, work_path(rows.sparkSession, "ordered_parts"))


def ranked(rows: DataFrame, groups: list[str], order: list[Column], name: str) -> DataFrame:
    """Number the rows of each group 1, 2, ... along ``order``, which must leave no ties."""
    parts = in_ordered_parts(rows, [*map(F.col, groups), *order], "_part")
    return running_totals(parts, groups, "_part", order, {name: (F.sum, F.lit(1))}).drop("_part")
