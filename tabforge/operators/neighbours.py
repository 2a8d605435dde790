"""Exact nearest neighbours of every row among all rows.

Space is cut into cells of some ten thousand points.  Each point first finds the
nearest points of its own cell; how far these are away tells which other cells
can hold nearer ones, and only those are visited.  Points are shuffled by cell,
so no task sees more than one cell and its visitors.  Within a cell, small
groups of close points are compared with the groups in their reach alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import checkpointed

CELL_POINTS = 6_000
#: Cells are laid out on a sample of about this many points, and hold at least 20 of it each.
SAMPLE_POINTS = 200_000
SMALLEST_SAMPLE = 20
#: Points of a cell that are compared together, and how many such groups give a first guess of the reach.
GROUP_POINTS = 128
FIRST_GROUPS = 4


def cut_into_cells(sample: np.ndarray, cell_points: float):
    """A tree that halves the sample at the widest column until parts are small.

    A node is ``(column, limit, lower part, upper part)``, a cell its number."""
    cells = 0

    def cut(points: np.ndarray):
        nonlocal cells
        widths = np.ptp(points, axis=0) if len(points) else np.zeros(1)
        if len(points) <= cell_points or not widths.max() > 0:
            cells += 1
            return cells - 1
        column = int(widths.argmax())
        values = points[:, column]
        limit = np.median(values)
        if limit == values.max():
            limit = values[values < limit].max()
        return column, float(limit), cut(points[values <= limit]), cut(points[values > limit])

    return cut(sample)


def own_cells(tree, points: np.ndarray) -> np.ndarray:
    """The number of the cell that holds each point."""
    cells = np.zeros(len(points), dtype=np.int64)
    waiting = [(tree, np.arange(len(points)))]
    while waiting:
        node, rows = waiting.pop()
        if isinstance(node, int):
            cells[rows] = node
            continue
        column, limit, lower, upper = node
        low = points[rows, column] <= limit
        waiting += [(lower, rows[low]), (upper, rows[~low])]
    return cells


def cells_in_reach(tree, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point's row and a cell that may hold points within its squared reach."""
    rows_found, cells_found = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    waiting = [(tree, np.arange(len(points)), np.zeros(points.shape))]
    while waiting:
        node, rows, gaps = waiting.pop()
        if isinstance(node, int):
            rows_found.append(rows)
            cells_found.append(np.full(len(rows), node))
            continue
        column, limit, lower, upper = node
        beyond = points[rows, column] - limit
        for part, gap in ((lower, beyond), (upper, -beyond)):
            part_gaps = gaps.copy()
            part_gaps[:, column] = np.maximum(part_gaps[:, column], gap)
            near = (part_gaps ** 2).sum(axis=1) <= reach[rows] * (1 + 1e-9)
            if near.any():
                waiting.append((part, rows[near], part_gaps[near]))
    return np.concatenate(rows_found), np.concatenate(cells_found)


def close_groups(points: np.ndarray) -> list[np.ndarray]:
    """The rows of ``points`` in groups of up to ``GROUP_POINTS`` that are close together."""
    groups, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= GROUP_POINTS:
            groups.append(rows)
            continue
        part = points[rows]
        half = len(rows) // 2
        order = np.argpartition(part[:, np.ptp(part, axis=0).argmax()], half)
        waiting += [rows[order[:half]], rows[order[half:]]]
    return groups


def nearest_in_cell(keys: np.ndarray, points: np.ndarray, reach: np.ndarray, cell_keys: np.ndarray,
                    cell_points: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each point its up to ``k`` nearest others in the cell, as keys and squared distances.

    Equal distances are ordered by key."""
    nearest = [(cell_keys[:0], np.zeros(0))] * len(keys)
    if not len(keys) or not len(cell_keys):
        return nearest
    members = close_groups(cell_points)
    lowest = np.array([cell_points[m].min(axis=0) for m in members])
    highest = np.array([cell_points[m].max(axis=0) for m in members])

    middle = cell_points.mean(axis=0)

    def squares_between(rows: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, float]:
        """All squared distances from one matrix product, and the largest rounding error in them."""
        here, there = points[rows] - middle, cell_points[others] - middle
        sizes, other_sizes = (here ** 2).sum(axis=1), (there ** 2).sum(axis=1)
        product = (np.column_stack([-2 * here, sizes, np.ones(len(here))])
                   @ np.column_stack([there, np.ones(len(there)), other_sizes]).T)
        return product, 1e-13 * (sizes.max() + other_sizes.max())

    for rows in close_groups(points):
        at, limit = points[rows], reach[rows]
        if np.isinf(limit).any():
            centre = at.mean(axis=0)
            away = np.maximum(np.maximum(lowest - centre, centre - highest), 0)
            near = (away ** 2).sum(axis=1).argsort()[:FIRST_GROUPS]
            others = np.concatenate([members[g] for g in near])
            if len(others) > k:
                # One more than k, as a point may be found itself.
                distances, error = squares_between(rows, others)
                limit = np.minimum(limit, np.partition(distances, k, axis=1)[:, k] + error)
        box = np.maximum(np.maximum(lowest - at.max(axis=0), at.min(axis=0) - highest), 0)
        close = np.flatnonzero((box ** 2).sum(axis=1) <= limit.max() * (1 + 1e-9))
        if not len(close):
            continue
        others = np.concatenate([members[g] for g in close])
        distances, error = squares_between(rows, others)
        found, other = np.divmod(np.flatnonzero(distances <= limit[:, None] + error), len(others))
        other = others[other]
        squares = np.zeros(len(found))
        for column in range(points.shape[1]):
            squares += (at[found, column] - cell_points[other, column]) ** 2
        within = (squares <= reach[rows][found]) & (keys[rows][found] != cell_keys[other])
        found, other, squares = found[within], other[within], squares[within]
        order = np.lexsort((cell_keys[other], squares, found))
        peers, squares = cell_keys[other[order]], squares[order]
        ends = np.searchsorted(found[order], np.arange(len(rows) + 1))
        for row, first, end in zip(rows, ends[:-1], np.minimum(ends[1:], ends[:-1] + k)):
            nearest[row] = peers[first:end], squares[first:end]
    return nearest


def nearest_neighbours(points: DataFrame, key: str, columns: list[str], k: int) -> DataFrame:
    """``(key, place, peer_id, distance)``: the ``k`` nearest other rows by Euclidean distance.

    Places follow the distance, then the peer's key.  Keys are distinct whole numbers and the
    columns doubles without nulls.  At most a few rows may be equal in all columns: cells can't
    part them."""
    points = checkpointed(points.select(F.col(key).cast("long").alias("key"), *columns))
    share = min(1.0, SAMPLE_POINTS / max(1, points.count()))
    sample = points if share == 1.0 else points.sample(share, seed=1)
    tree = cut_into_cells(sample.select(*columns).toPandas().to_numpy(dtype=float),
                          max(SMALLEST_SAMPLE, CELL_POINTS * share))
    point_fields = "key long, " + ", ".join(f"`{c}` double" for c in columns)

    def place(batches):
        for batch in batches:
            yield batch.assign(cell=own_cells(tree, batch[columns].to_numpy()))

    def search(visitors: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        found = nearest_in_cell(visitors["key"].to_numpy(), visitors[columns].to_numpy(),
                                visitors["reach"].to_numpy(), cell["key"].to_numpy(),
                                cell[columns].to_numpy(), k)
        # With fewer than k others in the cell, the rest may be anywhere.
        return visitors.assign(peers=pd.Series([p for p, _ in found], visitors.index, dtype=object),
                               squares=pd.Series([s for _, s in found], visitors.index, dtype=object),
                               reach=[s[-1] if len(s) == k else np.inf for _, s in found])

    def search_own(cell: pd.DataFrame) -> pd.DataFrame:
        return search(cell.assign(reach=np.inf), cell)

    def visit(batches):
        for batch in batches:
            rows, cells = cells_in_reach(tree, batch[columns].to_numpy(), batch["reach"].to_numpy())
            visits = batch.iloc[rows].assign(cell=cells)
            yield visits[cells != batch["cell"].to_numpy()[rows]]

    placed = points.mapInPandas(place, f"{point_fields}, cell long")
    found_fields = f"{point_fields}, cell long, reach double, peers array<long>, squares array<double>"
    own = checkpointed(placed.groupBy("cell").applyInPandas(search_own, found_fields))
    visits = own.drop("peers", "squares").mapInPandas(visit, f"{point_fields}, cell long, reach double")
    elsewhere = visits.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(search, found_fields)
    # Few points find nearer ones elsewhere; the others keep what their own cell gave.
    peer = F.arrays_zip("squares", "peers")
    better = elsewhere.where(F.size("peers") > 0).groupBy("key").agg(F.flatten(F.collect_list(peer)).alias("better"))
    merged = F.array_sort(F.concat(peer, F.coalesce("better", F.array().cast(
        "array<struct<squares: double, peers: bigint>>"))))
    return (own.select("key", "squares", "peers").join(better, "key", "left")
            .select("key", F.posexplode(F.slice(merged, 1, k)).alias("place", "peer"))
            .select(F.col("key").alias(key), (F.col("place") + 1).alias("place"), F.col("peer.peers").alias("peer_id"),
                    F.sqrt("peer.squares").alias("distance")))
