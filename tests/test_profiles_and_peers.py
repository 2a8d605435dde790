"""Subscriber profiles against reference SQL, and peers against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import assert_matches_sql
from tabforge.operators import neighbours
from tabforge.plans import customer_peers, subscriber_profiles
from tabforge.sources.tables import SPEND_FAMILIES


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_profiles_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_matches_sql(subscriber_profiles.subscriber_profiles_job(spark, tables),
                       subscriber_profiles.SUBSCRIBER_PROFILES_SQL, tables)


def brute_force_peers(rows, k=10):
    """All rows ``(customer, place, peer, squared distance)`` by comparing every pair."""
    ids = np.array([r[0] for r in rows])
    at = np.array([r[1:] for r in rows], dtype=float)
    found = []
    for key, point in zip(ids, at):
        squares = ((at - point) ** 2).sum(axis=1)
        order = [i for i in np.lexsort((ids, squares)) if ids[i] != key][:k]
        found += [(key, place, ids[i], squares[i]) for place, i in enumerate(order, 1)]
    return sorted(found)


def check_peers(customers):
    rows = [tuple(r) for r in customers.select("customer_id", *SPEND_FAMILIES).collect()]
    got = sorted(tuple(r) for r in customer_peers.customer_peers(customers).collect())
    want = brute_force_peers(rows)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in got], np.sqrt([r[3] for r in want]))


def test_peers_among_many_equal_customers(spark, monkeypatch):
    # Figures made up for the test: 60 customers without spend, and a grid full of equal distances.
    monkeypatch.setattr(neighbours, "CELL_POINTS", 5)
    rows = [(i, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for i in range(60)]
    rows += [(100 + 7 * x + y, float(x), float(-y), 1.0, 0.0, 0.0, 0.0) for x in range(7) for y in range(7)]
    schema = "customer_id long, " + ", ".join(f"{c} double" for c in SPEND_FAMILIES)
    customers = spark.createDataFrame(rows, schema)
    check_peers(customers)
    check_peers(customers.where("customer_id >= 145"))
    assert customer_peers.customer_peers(customers.where("customer_id = 3")).collect() == []
    assert customer_peers.customer_peers(customers.limit(0)).collect() == []


def test_search_in_a_cell_compares_close_groups_only(monkeypatch):
    # Points made up for the test: far-off clusters, and figures so large that products are rounded.
    rng = np.random.default_rng(3)
    monkeypatch.setattr(neighbours, "GROUP_POINTS", 32)
    centres = np.repeat(rng.integers(0, 50, (40, 6)) * 1e6, 50, axis=0)
    points = centres + rng.integers(0, 9, (2_000, 6))
    groups = neighbours.close_groups(points)
    assert sorted(np.concatenate(groups)) == list(range(2_000)) and max(map(len, groups)) <= 32
    keys = rng.permutation(2_000)
    found = neighbours.nearest_in_cell(keys, points, np.full(2_000, np.inf), keys, points, 10)
    for i in range(0, 2_000, 7):
        squares = ((points - points[i]) ** 2).sum(axis=1)
        nearest = [j for j in np.lexsort((keys, squares)) if j != i][:10]
        assert list(found[i][0]) == list(keys[nearest]) and list(found[i][1]) == list(squares[nearest])
