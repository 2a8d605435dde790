"""Wholesale spend jobs: reference SQL, quantile ranks, and k-means laws."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from tabforge.operators.cluster import assign_clusters, fit_kmeans_centres, segment_summary


def test_kmeans_small_known_clusters(spark):
    points = [(1, 0.0, 0.0), (2, 0.0, 2.0), (3, 100.0, 0.0), (4, 100.0, 2.0), (5, 0.0, 100.0),
              (6, 0.0, 102.0)]
    df = spark.createDataFrame(points, "id long, x double, y double")
    centres = fit_kmeans_centres(df, ["x", "y"], 3, seed=1, key="id")
    assert [[round(v, 6) for v in c] for c in centres] == [[0.0, 1.0], [0.0, 101.0], [100.0, 1.0]]
    summary = segment_summary(assign_clusters(df, ["x", "y"], centres), ["cx", "cy"], centres)
    assert sum(r.cost for r in summary.collect()) == pytest.approx(6.0)


def test_kmeans_rejects_one_cluster(spark):
    df = spark.createDataFrame([(1, 0.0)], "id long, x double")
    with pytest.raises(ValueError):
        fit_kmeans_centres(df, ["x"], 1)


def test_assignment_ties_go_to_lower_cluster(spark):
    df = spark.createDataFrame([(1, 5.0)], "id long, x double")
    row = assign_clusters(df, ["x"], [[0.0], [10.0]]).first()
    assert row.cluster == 0 and row.sq_distance == 25.0
