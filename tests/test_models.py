"""Contact features and classifiers: reference SQL where it can state the
result, and brute-force or held-out checks where it cannot."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from tabforge.operators import classify as C
from tabforge.operators import indexing
from tabforge.operators.cluster import layout_partitions
from tabforge.plans import bank_models as B
from tabforge.plans import bank_reports


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    table, prepared = B.prepared_table(spark, medium_dir)
    return table


def test_features_match_sql(spark, medium_dir):
    assert_matches_sql(B.features_job(spark, medium_dir), B.FEATURES_SQL, medium_dir)


def test_features_match_sql_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_matches_sql(B.features_job(spark, odd), B.FEATURES_SQL, odd)


def test_standardize_matches_numpy(spark, small_dir):
    got = {r.slot: r for r in B.standardize_job(spark, small_dir).collect()}
    x = B.features_job(spark, small_dir).select(*B.FEATURES).toPandas().to_numpy()
    for i, name in enumerate(B.FEATURES):
        assert got[i].feature == name
        assert got[i].mean_value == pytest.approx(x[:, i].mean())
        assert got[i].stddev_value == pytest.approx(x[:, i].std(ddof=1))


def test_vector_index_brute_force(spark, small_dir):
    got = {(r.slot, r.value): r.category for r in B.vector_index_job(spark, small_dir).collect()}
    x = B.features_job(spark, small_dir).select(*B.FEATURES).toPandas().to_numpy()
    want = {}
    for i in range(x.shape[1]):
        values = sorted(set(x[:, i].tolist()))
        if len(values) <= 4:
            rest = [v for v in values if v != 0.0]
            offset = 1 if 0.0 in values else 0
            if 0.0 in values:
                want[(i, 0.0)] = 0
            for j, v in enumerate(rest):
                want[(i, v)] = j + offset
    assert got == want


def test_vector_index_small_case(spark):
    from tabforge.operators.indexing import vector_slot_categories
    rows = [(-1.0, 5.0, 1.0), (0.0, 7.0, 2.0), (3.0, 5.0, 3.0), (4.0, 7.0, 4.0), (0.0, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.slot, r.value): r.category for r in vector_slot_categories(df, ["a", "b", "c"]).collect()}
    assert got == {(0, 0.0): 0, (0, -1.0): 1, (0, 3.0): 2, (0, 4.0): 3, (1, 5.0): 0, (1, 7.0): 1}


def test_accuracy_and_error(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (2.0, 2.0), (2.0, 0.0)], "label double, prediction double")
    r = C.accuracy_table(df, "label").first()
    assert (r.rows, r.accuracy, r.error) == (4, 0.75, 0.25)


def _majority(target):
    p = float(np.mean(target))
    return max(p, 1 - p)


def test_svm_weights_classify_all_rows(spark, features, medium_dir):
    weights = {r.feature: r.weight for r in B.svm_job(spark, medium_dir).collect()}
    assert len(weights) == 16 and all(math.isfinite(w) for w in weights.values())
    pdf = features.select(*B.FEATURES, "label").toPandas()
    x = pdf[B.FEATURES].to_numpy()
    target = (pdf["label"] == 1).to_numpy().astype(int)
    margin = x @ np.array([weights[f] for f in B.FEATURES]) + weights["(intercept)"]
    assert np.mean((margin > 0).astype(int) == target) >= _majority(target)


def test_logistic_at_strong_penalty_is_intercept_only(spark, features, medium_dir):
    rows = B.logistic_job(spark, medium_dir).collect()
    target = np.array([r.label == 1 for r in features.select("label").collect()], dtype=float)
    p = target.mean()
    for family in ("binomial", "multinomial"):
        fam = [r for r in rows if r.family == family]
        assert all(abs(r.weight) < 1e-6 for r in fam if r.feature != "(intercept)")
        icpt = {r.class_index: r.weight for r in fam if r.feature == "(intercept)"}
        logit = icpt[1] - icpt.get(0, 0.0)
        q = 1 / (1 + math.exp(-logit))
        loss = -(p * math.log(q) + (1 - p) * math.log(1 - q))
        best = -(p * math.log(p) + (1 - p) * math.log(1 - p))
        assert loss <= best * 1.02


def test_penalty_sweep_trades_sparsity(spark, medium_dir):
    rows = {r.penalty: r for r in B.penalty_sweep_job(spark, medium_dir).collect()}
    split = B.split_part()
    table, _ = B.prepared_table(spark, medium_dir)
    test = table.where(split == "test").select((F.col("label") == 1).cast("int").alias("t")).toPandas()
    assert rows[0.01].accuracy >= _majority(test["t"].to_numpy())
    assert rows[0.3].nonzero_weights <= rows[0.01].nonzero_weights


def test_network_beats_majority(spark, medium_dir):
    rows = B.network_job(spark, medium_dir).collect()
    target = np.array([r.target for r in rows])
    acc = np.mean([r.target == r.prediction for r in rows])
    assert acc >= _majority(target) + 0.01
    assert all((r.probability > 0.5) == (r.prediction == 1) for r in rows)


def _walk(nodes, x):
    node = nodes[0]
    while node.prediction is None:
        v = x[node.feature]
        left = v <= node.threshold if node.threshold is not None else v in node.left_categories
        node = nodes[node.left if left else node.right]
    return node.prediction


def _depth(nodes, i=0):
    n = nodes[i]
    return 0 if n.prediction is not None else 1 + max(_depth(nodes, n.left), _depth(nodes, n.right))


def test_tree_rules_reproduce_predictions(spark, features):
    model, labels, scored = B.fit_tree(features, B.bucket_bound(0.7))
    from tabforge.operators.inspect import tree_nodes
    nodes = {r.node: r for r in tree_nodes(spark, model).collect()}
    assert _depth(nodes) <= 5
    rows = scored.select("tree_features", "prediction", "predicted_label", "label").collect()
    for r in rows:
        assert _walk(nodes, r.tree_features.toArray()) == r.prediction
        assert r.predicted_label == labels.labels[int(r.prediction)]
    truth = np.array([r.label for r in rows])
    acc = C.accuracy_table(scored, "label_idx").first().accuracy
    assert 1 - acc <= 1 - _majority(truth == 1) - 0.01


def test_bins_error_names_the_column(spark):
    meta = {"ml_attr": {"type": "nominal", "name": "wide", "num_vals": 5000}}
    df = spark.createDataFrame([(1.0, 0.0)], "a double, wide double")
    df = df.select("a", F.col("wide").alias("wide", metadata=meta))
    v = C.assemble(df, ["a", "wide"], "v")
    with pytest.raises(ValueError, match="wide"):
        C.bins_for(v, "v", ["a", "wide"])


def test_scores_cover_exactly_the_pending_contacts(spark, medium_dir):
    scores = B.score_new_contacts_job(spark, medium_dir)
    cur = B.current_usable(spark.read.parquet(f"{medium_dir}/bank_contacts.parquet"))
    pending = cur.where(F.col("y").isNull()).select("contact_id")
    assert scores.count() == pending.count() == scores.select("contact_id").distinct().count()
    assert scores.join(pending, "contact_id", "left_anti").count() == 0
    bad = scores.where((F.col("probability") < 0) | (F.col("probability") > 1) |
                       (F.col("prediction") != (F.col("probability") > 0.5).cast("int")))
    assert bad.count() == 0


def test_exported_models_score_the_same(spark, small_dir):
    rows = B.model_export_job(spark, small_dir).collect()
    assert {r.artifact for r in rows} == {"svm", "logistic", "tree", "dictionaries"}
    assert all(r.mismatches == 0 and r.rows_checked > 0 for r in rows)


def test_depth_curve_grows_with_depth(spark, small_dir):
    rows = B.tree_depth_curve_job(spark, small_dir, max_depth=3).collect()
    assert [r.depth for r in rows] == [1, 2, 3]
    assert all(a.nodes <= b.nodes for a, b in zip(rows, rows[1:]))
    assert all(0 <= r.accuracy <= 1 and r.majority_share >= 0.5 for r in rows)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_cut_tree_equals_tree_fitted_to_that_depth(spark, medium_dir, data_root, which):
    from tabforge.functions.hashing import bucket_bound, seeded_bucket
    from tabforge.operators.inspect import tree_node_map
    tables = medium_dir if which == "medium" else f"{data_root}/odd"
    table, _ = B.prepared_table(spark, tables)
    is_test = seeded_bucket(B.KEY, B.SPLIT_SEED) >= F.lit(bucket_bound(0.7))
    data, _, _, bins = B.tree_inputs(table, ~is_test)
    train, check = data.where(~is_test).persist(), data.where(is_test)
    deepest = C.tree("tree_features", "label_idx", max_depth=4, max_bins=bins).fit(train)
    nodes = tree_node_map(spark, deepest)
    answers = C.answers_by_depth(nodes, 4)
    leaves = {r[B.KEY]: int(r.leaf) for r in deepest.copy().setLeafCol("leaf").transform(check).collect()}
    hits = C.hits_by_depth(deepest, check, "label_idx", 4)
    for depth in range(1, 5):
        fitted = C.tree("tree_features", "label_idx", max_depth=depth, max_bins=bins).fit(train)
        scored = fitted.transform(check)
        assert all(answers[leaves[r[B.KEY]]][depth] == r.prediction for r in scored.collect())
        assert hits[depth] == pytest.approx(C.accuracy_table(scored, "label_idx").first().accuracy)
        assert C.cut_tree_size(nodes, depth) == fitted.numNodes
    train.unpersist()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_comparison_and_confusion_brute_force(spark, small_dir, data_root, which):
    tables = small_dir if which == "small" else f"{data_root}/odd"
    results = [(name, scored.persist()) for name, scored in B.scored_models(spark, tables)]
    comparison = {r.model: r for r in B.comparison_table(spark, results).collect()}
    confusion = {r.model: r for r in B.confusion_counts(spark, results).collect()}
    assert list(comparison) == list(confusion) == ["mlp", "svm", "logistic", "tree", "forest"]
    for name, scored in results:
        pdf = scored.toPandas()
        t, p = pdf["target"], pdf["predicted"]
        tp, fp = int(((t == 1) & (p == 1)).sum()), int(((t == 0) & (p == 1)).sum())
        tn, fn = int(((t == 0) & (p == 0)).sum()), int(((t == 1) & (p == 0)).sum())
        c, m = confusion[name], comparison[name]
        assert (c.test_rows, c.true_pos, c.false_pos, c.true_neg, c.false_neg) == \
            (len(pdf), tp, fp, tn, fn)
        assert c.precision == (pytest.approx(tp / (tp + fp)) if tp + fp else None)
        assert c.recall == (pytest.approx(tp / (tp + fn)) if tp + fn else None)
        if c.precision and c.recall:
            assert c.f1 == pytest.approx(2 * c.precision * c.recall / (c.precision + c.recall))
        assert m.test_rows == len(pdf)
        assert m.accuracy == pytest.approx((tp + tn) / len(pdf))
        assert m.majority_share == pytest.approx(max(tp + fn, tn + fp) / len(pdf))
        scored.unpersist()


def test_large_dictionaries_are_ranked_and_applied_by_joins(spark, medium_dir, monkeypatch):
    """Beyond the size that is sent to tasks, the features are the same."""
    contacts = spark.read.parquet(f"{medium_dir}/bank_contacts.parquet")
    rows = B.current_usable(contacts).where("contact_id % 3 = 0").persist()
    small = B.prepare_features(rows)
    monkeypatch.setattr(indexing, "MAX_DICTIONARY_ENTRIES", 10)
    large = B.prepare_features(rows)
    assert isinstance(large.indexer, indexing.JoinedIndexer) and large.category_counts == small.category_counts
    for a, b in ((small.dictionary, large.dictionary), (small.table, large.table)):
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    unseen = rows.limit(5).withColumn("job", F.lit("astronaut"))
    assert {r.idx_job for r in large.indexer.transform(unseen).collect()} == \
        {r.idx_job for r in small.indexer.transform(unseen).collect()}
    rows.unpersist()


def test_models_on_few_contacts_beat_the_majority(spark, small_dir, tmp_path):
    """A small table has more weights and categories than rows to learn them from."""
    B.network_job(spark, small_dir, str(tmp_path))
    tested = spark.read.parquet(f"{tmp_path}/predictions")
    share = tested.agg(F.avg("target")).first()[0]
    accuracy = spark.read.parquet(f"{tmp_path}/accuracy").first().accuracy
    assert accuracy >= max(share, 1 - share) + 0.01
    assert all(r.accuracy >= r.majority_share for r in B.comparison_job(spark, small_dir).collect())


def test_tree_has_a_bin_for_every_category_of_current_contacts(spark, small_dir):
    _, prepared = B.prepared_table(spark, small_dir)
    needed = {r.bins_needed for r in bank_reports.category_cardinality_job(spark, small_dir).collect()}
    assert {max(32, prepared.min_bins)} == needed


def test_a_fit_moves_only_what_the_estimator_reads(spark):
    class Columns:
        """Stands for an estimator and gives back the columns it was fitted on."""
        def getFeaturesCol(self):
            return "features"

        def getLabelCol(self):
            return "target"

        def fit(self, data):
            return data.columns

    rows = spark.createDataFrame([(1, 2.0, 3.0, "x")], "id long, features double, target double, note string")
    assert C.fit_on(rows, Columns(), key="id") == ["id", "features", "target"]
    assert C.fit_on(rows, Columns()) == ["features", "target"]


def test_several_fits_share_one_persisted_layout(spark):
    class Seen:
        """Stands for an estimator and gives back the rows it was fitted on."""
        def getFeaturesCol(self):
            return "features"

        def getLabelCol(self):
            return "target"

        def fit(self, data):
            assert data.is_cached
            return data

    first, second = C.fit_each(spark.range(9).selectExpr("id", "id AS features", "id AS target"), [Seen(), Seen()], "id")
    assert first is second and not first.is_cached


def test_large_fits_get_more_partitions_not_larger_ones(spark):
    assert [layout_partitions(spark.range(n)) for n in (100, 1_000_000, 3_000_000)] == [1, 8, 12]


def test_exported_models_are_checked_without_a_cache_of_all_features(spark, small_dir, monkeypatch):
    kind, cached = type(spark.range(1)), []
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    checks = B.model_export_job(spark, small_dir).collect()
    assert len(checks) == 4 and all(r.rows_checked > 0 and r.mismatches == 0 for r in checks)
    assert cached and max(map(len, cached)) <= 4


def test_models_with_other_answers_are_told_apart(spark):
    class Above:
        """Stands for a model."""
        def __init__(self, bound):
            self.bound = bound

        def transform(self, df):
            return df.selectExpr("*", f"id > {self.bound} AS prediction")

    assert B.same_answers(spark.range(10), Above(3), Above(5), F.col("prediction")) == (10, 2)
