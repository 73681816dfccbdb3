"""Arrest models: metric laws, explanation outputs and the save/load round trip."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from blotter.operators import metrics, models
from blotter.operators import features as feat
from blotter.sources.tables import read_table
from helpers import data_dir


@pytest.fixture(scope="module")
def modelling(spark):
    m = models.ArrestModelling.from_incidents(read_table(spark, data_dir("sf0.01"), "incidents"))
    yield m
    m.release()


@pytest.mark.parametrize("name", models.MODEL_ORDER)
def test_metric_row_laws(modelling, name):
    row = modelling.metrics_row(name)
    assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == row["n_scored"] == modelling.test.count()
    assert 0.0 <= row["auc"] <= 1.0
    assert row["accuracy"] == pytest.approx(row["weighted_recall"], abs=1e-12)
    assert row["auc"] > 0.5


def test_forest_importances(spark, modelling):
    imp = models.feature_importances(modelling.fit("random_forest"), spark).orderBy("rank").collect()
    assert [r.rank for r in imp] == [1, 2, 3, 4]
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert all(r.importance >= 0 for r in imp)
    assert imp[0].feature == "category_idx"


def test_logistic_terms_reproduce_probabilities(spark, modelling):
    terms = {r.term: r.coefficient for r in models.logistic_terms(modelling.fit("logistic"), spark).collect()}
    scored = modelling.score("logistic").collect()
    for r in scored:
        z = terms["intercept"] + sum(terms[c] * float(r[c]) for c in feat.FEATURE_COLUMNS)
        assert 1 / (1 + math.exp(-z)) == pytest.approx(r.probability, abs=1e-9)


def test_gbt_round_curve_ends_at_full_model(modelling):
    gbt = modelling.fit("gbt")
    partial = models.gbt_partial_scores(gbt, modelling.test, (10, 50))
    full = metrics.roc_auc_value(modelling.score("gbt"), "probability", "label")
    at_50 = metrics.roc_auc_value(partial.withColumn("score", F.col("p_50")), "score", "label")
    assert at_50 == pytest.approx(full, abs=1e-12)
    p = partial.select("p_50").collect()
    q = modelling.score("gbt").select("probability").collect()
    assert [round(a[0], 9) for a in p] == [round(b[0], 9) for b in q]


def test_saved_model_scores_the_same(spark, modelling, scratch_dir):
    fitted = models.fit_scoring_pipeline(modelling.train_raw, modelling.n_categories, "logistic")
    fitted.write().save(scratch_dir + "/m")
    loaded = PipelineModel.load(scratch_dir + "/m")
    a = models.class1_probability(fitted.transform(modelling.test_raw).drop("prediction"))
    b = models.class1_probability(loaded.transform(modelling.test_raw).drop("prediction"))
    key = ["incident_id", "updated_on"]
    ja = sorted((r.incident_id, r.updated_on, r.probability) for r in a.select(*key, "probability").collect())
    jb = sorted((r.incident_id, r.updated_on, r.probability) for r in b.select(*key, "probability").collect())
    assert ja == jb


def test_best_model_tie_goes_to_first(spark):
    rows = [
        {"model": "logistic", "auc": 0.8},
        {"model": "random_forest", "auc": 0.8},
        {"model": "gbt", "auc": 0.7},
    ]
    best = models.mark_best(models.metrics_frame(spark, rows)).where("is_best").collect()
    assert [r.model for r in best] == ["logistic"]


def test_counted_rows_fit_the_same_models(spark, monkeypatch):
    table = [(h, d, "ABC"[(h + d) % 3], "true" if h % 2 else "false", int((h * d + i) % 7 < 2 + d), i) for h in range(6) for d in range(4) for i in range(9)]
    train = spark.createDataFrame(table, "hour int, district int, primary_type string, domestic_str string, label int, incident_id long")
    inputs = train.select(*models.MODEL_INPUTS).distinct()

    def scores(name):
        m = models.ArrestModelling.from_rows(train, inputs)
        found = {tuple(r[c] for c in models.MODEL_INPUTS): r["probability"] for r in m.score(name).collect()}
        m.release()
        return m, found

    one_by_one = {name: scores(name) for name in models.MODEL_ORDER}
    monkeypatch.setattr(models, "COUNTED_ABOVE", 100)
    for name, (m, expected) in one_by_one.items():
        counted, found = scores(name)
        assert m.counts is None and counted.counts is not None and counted.train.count() == len(table)
        assert found == pytest.approx(expected, abs=0.1 if name == "random_forest" else 1e-3)


def test_shares_add_up_to_the_counted_rows(spark):
    counts = spark.createDataFrame([(1, 2, "A", "true", 0, 3), (1, 2, "A", "true", 1, 11)], "hour int, district int, primary_type string, domestic_str string, label int, n long")
    weights = {label: sorted(r["weight"] for r in models.in_shares(counts, 4).where(f"label = {label}").collect()) for label in (0, 1)}
    assert weights == {0: [1, 1, 1], 1: [2, 3, 3, 3]}
