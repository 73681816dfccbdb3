"""The model jobs end to end on a small table: laws that hold for whatever is fitted."""

import pytest
from pyspark.ml import PipelineModel

from blotter.operators import models
from blotter.operators.models import MODEL_ORDER
from blotter.plans import modelling
from helpers import data_dir

BASE = data_dir("sf0.01")


@pytest.fixture(scope="module")
def trained(spark):
    return {r["model"]: r for r in modelling.arrest_model_training_job(spark, BASE).collect()}


def test_training_job(spark, trained):
    stages = {r["stage"]: r["rows"] for r in modelling.split_row_counts(spark, BASE).collect()}
    assert list(trained) == list(MODEL_ORDER)
    best = max(trained.values(), key=lambda r: r["auc"])
    for r in trained.values():
        assert r["n_train"] == stages["train"] and r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_scored"] <= stages["test"]
        assert r["is_best"] == (r["model"] == best["model"]) and r["fit_seconds"] > 0


def test_best_model_and_scores(spark, trained):
    best = modelling.best_model_by_auc(spark, BASE).collect()
    assert [(r["model"], r["auc"]) for r in best] == [(m, r["auc"]) for m, r in trained.items() if r["is_best"]]
    scores = modelling.score_test_incidents(spark, BASE)
    assert {r["model"]: r["count"] for r in scores.groupBy("model").count().collect()} == {m: r["n_scored"] for m, r in trained.items()}
    assert scores.where("probability NOT BETWEEN 0 AND 1 OR (prediction = 1) != (probability > 0.5)").count() == 0
    assert not spark._jsparkSession.sharedState().cacheManager().cachedData().nonEmpty()


def test_rates_by_category_and_year(spark, trained):
    rates = modelling.predicted_vs_actual_by_type(spark, BASE).groupBy("model").agg({"rows": "sum"}).collect()
    assert {r[0]: r[1] for r in rates} == {m: r["n_scored"] for m, r in trained.items()}
    drift = modelling.arrest_model_drift_by_year(spark, BASE).collect()
    for model, r in trained.items():
        years = [x for x in drift if x["model"] == model]
        assert sum(x["n_scored"] for x in years) == r["n_scored"]
        assert all((x["auc"] is None) == (x["n_arrests"] in (0, x["n_scored"])) for x in years)


def test_rounds_curve_ends_at_the_full_model(spark, trained):
    curve = {r["rounds"]: r["auc"] for r in modelling.gbt_rounds_curve(spark, BASE).collect()}
    assert sorted(curve) == [10, 20, 30, 40, 50] and curve[50] == pytest.approx(trained["gbt"]["auc"])


def test_a_saved_model_scores_tables_and_exports(spark, scratch_dir):
    path = modelling.save_scoring_model(spark, BASE, f"{scratch_dir}/model")
    first = modelling.scoring_job(spark, BASE, f"{scratch_dir}/a", path)
    assert first.exceptAll(modelling.scoring_job(spark, BASE, f"{scratch_dir}/b", path)).isEmpty()
    assert first.count() == first.select("incident_id", "updated_on").distinct().count() > 0
    districts = modelling.model_scores_by_district(spark, BASE, path).collect()
    assert sum(r["scored"] for r in districts) == first.count()
    assert all(0 <= r["predicted_rate"] <= 1 and r["labelled"] <= r["scored"] for r in districts)
    exports = modelling.score_new_exports(spark, BASE, path)
    assert exports.count() > 0 and exports.where("probability NOT BETWEEN 0 AND 1").count() == 0


def test_the_model_scores_each_combination_of_inputs_once(spark, scratch_dir):
    path = modelling.save_scoring_model(spark, BASE, f"{scratch_dir}/model")
    found = modelling.scoring_job(spark, BASE, f"{scratch_dir}/run", path)
    inputs = ["hour", "district", "primary_type", "domestic_str"]
    scored = spark.read.parquet(f"{scratch_dir}/run/input_scores")
    assert scored.count() == scored.select(*inputs).distinct().count() < found.count()
    versions = modelling.complete_rows(spark, BASE).dropDuplicates(["incident_id", "updated_on"])
    one_by_one = models.score_rows(PipelineModel.load(path), versions)
    columns = ["incident_id", "updated_on", "probability", "prediction"]
    assert one_by_one.select(*columns).exceptAll(found.select(*columns)).isEmpty()


def test_native_sample_and_split(spark):
    parts = {r[0]: r[1] for r in modelling.native_sample_and_split(spark, BASE).groupBy("split").count().collect()}
    total, complete = sum(parts.values()), modelling.complete_rows(spark, BASE).count()
    assert 0.03 * complete < total < 0.07 * complete and 0.7 * total < parts["train"] < 0.9 * total
