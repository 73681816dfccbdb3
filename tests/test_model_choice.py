"""Cross-validation, fitting on all rows and calibration, on small tables."""

import pytest
from pyspark.sql import functions as F

from blotter.functions.keyed import keyed_draw_below
from blotter.operators.models import MODEL_ORDER, ArrestModelling
from blotter.plans import model_choice, modelling
from helpers import data_dir

BASE = data_dir("sf0.01")


def test_test_rows_do_not_influence_the_choice(spark, scratch_dir):
    incidents = spark.read.parquet(f"{BASE}/incidents.parquet")
    in_test = ~keyed_draw_below("split:42", "incident_id", 8000)
    changed = incidents.withColumn("arrest", F.when(in_test, F.col("incident_id") % 2 == 0).otherwise(F.col("arrest")))
    changed.write.parquet(f"{scratch_dir}/incidents.parquet")
    before, after = ({r["model"]: r for r in model_choice.cross_validated_model_choice(spark, d).collect()} for d in (BASE, scratch_dir))
    assert list(before) == list(MODEL_ORDER) and sum(r["chosen"] for r in before.values()) == 1
    for name, r in before.items():
        assert (r["cv_auc"], r["n_validated"], r["chosen"]) == tuple(after[name][c] for c in ("cv_auc", "n_validated", "chosen"))
        assert (r["test_auc"] is None) != r["chosen"]
        if r["chosen"]:
            assert r["cv_auc"] == max(x["cv_auc"] for x in before.values()) and r["test_auc"] != after[name]["test_auc"]


def test_full_data_training_reads_incidents_once(spark, monkeypatch):
    reads = []
    original = model_choice.complete_rows
    monkeypatch.setattr(model_choice, "complete_rows", lambda *a: reads.append(1) or original(*a))
    found = model_choice.full_data_training_job(spark, BASE, max_train_rows=5000).orderBy("trained_on").collect()
    assert len(reads) == 1 and {(r["trained_on"], r["model"]) for r in found} == {(t, m) for t in ("all", "sample") for m in MODEL_ORDER}
    assert len({r["n_scored"] for r in found}) == 1 and 4000 < found[0]["n_train"] < 6000
    stages = {r["stage"]: r["rows"] for r in modelling.split_row_counts(spark, BASE).collect()}
    assert {r["n_train"] for r in found if r["trained_on"] == "sample"} == {stages["train"]}
    assert all(0.5 < r["auc"] <= 1 and 0.5 < r["accuracy"] <= 1 for r in found)


def test_counted_rows_give_the_metrics_of_single_ones(spark):
    m = ArrestModelling.from_incidents(spark.read.parquet(f"{BASE}/incidents.parquet"))
    rows = modelling.split_rows(spark, BASE)
    counts = model_choice.counted(rows.where("split = 'test'"))
    other = ArrestModelling.from_rows(rows.where("split = 'train'"), counts)
    other.fitted = {"random_forest": m.fit("random_forest")}
    one, many = m.metrics_row("random_forest"), other.metrics_of_counted("random_forest")
    m.release()
    assert all(one[c] == pytest.approx(many[c]) for c in ("auc", "accuracy", "weighted_f1", "tn", "fp", "fn", "tp", "n_scored"))


def test_isotonic_calibration(spark):
    # Rates 0.2, 0.6 and 0.4 by rising score: the last two are out of order and pooled.
    scored = spark.createDataFrame([(0.1, 10, 2), (0.4, 5, 3), (0.6, 5, 2), (0.6, 0, 0)], "probability double, n long, pos long")
    scores = spark.createDataFrame([(p,) for p in (0.0, 0.1, 0.25, 0.4, 0.5, 0.9)], "probability double")
    fitted = model_choice.fit_calibration(scored.where("n > 0"))
    found = [r["calibrated"] for r in model_choice.calibrated(scores, fitted).orderBy("probability").collect()]
    assert found == pytest.approx([0.2, 0.2, 0.35, 0.5, 0.5, 0.5])
    assert model_choice.calibrated(scores, model_choice.fit_calibration(scored.limit(0))).where("calibrated IS NOT NULL").isEmpty()


def test_calibrated_scores(spark, scratch_dir):
    found = model_choice.run_calibrated_scoring(spark, BASE, scratch_dir + "/run").cache()
    rows = modelling.complete_rows(spark, BASE).where(~keyed_draw_below("sample:42", "incident_id", 500))
    held = rows.join(found, ["incident_id", "updated_on"])
    p, q, y = F.col("probability"), F.col("calibrated"), F.col("label")
    r = held.agg(F.avg(q).alias("mean"), F.avg(y).alias("rate"), F.avg((p - y) ** 2).alias("before"), F.avg((q - y) ** 2).alias("after")).first()
    assert r["mean"] == pytest.approx(r["rate"]) and r["after"] <= r["before"]
    pairs = [tuple(x) for x in found.select("probability", "calibrated").distinct().orderBy("probability").collect()]
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(pairs, pairs[1:])) and all(0 <= x[1] <= 1 for x in pairs)
    report = spark.read.parquet(scratch_dir + "/run/report").first()
    assert 0 < report["after"] < 0.25 and 0 < report["before"] < 0.25
    found.unpersist()
