"""Metrics: published confusion-matrix goldens, MLlib agreement and edge cases."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from blotter.operators import metrics

# Published confusion cells (tn, fp, fn, tp) and the weighted metrics reported beside them.
GOLDENS = [
    ((5549, 93, 2030, 133), (0.7280, 0.6376, 0.6923, 0.7280)),
    ((5641, 1, 1438, 725), (0.8156, 0.7802, 0.8528, 0.8156)),
    ((5553, 89, 1082, 1081), (0.8500, 0.8337, 0.8610, 0.8500)),
]


def _rows(tn, fp, fn, tp):
    return [(0, 0.0)] * tn + [(0, 1.0)] * fp + [(1, 0.0)] * fn + [(1, 1.0)] * tp


@pytest.mark.parametrize("cells,expected", GOLDENS)
def test_published_goldens(spark, cells, expected):
    scored = spark.createDataFrame(_rows(*cells), "label int, prediction double")
    conf = metrics.confusion_counts(scored).first()
    assert (conf.tn, conf.fp, conf.fn, conf.tp) == cells
    assert conf.n_scored == sum(cells)
    w = metrics.weighted_metrics(metrics.confusion_counts(scored)).first()
    got = (w.accuracy, w.weighted_f1, w.weighted_precision, w.weighted_recall)
    for g, e in zip(got, expected):
        assert round(g, 4) == e
    assert w.weighted_recall == pytest.approx(w.accuracy, abs=1e-12)
    data = scored.selectExpr("cast(label as double) label", "prediction")
    for name, value in zip(("accuracy", "f1", "weightedPrecision", "weightedRecall"), got):
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=name)
        assert ev.evaluate(data) == pytest.approx(value, abs=1e-12)


def test_all_predictions_zero(spark):
    scored = spark.createDataFrame([(0, 0.0), (1, 0.0), (1, 0.0)], "label int, prediction double")
    w = metrics.weighted_metrics(metrics.confusion_counts(scored)).first()
    assert w.accuracy == pytest.approx(1 / 3)
    # class 0: weight 1/3, precision 1/3; class 1 is never predicted and adds 0
    assert w.weighted_precision == pytest.approx(1 / 9)
    assert 0 <= w.weighted_f1 <= 1


def test_empty_scores_give_nulls(spark):
    scored = spark.createDataFrame([], "label int, prediction double")
    w = metrics.weighted_metrics(metrics.confusion_counts(scored)).first()
    assert w.accuracy is None and w.weighted_f1 is None


def test_auc_exact_with_ties(spark):
    rows = [(0.1, 0), (0.4, 1), (0.4, 0), (0.8, 1), (0.8, 1), (0.2, 0)]
    df = spark.createDataFrame(rows, "score double, label int")
    # brute force over (positive, negative) pairs, ties count one half
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    row = metrics.roc_auc(df, "score", "label").first()
    assert row.auc == pytest.approx(want, abs=1e-12)
    assert (row.n_pos, row.n_neg) == (3, 3)


def test_auc_equal_scores_and_single_class(spark):
    equal = spark.createDataFrame([(0.3, 0), (0.3, 1), (0.3, 1)], "score double, label int")
    assert metrics.roc_auc(equal, "score", "label").first().auc == pytest.approx(0.5)
    single = spark.createDataFrame([(0.3, 1), (0.9, 1)], "score double, label int")
    assert metrics.roc_auc(single, "score", "label").first().auc is None
