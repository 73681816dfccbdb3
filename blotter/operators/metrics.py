"""Classification metrics: exact ROC AUC, confusion counts and class-weighted scores.

Confusion counts come from one aggregation; accuracy and the weighted F1, precision and
recall are expressions over those four cells, so a model is evaluated with one pass for the
cells and one for the AUC instead of one pass per metric.  The AUC uses MLlib's evaluator
without binning: it sorts scores with a range partitioner and accumulates per partition, so
it stays distributed and exact (equal scores count one half).
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``(tn, fp, fn, tp, n_scored)``; empty cells are 0."""
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count(F.lit(1)).alias("n_scored"),
    )


def _div0(a: Column, b: Column) -> Column:
    """a / b, 0 when b is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def weighted_metrics_columns(tn="tn", fp="fp", fn="fn", tp="tp") -> list[Column]:
    """Accuracy and class-weighted F1, precision and recall from confusion cells (all null if N = 0)."""
    tn, fp, fn, tp = (F.col(c) for c in (tn, fp, fn, tp))
    n = tn + fp + fn + tp
    per_class = {}
    for c, (correct, predicted, actual) in {
        0: (tn, tn + fn, tn + fp),
        1: (tp, tp + fp, tp + fn),
    }.items():
        precision = _div0(correct, predicted)
        recall = _div0(correct, actual)
        f1 = F.when((precision + recall) == 0, F.lit(0.0)).otherwise(
            2 * precision * recall / (precision + recall)
        )
        weight = actual.cast("double") / n.cast("double")
        per_class[c] = (weight, precision, recall, f1)

    def weighted(i: int) -> Column:
        return per_class[0][0] * per_class[0][i] + per_class[1][0] * per_class[1][i]

    def when_rows(col: Column) -> Column:
        return F.when(n > 0, col)

    return [
        when_rows((tn + tp).cast("double") / n.cast("double")).alias("accuracy"),
        when_rows(weighted(3)).alias("weighted_f1"),
        when_rows(weighted(1)).alias("weighted_precision"),
        when_rows(weighted(2)).alias("weighted_recall"),
    ]


def weighted_metrics(confusion: DataFrame) -> DataFrame:
    return confusion.select(*weighted_metrics_columns())


def metrics_of_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """AUC, confusion cells and weighted metrics of rows already counted by score.

    ``counts`` has ``score``, and ``n`` rows of which ``pos`` have label 1; a score over one half
    predicts 1.  One row per value of ``by``, or one row in all when it is empty.  Equal scores
    count one half in the AUC, which is null with one label only.
    """
    scores = counts.groupBy(*by, "score").agg(F.sum("pos").alias("pos"), (F.sum("n") - F.sum("pos")).alias("neg"))
    # One row for each distinct score, of which there are as many as keys that were scored by.
    lower = Window.partitionBy(*by).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(lower), F.lit(0))
    pairs = F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2))
    high = F.col("score") > 0.5

    def total(column: str, condition: Column | None = None) -> Column:
        value = F.col(column) if condition is None else F.when(condition, F.col(column))
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    cells = scores.withColumn("below", below).groupBy(*by).agg(
        F.try_divide(pairs, F.sum("pos") * F.sum("neg")).alias("auc"),
        total("pos").alias("n_pos"),
        total("neg").alias("n_neg"),
        total("neg", ~high).alias("tn"),
        total("neg", high).alias("fp"),
        total("pos", ~high).alias("fn"),
        total("pos", high).alias("tp"),
    )
    return cells.withColumn("n_scored", F.col("n_pos") + F.col("n_neg")).select("*", *weighted_metrics_columns())


def roc_auc_value(scored: DataFrame, score: str = "score", label: str = "label", num_bins: int = 0) -> float | None:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``; None with one class.

    It is exact by default.  With ``num_bins`` the curve is drawn through about as many points, which
    is cheaper where scores are all different.
    """
    counts = scored.agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    ).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=num_bins
    )
    data = scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return float(evaluator.evaluate(data))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row ``(auc, n_pos, n_neg)``; ``auc`` is null when either label is absent."""
    counts = scored.agg(
        F.count_if(F.col(label) == 1).alias("n_pos"), F.count_if(F.col(label) == 0).alias("n_neg")
    )
    auc = roc_auc_value(scored, score, label)
    return counts.select(F.lit(auc).cast("double").alias("auc"), "n_pos", "n_neg")


def evaluate(scored: DataFrame, score: str, label: str = "label", prediction: str = "prediction") -> dict:
    """AUC, confusion cells and weighted metrics of one scored table, as a small dict."""
    conf = confusion_counts(scored, label, prediction)
    row = conf.select("*", *weighted_metrics_columns()).first().asDict()
    row["auc"] = roc_auc_value(scored, score, label)
    return row
