"""Studies around the arrest models: cross-validation, fitting without a sample, calibration.

The models only see four features of few values.  So rows to be scored are counted by these features
first; how many are scored then depends on the variety of incidents, not on their number.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.keyed import keyed_draw_below, keyed_hash
from blotter.operators import models, sampling
from blotter.plans.common import output_dir, write_table
from blotter.plans.modelling import complete_rows, save_scoring_model, scoring_job, split_rows

FOLDS = 3
PARALLEL_FITS = 3


def counted(rows: DataFrame, *by: str) -> DataFrame:
    """Rows ``n`` and arrests ``pos`` for each combination of the features, and of ``by``."""
    return rows.groupBy(*by, *models.MODEL_INPUTS).agg(F.count("*").alias("n"), F.sum("label").alias("pos"))


def can_be_fitted(train: DataFrame) -> bool:
    return train.select("label").distinct().count() == 2


def fit_and_score(tasks: list[tuple[models.ArrestModelling, str]]) -> list[dict]:
    """Metrics of each model, ``PARALLEL_FITS`` at a time: one fit of many short steps leaves executors idle."""

    def run(task: tuple[models.ArrestModelling, str]) -> dict:
        return task[0].metrics_of_counted(task[1])

    if not tasks:
        return []
    in_session = inheritable_thread_target(tasks[0][0].train.sparkSession)(run)
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return list(pool.map(in_session, tasks))


def cross_validated_model_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The arrest models compared by cross-validation on training rows, and the test AUC of the best.

    All rows of an incident share a fold, and dictionaries are learned anew for each.  Test rows are
    only scored by the model that was chosen.  Without a single fold to fit on, the first is chosen.
    """
    out_dir = output_dir(spark, "cross_validation")
    fold = keyed_hash("fold:42", "incident_id") % FOLDS
    rows = write_table(split_rows(spark, base_dir).withColumn("fold", fold), f"{out_dir}/rows")
    train = rows.where("split = 'train'")
    held_out = write_table(counted(train, "fold"), f"{out_dir}/held_out")
    tasks = []
    for k in range(FOLDS):
        if can_be_fitted(others := train.where(F.col("fold") != k)):
            m = models.ArrestModelling.from_rows(others, held_out.where(F.col("fold") == k))
            tasks += [(m, name) for name in models.MODEL_ORDER]
    found = {name: [] for name in models.MODEL_ORDER}
    for (_, name), r in zip(tasks, fit_and_score(tasks)):
        found[name].append(r)
    for m in {id(m): m for m, _ in tasks}.values():
        m.release()
    aucs = {name: [r["auc"] for r in folds if r["auc"] is not None] for name, folds in found.items()}
    means = {name: sum(x) / len(x) if x else None for name, x in aucs.items()}
    chosen = max(models.MODEL_ORDER, key=lambda name: -1 if means[name] is None else means[name])
    test_auc = None
    if can_be_fitted(train):
        m = models.ArrestModelling.from_rows(train, counted(rows.where("split = 'test'")))
        test_auc = m.metrics_of_counted(chosen)["auc"]
        m.release()
    table = [
        (name, sum(r["n_scored"] for r in found[name]), means[name], name == chosen, test_auc if name == chosen else None)
        for name in models.MODEL_ORDER
    ]
    return spark.createDataFrame(table, "model string, n_validated long, cv_auc double, chosen boolean, test_auc double")


def full_data_training_job(spark: SparkSession, base_dir: str, max_train_rows: int | None = None) -> DataFrame:
    """The arrest models fitted on all training rows and on the sample's, scored on the same test rows.

    Incidents are read and prepared once, and stored.  ``max_train_rows`` bounds the rows that a model
    is fitted on; by default all are used.
    """
    out_dir = output_dir(spark, "full_data_training")
    in_sample = keyed_draw_below("sample:42", "incident_id", 500)
    prepared = sampling.keyed_split(complete_rows(spark, base_dir)).withColumn("in_sample", in_sample)
    rows = write_table(prepared, f"{out_dir}/rows")
    train = {"all": rows.where("split = 'train'"), "sample": rows.where("split = 'train' AND in_sample")}
    test = counted(rows.where("split = 'test'"))
    for c in ("primary_type", "domestic_str"):
        test = test.join(train["sample"].select(c).distinct(), c, "left_semi")
    test = write_table(test, f"{out_dir}/test")
    fitted = {trained_on: models.ArrestModelling.from_rows(part, test, max_train_rows) for trained_on, part in train.items()}
    n_train = {trained_on: m.train.count() for trained_on, m in fitted.items()}
    order = [(trained_on, name) for trained_on in train for name in models.MODEL_ORDER]
    results = fit_and_score([(fitted[trained_on], name) for trained_on, name in order])
    for m in fitted.values():
        m.release()
    table = [(t, name, n_train[t], r["n_scored"], r["auc"], r["accuracy"]) for (t, name), r in zip(order, results)]
    columns = "trained_on string, model string, n_train long, n_scored long, auc double, accuracy double"
    return write_table(spark.createDataFrame(table, columns), f"{out_dir}/metrics")


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """The never falling function of ``probability`` closest to the labels, or None without rows.

    ``scored`` has ``n`` rows, ``pos`` of them arrests, for each combination of features.
    """
    by_score = scored.groupBy("probability").agg(F.sum("n").cast("double").alias("n"), (F.sum("pos") / F.sum("n")).alias("rate"))
    if by_score.isEmpty():
        return None
    return IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="n", predictionCol="calibrated").fit(by_score)


def calibrated(scores: DataFrame, calibration: IsotonicRegressionModel | None) -> DataFrame:
    """``scores`` with ``calibrated``, null when there is no calibration."""
    if calibration is None:
        return scores.withColumn("calibrated", F.lit(None).cast("double"))
    return calibration.transform(scores)


def squared_error(column: str) -> Column:
    """Mean squared difference of ``column`` from the labels of counted rows."""
    p = F.col(column)
    return F.try_divide(F.sum(F.col("pos") * (1 - p) ** 2 + (F.col("n") - F.col("pos")) * p**2), F.sum("n"))


def run_calibrated_scoring(spark: SparkSession, base_dir: str, out_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every incident version, and turn scores into probabilities that match observed arrest rates.

    The calibration is learned from complete rows outside the sample, which the model never saw, and
    saved as ``calibration``; ``report`` has the squared error on test rows with and without it.
    """
    model_path = model_path or save_scoring_model(spark, base_dir, f"{out_dir}/model")
    rows = complete_rows(spark, base_dir)
    part = F.when(~keyed_draw_below("sample:42", "incident_id", 500), "calibration").when(
        ~keyed_draw_below("split:42", "incident_id", 8000), "test"
    )
    counts = counted(rows.withColumn("part", part).where("part IS NOT NULL"), "part")
    scored = write_table(models.score_rows(PipelineModel.load(model_path), counts), f"{out_dir}/counted_scores")
    calibration = fit_calibration(scored.where("part = 'calibration'"))
    if calibration is not None:
        calibration.write().save(f"{out_dir}/calibration")
    report = calibrated(scored.where("part = 'test'"), calibration).agg(
        squared_error("probability").alias("before"), squared_error("calibrated").alias("after")
    )
    write_table(report, f"{out_dir}/report")
    scores = scoring_job(spark, base_dir, out_dir, model_path).select("incident_id", "updated_on", "probability")
    return write_table(calibrated(scores, calibration), f"{out_dir}/calibrated")


def calibrated_scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrest probability of every incident version before and after calibration."""
    return run_calibrated_scoring(spark, base_dir, output_dir(spark, "calibrated_scoring"))
