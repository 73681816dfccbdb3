"""Arrest prediction: model input, dictionaries, stand-in scorers, classifiers and their reports.

The model path follows one rule set: prepared incidents, complete in the five model-input
columns, a keyed 5% sample, a keyed 80/20 split, dictionaries fitted on training rows, and the
feature vector ``[hour, category_idx, district, domestic_idx]``.  Test rows with a category
unseen in training are not scored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import features as feat
from blotter.operators import metrics, models, sampling
from blotter.operators.drift import value_drift
from blotter.operators.prepare import drop_incomplete, prepare_incidents
from blotter.plans.common import PREPARED_SQL, keyed_hash_sql, output_dir, tables, write_table
from blotter.plans.ingest import ingest_lines

MODEL_COLUMNS = ("incident_id", "updated_on", "primary_type", "district", "hour", "domestic_str", "label")


def complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_incomplete(prepare_incidents(tables(spark, base_dir).incidents)).select(*MODEL_COLUMNS)


def split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled complete rows with their ``split``."""
    return models.model_input(tables(spark, base_dir).incidents)


def sample_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible keyed 5% sample of complete incidents."""
    return sampling.keyed_sample(complete_rows(spark, base_dir), 0.05, 42)


COMPLETE_SQL = f"""
SELECT incident_id, updated_on, primary_type, district, hour, domestic_str, label FROM ({PREPARED_SQL})
WHERE district IS NOT NULL AND primary_type IS NOT NULL AND hour IS NOT NULL
  AND domestic_str IS NOT NULL AND label IS NOT NULL
"""

SAMPLE_INCIDENTS_SQL = f"SELECT * FROM ({COMPLETE_SQL}) WHERE {keyed_hash_sql('sample:42')} % 10000 < 500"

SPLIT_SQL = f"""
SELECT *, CASE WHEN {keyed_hash_sql('split:42')} % 10000 < 8000 THEN 'train' ELSE 'test' END AS split
FROM ({SAMPLE_INCIDENTS_SQL})
"""


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed 80/20 split of the sample."""
    return split_rows(spark, base_dir).select("incident_id", "updated_on", "split")


TRAIN_TEST_SPLIT_SQL = f"SELECT incident_id, updated_on, split FROM ({SPLIT_SQL})"


def split_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows at each stage of the model input, counted in one pass over the table."""
    prepared = prepare_incidents(tables(spark, base_dir).incidents)
    complete = F.lit(True)
    for c in MODEL_COLUMNS[2:]:
        complete = complete & F.col(c).isNotNull()
    in_sample = complete & sampling.keyed_draw_below("sample:42", "incident_id", 500)
    is_train = sampling.keyed_draw_below("split:42", "incident_id", 8000)
    counts = prepared.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(complete).alias("complete"),
        F.count_if(in_sample).alias("sample"),
        F.count_if(in_sample & is_train).alias("train"),
        F.count_if(in_sample & ~is_train).alias("test"),
    )
    return counts.unpivot([], ["all", "complete", "sample", "train", "test"], "stage", "rows")


SPLIT_ROW_COUNTS_SQL = f"""
SELECT 'all' AS stage, (SELECT COUNT(*) FROM incidents) AS rows
UNION ALL SELECT 'complete', (SELECT COUNT(*) FROM ({COMPLETE_SQL}))
UNION ALL SELECT 'sample', (SELECT COUNT(*) FROM ({SAMPLE_INCIDENTS_SQL}))
UNION ALL SELECT 'train', (SELECT COUNT(*) FROM ({SPLIT_SQL}) WHERE split = 'train')
UNION ALL SELECT 'test', (SELECT COUNT(*) FROM ({SPLIT_SQL}) WHERE split = 'test')
"""


def _train_test(spark: SparkSession, base_dir: str):
    rows = split_rows(spark, base_dir)
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    return train, test


def category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value-to-index dictionaries for category and domestic text, from training rows."""
    train, _ = _train_test(spark, base_dir)
    return feat.dictionary(train)


TRAIN_SQL = f"SELECT * FROM ({SPLIT_SQL}) WHERE split = 'train'"
TEST_SQL = f"SELECT * FROM ({SPLIT_SQL}) WHERE split = 'test'"

CATEGORY_INDEX_SQL = f"""
WITH t AS ({TRAIN_SQL}),
f AS (SELECT 'primary_type' AS "column", primary_type AS value, COUNT(*) AS frequency FROM t GROUP BY primary_type
      UNION ALL
      SELECT 'domestic_str', domestic_str, COUNT(*) FROM t GROUP BY domestic_str)
SELECT "column", value, frequency,
       CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY frequency DESC, value ASC) - 1 AS DOUBLE) AS index
FROM f WHERE value IS NOT NULL
"""


def _encoded(spark: SparkSession, base_dir: str):
    train, test = _train_test(spark, base_dir)
    indexer = feat.fit_indexer(train)
    return train, indexer.transform(train), indexer.transform(test)


def encode_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows with category and domestic text replaced by training-set indexes."""
    _, _, test = _encoded(spark, base_dir)
    return test.select("incident_id", "updated_on", "primary_type", "category_idx", "domestic_str", "domestic_idx")


_DICT_SQL = f"SELECT * FROM ({CATEGORY_INDEX_SQL})"

ENCODED_TEST_SQL = f"""
SELECT t.*, c.index AS category_idx, d.index AS domestic_idx
FROM ({TEST_SQL}) t
JOIN ({_DICT_SQL}) c ON c."column" = 'primary_type' AND c.value = t.primary_type
JOIN ({_DICT_SQL}) d ON d."column" = 'domestic_str' AND d.value = t.domestic_str
"""

ENCODE_INCIDENTS_SQL = f"""
SELECT incident_id, updated_on, primary_type, category_idx, domestic_str, domestic_idx FROM ({ENCODED_TEST_SQL})
"""


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows with the four features as an array, next to the label."""
    _, train_enc, _ = _encoded(spark, base_dir)
    vectors = feat.feature_assembler().transform(train_enc)
    return feat.with_feature_array(vectors).select(
        "incident_id", "updated_on", "hour", "category_idx", "district", "domestic_idx", "features", "label"
    )


ENCODED_TRAIN_SQL = f"""
SELECT t.*, c.index AS category_idx, d.index AS domestic_idx
FROM ({TRAIN_SQL}) t
JOIN ({_DICT_SQL}) c ON c."column" = 'primary_type' AND c.value = t.primary_type
JOIN ({_DICT_SQL}) d ON d."column" = 'domestic_str' AND d.value = t.domestic_str
"""

FEATURE_VECTORS_SQL = f"""
SELECT incident_id, updated_on, hour, category_idx, district, domestic_idx,
       [CAST(hour AS DOUBLE), category_idx, CAST(district AS DOUBLE), domestic_idx] AS features, label
FROM ({ENCODED_TRAIN_SQL})
"""


SCORERS = (("category", "primary_type"), ("domestic", "domestic_str"), ("district", "district"))


def _label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows ``n`` and arrests ``pos`` of both splits by all keys that the stand-in scorers use.

    That is all they depend on: the table has some thousand rows, however many incidents there are.
    """
    keys = [key for _, key in SCORERS]
    counts = split_rows(spark, base_dir).groupBy("split", *keys).agg(F.count("*").alias("n"), F.sum("label").alias("pos"))
    return write_table(counts, output_dir(spark, "label_counts"))


def _scored(rows: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """``rows`` scored by the training mean label of ``key``, or by the overall mean where it is new.

    Rows with a category or domestic text that training rows lack are left out.
    """
    train = counts.where("split = 'train'")
    mean = F.sum("pos") / F.sum("n")
    means = train.groupBy(F.col(key).alias("_key")).agg(mean.alias("_mean"))
    for column in ("primary_type", "domestic_str"):
        rows = rows.join(train.select(column).distinct(), column, "left_semi")
    return rows.join(means, rows[key] == means["_key"], "left").withColumn(
        "score", F.coalesce(F.col("_mean"), train.agg(mean).scalar())
    )


def category_rate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in scorer: each test row scored by its category's mean training label."""
    _, test = _train_test(spark, base_dir)
    prediction = F.when(F.col("score") > 0.5, 1.0).otherwise(0.0).alias("prediction")
    return _scored(test, _label_counts(spark, base_dir), "primary_type").select(
        "incident_id", "updated_on", "primary_type", "label", "score", prediction
    )


def _scorer_metrics(spark: SparkSession, base_dir: str, scorers=SCORERS) -> DataFrame:
    """Metrics of each scorer on the test rows, from one aggregation of the incidents."""
    counts = _label_counts(spark, base_dir)
    parts = [
        _scored(counts.where("split = 'test'"), counts, key).select(
            F.lit(name).alias("scorer"), F.lit(i).alias("position"), "score", "n", "pos"
        )
        for i, (name, key) in enumerate(scorers, start=1)
    ]
    return metrics.metrics_of_counts(reduce(DataFrame.unionAll, parts), ["scorer", "position"])


def _category_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = _label_counts(spark, base_dir)
    return metrics.metrics_of_counts(_scored(counts.where("split = 'test'"), counts, "primary_type"), [])


def _scores_sql(key: str) -> str:
    return f"""
    SELECT t.*, COALESCE(m.mean, (SELECT AVG(label) FROM ({TRAIN_SQL}))) AS score
    FROM ({ENCODED_TEST_SQL}) t
    LEFT JOIN (SELECT {key} AS k, AVG(label) AS mean FROM ({TRAIN_SQL}) GROUP BY {key}) m ON t.{key} = m.k
    """


CATEGORY_RATE_SCORES_SQL = f"""
SELECT incident_id, updated_on, primary_type, label, score,
       CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM ({_scores_sql('primary_type')})
"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the category-rate scores against the arrest label."""
    return _category_metrics(spark, base_dir).select("auc", "n_pos", "n_neg")


def _auc_sql(scored_sql: str) -> str:
    return f"""
    WITH g AS (SELECT score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
               FROM ({scored_sql}) GROUP BY score),
    c AS (SELECT pos, neg, COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                                   AND 1 PRECEDING), 0) AS below FROM g)
    SELECT CASE WHEN COALESCE(SUM(pos), 0) = 0 OR COALESCE(SUM(neg), 0) = 0 THEN NULL
                ELSE CAST(SUM(pos * (below + 0.5 * neg)) AS DOUBLE) / (SUM(pos) * SUM(neg)) END AS auc,
           CAST(COALESCE(SUM(pos), 0) AS BIGINT) AS n_pos, CAST(COALESCE(SUM(neg), 0) AS BIGINT) AS n_neg
    FROM c
    """


ROC_AUC_SQL = _auc_sql(CATEGORY_RATE_SCORES_SQL)


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of category-rate scored rows by true label and prediction."""
    return _category_metrics(spark, base_dir).select("tn", "fp", "fn", "tp", "n_scored")


def _confusion_sql(scored_sql: str) -> str:
    return f"""
    SELECT COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           COUNT(*) AS n_scored
    FROM ({scored_sql})
    """


CONFUSION_MATRIX_SQL = _confusion_sql(CATEGORY_RATE_SCORES_SQL)


def weighted_classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and class-weighted F1, precision and recall of the category-rate predictions."""
    return _category_metrics(spark, base_dir).select(
        "accuracy", "weighted_f1", "weighted_precision", "weighted_recall"
    )


def _weighted_sql(confusion_sql: str) -> str:
    return f"""
    WITH c AS ({confusion_sql}),
    k AS (SELECT tn, fp, fn, tp, tn + fp + fn + tp AS n,
                 CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
                 CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
                 CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
                 CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1
          FROM c)
    SELECT CASE WHEN n = 0 THEN NULL ELSE (tn + tp) / n END AS accuracy,
           CASE WHEN n = 0 THEN NULL ELSE
             ((tn + fp) / n) * CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END
           + ((tp + fn) / n) * CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END END AS weighted_f1,
           CASE WHEN n = 0 THEN NULL ELSE ((tn + fp) / n) * p0 + ((tp + fn) / n) * p1 END AS weighted_precision,
           CASE WHEN n = 0 THEN NULL ELSE ((tn + fp) / n) * r0 + ((tp + fn) / n) * r1 END AS weighted_recall
    FROM k
    """


WEIGHTED_CLASSIFICATION_METRICS_SQL = _weighted_sql(CONFUSION_MATRIX_SQL)

def baseline_scorer_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category, domestic and district mean-label scorers compared on the same test rows."""
    return _scorer_metrics(spark, base_dir).select(
        "scorer", "position", "n_scored", "auc", "weighted_f1", "tn", "fp", "fn", "tp"
    )


def _scorer_row_sql(name: str, position: int, key: str) -> str:
    scored = f"SELECT *, CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM ({_scores_sql(key)})"
    conf = _confusion_sql(scored)
    return f"""
    SELECT '{name}' AS scorer, {position} AS position, c.n_scored, a.auc, w.weighted_f1,
           c.tn, c.fp, c.fn, c.tp
    FROM ({conf}) c, ({_auc_sql(scored)}) a, ({_weighted_sql(conf)}) w
    """


BASELINE_SCORER_COMPARISON_SQL = "\nUNION ALL\n".join(
    _scorer_row_sql(name, i, key) for i, (name, key) in enumerate(SCORERS, start=1)
)


def best_scorer_by_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stand-in scorer with the highest AUC; the first declared wins a tie."""
    return (
        baseline_scorer_comparison(spark, base_dir)
        .orderBy(F.desc_nulls_last("auc"), F.asc("position"))
        .limit(1)
        .select("scorer", "auc")
    )


BEST_SCORER_BY_AUC_SQL = f"""
SELECT scorer, auc FROM ({BASELINE_SCORER_COMPARISON_SQL}) ORDER BY auc DESC NULLS LAST, position ASC LIMIT 1
"""


# ---- fitted classifiers -------------------------------------------------------------------

MODEL_METRIC_COLUMNS = ("model", "n_scored", "auc", "accuracy", "weighted_f1", "tn", "fp", "fn", "tp")


def _modelling(spark: SparkSession, base_dir: str) -> models.ArrestModelling:
    return models.ArrestModelling.from_incidents(tables(spark, base_dir).incidents)


def _train_one(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    m = _modelling(spark, base_dir)
    try:
        row = m.metrics_row(name)
        return models.metrics_frame(spark, [row]).select(*MODEL_METRIC_COLUMNS)
    finally:
        m.release()


def train_logistic_arrest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic-regression arrest model: fit on training rows, metrics on test rows."""
    return _train_one(spark, base_dir, "logistic")


def train_forest_arrest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest arrest model: fit on training rows, metrics on test rows."""
    return _train_one(spark, base_dir, "random_forest")


def train_gbt_arrest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted-trees arrest model: fit on training rows, metrics on test rows."""
    return _train_one(spark, base_dir, "gbt")


class TrainingRun:
    """Outputs of one run of the training job: metric rows, stage counts, importances."""

    def __init__(self, metrics_df: DataFrame, counts: DataFrame, importances: DataFrame, modelling):
        self.metrics = metrics_df
        self.counts = counts
        self.importances = importances
        self.modelling = modelling


def run_training(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> TrainingRun:
    """Batch job: clean, sample, split, fit the three models and report test metrics.

    Rows are made complete before sampling, dictionaries are fitted on training rows only,
    and the forest's feature importances and the stage row counts are written beside the
    metric table.
    """
    m = _modelling(spark, base_dir)
    rows = [m.metrics_row(name) for name in models.MODEL_ORDER]
    table = models.mark_best(models.metrics_frame(spark, rows)).orderBy("position").select(
        "model", "n_train", "n_scored", "auc", "accuracy", "weighted_f1", "weighted_precision",
        "weighted_recall", "tn", "fp", "fn", "tp", "fit_seconds", "is_best",
    )
    counts = split_row_counts(spark, base_dir)
    importances = models.feature_importances(m.fit("random_forest"), spark)
    if out_dir:
        table = write_table(table, f"{out_dir}/metrics")
        counts = write_table(counts, f"{out_dir}/stage_counts")
        importances = write_table(importances, f"{out_dir}/feature_importances")
    return TrainingRun(table, counts, importances, m)


def arrest_model_training_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric row per model of the training job; side reports are written beside it."""
    run = run_training(spark, base_dir, output_dir(spark, "arrest_model_training"))
    run.modelling.release()
    return run.metrics


def best_model_by_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted model with the highest test AUC; the earlier declared wins a tie."""
    run = run_training(spark, base_dir)
    best = run.metrics.where(F.col("is_best")).select("model", "auc")
    best = spark.createDataFrame(best.collect(), best.schema)
    run.modelling.release()
    return best


def _scored_test_rows(m: models.ArrestModelling) -> DataFrame:
    parts = None
    for name in models.MODEL_ORDER:
        s = m.score(name).select(
            "incident_id", "updated_on", "primary_type", F.lit(name).alias("model"), "label",
            "probability", "prediction",
        )
        parts = s if parts is None else parts.unionByName(s)
    return parts


def score_test_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-row class-1 probability and prediction of each fitted model on the test rows."""
    m = _modelling(spark, base_dir)
    scores = write_table(_scored_test_rows(m).drop("primary_type"), output_dir(spark, "test_scores"))
    m.release()
    return scores


def forest_feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The random forest's impurity importance per feature, most important first."""
    m = _modelling(spark, base_dir)
    out = models.feature_importances(m.fit("random_forest"), spark)
    m.release()
    return out


def logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights per feature (original scale) and intercept of the logistic model."""
    m = _modelling(spark, base_dir)
    out = models.logistic_terms(m.fit("logistic"), spark)
    m.release()
    return out


def predicted_vs_actual_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted probability against the actual arrest rate per category and model.

    The scored test rows carry their category, so this is one aggregation over them.
    """
    m = _modelling(spark, base_dir)
    rates = (
        _scored_test_rows(m)
        .groupBy("model", "primary_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("label").alias("actual_rate"),
            F.avg("probability").alias("predicted_rate"),
        )
    )
    rates = write_table(rates, output_dir(spark, "predicted_vs_actual"))
    m.release()
    return rates


GBT_ROUND_CHECKPOINTS = (10, 20, 30, 40, 50)


def gbt_rounds_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test AUC of the boosted ensemble cut after 10, 20, 30, 40 and 50 rounds."""
    m = _modelling(spark, base_dir)
    gbt = m.fit("gbt")
    partial = models.gbt_partial_scores(gbt, m.test, GBT_ROUND_CHECKPOINTS).persist()
    rows = [
        (k, metrics.roc_auc_value(partial.withColumn("score", F.col(f"p_{k}")), "score", "label"))
        for k in GBT_ROUND_CHECKPOINTS
    ]
    partial.unpersist()
    m.release()
    return spark.createDataFrame(rows, "rounds int, auc double")


def native_sample_and_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spark's own seeded 5% sample and 80/20 split of complete incidents."""
    return sampling.native_sample_and_split(complete_rows(spark, base_dir), 0.05, (0.8, 0.2), 42)


def save_scoring_model(spark: SparkSession, base_dir: str, path: str) -> str:
    """Fit the boosted-trees pipeline with its dictionaries on the training rows and save it."""
    train, _ = _train_test(spark, base_dir)
    train = train.persist()
    n_categories = feat.category_count(feat.fit_indexer(train))
    models.fit_scoring_pipeline(train, n_categories, "gbt").write().save(path)
    train.unpersist()
    return path


def scoring_job(spark: SparkSession, base_dir: str, out_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every incident version with a saved model and store the scores below ``out_dir``.

    Without ``model_path`` a model is fitted and saved there first.
    """
    model = PipelineModel.load(model_path or save_scoring_model(spark, base_dir, f"{out_dir}/model"))
    prepared = prepare_incidents(tables(spark, base_dir).incidents)
    return write_table(models.score_with_pipeline(model, prepared, "gbt", f"{out_dir}/input_scores"), f"{out_dir}/scores")


def arrest_scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrest probability of every exported incident version from the saved boosted-trees model."""
    return scoring_job(spark, base_dir, output_dir(spark, "arrest_scoring"))


def score_new_exports(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Arrest probability of every good line in the export files, from a model saved by an earlier run.

    Only when there is none, and so no ``model_path``, is a model fitted and saved beforehand.
    """
    out_dir = output_dir(spark, "new_export_scores")
    model = PipelineModel.load(model_path or save_scoring_model(spark, base_dir, f"{out_dir}/model"))
    good, _ = ingest_lines(tables(spark, base_dir).feed_lines, out_dir)
    rows = good.select("file_name", "line_no", "incident_id", "hour", "district", "primary_type", "domestic_str")
    scores = models.score_rows(model, rows).select("file_name", "line_no", "incident_id", "probability", "prediction")
    return write_table(scores, f"{out_dir}/scores")


def model_input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each export file's model inputs are from the training rows, to tell when to fit anew."""
    train, _ = _train_test(spark, base_dir)
    good, _ = ingest_lines(tables(spark, base_dir).feed_lines, output_dir(spark, "model_input_drift"))
    return value_drift(train, good, ("hour", "primary_type", "district", "domestic_str"), "file_name")


def model_scores_by_district(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Mean predicted probability against the actual arrest rate per district, to watch the deployed model."""
    path = model_path or save_scoring_model(spark, base_dir, output_dir(spark, "district_scores") + "/model")
    versions = prepare_incidents(tables(spark, base_dir).incidents).select(
        "incident_id", "updated_on", "hour", "district", "primary_type", "domestic_str", "arrest"
    )
    scored = models.score_rows(PipelineModel.load(path), versions.dropDuplicates(["incident_id", "updated_on"]))
    return scored.groupBy("district").agg(
        F.count("*").alias("scored"),
        F.count("arrest").alias("labelled"),
        F.avg("probability").alias("predicted_rate"),
        F.avg(F.col("arrest").cast("int")).alias("actual_rate"),
    )


def arrest_model_drift_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test AUC of each model per stored year, to see whether one model serves all years."""
    m = models.ArrestModelling.from_incidents(tables(spark, base_dir).incidents, extra=("year",))
    scores = [
        m.score(name).select(F.lit(name).alias("model"), "year", F.col("probability").alias("score"), "label")
        for name in models.MODEL_ORDER
    ]
    # Four features of few values: there are never more scores than combinations of them.
    counts = reduce(DataFrame.unionAll, scores).groupBy("model", "year", "score").agg(
        F.count("*").alias("n"), F.sum("label").alias("pos")
    )
    counts = write_table(counts, output_dir(spark, "scores_by_year"))
    m.release()
    return metrics.metrics_of_counts(counts, ["model", "year"]).select(
        "model", "year", "n_scored", F.col("n_pos").alias("n_arrests"), "auc"
    )
