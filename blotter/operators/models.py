"""Arrest classifiers: fitting, scoring, comparison and explanation.

Three MLlib learners are compared on the same keyed split: logistic regression (indices read
as numbers), a random forest and gradient-boosted trees (category index read as categorical
through its metadata).  Trees get ``max(64, number of categories)`` bins, since MLlib refuses
a categorical feature with more values than bins.

The learners see four features of few values, so large tables hold the same training row many
times.  Above :data:`COUNTED_ABOVE` rows they are counted by features and label, and a fit takes
the counts as weights: every row still has its share, but a pass over the data no longer grows
with the table.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import features as feat
from blotter.operators.metrics import evaluate, metrics_of_counts
from blotter.operators.prepare import drop_incomplete, prepare_incidents
from blotter.operators.sampling import keyed_sample, keyed_split

MODEL_ORDER = ("logistic", "random_forest", "gbt")
SEED = 42

MODEL_INPUTS = ("hour", "district", "primary_type", "domestic_str")

# Training rows above which equal ones are counted.
COUNTED_ABOVE = 100_000

# Weighted rows that stand for equal training rows, at most.  A forest draws each of them by itself, so
# one row for all would make its trees differ more than drawing single training rows does.
MAX_SHARES = 32


def tree_bins(n_categories: int, floor: int = 64) -> int:
    return max(floor, n_categories)


def make_learner(name: str, n_categories: int, gbt_rounds: int = 50):
    """Learner with the project's parameters; ``name`` is one of :data:`MODEL_ORDER`."""
    bins = tree_bins(n_categories)
    if name == "logistic":
        return LogisticRegression(
            featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
            elasticNetParam=0.0, standardization=True, fitIntercept=True,
        )
    if name == "random_forest":
        return RandomForestClassifier(
            featuresCol="features", labelCol="label", numTrees=100, maxDepth=5,
            maxBins=bins, impurity="gini", bootstrap=True, seed=SEED,
        )
    if name == "gbt":
        return GBTClassifier(
            featuresCol="features", labelCol="label", maxIter=gbt_rounds, maxDepth=5,
            maxBins=bins, stepSize=0.1, lossType="logistic", seed=SEED,
        )
    raise ValueError(f"unknown model {name!r}")


def class1_probability(df: DataFrame, probability_col: str = "probability") -> DataFrame:
    """Replace the probability vector by the class-1 probability and derive a 0/1 prediction."""
    p1 = vector_to_array(probability_col)[1]
    return df.withColumn("probability", p1).withColumn(
        "prediction", F.when(F.col("probability") > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    )


def model_input(
    incidents: DataFrame, fraction: float = 0.05, train_fraction: float = 0.8, seed: int = SEED, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Prepared, complete, sampled rows with their ``split``; the columns the model path needs, and ``extra``."""
    prepared = prepare_incidents(incidents).select(
        "incident_id", "updated_on", "primary_type", "district", "hour", "domestic_str", "label", *extra
    )
    complete = drop_incomplete(prepared)
    return keyed_split(keyed_sample(complete, fraction, seed), train_fraction, seed)


def equal_rows_counted(train: DataFrame) -> DataFrame:
    """Training rows ``n`` for each combination of model inputs and label, kept in memory."""
    counts = train.groupBy(*MODEL_INPUTS, "label").agg(F.count("*").alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    counts.count()
    return counts


def in_shares(counts: DataFrame, most: int) -> DataFrame:
    """Each combination as ``most`` rows, or as ``n`` if that is less, whose ``weight`` adds up to ``n``.

    Rows are whole, so combinations with few of them come back as they were.  The order is fixed, as
    seeded draws depend on it.
    """
    key = (*MODEL_INPUTS, "label", "share")
    shares = F.least(F.col("n"), F.lit(most))
    weight = F.floor(F.col("n") / shares) + (F.col("share") <= F.col("n") % shares).cast("int")
    rows = counts.withColumn("share", F.explode(F.sequence(F.lit(1).cast("long"), shares)))
    tasks = counts.sparkSession.sparkContext.defaultParallelism
    return rows.withColumn("weight", weight.cast("double")).repartition(tasks, *key).sortWithinPartitions(*key)


def fit_learner(name: str, n_categories: int, indexer, train: DataFrame, counts: DataFrame | None, gbt_rounds: int = 50):
    """One learner fitted on ``train``, or on its ``counts`` where they are given."""
    learner = make_learner(name, n_categories, gbt_rounds)
    if counts is not None:
        # Boosting draws no rows, so it needs no shares.
        train = in_shares(counts, 1 if name == "gbt" else MAX_SHARES)
        learner = learner.setWeightCol("weight")
    return learner.fit(feat.feature_assembler().transform(indexer.transform(train)))


@dataclass
class ArrestModelling:
    """Train/test data of one split, shared by every model.

    Rows are encoded as they are read.  :meth:`from_incidents` persists them (memory, spilling to
    disk) and fills the cache before anything is fitted, so that fitting times hold nothing else.
    Call :meth:`release` when done.
    """

    train_raw: DataFrame
    test_raw: DataFrame
    indexer: object
    train: DataFrame
    test: DataFrame
    n_categories: int
    cached: DataFrame | None = None
    counts: DataFrame | None = None
    fitted: dict = field(default_factory=dict)
    fit_seconds: dict = field(default_factory=dict)

    @classmethod
    def from_incidents(
        cls, incidents: DataFrame, fraction: float = 0.05, train_fraction: float = 0.8, seed: int = SEED,
        extra: tuple[str, ...] = (), max_train_rows: int | None = None,
    ):
        split = model_input(incidents, fraction, train_fraction, seed, extra).persist(StorageLevel.MEMORY_AND_DISK)
        train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
        return cls.from_rows(train, test, max_train_rows, split)

    @classmethod
    def from_rows(cls, train: DataFrame, test: DataFrame, max_train_rows: int | None = None, cached: DataFrame | None = None):
        """Training rows, and test rows with any other columns; both are read once for each model.

        ``max_train_rows`` bounds the training rows for very large tables: about as many are then drawn
        by incident.  By default all are used.
        """
        counts = train.agg(F.countDistinct("label").alias("labels"), F.count("*").alias("rows")).first()
        if counts["labels"] < 2:
            raise ValueError("training rows hold a single arrest class; a classifier cannot be fitted")
        if max_train_rows is not None and counts["rows"] > max_train_rows:
            train = keyed_sample(train, max_train_rows / counts["rows"], f"fit:{SEED}")
        many = min(counts["rows"], max_train_rows or counts["rows"]) > COUNTED_ABOVE
        indexer = feat.fit_indexer(train)
        assembler = feat.feature_assembler()
        encoded = [assembler.transform(indexer.transform(rows)) for rows in (train, test)]
        return cls(
            train, test, indexer, *encoded, feat.category_count(indexer), cached, equal_rows_counted(train) if many else None
        )

    def fit(self, name: str, gbt_rounds: int = 50):
        if name not in self.fitted:
            started = time.perf_counter()
            self.fitted[name] = fit_learner(name, self.n_categories, self.indexer, self.train_raw, self.counts, gbt_rounds)
            self.fit_seconds[name] = time.perf_counter() - started
        return self.fitted[name]

    def score(self, name: str) -> DataFrame:
        """Test rows with ``probability`` (class 1) and ``prediction`` of one model."""
        model = self.fit(name)
        out = model.transform(self.test).drop("rawPrediction", "prediction")
        return class1_probability(out)

    def metrics_row(self, name: str) -> dict:
        scored = self.score(name)
        m = evaluate(scored, "probability")
        m["model"] = name
        m["n_train"] = self.train.count()
        m["fit_seconds"] = self.fit_seconds[name]
        return m

    def metrics_of_counted(self, name: str) -> dict:
        """AUC, confusion cells and weighted metrics where a test row stands for ``n`` rows, ``pos`` of them arrests."""
        scored = self.score(name).select(F.col("probability").alias("score"), "n", "pos")
        return metrics_of_counts(scored, []).first().asDict()

    def release(self) -> None:
        for kept in (self.cached, self.counts):
            if kept is not None:
                kept.unpersist()


METRIC_ROW_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_scored", T.LongType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("weighted_f1", T.DoubleType()),
        T.StructField("weighted_precision", T.DoubleType()),
        T.StructField("weighted_recall", T.DoubleType()),
        T.StructField("tn", T.LongType()),
        T.StructField("fp", T.LongType()),
        T.StructField("fn", T.LongType()),
        T.StructField("tp", T.LongType()),
        T.StructField("fit_seconds", T.DoubleType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def metrics_frame(spark, rows: list[dict]) -> DataFrame:
    """Small DataFrame of per-model metric rows (one row per fitted model)."""
    names = [f.name for f in METRIC_ROW_SCHEMA.fields]
    data = []
    for r in rows:
        r = dict(r)
        r["position"] = MODEL_ORDER.index(r["model"]) + 1
        data.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(data, METRIC_ROW_SCHEMA)


def mark_best(metrics: DataFrame) -> DataFrame:
    """Add ``is_best``: highest AUC, the earliest declared model winning a tie."""
    best = (
        metrics.orderBy(F.desc_nulls_last("auc"), F.asc("position")).limit(1).select(
            F.col("model").alias("_best")
        )
    )
    return metrics.join(best, F.col("model") == F.col("_best"), "left").withColumn(
        "is_best", F.col("_best").isNotNull()
    ).drop("_best")


def feature_importances(forest_model, spark) -> DataFrame:
    """Forest impurity importances per feature (normalised to 1), ranked; ties keep feature order."""
    values = forest_model.featureImportances.toArray().tolist()
    rows = [(name, float(v), i) for i, (name, v) in enumerate(zip(feat.FEATURE_COLUMNS, values))]
    df = spark.createDataFrame(rows, "feature string, importance double, pos int")
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("importance"), F.asc("pos"))
    return df.withColumn("rank", F.row_number().over(w)).drop("pos")


def logistic_terms(lr_model, spark) -> DataFrame:
    """Per-feature weights on the original scale plus the intercept."""
    coef = lr_model.coefficients.toArray().tolist()
    rows = [(n, float(c)) for n, c in zip(feat.FEATURE_COLUMNS, coef)]
    rows.append(("intercept", float(lr_model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def gbt_margin_columns(gbt_model, features_col: str = "features"):
    """Per-tree prediction transformers of a boosted ensemble, with their weights."""
    trees = gbt_model.trees
    weights = list(gbt_model.treeWeights)
    return trees, weights


def gbt_partial_scores(gbt_model, df: DataFrame, checkpoints) -> DataFrame:
    """Class-1 probability of the ensemble cut after each number of rounds in ``checkpoints``.

    Each tree is applied by MLlib on the executors; the running margin is summed in SQL
    expressions, and probability = 1 / (1 + exp(-2 * margin)) as for logistic-loss boosting.
    """
    trees, weights = gbt_margin_columns(gbt_model)
    out = df
    for i, tree in enumerate(trees):
        t = tree.copy()
        t.setPredictionCol(f"_t{i}")
        t.setFeaturesCol("features")
        out = t.transform(out)
    for k in checkpoints:
        margin = sum((F.col(f"_t{i}") * F.lit(weights[i]) for i in range(min(k, len(trees)))), F.lit(0.0))
        out = out.withColumn(f"p_{k}", F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin)))
    return out.drop(*[f"_t{i}" for i in range(len(trees))])


def fit_scoring_pipeline(train_raw: DataFrame, n_categories: int, name: str = "gbt") -> PipelineModel:
    """Feature stages plus one classifier, fitted as one saveable pipeline."""
    indexer, assembler = feat.feature_stages()
    indexer = indexer.fit(train_raw)
    counts = equal_rows_counted(train_raw) if train_raw.count() > COUNTED_ABOVE else None
    model = fit_learner(name, n_categories, indexer, train_raw, counts)
    if counts is not None:
        counts.unpersist()
    return PipelineModel([indexer, assembler, model])


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probability`` and ``prediction``, where all inputs are present and known to the model."""
    complete = rows.dropna(subset=["hour", "district", "primary_type", "domestic_str"])
    scored = class1_probability(model.transform(complete).drop("prediction"))
    return scored.select(*rows.columns, "probability", F.col("prediction").cast("int").alias("prediction"))


def score_with_pipeline(model: PipelineModel, prepared: DataFrame, name: str, scores_dir: str) -> DataFrame:
    """Score distinct incident versions whose model inputs are present and whose category was seen.

    The model runs once for each combination of its inputs.  These scores are stored in ``scores_dir``,
    and every version takes that of its own combination.
    """
    score_rows(model, prepared.select(*MODEL_INPUTS).distinct()).write.parquet(scores_dir)
    scores = prepared.sparkSession.read.parquet(scores_dir)
    rows = prepared.select("incident_id", "updated_on", *MODEL_INPUTS).join(scores, list(MODEL_INPUTS), "left")
    versions = rows.select("incident_id", "updated_on", "probability", "prediction").dropDuplicates(["incident_id", "updated_on"])
    return versions.where("probability IS NOT NULL").withColumn("model", F.lit(name))
