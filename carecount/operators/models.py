"""Demand models: features, fits, metrics, persistence and the model catalogue.

The linear and Poisson regressors are MLlib estimators, the tree models those of
``trees``; all are fitted on one feature table. The
feature table is built once (training rows, series history, calendar and
encoders), written to the shared folder so that iterative fits re-read files
instead of replaying its shuffles, and split by a seeded hash of the row id. Only fitted parameters and metrics reach the driver.

A saved model is a ``PipelineModel`` (calendar, encoders, optional scaler,
assembler, regressor) plus a metadata record with its type, feature order,
metrics and format version.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from carecount.operators.encoders import (
    DemandCalendar,
    OrdinalEncoder,
    PopulationScaler,
    TargetMeanEncoder,
)
from carecount.operators.features import (
    FEATURES,
    LABEL_ENCODED,
    TARGET_ENCODED,
    UNUSED,
    fold_column,
    series_history,
    split_column,
    training_table,
)
from carecount.operators.trees import fit_boosted, fit_forest
from carecount.schemas import MODEL_TYPES
from carecount.sources import store

FORMAT_VERSION = "2.0"

# Settings of each regressor; the random forest is the default model.
DEFAULT_PARAMS = {
    "linear": {},
    "poisson": {"maxIter": 100, "tol": 1e-8},
    "random_forest": {
        "numTrees": 50,
        "maxDepth": 12,
        "minInstancesPerNode": 10,
        "seed": 42,
    },
    "gradient_boosting": {
        "maxIter": 100,
        "maxDepth": 6,
        "stepSize": 0.1,
        "subsamplingRate": 0.8,
        "minInstancesPerNode": 10,
        "seed": 42,
    },
}
DEFAULT_MODEL = "random_forest"

METRIC_COLUMNS = ("r2_test", "rmse_test", "mae_test", "r2_train", "rmse_train", "mae_train")


@dataclass
class FeatureSet:
    """The encoded training rows and the fitted stages that produced them."""

    table: DataFrame
    stages: list[Transformer]


def encoded_name(col: str) -> str:
    return f"{col}_encoded"


def build_feature_set(
    visits: DataFrame,
    plans: DataFrame,
    facilities: DataFrame,
    services: DataFrame,
    test_size: float = 0.2,
) -> FeatureSet:
    """Training rows with the 14 features, the label and the split.

    Encoders are fitted on all training rows, test rows included.
    """
    rows = training_table(visits, plans, facilities, services)
    # The encoders read only category columns and the count, so they are
    # fitted on the training rows, not on the output of the series windows.
    stages = fit_encoders(rows)
    return FeatureSet(_encoded(series_history(rows.drop(*UNUSED)), stages, split_column("visit_id", test_size)), stages)


def fit_encoders(rows: DataFrame) -> list[Transformer]:
    """The fitted stages that turn training rows, or scenarios, into model features."""
    calendar = DemandCalendar()
    categories = calendar.transform(rows)
    target = TargetMeanEncoder(
        inputCols=list(TARGET_ENCODED),
        outputCols=[encoded_name(c) for c in TARGET_ENCODED],
        labelCol="visit_count",
    ).fit(categories)
    ordinal = OrdinalEncoder(
        inputCols=list(LABEL_ENCODED), outputCols=[encoded_name(c) for c in LABEL_ENCODED]
    ).fit(categories)
    return [calendar, target, ordinal]


def _encoded(rows: DataFrame, stages: list[Transformer], split: Column) -> DataFrame:
    """Feature table of training rows that have their series history."""
    for stage in stages:
        rows = stage.transform(rows)
    return rows.select(
        "visit_id",
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
        F.col("visit_count").cast("double").alias("label"),
        split.alias("split"),
    )


def feature_array(table: DataFrame) -> DataFrame:
    """The feature table as (visit_id, features array<double>, label)."""
    return table.select("visit_id", F.array(*[F.col(c) for c in FEATURES]).alias("features"), "label")


@dataclass
class FittedModel:
    model_type: str
    stages: list[Transformer]
    feature_stages: list[Transformer]
    inputs: list[str]
    extra: dict = field(default_factory=dict)

    def regression(self) -> PipelineModel:
        """Stages that score an already-encoded feature table."""
        return PipelineModel(stages=list(self.stages))

    def full(self) -> PipelineModel:
        """Stages that score raw scenario rows: calendar, encoders, regression."""
        return PipelineModel(stages=list(self.feature_stages) + list(self.stages))


def fit_model(model_type: str, features: FeatureSet, params: dict | None = None) -> FittedModel:
    """Fit one model type on the train rows (non-null label) of ``features``."""
    if model_type not in DEFAULT_PARAMS:
        raise ValueError(f"unknown model type {model_type!r}; use one of {MODEL_TYPES}")
    settings = {**DEFAULT_PARAMS[model_type], **(params or {})}
    table = features.table
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    train = table.where((F.col("split") == "train") & F.col("label").isNotNull() & complete)
    extra: dict = {}
    if model_type == "linear":
        scaler = PopulationScaler(
            inputCols=list(FEATURES), outputCols=[f"{c}_z" for c in FEATURES]
        ).fit(table)
        inputs = scaler.varying_outputs()
        assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
        estimator = LinearRegression(
            featuresCol="features", labelCol="label", solver="normal", regParam=0.0,
            elasticNetParam=0.0, fitIntercept=True, standardization=False, **settings,
        )
        fitted = estimator.fit(assembler.transform(scaler.transform(train)))
        stages = [scaler, assembler, fitted]
    elif model_type == "poisson":
        train = train.where(F.col("label") >= 0)
        # The fit has no penalty, so scaling leaves the predictions as they are; it lets the solver settle in few steps.
        scaler = PopulationScaler(
            inputCols=list(FEATURES), outputCols=[f"{c}_z" for c in FEATURES]
        ).fit(train)
        inputs = scaler.varying_outputs()
        assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
        estimator = GeneralizedLinearRegression(
            featuresCol="features", labelCol="label", family="poisson", link="log",
            regParam=0.0, fitIntercept=True, **settings,
        )
        fitted = estimator.fit(assembler.transform(scaler.transform(train)))
        summary = fitted.summary
        rank = len(inputs) + 1
        llf = rank - summary.aic / 2.0
        llnull = llf - (summary.nullDeviance - summary.deviance) / 2.0
        extra = {
            "aic": float(summary.aic),
            "pseudo_r2": float(1.0 - llf / llnull) if llnull else None,
            "fit_rows": int(summary.numInstances),
        }
        stages = [scaler, assembler, fitted]
    else:
        inputs = list(FEATURES)
        fit = fit_forest if model_type == "random_forest" else fit_boosted
        stages = [fit(train, inputs, "label", **settings)]
    return FittedModel(model_type, stages, features.stages, inputs, extra)


def predictions(model: FittedModel, table: DataFrame) -> DataFrame:
    """(visit_id, split, label, prediction) for every row of the feature table."""
    scored = model.regression().transform(table)
    raw = F.col("prediction").cast("double")
    # A row with a missing feature assembles to NaN and has no prediction.
    return scored.select("visit_id", "split", "label", F.when(~F.isnan(raw), raw).alias("prediction"))


def split_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """R-squared, RMSE and MAE per split, on rows with a label.

    R-squared is 1 - MSE / population variance of the split's labels; with a
    constant label it is 1 for a perfect fit and 0 otherwise.
    """
    err = F.col(prediction) - F.col(label)
    agg = (
        scored.where(F.col(label).isNotNull())
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.avg(err * err).alias("_mse"),
            F.avg(F.abs(err)).alias("mae"),
            F.var_pop(label).alias("_var"),
        )
    )
    r2 = F.when(F.col("_var") > 0, 1.0 - F.col("_mse") / F.col("_var")).otherwise(
        F.when(F.col("_mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return agg.select("split", "rows", r2.alias("r2"), F.sqrt("_mse").alias("rmse"), "mae")


def baseline_metrics(table: DataFrame) -> DataFrame:
    """Metrics of the train-mean predictor: every row is predicted the mean train label."""
    train_mean = (
        table.where((F.col("split") == "train") & F.col("label").isNotNull())
        .select(F.avg("label"))
        .scalar()
    )
    return split_metrics(table.withColumn("prediction", train_mean))


def metrics_record(metrics: DataFrame) -> dict:
    """Flatten per-split metrics into one record of plain values."""
    out = {}
    for r in metrics.collect():
        s = r["split"]
        out[f"r2_{s}"] = r["r2"]
        out[f"rmse_{s}"] = r["rmse"]
        out[f"mae_{s}"] = r["mae"]
        out[f"{s}_rows"] = r["rows"]
    return out


def cross_validate(features: FeatureSet, folds: int = 5, max_rows: int | None = None) -> DataFrame:
    """Five-fold R-squared of the linear model on the train rows.

    Folds come from a seeded hash of the row id. Mean and population
    deviation of the fold scores; both null when ``max_rows`` is given and
    the train rows number at least that many.
    """
    spark = features.table.sparkSession
    train = features.table.where((F.col("split") == "train") & F.col("label").isNotNull())
    train = train.withColumn("_fold", fold_column("visit_id", folds))
    if max_rows is not None and train.count() >= max_rows:
        return spark.createDataFrame([(folds, None, None)], "folds int, cv_r2_mean double, cv_r2_std double")
    scored = None
    for k in range(folds):
        fold_table = train.withColumn("split", F.when(F.col("_fold") == k, "test").otherwise("train"))
        model = fit_model("linear", FeatureSet(fold_table, features.stages))
        part = predictions(model, fold_table.where(F.col("_fold") == k)).withColumn("_fold", F.lit(k))
        scored = part if scored is None else scored.unionByName(part)
    per_fold = split_metrics(scored.withColumn("split", F.col("_fold").cast("string")))
    return per_fold.agg(
        F.lit(folds).cast("int").alias("folds"),
        F.avg("r2").alias("cv_r2_mean"),
        F.stddev_pop("r2").alias("cv_r2_std"),
    )


def backtest_by_year(rows: DataFrame, path: str, model_type: str = DEFAULT_MODEL, params: dict | None = None) -> DataFrame:
    """Errors of a model on each year, fitted on all rows of the years before it.

    ``rows`` is the training table; rows without a count are left out, and the
    earliest year is only learned from. Encoders are fitted anew for each
    tested year, and a row's history is the rows before it in its series, so nothing
    of the tested year or a later one reaches a fit. ``baseline_rmse`` is the error
    of predicting the mean of the earlier years. The rows with their history are
    written to ``path`` once.
    """
    spark = rows.sparkSession
    history = series_history(rows.where(F.col("visit_count").isNotNull()).drop(*UNUSED))
    table = store.materialized(history, path).persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    try:
        for (year,) in table.select("year").distinct().orderBy("year").collect()[1:]:
            known = table.where(F.col("year") <= year)
            earlier = known.where(F.col("year") < year)
            stages = fit_encoders(earlier)
            split = F.when(F.col("year") < year, "train").otherwise("test")
            features = _encoded(known, stages, split)
            scored = predictions(fit_model(model_type, FeatureSet(features, stages), params), features.where("split = 'test'"))
            model = split_metrics(scored).first()
            train_rows, mean = earlier.agg(F.count(F.lit(1)), F.avg("visit_count")).first()
            baseline = split_metrics(scored.withColumn("prediction", F.lit(mean))).first()
            results.append((year, train_rows, model["rows"], model["rmse"], model["mae"], model["r2"], baseline["rmse"]))
    finally:
        table.unpersist()
    return spark.createDataFrame(
        results,
        "test_year int, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double, baseline_rmse double",
    )


def poisson_fit_stats(model: FittedModel) -> dict:
    return {"rows": model.extra["fit_rows"], "aic": model.extra["aic"], "pseudo_r2": model.extra["pseudo_r2"]}


# Persistence


def model_path(models_dir: str, model_type: str) -> str:
    return f"{models_dir}/{model_type}"


def fingerprint(rows: DataFrame) -> str:
    """A text that changes when any row of a table comes, goes or changes, whatever the rows' order."""
    digest = F.xxhash64(F.to_json(F.struct(*sorted(rows.columns)), {"ignoreNullFields": "false"})).cast("decimal(20,0)")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(digest), F.lit(0))).first()
    return f"{count}:{total}"


def is_current(spark: SparkSession, models_dir: str, model_type: str, trained_on: str) -> bool:
    """True when the saved model was fitted on rows with that fingerprint."""
    meta = store.read_json_record(spark, f"{model_path(models_dir, model_type)}/meta")
    return meta is not None and meta.get("trained_on") == trained_on


def save_model(spark: SparkSession, model: FittedModel, models_dir: str, metrics: dict, trained_on: str | None = None) -> str:
    """Save the full scoring pipeline and its metadata record together.

    ``trained_on`` is the fingerprint of the training rows.
    """
    path = model_path(models_dir, model.model_type)
    model.full().write().overwrite().save(f"{path}/pipeline")
    store.write_json_record(
        spark,
        f"{path}/meta",
        {
            "model_type": model.model_type,
            "version": FORMAT_VERSION,
            "features": list(FEATURES),
            "inputs": model.inputs,
            "metrics": metrics,
            "extra": model.extra,
            "trained_on": trained_on,
            "saved_at": datetime.now(timezone.utc).isoformat(),
        },
    )
    return path


class ModelNotFound(FileNotFoundError):
    """Raised when a model type was never saved."""


@dataclass
class SavedModel:
    model_type: str
    pipeline: PipelineModel
    meta: dict

    @property
    def rmse_test(self) -> float | None:
        return self.meta["metrics"].get("rmse_test")


def load_model(spark: SparkSession, models_dir: str, model_type: str) -> SavedModel:
    """Reload a saved model; a model that was never saved raises ``ModelNotFound``."""
    path = model_path(models_dir, model_type)
    meta = store.read_json_record(spark, f"{path}/meta")
    if meta is None:
        raise ModelNotFound(f"no saved {model_type} model under {models_dir}")
    return SavedModel(model_type, PipelineModel.load(f"{path}/pipeline"), meta)


def compare_models(
    spark: SparkSession,
    features: FeatureSet,
    models_dir: str,
    params: dict | None = None,
    model_types: tuple[str, ...] = MODEL_TYPES,
    trained_on: str | None = None,
) -> DataFrame:
    """Fit every model type on one cached feature table, save each, write the comparison.

    The feature table is written once under ``models_dir/features`` and
    cached, so the four fits share it. Returns the comparison rows written
    under ``models_dir/comparisons`` with the run timestamp.
    """
    table = store.materialized(features.table, f"{models_dir}/features")
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    shared = FeatureSet(table, features.stages)
    records = []
    try:
        for model_type in model_types:
            fitted = fit_model(model_type, shared, (params or {}).get(model_type))
            metrics = metrics_record(split_metrics(predictions(fitted, table)))
            save_model(spark, fitted, models_dir, metrics, trained_on)
            records.append(
                (
                    model_type,
                    *[metrics.get(c) for c in METRIC_COLUMNS],
                    metrics.get("train_rows"),
                    metrics.get("test_rows"),
                    fitted.extra.get("aic"),
                    fitted.extra.get("pseudo_r2"),
                    model_type == "poisson",
                )
            )
    finally:
        table.unpersist()
    order = {t: i for i, t in enumerate(MODEL_TYPES)}
    ranked = sorted(records, key=lambda r: (-(r[1] if r[1] is not None and not math.isnan(r[1]) else -math.inf), order[r[0]]))
    best = ranked[0][0] if ranked else None
    run_at = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    rows = [(*r, r[0] == best) for r in records]
    schema = (
        "model_type string, r2_test double, rmse_test double, mae_test double, r2_train double, "
        "rmse_train double, mae_train double, train_rows bigint, test_rows bigint, aic double, "
        "pseudo_r2 double, counts_model boolean, best boolean"
    )
    path = f"{models_dir}/comparisons/run={run_at}"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_catalog(spark: SparkSession, models_dir: str) -> DataFrame:
    """State and rounded test metrics of each saved model type, and the recommended one.

    Recommended: the available model with the highest test R-squared above 0,
    ties to the earliest type; when none is above 0, the random forest.
    """
    rows = []
    for model_type in MODEL_TYPES:
        try:
            saved = load_model(spark, models_dir, model_type)
            m = saved.meta["metrics"]
            rows.append((model_type, "disponible", m.get("r2_test"), m.get("rmse_test"), m.get("mae_test")))
        except ModelNotFound:
            rows.append((model_type, "no_encontrado", None, None, None))
        except (AnalysisException, Py4JJavaError, ValueError, KeyError, OSError):
            rows.append((model_type, "error", None, None, None))
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "_pos int, model_type string, state string, r2_test double, rmse_test double, mae_test double",
    )
    df = df.select(
        "_pos", "model_type", "state",
        *[F.bround(c, 4).alias(c) for c in ("r2_test", "rmse_test", "mae_test")],
        F.col("r2_test").alias("_r2"),
    )
    eligible = (F.col("state") == "disponible") & (F.col("_r2") > 0)
    best = df.where(eligible).select(
        F.min_by("model_type", F.struct((-F.col("_r2")).alias("r"), F.col("_pos").alias("p")))
    ).scalar()
    chosen = F.coalesce(best, F.lit(DEFAULT_MODEL))
    return df.orderBy("_pos").select(
        "model_type", "state", "r2_test", "rmse_test", "mae_test",
        (F.col("model_type") == chosen).alias("recommended"),
    )
